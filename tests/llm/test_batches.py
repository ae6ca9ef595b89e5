import numpy as np
import pyarrow as pa
import pytest

from recordloom.llm.batches import rebatch_by_bytes, segment_sums, utf8_bytes
from recordloom.llm.carrying import pack_passthrough, unpack_passthrough
from recordloom.llm.clusters import UnionFind
from tests.brute_force import find_components
from tests.llm.corpus import documents
from tests.tables import collect_dicts


@pytest.mark.parametrize("arriving", [1, 3, 100])
def test_rebatch_by_bytes_is_independent_of_input_batch_size(arriving):
    texts = ["x" * size for size in (34, 34, 500, 4, 4, 4, 4, 4, 4)] + [None]
    batches = pa.table({"text": texts}).to_batches(arriving)
    rebatched = [
        batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, "text", 100)
    ]
    assert rebatched == [texts[:2], texts[2:3], texts[3:8], texts[8:]]


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert segment_sums(np.array([]), np.array([0, 0])).tolist() == [0]


def test_utf8_offsets_of_sliced_array_start_at_zero():
    data, offsets = utf8_bytes(pa.array(["skipped", "é", "", "ab", "skipped"])[1:4])
    assert (data.tobytes(), offsets.tolist()) == ("éab".encode(), [0, 2, 2, 4])


def test_union_find_computes_connected_components():
    left, right = np.random.default_rng(0).integers(300, size=(2, 200))
    union_find = UnionFind(300)
    union_find.join(left[:90], right[:90])
    union_find.join(left[90:], right[90:])
    expected = np.arange(300)
    for members in find_components(list(zip(left.tolist(), right.tolist()))):
        expected[list(members)] = min(members)
    assert union_find.least(np.arange(300)).tolist() == expected.tolist()


def test_result_columns_replace_passthrough_columns_with_same_name(spark):
    packed_df = pack_passthrough(
        documents(spark, ["a"]), ["doc_id", "a.b", "score"], "n_chars"
    )
    result_df = unpack_passthrough(packed_df, packed_df["n_chars"].alias("SCORE"))
    assert collect_dicts(result_df) == [{"doc_id": 0, "a.b": "extra", "SCORE": 1}]
