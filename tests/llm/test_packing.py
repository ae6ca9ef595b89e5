import math
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordloom.llm.packing import (
    SplitPenalties,
    find_optimal_splits,
    find_split_candidates,
    pack_documents,
)
from recordloom.llm.queries import packed_sequences
from recordloom.llm.vocabularies import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.tables import collect_dicts, read_sample_rows

TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def pack(docs_df, **options) -> list[dict]:
    chunks = collect_dicts(
        pack_documents(docs_df, vocabulary_path(TOKENIZER), end_id=1, **options)
    )
    for chunk in chunks:
        chunk["ids"] = np.frombuffer(chunk["ids"], "<u4").tolist()
    return sorted(chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"]))


def sequence_lengths(chunks: list[dict]) -> list[int]:
    lengths = []
    for _, sequence_chunks in groupby(chunks, lambda chunk: chunk["sequence_id"]):
        lengths.append(0)
        for chunk in sequence_chunks:
            assert chunk["offset"] == lengths[-1] and chunk["length"] > 0
            lengths[-1] += chunk["length"]
    return lengths


@pytest.mark.parametrize("seed", range(20))
def test_split_cost_matches_quadratic_time_dp_reference(seed):
    rng, window = np.random.default_rng(seed), 30
    positions = np.concatenate([[0], np.cumsum(rng.integers(1, 20, 80))])
    penalties = dict(zip(positions, rng.choice([0, 3, 40], len(positions))))

    def compute_sequence_cost(start: int, stop: int) -> float:
        return (
            window - (stop - start) + penalties[stop]
            if stop - start <= window
            else math.inf
        )

    min_cost = {0: 0}
    for stop in positions[1:]:
        min_cost[stop] = min(
            cost + compute_sequence_cost(start, stop)
            for start, cost in min_cost.items()
        )
    splits = find_optimal_splits(positions, np.array(list(penalties.values())), window)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert (
        sum(map(compute_sequence_cost, splits, splits[1:])) == min_cost[positions[-1]]
    )


def test_only_long_sentences_allow_mid_sentence_splits():
    penalties = SplitPenalties(between_sentences=2, inside_sentence=9, long_sentence=3)
    positions, candidate_penalties = find_split_candidates(
        np.array([0, 5, 9]), np.array([3]), 100, penalties
    )
    assert dict(zip(positions, candidate_penalties)) == {
        0: 0,
        3: 2,
        5: 0,
        6: 9,
        7: 9,
        8: 9,
        9: 0,
    }


def test_packs_every_token_once_in_order_regardless_of_partitioning(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 9_000),
        "word " * 700,
        *[generate_prose(n, 60) for n in range(60)],
    ]
    rows = [(None, "no id"), *enumerate(texts), (500, "twice"), (500, "twice")]
    options = {"window": 128, "run_bytes": 9_000, "shard_bytes": 20_000}
    chunks = pack(documents(spark, rows[::-1]), **options)

    assert max(sequence_lengths(chunks)) <= 128
    assert len({chunk["sequence_id"] >> 40 for chunk in chunks}) > 1
    reassembled = []
    for chunk in chunks:
        if chunk["start"] == 0:
            reassembled.append((chunk["doc_id"], [], chunk["doc_tokens"]))
        assert chunk["start"] == len(reassembled[-1][1]) and chunk["length"] == len(
            chunk["ids"]
        )
        reassembled[-1][1].extend(chunk["ids"])
    assert reassembled == [
        (doc_id, ids_of(text), len(ids_of(text))) for doc_id, text in rows
    ]
    assert pack(documents(spark, rows).repartition(3), **options) == chunks


def test_sequences_end_at_sentence_or_document_boundaries(spark, ids_of):
    chunks = pack(
        documents(spark, [generate_prose(n, 400) for n in range(10)]), window=256
    )
    assert {chunk["ids"][-1] for chunk in chunks} == set(ids_of("."))


def test_skewed_doc_id_is_distributed_across_shards(spark):
    chunks = pack(
        documents(spark, [(7, generate_prose(n)) for n in range(60)]),
        shard_bytes=15_000,
    )
    assert sum(chunk["start"] == 0 for chunk in chunks) == 60
    assert len({chunk["sequence_id"] >> 40 for chunk in chunks}) > 1


def test_empty_input_returns_no_chunks(spark):
    assert pack(documents(spark, [])) == []


def test_packs_sample_data_with_little_padding(spark, tiny, ids_of):
    token_ids_by_doc = {
        row["doc_id"]: ids_of(row["text"]) for row in read_sample_rows("documents")
    }
    chunks = collect_dicts(packed_sequences(spark, tiny))
    lengths = sequence_lengths(chunks)
    assert (
        sum(lengths)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.97 * 2048 * len(lengths)
    )
    for chunk in chunks:
        expected_ids = token_ids_by_doc[chunk["doc_id"]][chunk["start"] :][
            : chunk["length"]
        ]
        assert chunk["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))
