import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from recordloom.llm.hard_negatives import mine_hard_negatives
from recordloom.llm.kronecker import packed_inner_products
from recordloom.operators.tiles import Tiling
from tests.llm.corpus import with_conflicting_columns
from tests.llm.exhaustive import reference_triplets
from tests.tables import create_dataframe, collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def collect_hard_negatives(
    spark, rows: list[tuple], anchor_stride: int, **options
) -> list[tuple]:
    embeddings_df = with_conflicting_columns(
        create_dataframe(spark, rows, EMBEDDING_SCHEMA)
    ).withColumns({"id": lit("extra"), "vector": lit(1), "group": lit(2)})
    return collect_sorted_tuples(
        mine_hard_negatives(
            embeddings_df, col("vec_id") % anchor_stride == 0, **options
        )
    )


@settings(max_examples=300, deadline=None)
@given(
    st.data(),
    st.integers(0, 5),
    st.integers(0, 40),
    st.sampled_from([0, 3, 8, 14, 15, 31, 70]),
)
def test_packed_inner_products_are_exact_at_any_bit_width(
    data, dimensions, anchor_bits, candidate_bits
):
    def draw_matrix(bits: int, max_rows: int) -> list[list[int]]:
        component = st.sampled_from([-(2**bits), 2**bits]) | st.integers(
            -(2**bits), 2**bits
        )
        vector = st.lists(component, min_size=dimensions, max_size=dimensions)
        return data.draw(st.lists(vector, min_size=1, max_size=max_rows))

    anchors = draw_matrix(anchor_bits, 3)
    candidates = draw_matrix(candidate_bits, 20)
    actual = packed_inner_products(
        np.array(anchors, object), np.array(candidates, object)
    )
    assert [row.tolist() for row in actual] == [
        [sum(a * c for a, c in zip(anchor, candidate)) for candidate in candidates]
        for anchor in anchors
    ]


def test_score_bounds_are_inclusive_and_ties_break_by_lowest_id(spark):
    scores = [
        (1, 0),
        (100, 0),
        (101, 1),
        (100, 1),
        (100, 2),
        (80, 1),
        (79, 1),
        (-9, 0),
        (-9, 1),
    ]
    rows = [(n, [score / 256], label) for n, (score, label) in enumerate(scores)]
    assert collect_hard_negatives(spark, rows, 100) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 4, 100, 100),
        (0, 1, 3, 5, 100, 80),
    ]


@pytest.mark.parametrize("tiling", [Tiling(), Tiling(0, 16, 64)])
def test_triplets_match_reference_on_edge_case_rows(unbroadcast, tiling):
    vectors = (np.random.default_rng(0).standard_normal((400, 6)) / 8).tolist()
    # Skew the data: a third of the rows share one vector, and half share one label.
    rows = [
        (n - 50, vectors[n if n % 3 else 0], n % 7 if n % 4 < 2 else 0)
        for n in range(400)
    ]
    rows += rows[:20]
    rows += [(400, None, 1), (410, vectors[1], None), (None, vectors[1], 1)]
    rows += [
        (420 + n, [invalid, *vectors[1][1:]], 1)
        for n, invalid in enumerate([None, math.nan, math.inf])
    ]
    rows += [(430 + n, [], n % 2) for n in range(4)] + [
        (440 + n, [0.0] * 6, n) for n in range(2)
    ]
    rows += [(450 + n, [x * 1e12 for x in vectors[n]], n % 2) for n in range(4)]
    rows += [
        (460, [1e300] * 6, 1),
        *[(470 + n, [0.01] * 5_000, n % 2) for n in range(3)],
    ]
    expected = reference_triplets(rows, 10)
    assert len(expected) > 500 and {430, 440, 450, 470} <= {row[0] for row in expected}
    assert collect_hard_negatives(unbroadcast, rows, 10, tiling=tiling) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)], [(1, [1.0], 0), (2, [1.0], 1)]])
def test_returns_no_triplets_without_rows_positives_or_anchors(spark, rows):
    assert collect_hard_negatives(spark, rows, 100) == []
