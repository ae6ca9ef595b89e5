from itertools import product

import pyarrow as pa
import pytest

from recordloom.operators.tiles import Tiling, compare_in_tiles
from tests.tables import create_dataframe, get_physical_plan, collect_sorted_tuples

ROW_SCHEMA = "id long, group string"
SEARCHES = [
    *[(n, "hot") for n in range(30)],
    (30, "cold"),
    (31, "unanswered"),
    (32, None),
]
CANDIDATES = [
    *[(n, "hot") for n in range(200)],
    (200, "cold"),
    (201, "unasked"),
    (202, None),
]
SMALL_TILES = Tiling(broadcast_bytes=0, search_rows=8, candidate_rows=20)


def get_compared_pairs(spark, searches, candidates, tiling):
    def list_pairs(search_batch, candidate_batch):
        pairs = list(
            product(search_batch["id"].to_pylist(), candidate_batch["id"].to_pylist())
        )
        columns = [*zip(*pairs), [len(pairs)] * len(pairs)]
        return pa.table(columns, names=["search", "candidate", "tile_pairs"])

    input_dfs = create_dataframe(spark, searches, ROW_SCHEMA), create_dataframe(
        spark, candidates, ROW_SCHEMA
    )
    return compare_in_tiles(
        *input_dfs, list_pairs, "search long, candidate long, tile_pairs int", tiling
    )


@pytest.mark.parametrize("tiling", [Tiling(), SMALL_TILES])
def test_compares_each_pair_within_group_exactly_once(unbroadcast, tiling):
    pairs_df = get_compared_pairs(unbroadcast, SEARCHES, CANDIDATES, tiling)
    expected = [
        (s, c)
        for (s, search_group), (c, candidate_group) in product(SEARCHES, CANDIDATES)
        if search_group == candidate_group
    ]
    assert collect_sorted_tuples(pairs_df, "search", "candidate") == expected[:-1]


def test_skewed_group_is_split_into_small_tiles(spark):
    pairs_df = get_compared_pairs(spark, SEARCHES, CANDIDATES, SMALL_TILES)
    assert max(collect_sorted_tuples(pairs_df, "tile_pairs")) < (3 * 8 * 20,)


def test_small_search_set_avoids_shuffling_candidates(spark):
    assert "hashpartitioning" not in get_physical_plan(
        get_compared_pairs(spark, SEARCHES, CANDIDATES, Tiling())
    )


@pytest.mark.parametrize("sides", [([], CANDIDATES), (SEARCHES, [])])
def test_returns_no_pairs_when_either_input_is_empty(spark, sides):
    assert collect_sorted_tuples(get_compared_pairs(spark, *sides, SMALL_TILES)) == []
