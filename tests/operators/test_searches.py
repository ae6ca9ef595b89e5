"""Test search operators that avoid all-pairs comparison against brute-force implementations."""

import math
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from recordloom.operators import cooccurrence, neighbours
from recordloom.operators.cooccurrence import (
    MAX_SHORT_BASKET_SIZE,
    top_cooccurring_items,
)
from recordloom.operators.neighbours import (
    MAX_BROADCAST_VECTORS,
    approximate_neighbours,
    find_nearest,
)
from recordloom.operators.proximity import count_nearby
from recordloom.operators.relevance import score_documents
from tests.brute_force import bm25, great_circle_m
from tests.comparison import assert_same_rows
from tests.tables import create_dataframe, collect_sorted_tuples

PLACE_SCHEMA = "place struct<longitude: double, latitude: double>"


def test_count_nearby_handles_dense_clusters_poles_and_antimeridian(spark):
    rng = random.Random(3)

    def sample_points(longitude, latitude, spread, count):
        return [
            (
                (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
                min(90.0, latitude + rng.uniform(-spread, spread)),
            )
            for _ in range(count)
        ]

    points = (
        sample_points(10, 50, 0.3, 300)
        + sample_points(10, 50, 0.002, 900)
        + [(10.1, 50.0)] * 300
    )
    points += sample_points(180, 0, 0.2, 100) + [
        (rng.uniform(-180, 180), 89.95) for _ in range(50)
    ]
    boundary_centres = [(10.0, 50.1437), (10.0, 49.8563)]
    centres = (
        sample_points(10, 50, 0.3, 25)
        + sample_points(180, 0, 0.2, 8)
        + boundary_centres
    )
    centres += [(10.1, 50.0), (0.0, 90.0), (120.0, 89.9), (-60.0, -30.0)]

    expected = []
    for centre_id, centre in enumerate(centres):
        distances = sorted(
            (great_circle_m(centre, point), point_id)
            for point_id, point in enumerate(points)
        )
        within_radius = [pair for pair in distances if pair[0] <= 16_000]
        expected.append(
            (
                centre_id,
                len(within_radius),
                *(within_radius[0][::-1] if within_radius else (None, None)),
            )
        )
    result_df = count_nearby(
        create_dataframe(
            spark, list(enumerate(centres)), f"centre_id int, {PLACE_SCHEMA}"
        ),
        create_dataframe(
            spark, list(enumerate(points)), f"point_id int, {PLACE_SCHEMA}"
        ),
        16_000,
    )
    assert collect_sorted_tuples(result_df) == [
        pytest.approx(row, abs=1e-5) for row in expected
    ]


@pytest.mark.parametrize("short_basket", [0, 4, MAX_SHORT_BASKET_SIZE])
def test_cooccurrence_handles_frequent_item_and_long_basket(spark, short_basket):
    rng = random.Random(4)
    baskets = [{0, *rng.sample(range(60), rng.randrange(6))} for _ in range(300)]
    baskets += [set(range(80)), set(), {99}]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in range(80):
        ranked_items = sorted(
            (-count, right)
            for (left, right), count in pair_counts.items()
            if left == item
        )
        expected += [
            (item, rank, other_item, -neg_count)
            for rank, (neg_count, other_item) in enumerate(ranked_items[:3], 1)
        ]
    baskets_df = create_dataframe(
        spark, list(enumerate(map(list, baskets))), "basket_id int, items array<int>"
    )
    result_df = top_cooccurring_items(baskets_df, 3, short_basket)
    assert (
        collect_sorted_tuples(result_df, "item", "place", "companion", "shared")
        == expected
    )


@pytest.mark.parametrize("short_basket", [8, MAX_SHORT_BASKET_SIZE])
@pytest.mark.parametrize(("name", "data_type"), [(int, "bigint"), (str, "string")])
def test_cooccurrence_handles_items_split_across_tiles(
    spark, name, data_type, short_basket
):
    rng = random.Random(5)
    random_baskets = [
        {-1, 2**60, *rng.sample(range(90), rng.randrange(6))} for _ in range(300)
    ]
    baskets = [
        list(map(name, basket))
        for basket in [*random_baskets, range(70, 99), range(-1, 75, 5)]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in sorted({left for left, _ in pair_counts}):
        ranked_items = sorted(
            (-count, right)
            for (left, right), count in pair_counts.items()
            if left == item
        )
        expected += [
            (item, rank, other_item, -neg_count)
            for rank, (neg_count, other_item) in enumerate(ranked_items[:4], 1)
        ]
    baskets_df = create_dataframe(
        spark, list(zip([*baskets, None])), f"items array<{data_type}>"
    )
    result_df = top_cooccurring_items(baskets_df, 4, short_basket, tile_pairs=100)
    assert (
        collect_sorted_tuples(result_df, "item", "place", "companion", "shared")
        == expected
    )


@pytest.mark.parametrize("long_baskets", [[], [list(range(MAX_SHORT_BASKET_SIZE + 1))]])
def test_cooccurrence_avoids_shuffling_one_row_per_pair(
    spark, long_baskets, monkeypatch
):
    shuffled_row_counts = []
    original_sum = cooccurrence._sum

    def sum_spy(pairs_df):
        shuffled_row_counts.append(pairs_df.distinct().count())
        return original_sum(pairs_df)

    monkeypatch.setattr(cooccurrence, "_sum", sum_spy)
    rng = random.Random(6)
    baskets = [rng.sample(range(4_000), 100) for _ in range(50)]
    baskets_df = create_dataframe(
        spark, list(zip(baskets + long_baskets)), "items array<int>"
    )
    assert top_cooccurring_items(baskets_df, 1).count() == len(
        set().union(*baskets, *long_baskets)
    )
    assert (
        0 < sum(shuffled_row_counts) < sum(len(basket) ** 2 for basket in baskets) / 50
    )


@pytest.mark.parametrize("baskets", [[], [None, [], [1]]])
def test_cooccurrence_is_empty_for_baskets_without_pairs(spark, baskets):
    assert (
        collect_sorted_tuples(
            top_cooccurring_items(
                create_dataframe(spark, list(zip(baskets)), "items array<int>"), 3
            )
        )
        == []
    )


def test_bm25_scores_documents_matching_any_query_term(spark):
    texts = ["w1 w3 w3", "w2", "lonely", "w3 w1 w2 lonely", "", None]
    documents_df = create_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )
    scores_df = score_documents(documents_df, ["w3", "absent", "lonely"])
    assert_same_rows(
        collect_sorted_tuples(scores_df), list(bm25(texts, "w3 absent lonely").items())
    )


def make_vector_df(spark, matrix):
    return create_dataframe(
        spark, list(enumerate(matrix.tolist())), "id bigint, vector array<double>"
    )


def pairwise_similarity(left, right):
    left, right = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (left, right))
    return (1 + left @ right.T) / 2


@pytest.mark.parametrize("max_broadcast", [2, MAX_BROADCAST_VECTORS])
def test_exact_neighbours_break_ties_by_id(spark, max_broadcast):
    matrix = np.random.default_rng(6).normal(size=(120, 8))
    matrix[40:80] = matrix[100]
    queries = matrix[95:105] * 3
    expected = [
        (query_id, int(neighbour_id), scores[neighbour_id], rank)
        for query_id, scores in enumerate(pairwise_similarity(queries, matrix))
        for rank, neighbour_id in enumerate(
            np.argsort(-scores.round(9), kind="stable")[:4], start=1
        )
    ]
    result_df = find_nearest(
        make_vector_df(spark, queries),
        make_vector_df(spark, matrix),
        4,
        max_broadcast,
        7,
    )
    assert_same_rows(collect_sorted_tuples(result_df), expected)


@pytest.mark.parametrize(
    "count, copies, noise",
    [(900, 0, 0), (900, 300, 0), (3000, 2500, 0.01), (4, 2, 0), (1, 0, 0)],
)
def test_approximate_neighbours_have_exact_scores_and_high_recall(
    spark, count, copies, noise
):
    matrix = np.random.default_rng(7).normal(size=(count, 64))
    matrix[:copies] = matrix[0] + noise * matrix[:copies]
    exact_scores = pairwise_similarity(matrix, matrix)
    np.fill_diagonal(exact_scores, -1)
    k = min(5, count - 1)
    result_df = approximate_neighbours(make_vector_df(spark, matrix), 5)
    hits = collect_sorted_tuples(result_df, "id", "hit_nbr", "neighbour_id", "score")

    assert [hit[:2] for hit in hits] == [
        (query_id, i + 1) for query_id in range(count) for i in range(k)
    ]
    assert len(
        {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in hits}
    ) == len(hits)
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert all(
        math.isclose(score, exact_scores[query_id, neighbour_id])
        for query_id, _, neighbour_id, score in hits
    )
    kth_best_scores = np.sort(exact_scores, axis=1)[:, -k]
    assert sum(
        score >= kth_best_scores[query_id] - 1e-9 for query_id, _, _, score in hits
    ) >= 0.9 * len(hits)


def test_falls_back_to_exact_search_when_passes_make_no_progress(spark, monkeypatch):
    empty_df = create_dataframe(spark, [], neighbours.MATCH_SCHEMA)
    monkeypatch.setattr(neighbours, "_search_cells", lambda *_: empty_df)
    monkeypatch.setattr(neighbours, "_FRUITLESS_PASSES", 1)
    result_df = approximate_neighbours(
        make_vector_df(spark, np.array([[1, 0], [1, 1], [-1, 9.0]])), 1
    )
    assert collect_sorted_tuples(result_df, "id", "neighbour_id") == [
        (0, 1),
        (1, 0),
        (2, 1),
    ]
