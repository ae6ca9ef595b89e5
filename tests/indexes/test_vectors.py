"""Tests comparing the vector index with exact nearest-neighbour search."""

from pathlib import Path

import numpy as np
import pytest

from recordloom.indexes.vectors import VectorIndex
from recordloom.operators.tiles import Tiling
from recordloom.plans.search.vectors import vector_index_build, vector_index_search
from recordloom.sources.store import Store
from tests.brute_force import rank_top_k, scaled_cosine_similarity
from tests.comparison import assert_same_rows
from tests.tables import (
    create_dataframe,
    make_rows,
    read_sample_rows,
    spoilt,
    collect_sorted_tuples,
)

VECTOR_SCHEMA = "id bigint, vector array<double>"


def generate_clustered_vectors(count: int, seed: int) -> list[list[float]]:
    centroids = np.random.default_rng(0).normal(size=(30, 16))
    rng = np.random.default_rng(seed)
    return (rng.choice(centroids, count) + 0.5 * rng.normal(size=(count, 16))).tolist()


# One third of the indexed vectors are duplicates of a single vector.
INDEXED_VECTORS = (
    generate_clustered_vectors(2_000, seed=1)
    + generate_clustered_vectors(1, seed=2) * 1_000
)
QUERY_VECTORS = generate_clustered_vectors(59, seed=3) + INDEXED_VECTORS[-1:]


@pytest.fixture(scope="module")
def index(spark) -> VectorIndex:
    vector_index = VectorIndex(spark)
    vector_index.build(
        create_dataframe(spark, list(enumerate(INDEXED_VECTORS)), VECTOR_SCHEMA)
    )
    return vector_index


@pytest.fixture(scope="module")
def truth() -> list[tuple]:
    return [
        (query_id, *hit)
        for query_id, query in enumerate(QUERY_VECTORS)
        for hit in rank_top_k(
            {
                vec_id: scaled_cosine_similarity(query, vector)
                for vec_id, vector in enumerate(INDEXED_VECTORS)
            },
            5,
        )
    ]


def test_calibrated_budget_meets_recall_target_on_unseen_vectors(spark, index, truth):
    result_df = index.search(
        create_dataframe(spark, list(enumerate(QUERY_VECTORS)), VECTOR_SCHEMA), 5
    )
    pairs = collect_sorted_tuples(result_df, "id", "neighbour_id")
    assert len(pairs) == len(truth)
    assert len({hit[:2] for hit in truth} & set(pairs)) >= 0.9 * len(truth)
    assert index.budget_for(0.5) <= index.budget_for(0.97) < len(INDEXED_VECTORS) / 2
    assert index.budget_for(1) == index.size() == len(INDEXED_VECTORS)


def test_tiled_search_with_full_budget_is_exact(spark, index, truth):
    queries_df = create_dataframe(spark, list(enumerate(QUERY_VECTORS)), VECTOR_SCHEMA)
    result_df = index.search(
        queries_df, 5, budget=len(INDEXED_VECTORS), tiling=Tiling(0, 40, 300)
    )
    assert_same_rows(collect_sorted_tuples(result_df), truth)


def test_indexed_search_prunes_cell_partitions(spark, source, output):
    vectors = generate_clustered_vectors(400, seed=4)
    source_dir = source(embeddings=make_rows("vec_id embedding", *enumerate(vectors)))
    search_kwargs = {
        "index": output,
        "vector": vectors[9],
        "limit": 1,
        "budget": 1,
        "dimensions": 16,
    }
    initial_hits = collect_sorted_tuples(
        vector_index_search(spark, source_dir, **search_kwargs)
    )
    assert_same_rows(initial_hits, [(0, 1, 9, 1.0)])

    ((cell,),) = collect_sorted_tuples(
        Store(spark, output).read("vectors").filter("id = 9"), "cell"
    )
    files = Path(output).glob("data/*/cell=*/*.parquet")
    other_cell_files = [file for file in files if file.parent.name != f"cell={cell}"]
    assert len(other_cell_files) > 20
    with spoilt([*other_cell_files, *Path(source_dir).glob("embeddings.parquet/*")]):
        assert (
            collect_sorted_tuples(
                vector_index_search(spark, source_dir, **search_kwargs)
            )
            == initial_hits
        )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[1, 0]], []),
        (
            [[1, 0], [0, 1], [1, 0], None, [0, 0], [1, None], [1]],
            [(0, 1, 2, 1.0), (0, 2, 1, 0.5)],
        ),
    ],
)
def test_handles_small_inputs_and_invalid_vectors(spark, source, vectors, expected):
    source_dir = source(
        embeddings=make_rows("vec_id embedding", *enumerate(vectors)),
        benchmark=make_rows("item_id", (0,), (0,), (4,), (99,)),
    )
    assert_same_rows(
        collect_sorted_tuples(vector_index_search(spark, source_dir, dimensions=2)),
        expected,
    )


def test_recall_on_sample_data(spark, tiny):
    embeddings = {
        row["vec_id"]: row["embedding"] for row in read_sample_rows("embeddings")
    }
    ground_truth = set()
    for item_id in {
        row["item_id"] for row in read_sample_rows("benchmark")
    } & embeddings.keys():
        scores = {
            vec_id: scaled_cosine_similarity(embeddings[item_id], vector)
            for vec_id, vector in embeddings.items()
            if vec_id != item_id
        }
        ground_truth |= {(item_id, hit[0]) for hit in rank_top_k(scores, 5)}
    actual = collect_sorted_tuples(
        vector_index_search(spark, tiny), "item_id", "vec_id"
    )
    assert len(actual) == len(ground_truth) > 0
    assert len(ground_truth & set(actual)) >= 0.9 * len(ground_truth)


def test_refresh_preserves_centroids_and_recall_under_data_drift(spark, output):
    index, embeddings = VectorIndex(spark, output), dict(
        enumerate(generate_clustered_vectors(900, seed=5))
    )
    index.build(create_dataframe(spark, list(embeddings.items()), VECTOR_SCHEMA))
    centroids = collect_sorted_tuples(
        Store(spark, output).read("cells"), "cell", "centre"
    )

    # Upsert out-of-distribution vectors (update the last 100, insert 300) and delete the first 100.
    drifted_vectors = np.random.default_rng(6).normal(size=(430, 16)).tolist()
    embeddings = {vec_id: embeddings[vec_id] for vec_id in range(100, 800)} | dict(
        enumerate(drifted_vectors[30:], start=800)
    )
    index.refresh(create_dataframe(spark, list(embeddings.items()), VECTOR_SCHEMA))
    assert (
        collect_sorted_tuples(Store(spark, output).read("cells"), "cell", "centre")
        == centroids
    )
    assert index.size() == len(embeddings)

    queries = list(
        enumerate(drifted_vectors[:30] + generate_clustered_vectors(30, seed=7))
    )
    ground_truth = [
        (query_id, *hit)
        for query_id, query in queries
        for hit in rank_top_k(
            {
                vec_id: scaled_cosine_similarity(query, vector)
                for vec_id, vector in embeddings.items()
            },
            5,
        )
    ]
    queries_df = create_dataframe(spark, queries, VECTOR_SCHEMA)
    assert_same_rows(
        collect_sorted_tuples(index.search(queries_df, 5, budget=len(embeddings))),
        ground_truth,
    )
    actual = collect_sorted_tuples(index.search(queries_df, 5), "id", "neighbour_id")
    assert len({hit[:2] for hit in ground_truth} & set(actual)) >= 0.9 * len(
        ground_truth
    )


def test_initially_empty_index_accepts_new_embeddings(spark, source, output):
    batches = [[], [(1, [1, 0]), (2, [0, 1]), (3, None)], [(4, [9, 1])]]
    for batch in batches:
        source_dir = source(embeddings=make_rows("vec_id embedding", *batch))
        cell_by_id = dict(
            collect_sorted_tuples(
                vector_index_build(spark, source_dir, output=output, dimensions=2)
            )
        )
    assert (
        list(cell_by_id) == [1, 2, 4]
        and cell_by_id[4] == cell_by_id[1] != cell_by_id[2]
    )
