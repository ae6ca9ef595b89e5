import math

import numpy as np
import pytest

from recordloom.llm.embedding_duplicates import link_similar_vectors
from recordloom.llm.quantisation import (
    quantise_to_bytes,
    squared_distances,
    train_quantiser,
    normalise_vectors,
)
from recordloom.llm.queries import embedding_components
from tests.brute_force import find_components
from tests.llm.corpus import with_conflicting_columns
from tests.tables import create_dataframe, read_sample_rows, collect_sorted_tuples


def vectors(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "vec_id long, embedding array<float>").coalesce(2)
    )


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng, scale: np.ndarray | int = 1
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape) * scale
    orthogonal = normalise_vectors(
        noise - np.sum(noise * unit_vectors, 1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def exact_adjacency_matrix(points: np.ndarray) -> np.ndarray:
    unit_vectors = normalise_vectors(points.astype(np.float32))
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(points), dtype=bool)


def test_asymmetric_distances_use_reconstructed_vectors_and_probes_are_nearest_lists():
    points = normalise_vectors(np.random.default_rng(0).normal(size=(600, 16))).astype(
        np.float32
    )
    quantiser = train_quantiser(points, lists=25, cosine=0.95, recall=0.9)
    probes = quantiser.nearest_lists(points)
    centroids = -quantiser.residuals(np.zeros((25, 16)), np.arange(25))
    assert 1 < quantiser.probes < 25
    assert (
        probes == squared_distances(points, centroids).argsort(1)[:, : quantiser.probes]
    ).all()

    residuals = quantiser.residuals(points, probes[:, 0])
    codes, errors = quantiser.encode(residuals)
    estimates = np.sqrt(quantiser.asymmetric_distances(residuals, codes).clip(0))
    exact = np.sqrt(squared_distances(residuals, residuals).clip(0))
    assert np.diag(estimates) == pytest.approx(errors, abs=1e-3)
    assert (np.abs(estimates - exact) <= errors[:, None] + 1e-3).all()


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    originals = normalise_vectors(rng.normal(size=(2_000, 64)))
    above_threshold = rotate_vectors(originals[:1_000], 0.951, rng)
    below_threshold = rotate_vectors(originals[1_000:], 0.949, rng)
    points = np.vstack([originals, 3 * above_threshold, below_threshold])
    result_df = link_similar_vectors(
        vectors(spark, list(enumerate(points.tolist()))), list_size=32
    )
    link_counts = np.array(
        [count for _, count in collect_sorted_tuples(result_df, "vec_id", "n_links")]
    )
    expected = exact_adjacency_matrix(points).sum(1)
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.95 * expected.sum() > 0


@pytest.mark.parametrize("lists", [240, 4_000])
@pytest.mark.parametrize("clusters", [0, 50])
def test_probe_count_maintains_recall_on_held_out_anisotropic_vectors(lists, clusters):
    rng = np.random.default_rng(4)
    scale = np.arange(1, 65) ** -0.5
    centroids = rng.normal(size=(clusters, 64)) if clusters else np.zeros((1, 64))
    points = (rng.choice(centroids, 12_000) + rng.normal(size=(12_000, 64))) * scale
    held_out, training_sample = np.split(normalise_vectors(points), [2_000])
    quantiser = train_quantiser(training_sample, lists, cosine=0.95, recall=0.98)
    assigned_lists = quantiser.nearest_lists(
        rotate_vectors(held_out, 0.951, rng, scale)
    )[:, :1]
    assert (quantiser.nearest_lists(held_out) == assigned_lists).any(1).mean() >= 0.96
    assert quantiser.probes < lists / 2


def test_sample_link_counts_match_brute_force(spark, tiny):
    rows = sorted(read_sample_rows("embeddings"), key=lambda row: row["vec_id"])
    link_counts = exact_adjacency_matrix(
        np.array([row["embedding"] for row in rows])
    ).sum(1)
    actual = collect_sorted_tuples(
        embedding_components(spark, tiny), "vec_id", "n_links"
    )
    assert actual == [(row["vec_id"], count) for row, count in zip(rows, link_counts)]


def test_pairs_misclassified_by_quantisation_are_verified_exactly(spark):
    rng = np.random.default_rng(3)
    originals = normalise_vectors(rng.normal(size=(400, 16)))
    neighbours = [
        rotate_vectors(originals[:200], 0.95001, rng),
        rotate_vectors(originals[200:], 0.94999, rng),
    ]
    points = np.vstack([originals, *neighbours])
    exact_links = exact_adjacency_matrix(points)
    quantised_links = exact_adjacency_matrix(quantise_to_bytes(points)[0])
    assert (exact_links & ~quantised_links).any() and (
        quantised_links & ~exact_links
    ).any()

    result_df = link_similar_vectors(
        vectors(spark, list(enumerate(points.tolist()))), list_size=800
    )
    assert collect_sorted_tuples(result_df, "vec_id", "n_links") == list(
        enumerate(exact_links.sum(1))
    )


@pytest.mark.parametrize("tightness", [0.97, 0.989, 0.999])
def test_large_cluster_link_counts_are_exact_across_tiles(unbroadcast, tightness):
    rng = np.random.default_rng(2)
    background = rng.normal(size=(200, 20))
    cluster = rotate_vectors(normalise_vectors(background[[0] * 100]), tightness, rng)
    points = np.vstack([background, cluster, cluster[:10]])
    vectors_df = vectors(unbroadcast, list(enumerate(points.tolist())))
    result_df = link_similar_vectors(vectors_df, recall=1.0, list_size=20, tile_rows=25)

    links = exact_adjacency_matrix(points)
    component_ids = {
        n: min(members)
        for members in find_components(np.argwhere(links).tolist())
        for n in members
    }
    assert collect_sorted_tuples(result_df) == [
        (n, count, component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, count in enumerate(links.sum(1))
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors),
        (20, [3e38, 1.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (22, [2.0, 0.1, 0.0]),
        (23, [0.0, 1e-40]),
        (23, [0.0, 1e-40]),
        (24, [1.0] * 5_000),
    ]
    assert collect_sorted_tuples(link_similar_vectors(vectors(spark, rows))) == [
        (None, 1, 20, False),
        *[(n, 0, n, True) for n in range(len(invalid_vectors))],
        (20, 1, 20, True),
        (21, 1, 21, True),
        (22, 1, 21, False),
        *[(23, 1, 23, True)] * 2,
        (24, 0, 24, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_similar_vectors(vectors(spark, [])).count() == 0
