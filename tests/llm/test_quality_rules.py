import re
from importlib import resources
from itertools import combinations

import numpy as np
import pytest

from recordloom.llm.quality_rules import judge_documents
from recordloom.llm.queries import document_quality_verdicts
from recordloom.llm.robust_scatter import (
    chi_square_quantile,
    consistency_factor,
    fit_cohorts,
    shrink_estimates,
    with_distances,
)
from recordloom.llm.text_statistics import with_text_statistics
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_corrupted_text,
    generate_prose,
)
from tests.tables import (
    collect_dicts,
    create_dataframe,
    get_physical_plan,
    read_sample_rows,
    collect_sorted_tuples,
)


def test_text_statistics_match_expected_counts(spark):
    expected_counts = {
        "": (0, 0, 0, 0, 0, 0, 0),
        " É🙂 x\t<#>\x0b": (2, 7, 3, 0, 0, 1, 1),
        "a b c x a b c": (7, 7, 0, 0, 6, 1, 0),
        "a a a a b": (5, 5, 0, 0, 4, 1, 0),
        "a b\n \na b\n \na b\r\nA": (7, 7, 0, 1, 6, 4, 1),
        "ab c d a bc d": (6, 8, 0, 0, 0, 1, 0),
    }
    stats_df = with_text_statistics(
        create_dataframe(spark, list(enumerate(expected_counts)), "n int, text string")
    )
    assert [row[1:] for row in collect_sorted_tuples(stats_df)] == list(
        expected_counts.values()
    )


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(1, 0.95) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(5, 0.999) == pytest.approx(20.515, abs=1e-3)
    assert consistency_factor(1, 0.5) == pytest.approx(7.01, abs=0.01)


def test_estimate_is_robust_when_a_third_of_points_are_identical_outliers(unbroadcast):
    covariance = np.array([[100.0, 80.0], [80.0, 100.0]])
    inliers = np.random.default_rng(0).multivariate_normal([5, -5], covariance, 2_000)
    contaminated_points = np.vstack([inliers, np.tile([60.0, -60.0], (1_000, 1))])
    rows = [(1, point, n) for n, point in enumerate(contaminated_points.tolist())] + [
        (2, [7.0, 7.0], 0)
    ] * 5
    points_df = create_dataframe(
        unbroadcast, rows, "cohort long, point array<double>, lot long"
    ).coalesce(2)
    model_df = fit_cohorts(points_df, 2, support=0.6)
    contaminated_fit, constant_fit = sorted(
        collect_dicts(model_df), key=lambda row: row["cohort"]
    )

    assert (constant_fit["size"], constant_fit["centre"], constant_fit["factor"]) == (
        5,
        [7, 7],
        [1, 0, 1],
    )
    cholesky_factor = np.zeros((2, 2))
    cholesky_factor[np.tril_indices(2)] = contaminated_fit["factor"]
    scatter = cholesky_factor @ cholesky_factor.T
    assert contaminated_fit["centre"] == pytest.approx([5, -5], abs=1)
    assert scatter / scatter[0, 0] == pytest.approx(covariance / 100, abs=0.1)

    deviations = contaminated_points - contaminated_fit["centre"]
    actual = collect_sorted_tuples(
        with_distances(points_df.where("cohort = 1"), model_df, 2),
        "lot",
        "squared_distance",
    )
    expected = np.sum(deviations @ np.linalg.inv(scatter) * deviations, 1)
    assert [distance for _, distance in actual] == pytest.approx(expected)


def test_estimate_matches_reference_c_steps_and_approximates_exact_mcd(spark):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [rng.normal(0, [9, 3], (9, 2)), rng.normal([70, -40], 25, (6, 2))]
    )

    def fit_subset(subset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return subset.mean(0), consistency_factor(2, 0.6) * np.cov(
            subset.T, bias=True
        ) + np.eye(2)

    def compute_squared_mahalanobis(
        centre: np.ndarray, scatter: np.ndarray
    ) -> np.ndarray:
        return np.sum((points - centre) @ np.linalg.inv(scatter) * (points - centre), 1)

    fits = [
        (points.mean(0), np.cov(points.T, bias=True)),
        (np.median(points, 0), np.eye(2)),
    ]
    for _ in range(20):
        fits = [
            fit_subset(points[np.argsort(compute_squared_mahalanobis(*fit))[:9]])
            for fit in fits
        ]
    best_fit = min(fits, key=lambda fit: np.linalg.det(fit[1]))
    min_determinant = min(
        np.linalg.det(fit_subset(np.array(subset))[1])
        for subset in combinations(points, 9)
    )
    assert np.linalg.det(best_fit[1]) <= 1.05 * min_determinant

    rows = [(1, point, n) for n, point in enumerate(points.tolist())]
    points_df = create_dataframe(
        spark, rows, "cohort long, point array<double>, lot long"
    ).coalesce(1)
    distances_df = with_distances(points_df, fit_cohorts(points_df, 2, support=0.6), 2)
    actual = np.array(
        [
            distance
            for _, distance in collect_sorted_tuples(
                distances_df, "lot", "squared_distance"
            )
        ]
    )
    assert actual == pytest.approx(compute_squared_mahalanobis(*best_fit))
    assert (actual[:9] < chi_square_quantile(2, 0.9999)).all()


def test_estimates_shrink_towards_parent_cohorts_based_on_size(spark):
    estimates = [(1, 999, [0.0], [1.0]), (2, 8, [10.0], [3.0]), (3, 4, [30.0], [7.0])]
    schema = "cohort long, size long, centre array<double>, factor array<double>"
    model_df = create_dataframe(spark, estimates, schema)
    hierarchy_df = create_dataframe(
        spark, [([1, 2],), ([1, 2, 3],)], "lineage array<long>"
    )
    assert collect_sorted_tuples(
        shrink_estimates(model_df, hierarchy_df, half_trust=8)
    ) == [(2, 8, [5], [2]), (3, 4, [10], [3])]


def test_evaluates_each_document_against_its_cohort(spark):
    def generate_table_text(seed: int) -> str:
        return generate_prose(seed).replace(" ", " | ")

    rows = [(n, generate_prose(n), "en", "blog") for n in range(90)]
    rows += [(n, generate_table_text(n), "en", None) for n in range(100, 125)]
    cases = {
        200: (generate_table_text(1), "en", "blog", False),
        201: (generate_corrupted_text(1), "en", "blog", False),
        202: (generate_corrupted_text(2), "en", "blog", False),
        203: (generate_prose(3), "en", None, False),
        204: (generate_prose(4, 30_000), "en", "blog", True),
        205: (generate_prose(5), "en", "rare", True),
        206: (generate_corrupted_text(4), "en", "rare", False),
        207: (generate_corrupted_text(4), None, None, False),
        208: (generate_prose(6, 49), "en", "blog", False),
        209: (generate_prose(6, 50), "en", "blog", True),
        210: (None, None, None, False),
        None: (generate_prose(7), "en", "blog", True),
    }
    rows += [(doc_id, *case[:3]) for doc_id, case in cases.items()] + rows[:2]
    result_df = judge_documents(documents(spark, rows))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))

    actual = collect_dicts(result_df)
    assert len(actual) == len(rows)
    assert {r["doc_id"] for r in actual if not r["kept"]} == {
        doc_id for doc_id in cases if not cases[doc_id][3]
    }
    assert {r["doc_id"] for r in actual if r["base_failed"]} == {208, 210}
    assert {r["doc_id"] for r in actual if r["distance"] is None} == {208, 210}


def test_rejects_corrupted_text_regardless_of_language_cohort_size(spark):
    rows = [(n, generate_prose(n), "en", "blog") for n in range(60)]
    for size in (1, 2, 19, 20):
        rows.append((-size, generate_corrupted_text(4), f"language of {size}", "blog"))
        rows += [
            (100 * size + n, generate_prose(n), f"language of {size}", "blog")
            for n in range(1, size)
        ]
    rejected_df = judge_documents(documents(spark, rows)).where("NOT kept")
    assert collect_sorted_tuples(rejected_df, "doc_id") == [
        (-20,),
        (-19,),
        (-2,),
        (-1,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert judge_documents(documents(spark, [])).count() == 0


def test_sample_statistics_match_sql_and_verdicts_match_labels(spark, source):
    edge_case_rows = [
        {"doc_id": -1 - n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_dir = source(documents=read_sample_rows("documents") + edge_case_rows)
    verdicts_df = document_quality_verdicts(spark, input_dir)
    reference_sql = (
        resources.files("recordloom.llm") / "document_statistics.sql"
    ).read_text()
    assert_matches_sql(verdicts_df.drop("kept", "distance"), reference_sql, input_dir)

    kept_by_doc_id = dict(
        collect_sorted_tuples(verdicts_df.where("NOT base_failed"), "doc_id", "kept")
    )
    labels = [
        row for row in read_sample_rows("labels") if row["doc_id"] in kept_by_doc_id
    ]
    assert (
        np.mean([kept_by_doc_id[row["doc_id"]] == row["quality"] for row in labels])
        >= 0.9
    )
