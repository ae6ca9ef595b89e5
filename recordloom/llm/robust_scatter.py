"""Minimum covariance determinant (MCD) estimation per cohort, using DataFrame operations.

A cohort's estimate is the mean and covariance of the fixed-size subset of its points with the
smallest covariance determinant. Concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999),
converge to a local minimum from two deterministic starts: the mean and the coordinate-wise median.
Every covariance is regularised by adding the identity (cf. Boudt et al., 2020), so a constant
feature cannot make it singular. Scale features so that 1 is the smallest meaningful spread.

A C-step does not sort the points. They are aggregated into narrow distance buckets, map-side first,
and the nearest buckets are then summed. A hot cohort therefore shuffles as little as any other.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    element_at,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    zip_with,
)

from recordloom.functions.arrays import collect_ordered_list
from recordloom.operators.execution import materialize, materialize_with_metrics
from recordloom.operators.joins import join_dimension

_DISTANCE_BUCKET_EXPR = "floor(32 * ln(squared_distance + 0.01))"
_COHORT_START_WINDOW = "PARTITION BY cohort, start"


def fit_cohorts(
    points: DataFrame, dimensions: int, support: float, tolerance: float = 0.01
) -> DataFrame:
    """Estimate each cohort's `size`, `centre` and Cholesky `factor` from (`cohort`, `point`) rows.

    `support` is the fraction of points used for each estimate. Iteration stops when no
    log-determinant decreases by more than `tolerance`. `points` is scanned once per iteration.
    """
    correction = consistency_factor(dimensions, support)
    model = materialize(_initial_estimates(points, dimensions))
    improvement = math.inf
    while improvement > tolerance:
        moments = _trimmed_moments(
            with_distances(points, model, dimensions), dimensions, support
        )
        # Track the running minimum so that ties between buckets cannot prevent convergence.
        min_log_det = least("log_det", "previous")
        refitted = _factorise_scatter(moments, dimensions, correction).withColumn(
            "log_det", min_log_det
        )
        model, improvement = materialize_with_metrics(
            refitted, "coalesce(max(previous - log_det), 0)"
        )
    best = min_by(struct("size", "centre", "factor"), struct("log_det", "start"))
    return materialize(
        model.groupBy("cohort").agg(best.alias("best")).select("cohort", "best.*")
    )


def shrink_estimates(
    model: DataFrame, lineages: DataFrame, half_trust: float
) -> DataFrame:
    """Shrink the estimate of the last `cohort` in each `lineage` towards those of its ancestors.

    A lineage lists cohorts from broadest to narrowest. Each level takes a weighted average of the
    accumulated estimate and its own. Its weight is 0.5 at a size of `half_trust` and quickly
    approaches 1 for larger cohorts.
    """

    def shrink_towards_parent(parent: Column, child: Column) -> Column:
        weight = child["size"] ** 2 / (child["size"] ** 2 + half_trust**2)
        for field in ("centre", "factor"):
            interpolated = zip_with(
                parent[field],
                child[field],
                lambda prior, x: prior + weight * (x - prior),
            )
            child = child.withField(field, interpolated)
        return child

    levels = materialize(lineages).select(
        "lineage", posexplode("lineage").alias("at", "cohort")
    )
    lineage_estimates = (
        join_dimension(levels, model, "cohort", spread_by="lineage", how="inner")
        .groupBy(element_at("lineage", -1).alias("cohort"))
        .agg(
            collect_ordered_list(struct("size", "centre", "factor"), "at").alias(
                "chain"
            )
        )
    )
    blended = aggregate("chain", col("chain")[0], shrink_towards_parent).alias(
        "blended"
    )
    return materialize(
        lineage_estimates.select("cohort", blended).select("cohort", "blended.*")
    )


def with_distances(points: DataFrame, model: DataFrame, dimensions: int) -> DataFrame:
    """Join points to their cohort's estimates and add the squared Mahalanobis distance."""
    whitening_exprs = []
    for i in range(dimensions):
        solved_terms = "".join(f" - factor[{_place(i, j)}] * z{j}" for j in range(i))
        whitening_exprs.append(
            f"(point[{i}] - centre[{i}]{solved_terms}) / factor[{_place(i, i)}] AS z{i}"
        )
    whitened_cols = [f"z{i}" for i in range(dimensions)]
    sum_of_squares = " + ".join(f"{name} * {name}" for name in whitened_cols)
    joined = join_dimension(points, model, "cohort", spread_by="lot")
    return joined.selectExpr(
        "*", *whitening_exprs, f"{sum_of_squares} AS squared_distance"
    ).drop(*whitened_cols)


def chi_square_quantile(degrees_of_freedom: int, probability: float) -> float:
    """Compute the chi-square quantile (inverse CDF) at `probability` by bisection."""
    low, high = 0.0, 100.0 + 4 * degrees_of_freedom
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = _chi_square_cdf(degrees_of_freedom, mid) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def consistency_factor(dimensions: int, support: float) -> float:
    """Return the factor that scales a trimmed covariance to the full one, assuming normal data."""
    return support / _chi_square_cdf(
        dimensions + 2, chi_square_quantile(dimensions, support)
    )


def _chi_square_cdf(degrees_of_freedom: int, x: float) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    exponents = (degrees_of_freedom / 2 + n for n in range(int(x) + 60))
    return sum(
        math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in exponents
    )


def _place(row: int, column: int) -> int:
    """Return the index of an entry in a lower-triangular matrix packed in row-major order."""
    return row * (row + 1) // 2 + column


def _moment_terms(dimensions: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(dimensions), 2)
    first_order = {f"m{i}": f"point[{i}]" for i in range(dimensions)}
    return first_order | {f"m{i}_{j}": f"point[{i}] * point[{j}]" for j, i in pairs}


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Build the two starts: the classical estimate, and the median with identity covariance.

    Both get an infinite `log_det`, so neither counts as a fitted result.
    """
    terms = _moment_terms(dimensions)
    averages = [F.expr(f"avg({term}) AS {name}") for name, term in terms.items()]
    # Round to limit the number of distinct values that the median aggregate has to buffer.
    medians = array(
        *[F.expr(f"median(rint(8 * point[{i}])) / 8") for i in range(dimensions)]
    )
    moments = points.groupBy("cohort").agg(*averages, medians.alias("median"))
    identity = lit([float(i == j) for i in range(dimensions) for j in range(i + 1)])
    starts = array(
        struct(lit(0).alias("start"), "centre", "factor"),
        struct(
            lit(1).alias("start"),
            col("median").alias("centre"),
            identity.alias("factor"),
        ),
    )
    classical = _factorise_scatter(moments, dimensions, 1.0)
    return classical.select("cohort", inline(starts), lit(math.inf).alias("log_det"))


def _trimmed_moments(
    distances: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Compute moments of the nearest `support` fraction of points, prorating the cutoff bucket."""
    terms = _moment_terms(dimensions)
    buckets = distances.groupBy(
        "cohort", "start", "log_det", F.expr(f"{_DISTANCE_BUCKET_EXPR} AS shell")
    ).agg(
        count("*").alias("n"),
        *[F.expr(f"sum({term}) AS {name}") for name, term in terms.items()],
    )
    support_size = f"ceil({support} * sum(n) OVER ({_COHORT_START_WINDOW}))"
    preceding_count = f"sum(n) OVER ({_COHORT_START_WINDOW} ORDER BY shell) - n"
    weight = F.expr(
        f"greatest(0, least(1, ({support_size} - ({preceding_count})) / n))"
    )
    averages = [
        F.expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in terms
    ]
    return (
        buckets.withColumn("share", weight)
        .groupBy("cohort", "start")
        .agg(F.sum("n").alias("size"), F.max("log_det").alias("previous"), *averages)
    )


def _factorise_scatter(
    moments: DataFrame, dimensions: int, correction: float
) -> DataFrame:
    """Convert moments to the `centre` and the scatter matrix's Cholesky `factor` and `log_det`."""
    factor_exprs = {}
    for i in range(dimensions):
        for j in range(i + 1):
            scatter = f"{correction}D * (m{i}_{j} - m{i} * m{j}) + {int(i == j)}"
            residual = scatter + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            factor_exprs[f"l{i}_{j}"] = (
                f"sqrt({residual})" if i == j else f"({residual}) / l{j}_{j}"
            )
    return moments.selectExpr(
        "*",
        *[f"{expr} AS {name}" for name, expr in factor_exprs.items()],
        f"array({', '.join(f'm{i}' for i in range(dimensions))}) AS centre",
        f"array({', '.join(factor_exprs)}) AS factor",
        f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in range(dimensions))}) AS log_det",
    ).drop(*factor_exprs, *_moment_terms(dimensions))
