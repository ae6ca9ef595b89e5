"""Quality filtering of documents that are statistical outliers for their language and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode,
    monotonically_increasing_id,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from recordloom.llm.carrying import (
    DOC_ID,
    PassthroughColumns,
    quoted_columns,
    pack_passthrough,
    unpack_passthrough,
    text_or_empty,
)
from recordloom.llm.robust_scatter import (
    chi_square_quantile,
    fit_cohorts,
    shrink_estimates,
    with_distances,
)
from recordloom.llm.text_statistics import STATISTICS, with_text_statistics
from recordloom.operators.execution import materialize

# Maps each feature expression to the minimum standard deviation assumed for it in any cohort.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


def judge_documents(
    docs: DataFrame,
    *,
    carry: PassthroughColumns = DOC_ID,
    cohort: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.6,
    confidence: float = 0.9999,
    prior_weight: float = 8,
) -> DataFrame:
    """Compute statistics, `base_failed` and `kept` flags, and a robust `distance` for each `text`.

    A document fails the base rules if it has fewer than `min_words` words, or more than
    `max_repeat_percent` of them in repeated n-grams. The remaining documents are used to fit a
    minimum covariance determinant (MCD) estimate per `cohort`, and are kept unless their
    Mahalanobis distance exceeds the chi-square threshold for `confidence`. Only built-in functions
    are used, each text is analysed once, and the estimates stay distributed.

    Each estimate is shrunk towards its parent cohort (all cohort columns but the last, by default
    the language), which is in turn shrunk towards the corpus estimate. A cohort of `prior_weight`
    documents is shrunk halfway and a large one barely changes, so cohorts of any size are usable.

    A null language or source is treated as a regular value. Null and empty texts have counts of 0,
    fail the base rules and have a null distance. Length alone never makes a document an outlier.
    Duplicate rows are each counted, ties at the support boundary are weighted equally, and empty
    input produces empty output. Output columns overwrite passthrough columns of the same name;
    other columns are ignored.
    """
    cohort_keys = array(
        *[_cohort_key(cohort[:depth]) for depth in range(len(cohort) + 1)]
    )
    too_short = col("n_words") < max(min_words, 1)
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    # Multiples of a power of two sum exactly, so estimates do not depend on the partitioning.
    features = [
        F.expr(f"rint(64 * {expr} / {scale}D) / 64") for expr, scale in FEATURES.items()
    ]
    doc_stats = materialize(
        with_text_statistics(
            pack_passthrough(docs, carry, cohort_keys.alias("lineage"), text_or_empty())
        )
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("point", when(~col("base_failed"), array(*features)))
        .withColumn("lot", monotonically_increasing_id())
    )

    valid_docs = doc_stats.filter("NOT base_failed")
    points = valid_docs.select(explode("lineage").alias("cohort"), "point", "lot")
    estimates = fit_cohorts(points, len(FEATURES), support)
    model = shrink_estimates(
        estimates, valid_docs.select("lineage").distinct(), prior_weight
    )
    docs_with_cohort = doc_stats.withColumn("cohort", element_at("lineage", -1))

    is_outlier = col("squared_distance") > chi_square_quantile(
        len(FEATURES), confidence
    )
    return unpack_passthrough(
        with_distances(docs_with_cohort, model, len(FEATURES)),
        *STATISTICS,
        "base_failed",
        (~col("base_failed") & ~is_outlier).alias("kept"),
        sqrt("squared_distance").alias("distance"),
    )


def _cohort_key(columns: Sequence[str]) -> Column:
    return xxhash64(
        to_json(array(*[column.cast("string") for column in quoted_columns(columns)]))
    )
