"""Activity extraction from uploaded batches, with per-user and per-activity metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    posexplode,
    posexplode_outer,
    sort_array,
    transform,
)

from recordloom.catalog import job
from recordloom.functions.arrays import deduplicate_by_field, coalesce_empty
from recordloom.functions.columns import sanitize_column_names, to_name_list
from recordloom.operators.merging import MergeRule, merge_rows
from recordloom.sources.changes import parse_changed_documents
from recordloom.sources.tables import read_table

BATCH_SCHEMA = """
    data array<struct<
        id: string, category: string, created_at: timestamp_ntz, user: struct<user_id: string>,
        metrics: array<struct<type: string, unit: string, value: double>>
    >>
"""
# A resent activity fully replaces its previous version.
ACTIVITY_MERGE_RULE = MergeRule(["activity_id"], order=["seq", "position"])


def extract_activity_versions(events: DataFrame) -> DataFrame:
    """Explode batch change events into one row per activity version, dropping null IDs."""
    return (
        parse_changed_documents(
            events, "wellness.batches", ["insert", "update"], BATCH_SCHEMA
        )
        .select("seq", posexplode("document.data").alias("position", "activity"))
        .selectExpr(
            "activity.id AS activity_id",
            "seq",
            "position",
            "activity.user.user_id",
            "activity.category",
            "activity.created_at",
            "activity.metrics",
        )
        .filter("activity_id IS NOT NULL")
        .withColumn("metrics", coalesce_empty("metrics"))
    )


@job
def wellness_user_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per user with the activity count and each metric's count and latest value."""
    versions = extract_activity_versions(read_table(spark, source, "change_events"))
    recency_sql = "nvl2(metric.value, struct(created_at, activity_id, index), NULL)"
    # Keep activities without metrics as rows with a null metric type so they are still counted.
    metric_stats = (
        merge_rows(ACTIVITY_MERGE_RULE, versions)
        .filter("user_id IS NOT NULL")
        .select("*", posexplode_outer("metrics").alias("index", "metric"))
        .groupBy("user_id", col("metric.type").alias("metric_type"))
        .agg(
            expr("count_if(coalesce(index, 0) = 0) AS activities"),
            count("*").alias("readings"),
            expr(f"max_by(metric.value, {recency_sql}) AS latest_value"),
        )
    )
    summary = expr(
        "nvl2(metric_type, struct(metric_type, readings, latest_value), NULL)"
    )
    return metric_stats.groupBy("user_id").agg(
        F.sum("activities").alias("activity_count"),
        sort_array(collect_list(summary)).alias("metrics"),
    )


@job
def wellness_metric_table(
    spark: SparkSession, source: str, *, pivot: str | Sequence[str] = ()
) -> DataFrame:
    """Return one row per activity, with a map from each metric type to its last value.

    Type names are free-form, so only those listed in `pivot` are also pivoted into columns.
    """
    versions = extract_activity_versions(read_table(spark, source, "change_events"))
    typed_metrics = F.filter("metrics", lambda metric: metric["type"].isNotNull())
    map_entries = transform(
        deduplicate_by_field(typed_metrics, "type"),
        lambda metric: metric.dropFields("unit"),
    )
    base_cols = ["activity_id", "user_id", "category", "created_at", "metrics"]
    activities = merge_rows(ACTIVITY_MERGE_RULE, versions).withColumn(
        "metrics", map_from_entries(map_entries)
    )
    pivoted = activities.select(
        *base_cols, *[col("metrics")[name] for name in to_name_list(pivot)]
    )
    return pivoted.toDF(*sanitize_column_names([*base_cols, *to_name_list(pivot)]))
