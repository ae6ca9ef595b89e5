"""Streaming telemetry jobs.

No watermark is used because device clocks can be off by years and retransmissions can arrive days
late. Every reading is processed, regardless of lateness or file order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from recordloom.catalog import job
from recordloom.functions.arrays import collect_sorted_set
from recordloom.functions.columns import coalesce_unknown
from recordloom.functions.times import TimestampLike, at, interval, seconds_crossed
from recordloom.operators.merging import MergeRule
from recordloom.plans.periods import NOW
from recordloom.plans.telemetry.readings import ARRIVAL_ORDER, READING_KEY
from recordloom.plans.telemetry.series import extract_measure_points
from recordloom.sources.store import Store
from recordloom.sources.tables import stream_table
from recordloom.streaming.runner import AVAILABLE_NOW, Pace, run_stream

READING_SCHEMA = """
    device_id string, ts timestamp_ntz, reading_id bigint, arrival_ts timestamp_ntz, measures string
"""
READING_MERGE_RULE = MergeRule(READING_KEY, order=ARRIVAL_ORDER, summed=["copies"])
BUCKET_MERGE_RULE = MergeRule(
    ["device_id"],
    order=["last_point_ts", "reading_id"],
    summed=["point_count"],
    unioned=["data_points"],
)
WINDOW_TOTALS_MERGE_RULE = MergeRule(
    ["tenant_id", "window_start"], summed=["readings"], greatest=["worst_delay_s"]
)


def read_telemetry_stream(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    """Read the telemetry stream, dropping readings with a null `device_id`."""
    readings = stream_table(
        spark, source, "telemetry", READING_SCHEMA, pace.files_per_batch
    )
    return readings.filter("device_id IS NOT NULL")


@job
def telemetry_dedup_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate telemetry into `readings`, keeping the latest arrival and a copy count per key."""
    store = Store(spark, output)

    def upsert_readings(batch_df: DataFrame) -> None:
        store.merge(
            "readings", batch_df.selectExpr("*", "1L AS copies"), READING_MERGE_RULE
        )

    run_stream(read_telemetry_stream(spark, source, pace), store, upsert_readings, pace)
    return store.read("readings")


@job
def telemetry_bucket_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    measure: str = "power",
    now: TimestampLike = NOW,
) -> DataFrame:
    """Upsert a measure's distinct values, point count and latest point per device into `buckets`."""
    store = Store(spark, output)

    def upsert_buckets(batch_df: DataFrame) -> None:
        points_by_device = extract_measure_points(batch_df, measure).groupBy(
            "device_id"
        )
        buckets = points_by_device.agg(
            collect_sorted_set("value").alias("data_points"),
            count("*").alias("point_count"),
            F.max(struct("ts", "reading_id", "value")).alias("last"),
        ).selectExpr(
            "* EXCEPT (last)",
            "last.ts AS last_point_ts",
            "last.value AS last_point_value",
            "last.reading_id",
        )
        store.merge("buckets", buckets, BUCKET_MERGE_RULE)

    run_stream(read_telemetry_stream(spark, source, pace), store, upsert_buckets, pace)
    is_active = col("last_point_ts") >= at(now) - interval(timedelta(hours=24))
    return store.read("buckets").drop("reading_id").withColumn("active_24h", is_active)


@job
def telemetry_activity_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    window: str = "1 hour",
    since: TimestampLike | None = None,
) -> DataFrame:
    """Aggregate reading counts per tenant and arrival-time window into `activity`.

    Counts are merged incrementally per micro-batch, so late readings still update the correct window.
    If `since` is set, only windows starting at or after it are returned.
    """
    store = Store(spark, output)
    schema = (
        "metadata struct<tenant_id: string>, ts timestamp_ntz, arrival_ts timestamp_ntz"
    )
    readings = stream_table(
        spark, source, "telemetry", schema, pace.files_per_batch
    ).select(
        coalesce_unknown("metadata.tenant_id").alias("tenant_id"),
        F.window("arrival_ts", window)["start"].alias("window_start"),
        expr("1L AS readings"),
        seconds_crossed("ts", "arrival_ts").alias("worst_delay_s"),
    )
    run_stream(
        readings,
        store,
        lambda batch_df: store.merge("activity", batch_df, WINDOW_TOTALS_MERGE_RULE),
        pace,
    )
    activity = store.read("activity")
    return (
        activity if since is None else activity.filter(col("window_start") >= at(since))
    )
