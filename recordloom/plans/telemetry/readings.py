"""Deduplication of resent readings and queries for the latest readings per device."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    size,
    sort_array,
    struct,
)

from recordloom.catalog import job
from recordloom.functions.arrays import collect_ordered_list
from recordloom.functions.times import TimestampLike, in_range
from recordloom.operators.joins import join_dimension
from recordloom.operators.ranking import last_per_key, top_per_key
from recordloom.plans.periods import PERIOD_END, PERIOD_START
from recordloom.sources.tables import read_table

READING_KEY = ("device_id", "ts")
ARRIVAL_ORDER = ("arrival_ts", "reading_id")


def read_device_readings(spark: SparkSession, source: str) -> DataFrame:
    """Read telemetry rows with a non-null `device_id`."""
    return read_table(spark, source, "telemetry").filter("device_id IS NOT NULL")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by device and timestamp, keeping the last to arrive."""
    return last_per_key(readings, READING_KEY, ARRIVAL_ORDER)


def get_latest_per_device(readings: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows per device, ranked by `recency` (1 is the latest)."""
    latest_first = [desc(name) for name in ("ts", *ARRIVAL_ORDER)]
    return top_per_key(readings, "device_id", latest_first, limit, "recency")


@job
def telemetry_latest_records(
    spark: SparkSession,
    source: str,
    *,
    after: TimestampLike = PERIOD_START,
    until: TimestampLike = PERIOD_END,
    devices: Sequence[str] | None = None,
    limit: int = 100,
    collapse_resends: bool = True,
) -> DataFrame:
    """Return each device's latest readings in a time range, deduplicated to their last arrival.

    If `collapse_resends` is false, return every stored row in the range, without `recency`.
    """
    readings = read_device_readings(spark, source).filter(in_range("ts", after, until))
    if devices is not None:
        readings = readings.filter(
            col("device_id").isin([str(device) for device in devices])
        )
    payload_cols = ["reading_id", "ts", "server_ts", "arrival_ts", "measures"]
    if not collapse_resends:
        return readings.select("device_id", *payload_cols)
    latest_readings = get_latest_per_device(deduplicate_readings(readings), limit)
    return latest_readings.select("device_id", "recency", *payload_cols)


@job
def telemetry_server_window(
    spark: SparkSession,
    source: str,
    *,
    after: TimestampLike = PERIOD_START,
    until: TimestampLike = PERIOD_END,
    limit: int = 100,
) -> DataFrame:
    """Return one row per registered device, with its latest readings in a `server_ts` range."""
    readings = read_device_readings(spark, source).filter(
        in_range("server_ts", after, until)
    )
    registered_devices = (
        read_table(spark, source, "assets").select("device_id").distinct()
    )
    return (
        get_latest_per_device(deduplicate_readings(readings), limit)
        .groupBy("device_id")
        .agg(
            collect_ordered_list(
                struct("reading_id", "ts", "server_ts"), "recency"
            ).alias("records")
        )
        .join(registered_devices, "device_id", "left_semi")
        .select("device_id", size("records").alias("record_count"), "records")
    )


@job
def telemetry_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicated readings with the IDs of all their copies.

    Rows are counted per key first, so IDs are collected only for the few keys with duplicates.
    """
    readings = read_device_readings(spark, source).select(*READING_KEY, "reading_id")
    key_counts = readings.groupBy(*READING_KEY).agg(count("*").alias("copies"))
    duplicate_keys = key_counts.filter("copies > 1")
    duplicates = join_dimension(
        readings, duplicate_keys, READING_KEY, spread_by="reading_id", how="inner"
    )
    reading_ids = sort_array(collect_list("reading_id")).alias("reading_ids")
    return duplicates.groupBy(*READING_KEY, "copies").agg(reading_ids)
