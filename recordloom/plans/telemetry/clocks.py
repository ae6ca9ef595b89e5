"""Detect and repair invalid timestamps caused by device and gateway clock resets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    get,
    isnull,
    sort_array,
    when,
)

from recordloom.catalog import job
from recordloom.functions.columns import holds
from recordloom.functions.times import TimestampLike, at, interval, seconds_crossed
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

# Nothing was recorded before this time, so an earlier timestamp indicates a clock reset.
MIN_VALID_TIMESTAMP = "2024-04-27 05:40:33"


def validate_timestamps(
    telemetry: DataFrame, cut_off: TimestampLike, max_delay_s: int
) -> DataFrame:
    """Repair reset gateway timestamps and set `dropped_by` to the rule a row fails, if any."""
    is_gateway_reset = holds(col("server_ts") < at(cut_off))
    if "est_timestamp" in telemetry.columns:
        is_gateway_reset |= holds(col("est_timestamp"))
    drop_reason = when(col("ts") < at(cut_off), "reset_device_clock").when(
        col("time_diff") > max_delay_s, "stale_delivery"
    )
    return (
        telemetry.withColumn("est_timestamp", is_gateway_reset)
        .withColumn("server_ts", expr("if(est_timestamp, ts, server_ts)"))
        .withColumn("time_diff", seconds_crossed("ts", "server_ts"))
        .withColumn("dropped_by", drop_reason)
    )


@job
def telemetry_cleanup(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cut_off: TimestampLike = MIN_VALID_TIMESTAMP,
    max_delay_s: int = 10_000,
) -> DataFrame:
    """Drop readings with a reset device clock or late delivery, and impute reset gateway timestamps.

    Writes `telemetry` and a `cleanup_report` with the number of rows affected by each rule.
    """
    validated = validate_timestamps(
        read_table(spark, source, "telemetry"), cut_off, max_delay_s
    )
    report = validated.selectExpr(
        "count_if(dropped_by = 'reset_device_clock') AS dropped_reset_device_clock",
        "count_if(est_timestamp AND dropped_by IS NULL) AS repaired_gateway_clock",
        "count_if(dropped_by = 'stale_delivery') AS dropped_stale_delivery",
    ).unpivot([], None, "rule", "readings")
    written = Store(spark, output).replace_all(
        {
            "telemetry": validated.filter("dropped_by IS NULL").drop("dropped_by"),
            "cleanup_report": report,
        }
    )
    return written["telemetry"].select(
        "reading_id", "device_id", "ts", "server_ts", "est_timestamp", "time_diff"
    )


@job
def telemetry_clock_audit(
    spark: SparkSession,
    source: str,
    *,
    cut_off: TimestampLike = MIN_VALID_TIMESTAMP,
    newest: int = 20,
) -> DataFrame:
    """Count invalid device and gateway timestamps and list the latest `ts` values before cleanup."""
    telemetry = read_table(spark, source, "telemetry")
    latest_readings = telemetry.select("ts").orderBy(desc("ts")).limit(newest)
    newest_ts = latest_readings.agg(sort_array(collect_list("ts"), asc=False)).scalar()
    is_recent = col("ts") > get(newest_ts, 0) - interval(timedelta(days=2))
    is_early_device = col("ts") < at(cut_off)
    is_early_server = col("server_ts") < at(cut_off)
    return telemetry.agg(
        count("*").alias("readings"),
        count_if(is_early_device).alias("early_ts"),
        count_if(is_early_server).alias("early_server_ts"),
        count_if(is_early_device & is_early_server).alias("early_both"),
        count_if(isnull("server_ts")).alias("missing_server_ts"),
        F.max("ts").alias("max_ts"),
        count_if(is_recent).alias("last_two_days"),
    ).withColumn("newest_ts", newest_ts)
