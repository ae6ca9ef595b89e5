"""Telemetry time series: moving averages, daily buckets, windowed counts and trends."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, max_by, substring

from recordloom.catalog import job
from recordloom.functions import parsing
from recordloom.functions.arrays import collect_ordered_list
from recordloom.functions.columns import floor_div, coalesce_unknown, lookup_code
from recordloom.functions.json import get_numeric_member
from recordloom.functions.times import floor_time, interval
from recordloom.operators.execution import (
    materialize,
    repartition_small_input,
    with_column_evaluated_once,
)
from recordloom.operators.joins import join_dimension
from recordloom.operators.nesting import explode_json_members
from recordloom.operators.ordering import number_rows
from recordloom.operators.ranking import first_per_key
from recordloom.operators.timeseries import trailing_average
from recordloom.plans.telemetry.readings import (
    read_device_readings,
    deduplicate_readings,
)
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

# Maps the thousands digit of a device ID to its device class.
DEVICE_CLASSES = {
    "1": "chiller",
    "2": "air_handler",
    "3": "boiler",
    "4": "vav",
    "5": "air_handler",
    "6": "fan",
    "7": "room_temp",
    "8": "set_point",
    "9": "power",
}


def device_class(device_id_col: str) -> Column:
    """Look up the device class from the thousands digit of a numeric device ID."""
    thousands_digit = substring(concat(lit("0000"), device_id_col), -4, 1)
    return coalesce_unknown(lookup_code(thousands_digit, DEVICE_CLASSES))


def extract_measure_series(readings: DataFrame, measure: str) -> DataFrame:
    """Extract a measure from each reading as `value`, or null if it is missing or non-numeric."""
    projected = repartition_small_input(
        readings.select("reading_id", "device_id", "ts", "measures")
    )
    return projected.withColumn("value", get_numeric_member("measures", measure)).drop(
        "measures"
    )


def extract_measure_points(readings: DataFrame, measure: str) -> DataFrame:
    """Extract a measure as `value`, dropping readings where it is missing or non-numeric."""
    series = extract_measure_series(readings, measure)
    return with_column_evaluated_once(series, "value", col("value")).filter(
        "value IS NOT NULL"
    )


def bucket_points_by_day(points: DataFrame, capacity: int) -> DataFrame:
    """Collect points into an ordered array per device and day, with summary statistics.

    A day with more than `capacity` points is split into multiple rows, numbered by `segment_nbr`.
    Positions are relative to the whole day, not the segment.
    """
    bucket_keys = ["device_id", "bucket_date"]
    dated = points.withColumn("bucket_date", col("ts").cast("date"))
    numbered = number_rows(dated, bucket_keys, ["ts", "reading_id"], "n").selectExpr(
        "*", "n - 1 AS pos"
    )
    min_point = expr("min(struct(value, pos, ts))")
    max_point = expr("min(struct(-value, pos, ts))")
    return numbered.groupBy(
        *bucket_keys, floor_div(col("pos"), capacity).alias("segment_nbr")
    ).agg(
        count("*").alias("point_count"),
        F.sum("value").alias("total_value"),
        F.min("value").alias("min_value"),
        min_point["pos"].alias("min_pos"),
        min_point["ts"].alias("min_ts"),
        F.max("value").alias("max_value"),
        max_point["pos"].alias("max_pos"),
        max_point["ts"].alias("max_ts"),
        max_by("value", "pos").alias("last_point_value"),
        collect_ordered_list("value", "pos").alias("data_points"),
    )


@job
def telemetry_day_buckets(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    measure: str = "air_temp",
    capacity: int = 86_400,
) -> DataFrame:
    """Write a measure to the `day_buckets` table and return daily statistics per device.

    The default capacity fits a full day of one reading per second in a single row.
    """
    points = extract_measure_points(read_device_readings(spark, source), measure)
    buckets = Store(spark, output).replace(
        "day_buckets", bucket_points_by_day(materialize(points), capacity)
    )
    daily_stats = buckets.groupBy("device_id", "bucket_date").agg(
        F.sum("point_count").alias("point_count"),
        F.sum("total_value").alias("total_value"),
        expr("min(struct(min_value, min_pos, min_ts)) AS low"),
        expr(
            "min_by(struct(max_value, max_pos, max_ts), struct(-max_value, max_pos)) AS high"
        ),
        max_by("last_point_value", "segment_nbr").alias("last_point_value"),
    )
    return daily_stats.select(
        "device_id",
        "bucket_date",
        "point_count",
        "total_value",
        "low.*",
        "high.*",
        "last_point_value",
    )


@job
def telemetry_moving_average(
    spark: SparkSession, source: str, *, minutes: float = 99
) -> DataFrame:
    """Compute the moving average of each device's air temperature over the trailing `minutes`."""
    series = extract_measure_series(read_device_readings(spark, source), "air_temp")
    window_duration = timedelta(minutes=minutes)
    smoothed = trailing_average(
        series,
        "device_id",
        "ts",
        "value",
        window_duration,
        row_id="reading_id",
        name="avg_temp",
    )
    return smoothed.withColumnRenamed("value", "air_temp")


@job
def telemetry_slice_counts(
    spark: SparkSession, source: str, *, hours: int = 6
) -> DataFrame:
    """Count readings and devices per end-inclusive tumbling window and device class."""
    shifted_ts = col("ts") - interval(timedelta(microseconds=1))
    return (
        read_device_readings(spark, source)
        .filter(parsing.digits("device_id").isNotNull())
        .groupBy(
            floor_time(shifted_ts, timedelta(hours=hours)).alias("slice_start"),
            "device_id",
        )
        .count()
        .groupBy("slice_start", device_class("device_id").alias("device_class"))
        .agg(F.sum("count").alias("readings"), count("*").alias("devices"))
    )


@job
def telemetry_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily fleet statistics for every numeric measure, by state and by asset type."""
    asset_dim = first_per_key(
        read_table(spark, source, "assets"), "device_id", "asset_id"
    ).select(
        "device_id",
        coalesce_unknown("state_code").alias("geography"),
        coalesce_unknown("category").alias("asset_type"),
    )
    readings = read_device_readings(spark, source)
    enriched = join_dimension(
        deduplicate_readings(readings),
        asset_dim,
        "device_id",
        spread_by="reading_id",
        how="inner",
        sample_from=readings,
    )
    dimension_cols = ["geography", "asset_type"]
    series_keys = ["field_name", "trend_date"]
    trend_date = col("ts").cast("date").alias("trend_date")
    value = col("field_value").cast("double")
    # Pre-aggregate by both dimensions so the unpivot duplicates only the aggregated rows.
    partial_stats = (
        explode_json_members(
            enriched.select(*dimension_cols, trend_date, "measures"), "measures"
        )
        .filter("field_type = 'number'")
        .groupBy(*dimension_cols, *series_keys)
        .agg(
            count("*").alias("points"),
            F.sum(value).alias("total"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    unpivot_id_cols = [*series_keys, "points", "total", "low", "high"]
    return (
        partial_stats.unpivot(
            unpivot_id_cols, dimension_cols, "group_kind", "group_value"
        )
        .groupBy("group_kind", "group_value", *series_keys)
        .agg(
            F.sum("points").alias("points"),
            (F.sum("total") / F.sum("points")).alias("avg_value"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
    )
