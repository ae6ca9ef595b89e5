"""Device profiles, dimensions and metrics derived from telemetry readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bround,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    map_from_arrays,
    sort_array,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    unix_date,
    xxhash64,
)

from recordloom.catalog import job
from recordloom.functions.arrays import collect_sorted_set
from recordloom.functions.columns import coalesce_unknown
from recordloom.functions.times import TimestampLike, in_range
from recordloom.operators.execution import repartition_small_input
from recordloom.operators.nesting import explode_json_members
from recordloom.plans.periods import PERIOD_END, PERIOD_START
from recordloom.plans.telemetry.readings import read_device_readings
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table


def get_latest_measures(readings: DataFrame) -> DataFrame:
    """Return the latest non-null value of each measure field per `device_id`.

    The `measured` column is an array of `struct<field_name, field_value, ts>`, sorted by name.
    """
    return (
        explode_json_members(readings, "measures")
        .filter("field_value IS NOT NULL")
        .groupBy("device_id", "field_name")
        .agg(F.max(struct("ts", "reading_id", "field_value")).alias("newest"))
        .groupBy("device_id")
        .agg(
            sort_array(
                collect_list(struct("field_name", "newest.field_value", "newest.ts"))
            ).alias("measured")
        )
    )


def profile_fields(readings: DataFrame, samples: int) -> DataFrame:
    """Profile each device's measure fields, parsing every reading once.

    Each input partition is pre-aggregated and limited to `samples` values per field. This bounds
    what a task receives from each partition, even for a field with billions of distinct values.
    """
    last_seen_sql = "nvl2(field_value, struct(ts, reading_id, field_value), NULL)"
    # Keep empty objects as rows with a null field name so they still count as readings.
    partition_stats = (
        explode_json_members(readings, "measures", keep_empty=True)
        .groupBy("device_id", "field_name", spark_partition_id().alias("part"))
        .agg(
            count("*").alias("occurrences"),
            expr("count_if(coalesce(member_index, 0) = 0) AS readings"),
            collect_set("field_type").alias("types"),
            expr(f"max({last_seen_sql}) AS last_seen"),
            F.slice(collect_sorted_set("field_value"), 1, samples).alias("samples"),
        )
    )

    def union_sets(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(column))))

    field_stats = partition_stats.groupBy("device_id", "field_name").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("readings").alias("readings"),
        union_sets("types").alias("data_types"),
        F.max("last_seen")["field_value"].alias("current_value"),
        F.slice(union_sets("samples"), 1, samples).alias("sample_values"),
    )
    device_total = F.sum("readings").over(Window.partitionBy("device_id"))
    return field_stats.select(
        "device_id",
        "field_name",
        "occurrences",
        bround(100 * col("occurrences") / device_total, 2).alias("occurrence_pct"),
        "data_types",
        "current_value",
        "sample_values",
    ).filter("field_name IS NOT NULL")


@job
def device_field_profile(
    spark: SparkSession, source: str, *, samples: int = 10
) -> DataFrame:
    """Report the types, frequency, samples and latest value of each device's measure fields."""
    readings = read_device_readings(spark, source).select(
        "device_id", "ts", "reading_id", "measures"
    )
    return profile_fields(repartition_small_input(readings), samples)


@job
def device_dimension_build(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    after: TimestampLike = PERIOD_START,
    until: TimestampLike = PERIOD_END,
) -> DataFrame:
    """Build the `devices` dimension from each device's activity and first reading's attributes."""
    first_reading = F.min(
        struct(
            "ts", "reading_id", "metadata.asset_id", "metadata.tenant_id", "device_type"
        )
    )
    devices = (
        read_device_readings(spark, source)
        .filter(in_range("ts", after, until))
        .groupBy("device_id")
        .agg(
            first_reading.alias("first"),
            count("*").alias("readings"),
            F.max("ts").alias("last_ts"),
        )
        .selectExpr(
            "device_id",
            "first.asset_id",
            "first.tenant_id",
            "first.device_type",
            "readings",
            "first.ts AS first_ts",
            "last_ts",
        )
    )
    return Store(spark, output).replace("devices", devices)


@job
def device_reach_estimate(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each tenant's distinct active devices per day and per trailing week.

    Weekly counts come from unions of bounded-size daily theta sketches, so readings are scanned
    only once. Counts are exact up to 4096 and within about 2% above that.
    """
    daily_sketches = (
        read_device_readings(spark, source)
        .filter("metadata.tenant_id IS NOT NULL")
        .groupBy("metadata.tenant_id", col("ts").cast("date").alias("reach_date"))
        .agg(
            count("*").alias("readings"),
            theta_sketch_agg(xxhash64("device_id")).alias("sketch"),
        )
    )
    week_window = (
        Window.partitionBy("tenant_id")
        .orderBy(unix_date("reach_date"))
        .rangeBetween(-6, 0)
    )
    sketches = {
        "devices_day": "sketch",
        "devices_week": theta_union_agg("sketch").over(week_window),
    }
    estimates = [
        theta_sketch_estimate(sketch).cast("bigint").alias(name)
        for name, sketch in sketches.items()
    ]
    return daily_sketches.select("tenant_id", "reach_date", "readings", *estimates)


@job
def device_type_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count readings and distinct devices per device type, sorted by descending reading count."""
    return (
        read_table(spark, source, "telemetry")
        .groupBy(coalesce_unknown("device_type").alias("device_type"))
        .agg(count("*").alias("readings"), count_distinct("device_id").alias("devices"))
        .orderBy(desc("readings"), "device_type")
    )


@job
def device_current_values(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write `device_values`, mapping each device's fields to their latest value and timestamp."""
    readings = read_device_readings(spark, source).select(
        "device_id", "ts", "reading_id", "measures"
    )
    values = transform("measured", lambda entry: entry.dropFields("field_name"))
    devices = get_latest_measures(repartition_small_input(readings)).select(
        "device_id", map_from_arrays("measured.field_name", values).alias("measures")
    )
    return (
        Store(spark, output)
        .replace("device_values", devices)
        .select("device_id", explode("measures").alias("field_name", "newest"))
        .select("device_id", "field_name", "newest.*")
    )
