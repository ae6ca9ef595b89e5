"""Replication lag metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, percentile_approx

from recordloom.catalog import job
from recordloom.functions.columns import floor_div
from recordloom.functions.times import epoch_micros, floor_time
from recordloom.sources.tables import read_table

EXCLUDED_NAMESPACES = ("test.mytest", "test.mytest2")


@job
def replication_lag(
    spark: SparkSession, source: str, *, excluded: Sequence[str] = EXCLUDED_NAMESPACES
) -> DataFrame:
    """Compute maximum and approximate p50/p99 lag per namespace and hour, in milliseconds."""
    lag_ms = floor_div(epoch_micros("received_at") - epoch_micros("cluster_time"), 1000)
    percentiles = percentile_approx(lag_ms, [0.5, 0.99], accuracy=1000)
    return (
        read_table(spark, source, "change_events")
        .filter(isnotnull("received_at") & ~col("ns").isin(list(excluded)))
        .select("seq", "ns", "cluster_time", "received_at")
        .distinct()
        .groupBy(
            "ns", floor_time("cluster_time", timedelta(hours=1)).alias("hour_start")
        )
        .agg(
            count("*").alias("event_count"),
            F.max(lag_ms).alias("max_lag_ms"),
            percentiles[0].alias("p50_lag_ms"),
            percentiles[1].alias("p99_lag_ms"),
        )
    )
