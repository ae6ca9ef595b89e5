"""Collection growth, index size and server activity metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, struct, translate, when

from recordloom.catalog import job
from recordloom.functions import parsing
from recordloom.functions.columns import lookup_code
from recordloom.functions.text import collection_name
from recordloom.functions.times import TimestampLike, at, interval, strictly_between
from recordloom.operators.execution import repartition_small_input
from recordloom.operators.nesting import explode_json_members
from recordloom.operators.timeseries import with_deltas
from recordloom.plans.periods import NOW
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

# Criticality and activity scores for known collections.
CRITICALITY = {"comm_summary": 9, "comm_detail": 7, "messages": 4}
ACTIVITY_LEVELS = {"comm_summary": 88, "comm_detail": 52, "messages": 22}
# System collections and views are excluded from monitoring.
UNMONITORED_PATTERN = "system|vw_|_vw"

COUNTERS = (
    "inserts",
    "updates",
    "deletes",
    "queries",
    "getmores",
    "commands",
    "tx_committed",
    "tx_started",
    "tx_aborted",
)


def read_samples(spark: SparkSession, source: str, kind: str) -> DataFrame:
    """Read monitoring samples of the given kind, either `server` or `collection`."""
    return read_table(spark, source, "monitor_samples").filter(
        col("sample_kind") == kind
    )


def get_first_and_last_sizes(
    samples: DataFrame, earlier_end: Column, later_end: Column, length: timedelta
) -> DataFrame:
    """Return each collection's first and last sampled size across two time windows."""
    in_earlier_window, in_later_window = (
        strictly_between("ts", end - interval(length), end)
        for end in (earlier_end, later_end)
    )
    sample = struct("ts", "sample_id", "total_size")
    return (
        samples.filter(in_earlier_window | in_later_window)
        .filter("ns IS NOT NULL AND total_size IS NOT NULL")
        .groupBy("ns")
        .agg(F.min(sample).alias("first"), F.max(sample).alias("last"))
        .selectExpr(
            "ns",
            "first.ts AS prev_ts",
            "first.total_size AS prev_size",
            "last.ts AS cur_ts",
            "last.total_size AS cur_size",
        )
    )


@job
def collection_growth_alerts(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    now: TimestampLike = NOW,
    min_size: int = 1_000_000_000,
    min_growth: float = 0.1,
) -> DataFrame:
    """Find large collections with high week-over-week growth and write them to `alerts`."""
    samples = read_samples(spark, source, "collection").filter(
        ~collection_name("ns").rlike(UNMONITORED_PATTERN)
    )
    last_week = at(now) - interval(timedelta(weeks=1))
    message = format_string(
        "%s grew by %.1f%% to %d bytes", "ns", col("growth") * 100, "cur_size"
    )
    alerts = (
        get_first_and_last_sizes(samples, last_week, at(now), timedelta(minutes=10))
        .withColumns(
            {
                "growth": expr("try_divide(cur_size - prev_size, prev_size)"),
                "criticality": lookup_code(collection_name("ns"), CRITICALITY),
                "busyness": lookup_code(collection_name("ns"), ACTIVITY_LEVELS),
            }
        )
        .filter((col("cur_size") > min_size) & (col("growth") > min_growth))
        .withColumn("message", message)
    )
    return Store(spark, output).replace("alerts", alerts).drop("message")


@job
def collection_size_comparison(
    spark: SparkSession,
    source: str,
    *,
    earlier_day_end: TimestampLike = "2025-06-22 12:00:00",
    later_day_end: TimestampLike = "2025-07-01 12:00:00",
) -> DataFrame:
    """Compare the size of every collection on two days."""
    samples = read_samples(spark, source, "collection")
    sizes = get_first_and_last_sizes(
        samples, at(earlier_day_end), at(later_day_end), timedelta(days=1)
    )
    return sizes.withColumn("size_change", col("cur_size") - col("prev_size"))


@job
def index_size_rows(spark: SparkSession, source: str) -> DataFrame:
    """Explode the index sizes of each collection sample into one row per index."""
    size = when(col("field_type") == "number", parsing.integer("field_value", "bigint"))
    samples = read_samples(spark, source, "collection").select(
        "sample_id", "ns", "ts", "index_sizes"
    )
    return explode_json_members(repartition_small_input(samples), "index_sizes").select(
        "sample_id",
        col("field_name").alias("index_name"),
        "ns",
        "ts",
        size.alias("index_size"),
    )


@job
def server_counter_deltas(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Convert each host's cumulative counters to per-sample deltas and write `server_samples`."""
    counters = {f"{name}_delta": col(f"counters.{name}") for name in COUNTERS}
    # Servers report this counter as a string, prefixed with `*` if it counts replicated operations.
    counters["queries_delta"] = parsing.integer(
        translate("counters.queries", "*", ""), "bigint"
    )
    samples = read_samples(spark, source, "server").select(
        "sample_id", "host_name", "ts", "counters"
    )
    deltas = with_deltas(samples, "host_name", ["ts", "sample_id"], counters)
    keyed_deltas = deltas.withColumn("host_key", translate("host_name", ":.@,", "-_"))
    server_samples = Store(spark, output).replace("server_samples", keyed_deltas)
    return server_samples.select("sample_id", "host_key", "ts", *counters)
