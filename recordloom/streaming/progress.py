"""Progress and lag metrics for a replica consuming the change stream."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from recordloom.catalog import job
from recordloom.functions.times import at, floor_time, interval, seconds_crossed
from recordloom.operators.execution import cached, materialize, union_all
from recordloom.operators.merging import MergeRule
from recordloom.operators.ordering import with_running_maxima
from recordloom.plans.replication.lag import EXCLUDED_NAMESPACES
from recordloom.sources.changes import EVENT_SCHEMA, WRITE_OPERATIONS
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table, stream_table
from recordloom.streaming.changes import update_replica
from recordloom.streaming.runner import AVAILABLE_NOW, Pace, append_new_rows, run_stream

# Observation name a `StreamingQueryListener` uses to read each batch's `intake_aggregates`.
INTAKE_METRICS = "replica_intake"

_RECEIVED_EVENT_SCHEMA = f"{EVENT_SCHEMA}, received_at timestamp_ntz"
_TIMING_COLUMNS = ("seq", "ns", "operation_type", "cluster_time", "received_at")
_PERIOD_TOTALS_MERGE_RULE = MergeRule(
    ["check_time"], summed=["change_count"], greatest=["newest_consumed", "newest_made"]
)


def is_consumed() -> Column:
    """Return whether the replica consumes an event, i.e. it is a received write or delete."""
    return isnotnull("received_at") & col("operation_type").isin(
        *WRITE_OPERATIONS, "delete"
    )


def intake_aggregates() -> list[Column]:
    """Return aggregates for the count, maximum `seq` and latest timestamp of consumed events."""
    return [
        count_if(is_consumed()).alias("events"),
        F.max(when(is_consumed(), col("seq"))).alias("position"),
        F.max(when(is_consumed(), col("cluster_time"))).alias("replica_time"),
    ]


def compute_period_contributions(
    events: DataFrame, period: timedelta, excluded: Sequence[str]
) -> DataFrame:
    """Return each event's contributions to the periods in which it was produced and consumed."""

    def next_check_time(time_column: str) -> Column:
        return (floor_time(time_column, period) + interval(period)).alias("check_time")

    def build_contribution(
        time_column: str, change_count: Column, consumed: Column, produced: Column
    ) -> Column:
        fields = {
            "change_count": change_count,
            "newest_consumed": consumed,
            "newest_made": produced,
        }
        return struct(
            next_check_time(time_column),
            *[value.alias(name) for name, value in fields.items()],
        )

    increment = (~col("ns").isin(list(excluded))).cast("bigint")
    event_time = col("cluster_time")
    null = lit(None)
    consumed = when(
        is_consumed(), build_contribution("received_at", increment, event_time, null)
    )
    contributions = array(
        consumed, build_contribution("cluster_time", null, null, event_time)
    )
    return events.select(inline(array_compact(contributions)))


def record_progress(
    store: Store, new_events: DataFrame, source_events: DataFrame
) -> None:
    """Append the replica's position and replication lag after a batch to `progress`.

    Only source events after the last recorded source time are read, which enables data skipping.
    """
    progress_columns = ["position", "replica_time", "source_time"]
    metrics = [new_events.agg(*intake_aggregates())]
    if store.has("progress"):
        metrics.append(store.read("progress").select(*progress_columns))
        if (
            high_water_mark := metrics[-1]
            .agg(F.max("source_time").cast("string"))
            .first()[0]
        ):
            source_events = source_events.filter(
                col("cluster_time") > at(high_water_mark)
            )
    metrics.append(source_events.select(col("cluster_time").alias("source_time")))
    entry = union_all(metrics).agg(
        lit(store.last_batch + 1).cast("bigint").alias("batch_id"),
        *[F.max(name).alias(name) for name in ["events", *progress_columns]],
    )
    lag = seconds_crossed("replica_time", "source_time")
    store.append(
        "progress", entry.dropna(subset="source_time").withColumn("lag_seconds", lag)
    )


@job
def replica_progress_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    seconds: float = 10,
    excluded: Sequence[str] = EXCLUDED_NAMESPACES,
) -> DataFrame:
    """Keep the `replica` table in sync, and record its throughput and replication lag.

    Each batch commits its changes together with a `progress` row holding the replica's position and
    its lag behind the latest source change, which may still be in the backlog. The result has one
    row per period of `seconds` in which new events were consumed, with the period's change count
    and the latest replica and source timestamps as of its end.
    """
    store = Store(spark, output)
    period = timedelta(seconds=seconds)
    store.insist_on(seconds=seconds)

    def process_batch(batch: DataFrame) -> None:
        with cached(batch) as cached_batch:
            update_replica(store, cached_batch.filter(is_consumed()), excluded)
            new_events = append_new_rows(
                store, "receipts", cached_batch.select(*_TIMING_COLUMNS), "seq"
            )
        store.merge(
            "periods",
            compute_period_contributions(new_events, period, excluded),
            _PERIOD_TOTALS_MERGE_RULE,
        )
        record_progress(
            store, new_events, read_table(spark, source, "change_events", EVENT_SCHEMA)
        )

    events = stream_table(
        spark, source, "change_events", _RECEIVED_EVENT_SCHEMA, pace.files_per_batch
    )
    run_stream(
        events.observe(INTAKE_METRICS, *intake_aggregates()), store, process_batch, pace
    )

    max_columns = {"replica_time": "newest_consumed", "source_time": "newest_made"}
    periods = with_running_maxima(
        materialize(store.read("periods")), [], "check_time", max_columns
    )
    lag = seconds_crossed("replica_time", "source_time").alias("lag_seconds")
    return periods.dropna(subset="change_count").select(
        "check_time", "change_count", *max_columns, lag
    )
