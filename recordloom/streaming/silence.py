"""Detection of silent devices in streaming telemetry.

A device's state holds its activity intervals (`spells`): periods in which it reported without a
long gap. It has one more interval than silences, regardless of how many readings it sent. An
event-time timeout fires once the gap after its last interval exceeds the threshold.

Timeouts require a watermark, but a watermark drops late rows. It is therefore driven by separate
clock rows that are then filtered out. Readings carry no event time, so none is dropped as late.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, least, lit, timestamp_micros
from pyspark.sql.streaming.state import GroupState

from recordloom.catalog import job
from recordloom.functions.columns import floor_div
from recordloom.functions.times import (
    TimestampLike,
    epoch_micros,
    from_epoch_micros,
    to_micros,
)
from recordloom.operators.merging import MergeRule
from recordloom.plans.periods import NOW
from recordloom.sources.filesystem import Folder, escape_glob
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table
from recordloom.streaming.keyed_state import encode_entry, fold_by_key, plan_fold_groups
from recordloom.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from recordloom.streaming.telemetry import READING_SCHEMA, read_telemetry_stream

# This module uses microseconds, but Spark's watermarks and timeouts use milliseconds.
_MILLISECOND_MICROS = 1_000


def merge_intervals(intervals: list[list[int]], length: int) -> list[list[int]]:
    """Sort `[start, end]` intervals and merge those that are at most `length` apart."""
    merged: list[list[int]] = []
    for start, end in sorted(intervals):
        if merged and start - merged[-1][1] <= length:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def watch_device(
    state: dict | None,
    entries: Iterator[dict],
    group: GroupState,
    length: int,
    now: int | None,
) -> tuple[dict, list[dict]]:
    """Update one device's state and emit its new, changed or retracted silences."""
    entries = list(entries)
    state = state or {
        "device_id": entries[0]["device_id"],
        "spells": [],
        "silences": [],
    }
    intervals = merge_intervals(
        state["spells"] + [entry["spell"] for entry in entries], length
    )
    watermark = group.getCurrentWatermarkMs()
    cutoff = watermark * _MILLISECOND_MICROS if now is None else now

    # Intervals that start after the cutoff stay buffered in state until the clock reaches them.
    started = [interval for interval in intervals if interval[0] <= cutoff]
    timeouts = [start for start, _ in intervals[len(started) :]]
    silences = {previous[1]: current[0] for previous, current in pairwise(started)}
    for _, last_seen in started[-1:]:
        if last_seen + length < min(cutoff, watermark * _MILLISECOND_MICROS):
            silences[last_seen] = None
        else:
            timeouts.append(last_seen + length + 1)
    if timeouts:
        group.setTimeoutTimestamp(
            max((min(timeouts) - 1) // _MILLISECOND_MICROS, watermark, 1)
        )

    changed = {
        last_seen for last_seen, _ in silences.items() ^ dict(state["silences"]).items()
    }
    changes = [
        {
            "device_id": state["device_id"],
            "last_heard": last_seen,
            "resumed": silences.get(last_seen),
            "withdrawn": last_seen not in silences,
        }
        for last_seen in changed
    ]
    return state | {"spells": intervals, "silences": list(silences.items())}, changes


def _min_max_per_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(["key", "slot"], use_threads=False)
        bounds = grouped.aggregate([("ts", "min"), ("ts", "max")])
        yield from bounds.select(["key", "ts_min", "ts_max"]).to_batches()


def _interval_entries(readings: DataFrame, length: int) -> DataFrame:
    """Pre-aggregate each device's readings into intervals, using time buckets of size `length`.

    A silence cannot fit within a bucket, so only each bucket's min and max timestamps are shuffled.
    """
    ts = epoch_micros("ts")
    bucketed = readings.select("device_id", floor_div(ts, length), ts).toDF(
        "key", "slot", "ts"
    )
    bounds = bucketed.dropna().mapInArrow(
        _min_max_per_slot, "key string, ts_min long, ts_max long"
    )
    return bounds.select(
        "key", encode_entry(device_id="key", spell=array("ts_min", "ts_max"))
    )


def _with_watermark(
    entries: DataFrame, readings: DataFrame, clock_folder: Folder, now: int | None
) -> DataFrame:
    """Add a watermark driven by arrival times and the timestamps published to `clock_folder`."""
    published_times = entries.sparkSession.readStream.text(
        f"{escape_glob(clock_folder.path)}/*"
    )
    ticks = readings.select(least(epoch_micros("arrival_ts"), lit(now))).union(
        # Round up so that the millisecond-precision watermark reaches the published timestamp.
        published_times.select(col("value").cast("bigint") + _MILLISECOND_MICROS)
    )
    clock = ticks.toDF("tick").select(timestamp_micros("tick").alias("clock"))
    watermarked = clock.unionByName(entries, allowMissingColumns=True).withWatermark(
        "clock", "0 seconds"
    )
    return watermarked.filter("nvl2(clock, false, key IS NOT NULL)")


@job
def device_silence_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    now: TimestampLike | None = NOW,
    hours: float = 24,
) -> DataFrame:
    """Maintain a `silences` table of all gaps longer than `hours` in each device's readings.

    An open silence is stored as soon as the clock is more than `hours` past its start, with no input
    needed from the device. A reading, however late, shortens, splits or retracts the silence it
    falls in.

    The clock tracks arrival times up to `now`, and advances to `now` once the stream has caught up.
    Readings after `now` take effect only in a run with a later `now`. A continuously running stream
    does not need `now`. For a given `output`, `hours` cannot change and `now` cannot decrease.
    """
    store = Store(spark, output)
    length = to_micros(timedelta(hours=hours))
    cutoff = (
        None
        if now is None
        else to_micros(datetime.fromisoformat(str(now)) - datetime(1970, 1, 1))
    )
    clock_folder = Folder(spark, f"{store.path}/clock")
    previous_cutoffs = [
        int(name.partition("_")[0]) for name in clock_folder.names("[-0-9]*")
    ]
    if length < 1 or (
        cutoff is not None and cutoff < max(previous_cutoffs, default=cutoff)
    ):
        raise ValueError(
            "hours must be positive, and now cannot be earlier than in the last run"
        )
    store.insist_on(hours=hours)

    readings = read_telemetry_stream(spark, source, pace)
    read_input = partial(read_table, spark, source, "telemetry", READING_SCHEMA)
    changes = fold_by_key(
        _with_watermark(
            _interval_entries(readings, length), readings, clock_folder, cutoff
        ),
        partial(watch_device, length=length, now=cutoff),
        "device_id string, last_heard bigint, resumed bigint, withdrawn boolean",
        timers=True,
        groups=plan_fold_groups(store, read_input),
    ).select(
        "device_id",
        from_epoch_micros("last_heard").alias("last_heard_ts"),
        from_epoch_micros(col("last_heard") + length).alias("silent_at"),
        from_epoch_micros("resumed").alias("resumed_ts"),
        "withdrawn",
    )
    rule = MergeRule(["device_id", "last_heard_ts"])
    run_query = partial(
        run_stream, changes, store, lambda batch: store.merge("silences", batch, rule)
    )

    if cutoff is not None:
        # Drain a multi-batch backlog first to avoid emitting silences that are later retracted.
        if pace.files_per_batch and cutoff not in previous_cutoffs:
            run_query(Pace(pace.files_per_batch))
        # Publish the cutoff on every run: after a restart, Spark fires no timeouts until it has input.
        if not clock_folder.names(name := f"{cutoff}_{store.version}"):
            clock_folder.publish_text(name, str(cutoff))
    run_query(pace)
    return store.read("silences").filter("NOT withdrawn").drop("withdrawn")
