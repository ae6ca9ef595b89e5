"""Maintain each asset's current state from telemetry files that may arrive out of order.

Readings are applied in arrival-time order, and only if their event time exceeds all earlier ones.
The state store holds each device's assets and these *advancing* readings: a late file can supersede
them, but can never make a discarded reading valid again. A hot device is sharded by arrival hour,
and a shard needs only the latest reading from each of the other hours.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    first,
    flatten,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from recordloom.catalog import job
from recordloom.functions.columns import floor_div
from recordloom.functions.json import (
    from_lossless_json,
    member_values,
    to_lossless_json,
    with_member,
)
from recordloom.functions.times import epoch_micros, from_epoch_micros, to_micros
from recordloom.operators.execution import with_column_evaluated_once
from recordloom.operators.merging import MergeRule
from recordloom.plans.assets.state import with_measured_state
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table
from recordloom.streaming.keyed_state import (
    encode_entry,
    fold_by_shard,
    plan_fold_groups,
    plan_shards,
)
from recordloom.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from recordloom.streaming.telemetry import READING_SCHEMA, read_telemetry_stream

_HOUR_MICROS = to_micros(timedelta(hours=1))
_PARTIAL_STATE_SCHEMA = """
    asset_id string, asset string, applied bigint, received bigint, newest bigint,
    measured array<struct<field_name: string, ts: bigint, field_value: string>>
"""


class Reading(NamedTuple):
    """A telemetry reading with times in epoch microseconds.

    Readings replicated from another shard have no `fields` and are not counted.
    """

    arrival: int
    reading_id: int
    ts: int
    fields: dict[str, str] | None


class DeviceShard:
    """State of one device shard: assets, advancing readings and the result of finalized ones."""

    def __init__(
        self, received=0, assets=None, advancing=(), measured=None, settled=None
    ):
        self.received = received
        self.assets = assets or {}
        self.measured = measured or {}
        self.advancing = [Reading(*reading) for reading in advancing]
        self.settled = settled and Reading(*settled)

    def take(self, entries: Iterator[dict]) -> None:
        """Add assets and readings, then drop superseded readings."""
        readings = self.advancing
        for entry in entries:
            if "asset" in entry:
                self.assets[entry["asset_id"]] = [
                    entry["asset"],
                    entry["updated_at"],
                    0,
                ]
            else:
                self.received += entry["own"]
                fields = _drop_null_fields(entry["fields"]) if entry["own"] else None
                readings.append(
                    Reading(entry["arrival"], entry["reading_id"], entry["ts"], fields)
                )
        self.advancing, latest = [], self.settled
        for reading in sorted(readings, key=lambda r: (r.arrival, r.reading_id)):
            if latest is None or reading.ts > latest.ts:
                self.advancing.append(latest := reading)

    def settle(self, retention_micros: int) -> None:
        """Finalize and evict readings that arrived over `retention_micros` before the last one."""
        expired = [
            r
            for r in self.advancing
            if r.arrival < self.advancing[-1].arrival - retention_micros
        ]
        if expired:
            self.assets, self.measured = self._after(expired)
            self.advancing, self.settled = self.advancing[len(expired) :], expired[
                -1
            ]._replace(fields=None)

    def shares(self) -> list[dict]:
        """Return this shard's partial state for each asset."""
        assets, measured = self._after(self.advancing)
        latest = self.advancing[-1] if self.advancing else self.settled
        common_fields = {
            "received": self.received,
            "newest": latest and latest.ts,
            "measured": [
                {"field_name": name, "ts": ts, "field_value": value}
                for name, (ts, value) in measured.items()
            ],
        }
        return [
            {"asset_id": asset_id, "asset": asset, "applied": applied} | common_fields
            for asset_id, (asset, _, applied) in assets.items()
        ]

    def _after(self, readings: list[Reading]) -> tuple[dict, dict]:
        """Return the assets with counts and each field's latest value after applying `readings`."""
        local_readings = [reading for reading in readings if reading.fields is not None]
        timestamps = [reading.ts for reading in local_readings]
        assets = {}
        for asset_id, (asset, updated_at, applied) in self.assets.items():
            stale_count = (
                0 if updated_at is None else bisect_right(timestamps, updated_at)
            )
            assets[asset_id] = [
                asset,
                updated_at,
                applied + len(timestamps) - stale_count,
            ]
        updates = {
            name: (r.ts, value)
            for r in local_readings
            for name, value in r.fields.items()
        }
        return assets, self.measured | updates


def follow_lane(
    state: dict | None, entries: Iterator[dict], _, settle_after: int | None
) -> tuple:
    """Apply entries to one device shard and return its new state and partial asset states."""
    shard = DeviceShard(**state or {})
    shard.take(entries)
    if settle_after is not None:
        shard.settle(settle_after)
    return vars(shard), shard.shares() if shard.received else []


def _drop_null_fields(fields: dict[str, str | None]) -> dict[str, str]:
    return {name: value for name, value in fields.items() if value is not None}


def _reading_entries(readings: DataFrame) -> DataFrame:
    parsed = with_column_evaluated_once(readings, "fields", member_values("measures"))
    arrival = epoch_micros("arrival_ts")
    ts = epoch_micros("ts")
    entry = encode_entry(arrival=arrival, reading_id="reading_id", ts=ts)
    return parsed.dropna(subset=["fields", "ts", "arrival_ts", "reading_id"]).select(
        col("device_id").alias("key"),
        floor_div(arrival, _HOUR_MICROS).alias("slot"),
        ts.alias("rank"),
        with_member(entry, "fields", "fields").alias("entry"),
    )


def _asset_entries(assets: DataFrame) -> DataFrame:
    asset_json = to_lossless_json(struct(*assets.columns))
    return assets.dropna(subset="device_id").select(
        col("device_id").alias("key"),
        xxhash64("asset_id").alias("slot"),
        lit(0).alias("rank"),
        encode_entry(
            asset_id="asset_id", asset=asset_json, updated_at=epoch_micros("updated_at")
        ),
    )


def _merge_partial_states(partial_states: DataFrame, schema: StructType) -> DataFrame:
    """Merge per-shard states into full asset rows. A reading triggers every shard of its device."""

    def to_stored_field(field: Column) -> Column:
        columns = [field[name].alias(name) for name in ("field_name", "field_value")]
        return struct(*columns, from_epoch_micros(field["ts"]).alias("ts"))

    sorted_measurements = sort_array(flatten(collect_list("measured")))
    totals = partial_states.groupBy("asset_id").agg(
        from_lossless_json(first("asset"), schema).alias("asset"),
        F.sum("applied").alias("taken"),
        F.sum("received").alias("received"),
        from_epoch_micros(F.max("newest")).alias("newest"),
        transform(sorted_measurements, to_stored_field).alias("measured"),
    )
    updated_columns = {
        "updated_at": greatest("updated_at", "newest"),
        "applied": col("taken"),
        "ignored": col("received") - col("taken"),
    }
    assets = totals.select(
        inline(array("asset")), "taken", "received", "newest", "measured"
    )
    return (
        with_measured_state(assets).withColumns(updated_columns).select(*schema.names)
    )


@job
def asset_state_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    hot_devices: Sequence[str] = (),
    settle_hours: float | None = None,
) -> DataFrame:
    """Update `assets` from telemetry, ignoring readings that are not newer than the current state.

    Assets are loaded into the stream once, in the first batch, and no batch reads a stored table.
    `hot_devices` lists devices that are expected to become hot keys. If `settle_hours` is set, the
    state retains only readings within that trailing arrival-time window, and earlier readings are
    treated as if they had arrived at the start of the window.
    """
    store = Store(spark, output)
    if not store.has("assets"):
        counts = dict.fromkeys(["applied", "ignored"], lit(0).cast("bigint"))
        store.replace("assets", read_table(spark, source, "assets").withColumns(counts))
    read_snapshot = partial(read_table, spark, source, "telemetry", READING_SCHEMA)
    shard_counts = plan_shards(
        store, read_snapshot, lambda df: df.select("device_id"), hot_devices
    )
    groups = plan_fold_groups(store, read_snapshot)

    assets = store.stream_as_replaced("assets")
    entries = _reading_entries(read_telemetry_stream(spark, source, pace)).union(
        _asset_entries(assets)
    )
    retention_micros = (
        None if settle_hours is None else round(settle_hours * _HOUR_MICROS)
    )
    partial_states = fold_by_shard(
        entries,
        shard_counts,
        partial(follow_lane, settle_after=retention_micros),
        _PARTIAL_STATE_SCHEMA,
        groups,
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        store.merge(
            "assets",
            _merge_partial_states(batch_df, assets.schema),
            MergeRule(["asset_id"]),
        )

    run_stream(partial_states, store, upsert_batch, pace)
    return store.read("assets").select(
        "asset_id",
        "updated_at",
        "applied",
        "ignored",
        _state_value("air_temp").alias("air_temp"),
        _state_value("power").alias("power"),
        _state_value("mode").alias("run_mode"),
    )


def _state_value(field: str) -> Column:
    entries = F.filter("current_state", lambda entry: entry["field_name"] == field)
    return try_element_at(entries, lit(-1))["field_value"]
