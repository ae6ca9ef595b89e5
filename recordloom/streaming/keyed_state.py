"""Stateful streaming helpers that use Spark's state store to avoid rereading history per batch.

Spark sends all rows for a key to one task. This module has two ways to avoid skew from hot keys:

* `with_previous_rows` suits state that is only the latest row. It drops older rows pre-shuffle.
* `fold_by_shard` suits state that grows. It splits a hot key into sub-keys, called shards, and
  replicates only the few entries that every shard needs.

Rows and state are passed to Python as JSON, which preserves nulls, bigints and extreme dates.
"""

import json
import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    explode,
    format_string,
    inline,
    lit,
    named_struct,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from recordloom.functions.columns import ColumnOrName, Names, to_name_list
from recordloom.functions.json import from_lossless_json, to_lossless_json
from recordloom.operators.execution import (
    estimated_bytes,
    required_partitions,
    sample_about,
)
from recordloom.session import get_shuffle_partitions
from recordloom.sources.store import Store

# Maps a key's current state (or None) and new entries to its next state and output rows.
Fold = Callable[
    [dict | None, Iterator[dict], GroupState], tuple[dict | None, list[dict]]
]

INPUT_BYTES_PER_GROUP = 1 << 16
_GROUPS_PER_TASK = 32
_ENTRIES_PER_PARSE = 256
_compact_json = json.JSONEncoder(separators=(",", ":")).encode

KEYS_PER_GROUP = 64
MIN_GROUPS = 16_384
_RANKED_COLUMNS = ("key", "slot", "rank", "row")

MAX_SHARDS = 256
_SHARDS_PER_TASK = 4
_SAMPLES_PER_SHARD = 32


def fold_by_key(
    entries: DataFrame,
    fold: Fold,
    output_schema: str | StructType,
    timers: bool = False,
    groups: int | None = None,
) -> DataFrame:
    """Fold the JSON `entry` values of each string `key` into rows matching `output_schema`.

    With `timers`, the fold can set an event-time timeout to be called again with no entries.

    Calling Python from Spark costs far more than most folds. With `groups`, keys must be non-null
    and are hashed into that many groups, each sharing one call and one state row. Every key still
    has its own state and timer. The group count must not change across restarts.
    """
    update_fn = _update_group_state if groups else _update_key_state

    def update_state(
        _: tuple, frames: Iterator[pd.DataFrame], group: GroupState
    ) -> Iterator:
        if rows := update_fn(fold, () if group.hasTimedOut else frames, group):
            yield pd.DataFrame({"row": [json.dumps(row) for row in rows]})

    if groups:
        grouped = entries.withColumn("group", pmod(xxhash64("key"), groups)).groupBy(
            "group"
        )
        state_schema = "states map<string, string>, timers map<string, bigint>"
    else:
        grouped = entries.groupBy("key")
        state_schema = "state string"
    timeout = (
        GroupStateTimeout.EventTimeTimeout if timers else GroupStateTimeout.NoTimeout
    )
    folded = grouped.applyInPandasWithState(
        update_state, "row string", state_schema, "update", timeout
    )
    return folded.select(inline(array(from_lossless_json("row", output_schema))))


def plan_fold_groups(store: Store, read_input: Callable[[], DataFrame]) -> int | None:
    """Return the group count for `fold_by_key`, which is fixed on first use of the store.

    The count scales with the size of `read_input()` at that time. A minimum based on the shuffle
    partition count gives small streams room to grow. A stream started without groups stays ungrouped.
    """

    def compute_group_count() -> int | None:
        if store.last_batch >= 0:
            return None
        min_groups = _GROUPS_PER_TASK * get_shuffle_partitions(store.spark)
        try:
            return max(
                min_groups,
                required_partitions(
                    estimated_bytes(read_input()), INPUT_BYTES_PER_GROUP
                ),
            )
        except AnalysisException as error:
            # A stream may start before its source folder exists.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return min_groups

    return store.fixed("fold_groups", compute_group_count)


def plan_key_groups(store: Store, read_input: Callable[[], DataFrame]) -> int:
    """Return the group count for `with_previous_rows`, which is fixed on first use of the store.

    The count scales with the rows in `read_input()` at that time, assuming one key per row. A
    minimum gives small streams room to grow. The result is persisted in the `key_groups` table.
    """
    if not store.has("key_groups"):
        groups = max(
            MIN_GROUPS, required_partitions(read_input().count(), KEYS_PER_GROUP)
        )
        store.replace(
            "key_groups", store.spark.createDataFrame(pa.table({"groups": [groups]}))
        )
    return store.read("key_groups").first()["groups"]


def with_previous_rows(
    stream: DataFrame,
    key: Names,
    rank: Column,
    kind: Column | None = None,
    groups: int = MIN_GROUPS,
) -> DataFrame:
    """For each key in a batch, add its latest row from earlier batches, flagged as `recalled`.

    Rows are ordered by the bigint `rank`; those with a null rank are never stored. State holds one
    row per key and `kind`, and each input Arrow batch is reduced the same way before the shuffle.

    A Python call costs far more than processing a row, so keys are hashed into `groups`, each with
    one compressed state and at most one call per batch. The count must not change across restarts.
    """

    def update_state(
        _: tuple, frames: Iterator[pd.DataFrame], group: GroupState
    ) -> Iterator:
        state = json.loads(zlib.decompress(group.get[0])) if group.exists else {}
        previous, changed = {}, False
        for frame in frames:
            for row_key, slot, row_rank, row in zip(
                *(frame[field].tolist() for field in _RANKED_COLUMNS)
            ):
                latest = state.get(row_key, {})
                previous.setdefault(row_key, latest)
                if row and (slot not in latest or row_rank > latest[slot][0]):
                    state[row_key], changed = latest | {slot: (row_rank, row)}, True
        if changed:
            group.update(
                (zlib.compress(json.dumps(state).encode(), zlib.Z_BEST_SPEED),)
            )
        if rows := [row for slots in previous.values() for _, row in slots.values()]:
            yield pd.DataFrame({"row": rows})

    kind = lit(0) if kind is None else kind.cast("bigint")
    ranked = stream.select(
        to_lossless_json(struct(*to_name_list(key))),
        kind.cast("string"),
        rank.cast("bigint"),
        when(rank.isNotNull(), to_lossless_json(struct(*stream.columns))),
    ).toDF(*_RANKED_COLUMNS)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _max_rank_per_slot(pa.table(batch)).to_batches()

    previous_json = (
        ranked.mapInArrow(pre_aggregate, ranked.schema)
        # Fill nulls so that pandas does not convert ranks to doubles and lose precision.
        .fillna({"slot": "", "rank": 0, "row": ""})
        .withColumn("group", pmod(xxhash64("key"), lit(groups)))
        .groupBy("group")
        .applyInPandasWithState(
            update_state,
            "row string",
            "state binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    previous_rows = previous_json.select(
        inline(array(from_lossless_json("row", stream.schema))), lit(True)
    )
    return stream.withColumn("recalled", lit(False)).union(previous_rows)


def encode_entry(**fields: ColumnOrName) -> Column:
    """Serialize the fields to a JSON `entry` column, which a fold receives as a dictionary."""
    struct_args = [arg for name, value in fields.items() for arg in (lit(name), value)]
    return to_lossless_json(named_struct(*struct_args)).alias("entry")


def plan_shards(
    store: Store,
    read_input: Callable[[], DataFrame],
    extract_keys: Callable[[DataFrame], DataFrame],
    hot_keys: Sequence[str] = (),
) -> dict[str, int]:
    """Return the shard count of each sharded key, which is fixed on first use of the store.

    Counts are proportional to key frequency, found by applying `extract_keys` to a sample of
    `read_input()`. Use `hot_keys` for keys that will only become hot later. The plan is persisted
    in the `lanes` table.
    """
    if not store.has("lanes"):
        total_shards = _SHARDS_PER_TASK * get_shuffle_partitions(store.spark)
        sample = (
            extract_keys(sample_about(read_input(), total_shards * _SAMPLES_PER_SHARD))
            .toDF("key")
            .dropna()
        )
        hot_counts = (
            sample.groupBy("key")
            .count()
            .where(col("count") > _SAMPLES_PER_SHARD)
            .take(total_shards)
        )
        target_shards = {
            key: math.ceil(count / _SAMPLES_PER_SHARD) for key, count in hot_counts
        }
        target_shards |= dict.fromkeys(to_name_list(hot_keys), total_shards)
        counts = [min(num_shards, MAX_SHARDS) for num_shards in target_shards.values()]
        plan = {
            "key": pa.array(list(target_shards), pa.string()),
            "lanes": pa.array(counts, pa.int32()),
        }
        store.replace("lanes", store.spark.createDataFrame(pa.table(plan)).coalesce(1))
    return dict(store.read("lanes").collect())


def fold_by_shard(
    entries: DataFrame,
    shard_counts: dict[str, int],
    fold: Fold,
    output_schema: str | StructType,
    groups: int | None = None,
) -> DataFrame:
    """Run `fold_by_key` with separate state for each shard of a key.

    An entry's bigint `slot` determines its shard. Each partition also replicates the entry with the
    highest non-null `rank` per slot to the key's other shards, which need only that one. Entries
    reach the fold with their `key`, `lane` (the shard index) and `own` (false for replicas).
    """
    num_shards = lit(1)
    for count in set(shard_counts.values()):
        keys = [
            key for key, shard_count in shard_counts.items() if shard_count == count
        ]
        num_shards = when(col("key").isin(keys), count).otherwise(num_shards)
    sharded = entries.select("key", "slot", "rank", "entry", num_shards.alias("lanes"))
    sharded = sharded.withColumn("own", lit(True))
    if shard_counts:
        sharded = sharded.mapInArrow(_with_shard_markers, sharded.schema)

    owner_shard = pmod(F.hash("slot"), "lanes")
    other_shards = array_remove(sequence(lit(0), col("lanes") - 1), owner_shard)
    shard = explode(when(col("own"), array(owner_shard)).otherwise(other_shards))
    metadata_json = to_lossless_json(struct("key", "lane", "own"))
    routed = sharded.withColumn("lane", shard).select(
        concat_ws(" ", "lane", "key").alias("key"),
        format_string("[%s,%s]", metadata_json, "entry").alias("entry"),
    )

    def fold_shard(
        state: dict | None, pairs: Iterator[list], group: GroupState
    ) -> tuple:
        return fold(state, (entry | metadata for metadata, entry in pairs), group)

    return fold_by_key(routed, fold_shard, output_schema, groups=groups)


def _update_key_state(
    fold: Fold, frames: Iterator[pd.DataFrame], group: GroupState
) -> list[dict]:
    old_json = group.get[0] if group.exists else "null"
    entries = (json.loads(payload) for frame in frames for payload in frame["entry"])
    state, rows = fold(json.loads(old_json), entries, group)
    if (new_json := _compact_json(state)) != old_json:
        group.update((new_json,))
    return rows


def _update_group_state(
    fold: Fold, frames: Iterator[pd.DataFrame], group: GroupState
) -> list[dict]:
    """Fold keys with new entries or expired timers. The earliest timer sets the group timeout."""
    stored_state = group.get if group.exists else ({}, {})
    states, timers = map(dict, stored_state)
    pending = {
        key: []
        for key, timeout_ms in timers.items()
        if timeout_ms < group.getCurrentWatermarkMs()
    }
    for frame in frames:
        for key, payload in zip(frame["key"].tolist(), frame["entry"].tolist()):
            pending.setdefault(key, []).append(payload)

    rows = []
    for key, payloads in pending.items():
        timers.pop(key, None)
        state = json.loads(states.get(key, "null"))
        state, key_rows = fold(
            state, _drain_entries(payloads), _KeyTimer(key, timers, group)
        )
        states[key] = _compact_json(state)
        rows += key_rows
    if (states, timers) != stored_state:
        group.update((states, timers))
    if timers:
        group.setTimeoutTimestamp(min(timers.values()))
    return rows


def _drain_entries(payloads: list[str]) -> Iterator[dict]:
    """Parse entries in order, draining the list to avoid holding a hot key's data in memory twice."""
    payloads.reverse()
    while payloads:
        chunk = [payloads.pop() for _ in range(min(len(payloads), _ENTRIES_PER_PARSE))]
        yield from json.loads(f"[{','.join(chunk)}]")


class _KeyTimer(NamedTuple):
    """Per-key timer proxy for a `GroupState` shared by multiple keys."""

    key: str
    timers: dict[str, int]
    group: GroupState

    def getCurrentWatermarkMs(self) -> int:
        return self.group.getCurrentWatermarkMs()

    def setTimeoutTimestamp(self, timeout_ms: int) -> None:
        self.timers[self.key] = timeout_ms


def _with_shard_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition, then a copy of the top-ranked entry per slot of each sharded key."""
    top_ranked = []
    for batch in batches:
        yield batch
        ranked = pa.table(batch).filter(
            (pc.field("lanes") > 1) & pc.field("rank").is_valid()
        )
        top_ranked = [_max_rank_per_slot(pa.concat_tables([*top_ranked, ranked]))]
    for markers in top_ranked:
        own_idx = markers.schema.get_field_index("own")
        yield from markers.set_column(
            own_idx, markers.field(own_idx), pc.invert(markers[own_idx])
        ).to_batches()


def _max_rank_per_slot(table: pa.Table) -> pa.Table:
    order = pc.sort_indices(table, [("rank", "descending")]).to_numpy()
    indexed = (
        table.select(["key", "slot"])
        .take(order)
        .append_column("at", [np.arange(len(table))])
    )
    first_indices = indexed.group_by(["key", "slot"], use_threads=False).aggregate(
        [("at", "min")]
    )
    return table.take(order[first_indices["at_min"].to_numpy()])
