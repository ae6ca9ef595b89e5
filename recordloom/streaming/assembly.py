"""Assemble nested documents from a CDC stream of parent and child rows.

Spark's state store holds the latest version of each parent and child, so children are buffered
until their parent arrives and no batch reads a stored table. The children of a hot parent are
sharded. The parent is replicated to every shard, and each maintains its own part of the document.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from recordloom.catalog import job
from recordloom.functions.times import from_epoch_micros
from recordloom.operators.execution import cached
from recordloom.operators.merging import MergeRule
from recordloom.operators.nesting import embed_many
from recordloom.sources.changes import EVENT_SCHEMA, parse_changed_documents
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table
from recordloom.streaming.changes import read_change_stream
from recordloom.streaming.keyed_state import (
    MAX_SHARDS,
    encode_entry,
    fold_by_shard,
    plan_shards,
)
from recordloom.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# Fields with these suffixes arrive as epoch microseconds; all others are strings.
TIME_SUFFIXES = ("date", "_at")


class AssemblyPlan(NamedTuple):
    """Source namespace and nesting configuration. A row with a non-null `child_key` is a child.

    If `children_per_page` is set, a parent with more children is paginated across multiple rows.
    """

    namespace: str
    parent_key: str
    parent_fields: Sequence[str]
    children: str
    child_key: str
    child_fields: Sequence[str]
    children_per_page: int | None = None


CLAIMS_ASSEMBLY_PLAN = AssemblyPlan(
    namespace="health.claims_raw",
    parent_key="claim_id",
    parent_fields=("patient_id", "claimstatus", "servicefromdate", "modified_at"),
    children="claimlines",
    child_key="claim_claimline_id",
    child_fields=("procedurecode", "quantity", "adjudicationdate"),
)


def extract_raw_rows(events: DataFrame, plan: AssemblyPlan) -> DataFrame:
    """Extract parent and child rows from change events, each with its `seq` and typed fields."""
    columns = dict.fromkeys(
        [plan.parent_key, plan.child_key, *plan.parent_fields, *plan.child_fields]
    )
    time_columns = [name for name in columns if name.endswith(TIME_SUFFIXES)]
    schema = ", ".join(
        f"`{name}` {'bigint' if name in time_columns else 'string'}" for name in columns
    )
    return (
        parse_changed_documents(events, plan.namespace, ["insert", "update"], schema)
        .select("seq", "document.*")
        .filter(isnotnull(plan.parent_key))
        .withColumns({name: from_epoch_micros(name) for name in time_columns})
    )


def assemble_part(
    state: dict | None, entries: Iterator[dict], _
) -> tuple[dict, list[dict]]:
    """Update one shard's state, emitting event statuses and, if it changed, its document part."""
    part = state or {"parent": None, "children": {}, "waiting": []}
    received_seqs, changed = set(), False
    for entry in entries:
        version = [entry["seq"], entry["row"]]
        child_id = entry["child"]
        versions, key = (
            (part, "parent") if child_id is None else (part["children"], child_id)
        )
        if versions.get(key) is None or versions[key][0] < entry["seq"]:
            versions[key], changed = version, True
        if entry["own"]:
            received_seqs.add(entry["seq"])

    pending_seqs = received_seqs.union(part["waiting"])
    has_parent = part["parent"] is not None
    part["waiting"] = [] if has_parent else sorted(pending_seqs)
    status = {
        "seqs": sorted(pending_seqs if has_parent else received_seqs),
        "processed": has_parent,
    }
    result = {"key": entry["key"], "part_nbr": entry["lane"] + 1} | status
    if has_parent and changed:
        children = [row for _, (_, row) in sorted(part["children"].items())]
        result |= {"parent": part["parent"][1], "children": children}
    return part, [result]


def assemble_stream(
    df: DataFrame, plan: AssemblyPlan, shard_counts: dict[str, int]
) -> DataFrame:
    """Apply `assemble_part` per shard to a stream produced by `extract_raw_rows`."""
    child_id = col(plan.child_key)
    is_parent = isnull(plan.child_key)
    entries = df.select(
        col(plan.parent_key).alias("key"),
        when(is_parent, col("seq") % MAX_SHARDS)
        .otherwise(xxhash64(child_id))
        .alias("slot"),
        when(is_parent, col("seq")).alias("rank"),
        encode_entry(
            seq="seq",
            child=child_id,
            row=struct(*df.drop("seq", plan.parent_key).columns),
        ),
    )
    output_schema = (
        DataType.fromDDL(
            "key string, part_nbr int, seqs array<bigint>, processed boolean"
        )
        .add("parent", df.select(*plan.parent_fields).schema)
        .add("children", ArrayType(df.select(child_id, *plan.child_fields).schema))
    )
    return fold_by_shard(entries, shard_counts, assemble_part, output_schema)


def merge_document_parts(parts: DataFrame, plan: AssemblyPlan) -> DataFrame:
    """Merge the parts stored in `documents` into full documents, paginating if configured."""
    key = plan.parent_key
    return embed_many(
        parts.filter("part_nbr = 1").select(key, *plan.parent_fields),
        parts.select(key, inline(plan.children)),
        plan.children,
        key=key,
        child_key=key,
        item=struct(plan.child_key, *plan.child_fields),
        order=plan.child_key,
        page_size=plan.children_per_page,
    )


@job
def claim_cdc_assembly(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    plan: AssemblyPlan = CLAIMS_ASSEMBLY_PLAN,
    hot_parents: Sequence[str] = (),
) -> DataFrame:
    """Assemble claim `documents` from claim and claim line changes arriving in any order.

    `raw_records` tracks whether each event is `processed` or still pending. A document is stored as
    one row, unless its claim is a hot key, in which case each `part_nbr` holds a subset of the
    lines. `hot_parents` lists claims that are expected to become hot keys.
    """
    store, plan = Store(spark, output), AssemblyPlan(*plan)
    read_snapshot = partial(read_table, spark, source, "change_events", EVENT_SCHEMA)
    shard_counts = plan_shards(
        store,
        read_snapshot,
        lambda events: extract_raw_rows(events, plan).select(plan.parent_key),
        hot_parents,
    )
    key = col("key").alias(plan.parent_key)

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as results:
            statuses = results.select(key, explode("seqs").alias("seq"), "processed")
            store.merge("raw_records", statuses, MergeRule([plan.parent_key, "seq"]))
            parts = results.filter("children IS NOT NULL").select(
                key, "part_nbr", "parent.*", col("children").alias(plan.children)
            )
            store.merge("documents", parts, MergeRule([plan.parent_key, "part_nbr"]))

    raw_df = extract_raw_rows(read_change_stream(spark, source, pace), plan)
    run_stream(assemble_stream(raw_df, plan, shard_counts), store, upsert_batch, pace)
    return merge_document_parts(store.read("documents"), plan)
