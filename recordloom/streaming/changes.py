"""Change data capture (CDC) streaming jobs. Events may be duplicated or arrive out of order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, transform, when

from recordloom.catalog import job
from recordloom.functions.json import member_name, object_members
from recordloom.functions.text import collection_name
from recordloom.operators.execution import cached, with_column_evaluated_once
from recordloom.operators.filtering import with_matching_requests
from recordloom.operators.merging import MergeRule
from recordloom.operators.ordering import with_previous
from recordloom.plans.members.parties import PROMOTED_FIELDS
from recordloom.plans.replication.lag import EXCLUDED_NAMESPACES
from recordloom.plans.wellness.activities import (
    ACTIVITY_MERGE_RULE,
    extract_activity_versions,
)
from recordloom.sources.changes import (
    EVENT_SCHEMA,
    WRITE_OPERATIONS,
    parse_changed_documents,
)
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table, stream_table
from recordloom.streaming.keyed_state import plan_key_groups, with_previous_rows
from recordloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_new_rows,
    run_stream,
    with_adjacent_log_rows,
)

DOCUMENT_KEY = ["ns", "document_key"]
CHANGE_MERGE_RULE = MergeRule([*DOCUMENT_KEY, "seq"])
STAMP_OFFSET = 100_000
# Matches log entries that define a document's state: a full document or a delete.
_IS_STATE = "is_delete OR has_document"


def read_change_stream(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    """Read all change events as a stream."""
    return stream_table(
        spark, source, "change_events", EVENT_SCHEMA, pace.files_per_batch
    )


def filter_replicated_events(events: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Keep document writes and deletes outside the excluded namespaces, adding `is_delete`."""
    operation = col("operation_type")
    return events.filter(
        operation.isin(*WRITE_OPERATIONS, "delete")
        & isnotnull("document_key")
        & ~col("ns").isin(list(excluded))
    ).withColumn("is_delete", operation == "delete")


def update_replica(store: Store, events: DataFrame, excluded: Sequence[str]) -> None:
    """Upsert change events into the `replica` table.

    Deletes are kept as `is_delete` tombstones so that a late, older write cannot undo them.
    """
    changes = (
        filter_replicated_events(events, excluded)
        .filter("is_delete OR full_document IS NOT NULL")
        .select(*DOCUMENT_KEY, "full_document", "seq", "cluster_time", "is_delete")
    )
    store.merge("replica", changes, MergeRule(DOCUMENT_KEY, order=["seq"]))


@job
def change_replica_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    excluded: Sequence[str] = EXCLUDED_NAMESPACES,
) -> DataFrame:
    """Sync the `replica` table with the source collections and return its non-deleted documents."""
    store = Store(spark, output)
    events = read_change_stream(spark, source, pace)
    run_stream(
        events, store, lambda batch_df: update_replica(store, batch_df, excluded), pace
    )
    return store.read("replica").filter("NOT is_delete").drop("is_delete")


def log_changes(store: Store, batch_df: DataFrame) -> None:
    """Upsert a batch of entries into `audit_log`, attaching the before image to each delete.

    An already logged delete is recomputed if a late-arriving entry immediately precedes it.
    """
    with cached(batch_df) as df:
        entries = with_adjacent_log_rows(
            store, "audit_log", df, DOCUMENT_KEY, "seq", expr(_IS_STATE)
        )
    lag_columns = ["is_delete", "logged_document", "fresh"]
    before_image = expr(
        "if(NOT before.is_delete, before.logged_document, document_key)"
    )
    deletes = (
        with_previous(
            entries.filter(_IS_STATE), DOCUMENT_KEY, "seq", lag_columns, "before"
        )
        .filter("is_delete AND (fresh OR before.fresh)")
        .withColumn("logged_document", before_image)
    )
    upserts = entries.filter("fresh AND NOT is_delete").unionByName(
        deletes.drop("before")
    )
    store.merge("audit_log", upserts.drop("fresh"), CHANGE_MERGE_RULE)


@job
def change_audit_log(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    excluded: Sequence[str] = EXCLUDED_NAMESPACES,
) -> DataFrame:
    """Log every replicated change in `audit_log`, including the before image of each delete.

    The latest version of each document is kept in Spark's state store, not looked up in the log.
    """
    store = Store(spark, output)
    entries = filter_replicated_events(
        read_change_stream(spark, source, pace), excluded
    ).selectExpr(
        *DOCUMENT_KEY,
        "seq",
        "operation_type",
        "is_delete",
        "full_document IS NOT NULL AS has_document",
        "coalesce(full_document, 'ERROR Missing document') AS logged_document",
    )
    rank = when(expr(_IS_STATE), col("seq"))
    read_snapshot = partial(read_table, spark, source, "change_events", EVENT_SCHEMA)
    entries = with_previous_rows(
        entries, DOCUMENT_KEY, rank, groups=plan_key_groups(store, read_snapshot)
    )
    run_stream(entries, store, lambda batch_df: log_changes(store, batch_df), pace)
    collection = collection_name("ns").alias("collection_name")
    return store.read("audit_log").select(
        "seq", "operation_type", collection, "document_key", "logged_document"
    )


@job
def counter_stamp_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a record into `stamps` for each changed counter document with no `updated` field."""
    store = Store(spark, output)
    schema = "counter bigint, tally bigint, updated variant"
    stamps = (
        parse_changed_documents(
            read_change_stream(spark, source, pace),
            "ops.counters",
            WRITE_OPERATIONS,
            schema,
        )
        .filter("document.counter IS NOT NULL AND document.updated IS NULL")
        .selectExpr(
            "document.counter",
            f"try_add(document.counter, {STAMP_OFFSET}) AS updated_counter",
            f"try_add(document.tally, {STAMP_OFFSET}) AS updated_tally",
            "seq",
        )
    )
    merge_rule = MergeRule(["counter"], order=["seq"], summed=["stamp_count"])

    def upsert_batch(batch_df: DataFrame) -> None:
        new_stamps = append_new_rows(store, "stamp_log", batch_df, "seq")
        store.merge(
            "stamps", new_stamps.selectExpr("*", "1L AS stamp_count"), merge_rule
        )

    run_stream(stamps, store, upsert_batch, pace)
    return store.read("stamps")


def extract_source_updates(events: DataFrame) -> DataFrame:
    """Return one row per party update and affected source `system`, with the new `sources`."""
    sources_ddl = ", ".join(
        f"{system}: struct<{', '.join(f'{field}: string' for field in fields)}>"
        for system, fields in PROMOTED_FIELDS.items()
    )
    keyed_events = events.filter("document_key IS NOT NULL")
    updates = parse_changed_documents(
        keyed_events, "master.party", ["update"], f"sources struct<{sources_ddl}>"
    )
    paths = transform(
        object_members("updated_fields"), lambda member: member_name(member)
    )
    updates = with_column_evaluated_once(updates, "paths", paths)
    system_predicates = {
        system: expr(f"exists(paths, path -> startswith(path, 'sources.{system}.'))")
        for system in PROMOTED_FIELDS
    }
    return with_matching_requests(updates, "system", system_predicates).select(
        "document_key", "seq", "cluster_time", "system", "document.sources"
    )


@job
def party_source_change_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the promoted fields into `parties` when a party's embedded source record changes.

    Each source update is recorded in `party_history`, and every received event in `event_log`.
    """
    store = Store(spark, output)
    merge_rule = MergeRule(
        ["document_key"], summed=["history_entries"], greatest=list(PROMOTED_FIELDS)
    )
    promoted_exprs = [
        f"if(system = '{system}', struct(seq, sources.{system} AS fields), NULL) AS {system}"
        for system in PROMOTED_FIELDS
    ]

    def upsert_batch(batch_df: DataFrame) -> None:
        new_events = append_new_rows(store, "event_log", batch_df, "seq")
        source_updates = store.append(
            "party_history", extract_source_updates(new_events)
        )
        changes = source_updates.selectExpr(
            "document_key", *promoted_exprs, "1L AS history_entries"
        )
        store.merge("parties", changes, merge_rule)

    run_stream(read_change_stream(spark, source, pace), store, upsert_batch, pace)
    fields = [
        f"{system}.fields.{name}"
        for system, names in PROMOTED_FIELDS.items()
        for name in names
    ]
    return store.read("parties").select("document_key", *fields, "history_entries")


@job
def wellness_activity_upsert(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Explode incoming wellness batches and upsert each activity into `activities` by ID."""
    store = Store(spark, output)
    versions = extract_activity_versions(read_change_stream(spark, source, pace))
    run_stream(
        versions,
        store,
        lambda batch_df: store.merge("activities", batch_df, ACTIVITY_MERGE_RULE),
        pace,
    )
    return store.read("activities").drop("position")
