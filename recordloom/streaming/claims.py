"""Streaming jobs for claim updates, which may arrive duplicated or out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from recordloom.catalog import job
from recordloom.functions.times import format_time
from recordloom.operators.execution import (
    cached,
    materialize,
    materialize_with_metrics,
    union_all,
)
from recordloom.operators.joins import is_hot_key, join_dimension
from recordloom.operators.merging import MergeRule
from recordloom.operators.ordering import with_previous
from recordloom.plans.entities import read_latest
from recordloom.sources.filesystem import Folder, escape_glob
from recordloom.sources.landing import LOSSLESS_CSV
from recordloom.sources.store import Store
from recordloom.sources.tables import stream_table
from recordloom.streaming.keyed_state import plan_key_groups, with_previous_rows
from recordloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_new_rows,
    run_stream,
    with_adjacent_log_rows,
)

# Fields tracked in the claim change history, mapped to their data types.
TRACKED_FIELDS = {
    "sequence_id": "int",
    "claim_status": "string",
    "claim_status_text": "string",
    "claim_status_date": "timestamp_ntz",
    "claim_type": "string",
    "plan_id": "string",
    "subscriber_id": "string",
    "prior_authorization": "boolean",
    "service_facility_id": "string",
    "service_end_date": "timestamp_ntz",
}
NOTIFICATION_SCHEMA = "update_id bigint, claim_id string, member_id string"
CONTACT_PREFERENCE_SCHEMA = "id bigint, member_id string, contact_preference string"
TRACKED_SCHEMA = ", ".join(
    [
        NOTIFICATION_SCHEMA,
        "updated_at timestamp_ntz",
        *map(" ".join, TRACKED_FIELDS.items()),
    ]
)
UPDATE_SCHEMA = f"{TRACKED_SCHEMA}, notes string"

NOTIFICATION_CHANNELS = ("email", "sms", "mail")
MAX_FILES = 10_000


def field_changes(old: Column) -> Column:
    """Return the tracked fields that differ from the struct `old`, with both values as strings."""

    def to_string(value: Column, data_type: str) -> Column:
        return (
            format_time(value) if data_type == "timestamp_ntz" else value.cast("string")
        )

    changes = [
        when(
            ~old[name].eqNullSafe(col(name)),
            struct(
                lit(name).alias("field_name"),
                to_string(old[name], data_type).alias("old_value"),
                to_string(col(name), data_type).alias("new_value"),
            ),
        )
        for name, data_type in TRACKED_FIELDS.items()
    ]
    return array_compact(array(*changes))


def history_entries(
    updates: DataFrame, claims: DataFrame, skewed: bool = True
) -> DataFrame:
    """Diff each `fresh` update, and its immediate successor, against the `claim` as of that update.

    Updates modify only the sequence number, so each entry depends only on the previous update.
    Hot key detection requires extra scans, so it runs only when `skewed` is set.
    """
    skew_sample = updates if skewed else updates.limit(0)
    lagged = with_previous(
        updates,
        "claim_id",
        "update_id",
        ["sequence_id", "fresh"],
        "before",
        skewed=skewed,
    )
    # Prune the struct explicitly; otherwise Spark would shuffle and sort entire claims.
    claims = claims.withColumn(
        "claim", struct(*[f"claim.{name}" for name in TRACKED_FIELDS])
    )
    sequence = expr("nvl2(before, before.sequence_id + 1L, claim.sequence_id)")
    changes = field_changes(col("claim").withField("sequence_id", sequence))
    # All entries of an 'initiating' claim share a null slot, so the merge keeps only the latest.
    slot = expr("if(claim.claim_status_text = 'initiating', NULL, update_id) AS slot")
    return (
        join_dimension(
            lagged,
            claims,
            "claim_id",
            spread_by="update_id",
            how="inner",
            sample_from=skew_sample,
        )
        .filter("fresh OR before.fresh")
        .select("claim_id", slot, "update_id", "updated_at", changes.alias("changes"))
    )


def record_history(store: Store, batch: DataFrame) -> None:
    """Apply a batch of updates. Each originally loaded `claim` is a separate row in the batch."""
    claims = batch.filter("claim IS NOT NULL").select("claim_id", "claim")
    incoming_updates = batch.filter("claim IS NULL").drop("claim")
    updates = with_adjacent_log_rows(
        store,
        "updates",
        incoming_updates,
        ["claim_id"],
        "update_id",
        lit(True),
        append=True,
    )
    per_claim = updates.groupBy("claim_id").agg(
        expr("try_add(max_by(sequence_id, update_id), 1) AS sequence_id"),
        expr("max_by(updated_at, update_id) AS updated_at"),
        expr("count(*) AS _updates"),
    )
    latest, max_count, total = materialize_with_metrics(
        per_claim, "max(_updates)", "sum(_updates)"
    )
    entries = history_entries(
        updates, claims, skewed=is_hot_key(store.spark, max_count or 0, total or 0)
    )
    store.merge(
        "claim_history", entries, MergeRule(["claim_id", "slot"], order=["update_id"])
    )

    base_claims = claims.select("claim.*")
    updated_claims = base_claims.drop("sequence_id", "updated_at").join(
        latest, "claim_id"
    )
    store.merge(
        "claims", updated_claims.select(*base_claims.columns), MergeRule(["claim_id"])
    )


@job
def claim_change_history(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Record and return the field-level differences between each update and its claim.

    The new sequence number and update time are merged into `claims`. History is unbounded, so it is
    stored separately in `claim_history` and committed in the same transaction. Each claim and its
    latest update are kept in Spark's state store, so batches need no lookups in either table.
    """
    store = Store(spark, output)
    if not store.has("claims"):
        null_ts = lit(None).cast("timestamp_ntz")
        store.replace(
            "claims",
            read_latest(spark, source, "claims").withColumn("updated_at", null_ts),
        )
    claims = store.stream_as_replaced("claims").selectExpr(
        "claim_id", "struct(*) AS claim"
    )
    updates = stream_table(
        spark, source, "claim_updates", TRACKED_SCHEMA, pace.files_per_batch
    )
    rank = coalesce("update_id", "claim.id")
    is_claim = isnotnull("claim")

    def process_batch(batch: DataFrame) -> None:
        with cached(batch) as cached_batch:
            record_history(store, cached_batch)

    num_groups = plan_key_groups(store, lambda: store.read("claims"))
    stream = with_previous_rows(
        union_all([updates, claims]), "claim_id", rank, is_claim, num_groups
    )
    run_stream(stream, store, process_batch, pace)
    return (
        store.read("claim_history")
        .select("*", inline("changes"))
        .select(
            "update_id",
            "field_name",
            "claim_id",
            "updated_at",
            "old_value",
            "new_value",
        )
    )


def route_notifications(updates: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each update its member's notification channel or a suppression reason."""
    preferences = members.selectExpr(
        "member_id", "contact_preference AS wish", "true AS known"
    )
    channel = when(col("wish").isin(*NOTIFICATION_CHANNELS), col("wish"))
    reason = (
        when(isnull("known"), "unknown_member")
        .when(col("wish") == "none", "opted_out")
        .when(channel.isNull(), "no_preference")
    )
    return join_dimension(
        updates, preferences, "member_id", spread_by="update_id"
    ).select(
        *updates.columns,
        when(channel.isNull(), "suppressed").otherwise("sent").alias("outcome"),
        channel.alias("channel"),
        reason.alias("reason"),
    )


@job
def claim_notice_suppression(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Route one notice per claim update to `sent` or `suppressed` by current contact preference.

    Members are read as a second stream, with each member's latest preference kept in Spark's state
    store. New member loads therefore take effect without any batch rereading earlier loads.
    """
    store = Store(spark, output)
    updates = stream_table(
        spark, source, "claim_updates", NOTIFICATION_SCHEMA, pace.files_per_batch
    )
    members = stream_table(spark, source, "members", CONTACT_PREFERENCE_SCHEMA)
    # An update leaves its member's preference unchanged, but makes the aggregation emit it.
    preferences = (
        union_all([updates.select("member_id"), members])
        .groupBy("member_id")
        .agg(F.max(struct("id", "contact_preference")).alias("last_load"))
        .filter("last_load.id IS NOT NULL")
        .select("member_id", "last_load.*")
    )

    def process_batch(batch: DataFrame) -> None:
        materialized = materialize(batch)
        batch_updates = materialized.dropna(subset="update_id").select(*updates.columns)
        routed = route_notifications(batch_updates, materialized.dropna(subset="id"))
        notices = append_new_rows(store, "notice_log", routed, "update_id")
        is_sent = col("outcome") == "sent"
        store.append_all(
            {"sent": notices.filter(is_sent), "suppressed": notices.filter(~is_sent)}
        )

    run_stream(union_all([updates, preferences]), store, process_batch, pace)
    return store.read("sent").unionByName(store.read("suppressed"))


@job
def claim_folder_watch(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    processed: str | None = None,
) -> DataFrame:
    """Ingest claim update CSV files into `history` as they arrive in the `source` folder.

    Each file is moved to `processed` (default `<source>-processed`) once its rows are committed.
    Spark's built-in archiving is not used because it misses the files in a run's last batch.
    """
    store = Store(spark, output)
    source_folder = Folder(spark, source)
    processed = processed or f"{source.rstrip('/')}-processed"

    def load_files(files: DataFrame) -> None:
        names = [row.name for row in store.replace("last_files", files).collect()]
        paths = [escape_glob(f"{source}/{name}") for name in names]
        updates = spark.read.options(**LOSSLESS_CSV).csv(
            paths, schema=UPDATE_SCHEMA, mode="FAILFAST"
        )
        append_new_rows(store, "history", updates, "update_id")

    def archive_files() -> None:
        archive_folder = Folder(spark, f"{processed}/batch-{store.last_batch}")
        for row in store.read("last_files").collect():
            source_folder.move(row.name, archive_folder)

    # Stream only the file names so that files with no records are archived too.
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            pathGlobFilter="*.csv", maxFilesPerTrigger=pace.files_per_batch or MAX_FILES
        )
        .load(source)
        .select(substring_index("path", "/", -1).alias("name"))
    )
    run_stream(file_stream, store, load_files, pace, after_commit=archive_files)
    return store.read("history")
