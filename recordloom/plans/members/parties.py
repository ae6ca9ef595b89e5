"""Parties: one master record per person, with an unmodified copy of each source record."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    coalesce,
    col,
    desc,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from recordloom.catalog import job
from recordloom.functions.arrays import (
    coalesce_empty,
    collect_ordered_list,
    collect_sorted_set,
)
from recordloom.functions.columns import all_of, to_name_list
from recordloom.functions.text import next_version
from recordloom.functions.times import TimestampLike, at
from recordloom.operators.execution import materialize, union_all
from recordloom.operators.joins import join_dimension
from recordloom.operators.ranking import last_per_key, top_per_key
from recordloom.plans.entities import read_latest
from recordloom.plans.members.profiles import ADDRESS_FIELDS, addresses
from recordloom.plans.periods import NOW
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

SEED_SYSTEM = "provider_info"
ATTACHED_SYSTEMS = ("claim_customers", "rx_customers")
SYSTEMS = (SEED_SYSTEM, *ATTACHED_SYSTEMS)
NAME_COLUMNS = ["last_name", "first_name"]

# The master record fields for which each attached system is the source of truth.
PROMOTED_FIELDS = {
    "claim_customers": ("is_active",),
    "rx_customers": ("title", "suffix"),
}
CLAIM_LISTS = {"claim_customers": "medical_claims", "rx_customers": "rx_claims"}


def seed_parties(
    members: DataFrame, now: TimestampLike, system: str = SEED_SYSTEM
) -> DataFrame:
    """Create a party for each record in the given source system."""
    record = struct(*members.columns)
    source_records = [when(lit(name == system), record).alias(name) for name in SYSTEMS]
    return members.filter(col("source_system") == system).select(
        col("id").alias("party_id"),
        "first_name",
        "last_name",
        "birth_date",
        "gender",
        "phone",
        "email",
        addresses().alias("addresses"),
        struct(*source_records).alias("sources"),
        array(_history_entry(system, "load", now)).alias("history"),
        lit("1.0").alias("party_version"),
    )


def attach_source_records(
    parties: DataFrame, members: DataFrame, systems: Sequence[str], now: TimestampLike
) -> DataFrame:
    """Attach each system's latest record per name to the lowest `party_id` with that exact name.

    Both sides are aggregated to one row per name before the join, so duplicate names cause no
    fan-out. A record that is already attached adds no history entry.
    """
    if not systems:
        return parties
    record = struct(*members.columns)
    source_system = col("source_system")
    latest_exprs = [
        max_by(record, when(source_system == s, col("id"))).alias(s) for s in systems
    ]
    latest_records = (
        members.filter(source_system.isin(*systems))
        .groupBy(*NAME_COLUMNS)
        .agg(*latest_exprs)
    )
    target_parties = parties.groupBy(*NAME_COLUMNS).agg(
        F.min("party_id").alias("party_id")
    )
    updated_parties = parties.join(
        target_parties.join(latest_records, NAME_COLUMNS).drop(*NAME_COLUMNS),
        "party_id",
        "left",
    )
    for system in systems:
        incoming = col(system)
        existing = col("sources")[system]
        has_changed = incoming.isNotNull() & ~incoming.eqNullSafe(existing)
        updated_parties = updated_parties.withColumns(
            {
                "sources": col("sources").withField(
                    system, coalesce(incoming, existing)
                ),
                "history": _append_history_when(has_changed, system, "load", now),
            }
        )
    return updated_parties.drop(*systems)


def get_unmatched_records(
    parties: DataFrame, members: DataFrame, system: str
) -> DataFrame:
    """Return the records from `system` that match no party by name."""
    records = members.filter(col("source_system") == system)
    return join_dimension(
        records,
        parties.select(*NAME_COLUMNS).distinct(),
        NAME_COLUMNS,
        spread_by="id",
        how="left_anti",
    )


def promote_source_fields(
    parties: DataFrame, system: str, fields: Sequence[str], now: TimestampLike
) -> DataFrame:
    """Copy source record fields, including nulls, to the master record and bump its version.

    A party is unchanged if it has no record from `system`, or if it was already promoted from
    that system and the values still match.
    """
    source_record = col("sources")[system]
    current_values = {
        name: col(name) if name in parties.columns else lit(None) for name in fields
    }
    is_unchanged = all_of(
        source_record[name].eqNullSafe(value) for name, value in current_values.items()
    )
    already_promoted = (
        array_contains(_systems_in_history("promotion"), system) & is_unchanged
    )
    should_promote = col("is_due")
    version = col("party_version")

    updates = {
        name: when(should_promote, source_record[name]).otherwise(value)
        for name, value in current_values.items()
    }
    updates["party_version"] = when(should_promote, next_version(version)).otherwise(
        version
    )
    updates["history"] = _append_history_when(should_promote, system, "promotion", now)
    flagged_parties = parties.withColumn(
        "is_due", source_record.isNotNull() & ~already_promoted
    )
    return flagged_parties.withColumns(updates).drop("is_due")


def fill_null_master_fields(parties: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Fill null master fields with the first non-null value from the source records."""
    return parties.withColumns(
        {
            field: coalesce(field, *[f"sources.{system}.{field}" for system in SYSTEMS])
            for field in fields
        }
    )


@job
def party_single_view(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    systems: str | Sequence[str] = SYSTEMS,
    insert_unmatched: bool = False,
    now: TimestampLike = NOW,
) -> DataFrame:
    """Merge customers from multiple source systems into `parties`, one master record per person.

    If `systems` includes the seed system, the table is fully rebuilt; otherwise the stored
    parties are updated incrementally. Records that match no party are written to
    `unmatched_<system>`. With `insert_unmatched`, the latest unmatched record per name is also
    inserted as a new party.
    """
    store = Store(spark, output)
    members = read_table(spark, source, "members")
    systems = to_name_list(systems)
    if not set(systems) <= set(SYSTEMS):
        raise ValueError(f"systems must be among {SYSTEMS}")
    parties = (
        seed_parties(members, now) if SEED_SYSTEM in systems else store.read("parties")
    )
    systems_to_attach = [system for system in systems if system != SEED_SYSTEM]

    tables = {}
    for system in systems_to_attach:
        unmatched_records = tables[f"unmatched_{system}"] = get_unmatched_records(
            parties, members, system
        )
        if insert_unmatched:
            parties = parties.union(
                seed_parties(
                    last_per_key(unmatched_records, NAME_COLUMNS, "id"), now, system
                )
            )
    tables["parties"] = attach_source_records(parties, members, systems_to_attach, now)
    return store.replace_all(tables)["parties"].select(
        "party_id",
        "first_name",
        "last_name",
        "birth_date",
        "addresses",
        col("sources.claim_customers.id").alias("claim_source_id"),
        col("sources.rx_customers.id").alias("rx_source_id"),
        _systems_in_history("load").alias("history_sources"),
        "party_version",
    )


@job
def party_field_promotion(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    promotions: Mapping[str, Sequence[str]] = PROMOTED_FIELDS,
    gaps: Sequence[str] = ("phone", "email", "birth_date"),
    now: TimestampLike = NOW,
) -> DataFrame:
    """Promote source fields to the master records in `parties`, and fill nulls in `gaps` columns."""
    store = Store(spark, output)
    parties = _build_updated_parties(store, source, now)
    for system, fields in promotions.items():
        parties = promote_source_fields(parties, system, fields, now)
    promoted_fields = [field for fields in promotions.values() for field in fields]
    return store.replace("parties", fill_null_master_fields(parties, gaps)).select(
        "party_id",
        *dict.fromkeys([*promoted_fields, *gaps]),
        "party_version",
        _systems_in_history("promotion").alias("promoted_from"),
    )


@job
def party_recent_claims(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    limit: int = 10,
    now: TimestampLike = NOW,
) -> DataFrame:
    """Attach each person's most recent medical and pharmacy claims to `parties`, and return them.

    All claims are written to `party_claims`, tagged with the source systems that contain their
    patient.
    """
    store = Store(spark, output)
    patients = (
        read_table(spark, source, "members")
        .filter(col("source_system").isin(*CLAIM_LISTS))
        .groupBy(col("member_id").alias("patient_id"))
        .agg(collect_sorted_set("source_system").alias("source_systems"))
    )
    tagged_claims = join_dimension(
        read_latest(spark, source, "claims"),
        patients,
        "patient_id",
        spread_by="id",
        sample_from=read_table(spark, source, "claims"),
    ).withColumn("source_systems", coalesce_empty("source_systems"))
    parties = materialize(_build_updated_parties(store, source, now))
    with store.transaction():
        claims = store.replace("party_claims", tagged_claims)
        parties = store.replace(
            "parties", _with_recent_claims(parties, claims, limit, now)
        )
    return (
        parties.unpivot("party_id", list(CLAIM_LISTS.values()), "claim_list", "claims")
        .select("party_id", "claim_list", posexplode("claims").alias("index", "claim"))
        .selectExpr("party_id", "claim_list", "index + 1 AS recency", "claim.*")
    )


@job
def party_address_book(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    now: TimestampLike = NOW,
) -> DataFrame:
    """List each party's addresses from all source systems, with the source record of each."""
    source_records = array_compact(array(*[f"sources.{system}" for system in SYSTEMS]))
    return (
        _build_updated_parties(Store(spark, output), source, now)
        .select("party_id", inline(source_records))
        .select(
            "party_id",
            "source_system",
            col("id").alias("source_id"),
            inline(addresses()),
        )
        .dropna(how="all", subset=list(ADDRESS_FIELDS))
    )


def _with_recent_claims(
    parties: DataFrame, claims: DataFrame, limit: int, now: TimestampLike
) -> DataFrame:
    claim_summary = struct("claim_id", "created_at", "claim_status")
    recent_claims = (
        top_per_key(
            claims, "patient_id", [desc("created_at"), desc("id")], limit, "recency"
        )
        .groupBy("patient_id")
        .agg(collect_ordered_list(claim_summary, "recency").alias("recent"))
    )
    updated_parties = parties
    for system, claims_column in CLAIM_LISTS.items():
        patient_id = col("sources")[system]["member_id"]
        existing_claims = (
            coalesce_empty(claims_column)
            if claims_column in parties.columns
            else array()
        )
        updates = {
            claims_column: coalesce_empty("recent"),
            "history": _append_history_when(
                coalesce_empty("recent") != existing_claims, system, "claims", now
            ),
        }
        updated_parties = join_dimension(
            updated_parties.withColumn("patient_id", patient_id),
            recent_claims,
            "patient_id",
            spread_by="party_id",
            sample_from=parties.select(patient_id.alias("patient_id")),
        )
        updated_parties = updated_parties.withColumns(updates).drop(
            "patient_id", "recent"
        )
    return updated_parties


def _build_updated_parties(store: Store, source: str, now: TimestampLike) -> DataFrame:
    """Union stored and newly seeded parties, then attach the latest source records by name."""
    members = read_table(store.spark, source, "members")
    parties = seed_parties(members, now)
    if store.has("parties"):
        stored_parties = store.read("parties")
        parties = union_all(
            [stored_parties, parties.join(stored_parties, "party_id", "left_anti")]
        )
    return attach_source_records(parties, members, ATTACHED_SYSTEMS, now)


def _history_entry(system: str, action: str, now: TimestampLike) -> Column:
    return struct(
        lit(system).alias("system"),
        lit(action).alias("action"),
        at(now).alias("changed_at"),
    )


def _append_history_when(
    condition: Column, system: str, action: str, now: TimestampLike
) -> Column:
    updated_history = array_append("history", _history_entry(system, action, now))
    return when(condition, updated_history).otherwise(col("history"))


def _systems_in_history(action: str) -> Column:
    return F.filter("history", lambda entry: entry["action"] == action)["system"]
