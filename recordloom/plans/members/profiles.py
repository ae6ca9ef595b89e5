"""Member-level jobs for profiles, addresses, names and ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode_outer,
    expr,
    get,
    lit,
    size,
    struct,
    substr,
    transform,
    when,
)

from recordloom.catalog import job
from recordloom.functions import parsing
from recordloom.functions.arrays import matching_labels
from recordloom.functions.columns import coalesce_zero
from recordloom.functions.search import has_any_word
from recordloom.functions.times import TimestampLike, at, years_crossed
from recordloom.operators.joins import join_dimension
from recordloom.operators.nesting import embed_many, embed_one
from recordloom.plans.entities import read_latest
from recordloom.plans.periods import NOW
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

ADDRESS_PREFIXES = ("address1_", "address2_")
ADDRESS_FIELDS = ("type", "street", "city", "state", "zipcode")
CLAIM_SUMMARY = (
    "claim_id",
    "claim_type",
    "claim_status",
    "service_end_date",
    "attending_provider_id",
    "place_of_service",
)


def addresses() -> Column:
    """Combine a member's prefixed address columns into an array of structs, preserving nulls."""
    return array(
        *[
            expr(
                f"struct({', '.join(f'{prefix}{name} AS {name}' for name in ADDRESS_FIELDS)})"
            )
            for prefix in ADDRESS_PREFIXES
        ]
    )


def known_addresses() -> Column:
    """Return the `addresses` with any non-null field, each with its 1-based position as `nbr`."""
    numbered_addresses = transform(
        addresses(), lambda address, index: address.withField("nbr", index + 1)
    )
    return F.filter(
        numbered_addresses,
        lambda address: coalesce(
            *[address[field] for field in ADDRESS_FIELDS]
        ).isNotNull(),
    )


def member_profiles(
    spark: SparkSession, source: str, claims_per_page: int | None
) -> DataFrame:
    """Build member profiles with claim summaries and the provider embedded in place of its id."""
    members = embed_one(
        read_latest(spark, source, "members"),
        read_table(spark, source, "providers"),
        "primary_provider",
        key="primary_provider_id",
        related_key="provider_id",
        fields=[
            "provider_id",
            "npi",
            "first_name",
            "last_name",
            "birth_date",
            "gender",
        ],
        spread_by="id",
        sample_from=read_table(spark, source, "members"),
    ).withColumn(
        "primary_provider_id", expr("nvl2(primary_provider, NULL, primary_provider_id)")
    )
    profiles = embed_many(
        members,
        read_latest(spark, source, "claims"),
        "claim_summaries",
        key="member_id",
        child_key="patient_id",
        item=struct(*CLAIM_SUMMARY),
        order="claim_id",
        page_size=claims_per_page,
    )
    page_columns = [col("page_nbr").cast("int")] if claims_per_page else []
    provider_columns = ["primary_provider_id", "primary_provider"]
    return profiles.select(
        "member_id", *page_columns, *provider_columns, "claim_summaries"
    )


@job
def member_profile_embed(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    claims_per_page: int | None = None,
) -> DataFrame:
    """Write `member_profiles` with claim summaries and the provider embedded in place of its id.

    If `claims_per_page` is set, members with more claims than that are paginated across rows.
    """
    profiles = member_profiles(spark, source, claims_per_page)
    return Store(spark, output).replace("member_profiles", profiles)


@job
def member_profile_pages(
    spark: SparkSession, source: str, *, output: str | None = None, page_size: int = 50
) -> DataFrame:
    """Write `profile_pages`: member profiles paginated to at most `page_size` claims per row.

    Every page repeats the provider. A member without claims has one page, with an empty list.
    """
    return Store(spark, output).replace(
        "profile_pages", member_profiles(spark, source, page_size)
    )


@job
def member_primary_providers(spark: SparkSession, source: str) -> DataFrame:
    """Inner join members to their primary provider, adding the provider's name and specialties."""
    providers = read_table(spark, source, "providers").selectExpr(
        "provider_id AS primary_provider_id",
        "npi",
        "last_name AS provider_last_name",
        "specialties",
    )
    members = read_latest(spark, source, "members")
    return join_dimension(
        members.select("member_id", "first_name", "last_name", "primary_provider_id"),
        providers,
        "primary_provider_id",
        spread_by="member_id",
        how="inner",
        sample_from=read_table(spark, source, "members"),
    )


@job
def member_address_listing(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per member address; a member with none gets a row with `address_nbr` 0."""
    return (
        read_latest(spark, source, "members")
        .withColumn("address", explode_outer(known_addresses()))
        .selectExpr(
            "member_id",
            "coalesce(address.nbr, 0) AS address_nbr",
            "first_name",
            "last_name",
            "address.type AS address_type",
            "address.city",
            "address.state AS state_code",
            "address.zipcode",
        )
    )


@job
def member_name_age_stats(
    spark: SparkSession,
    source: str,
    *,
    prefixes: Sequence[str] = ("Ho", "Ma", "Dr", "Fl", "Br", "La", "Bl", "Jo"),
    now: TimestampLike = NOW,
) -> DataFrame:
    """Compute the member count and average age per last name starting with any of `prefixes`."""
    last_name = col("last_name")
    first_matching_prefix = get(
        matching_labels({prefix: last_name.startswith(prefix) for prefix in prefixes}),
        0,
    )
    return (
        read_latest(spark, source, "members")
        .withColumn("name_prefix", first_matching_prefix)
        .filter("name_prefix IS NOT NULL")
        .groupBy("last_name", "name_prefix")
        .agg(
            count("*").alias("member_count"),
            avg(years_crossed("birth_date", at(now))).alias("avg_age"),
        )
    )


@job
def member_person_search(
    spark: SparkSession,
    source: str,
    *,
    last_name: str | None = "marrowen",
    birth_date: str | None = "1980-01-01",
    first_name: str | None = "tavi",
    zipcode: str | None = "00417",
) -> DataFrame:
    """Find member records that match any search criterion, scoring one point per match."""
    zipcodes = array(*[f"{prefix}zipcode" for prefix in ADDRESS_PREFIXES])
    predicates = {
        "last_name": has_any_word("last_name", last_name or ""),
        "birth_date": col("birth_date") == lit(birth_date).cast("date"),
        "first_name": has_any_word("first_name", first_name or ""),
        "zipcode": array_contains(zipcodes, lit(zipcode).cast("string")),
    }
    return (
        read_table(spark, source, "members")
        .withColumn("matched", matching_labels(predicates))
        .select("id", "member_id", size("matched").alias("score"), "matched")
        .filter("score > 0")
    )


@job
def member_id_rekey(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    prefix: str = "M-",
    lower_by: int = 50,
) -> DataFrame:
    """Decrement the numeric part of member ids, write `members`, and count claims per old id."""
    old_id = col("member_id")
    new_number = parsing.key_number(substr(old_id, lit(len(prefix) + 1))) - lower_by
    new_id = when(
        old_id.startswith(prefix) & (new_number >= 0),
        concat(lit(prefix), new_number.cast("string")),
    )
    members = read_table(spark, source, "members").withColumns(
        {"member_id": new_id.otherwise(old_id), "old_member_id": old_id}
    )
    written_members = Store(spark, output).replace("members", members)
    id_mapping = written_members.select("id", "old_member_id", "member_id")
    claim_counts = (
        read_table(spark, source, "claims")
        .groupBy(col("patient_id").alias("old_member_id"))
        .agg(count_distinct("claim_id").alias("claim_count"))
    )
    return (
        join_dimension(id_mapping, claim_counts, "old_member_id", spread_by="id")
        .withColumnRenamed("member_id", "new_member_id")
        .withColumn("claim_count", coalesce_zero("claim_count"))
    )
