"""Claim reports that span multiple tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from recordloom.catalog import job
from recordloom.functions.columns import any_of, to_name_list, coalesce_unknown
from recordloom.functions.times import TimestampLike, at, days_crossed, years_crossed
from recordloom.operators.execution import materialize, union_all
from recordloom.operators.filtering import query_string_filter, with_matching_requests
from recordloom.operators.integrity import KeyCheck, check_keys
from recordloom.operators.joins import join_dimension
from recordloom.operators.nesting import embed_many
from recordloom.operators.ranking import top_per_key
from recordloom.operators.sampling import sample_fraction
from recordloom.plans.entities import read_latest, read_latest_claim_lines
from recordloom.plans.periods import NOW
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

PROVIDER_ROLES = ("attending", "ordering", "referring", "operating")

STANDARD_REQUESTS = (
    "claim_type=Dental",
    "claim_type=Medical&place_of_service=School",
    "sequence_id=1&claim_status=800",
    "claim_type=dental",
)

KEY_CHECKS = (
    KeyCheck("claims.patient_id", parent="members.member_id"),
    KeyCheck("claims.attending_provider_id", parent="providers.provider_id"),
    KeyCheck("members.primary_provider_id", parent="providers.provider_id"),
    KeyCheck("claim_lines.claim_id", parent="claims.claim_id"),
    KeyCheck("claim_updates.claim_id", parent="claims.claim_id"),
    KeyCheck("claims.claim_id"),
    KeyCheck("claim_lines.claimline_id"),
    KeyCheck("members.member_id"),
)


def claims_with_patient(
    spark: SparkSession, source: str, *fields: str, condition: Column | None = None
) -> DataFrame:
    """Inner join the latest claims to members, adding each of `fields` as `patient_<field>`."""
    patients = read_latest(spark, source, "members").selectExpr(
        "member_id AS patient_id", *[f"{field} AS patient_{field}" for field in fields]
    )
    claims = read_latest(spark, source, "claims")
    raw_claims = read_table(spark, source, "claims")
    if condition is not None:
        claims = claims.filter(condition)
        raw_claims = raw_claims.filter(condition)
    return join_dimension(
        claims,
        patients,
        "patient_id",
        spread_by="id",
        how="inner",
        sample_from=raw_claims,
    )


def with_provider_names(
    df: DataFrame, providers: DataFrame, roles: Sequence[str], sample_from: DataFrame
) -> DataFrame:
    """Add `<role>_last_name` for each role, dropping rows with any unmatched `<role>_provider_id`."""
    for role in roles:
        join_key = f"{role}_provider_id"
        provider_names = providers.selectExpr(
            f"provider_id AS {join_key}", f"last_name AS {role}_last_name"
        )
        df = join_dimension(
            df,
            provider_names,
            join_key,
            spread_by="id",
            how="inner",
            sample_from=sample_from,
        )
    return df


def matching_claims(
    spark: SparkSession, source: str, requests: Sequence[str]
) -> DataFrame:
    """Return one row per `request` and matching claim with a known patient and attending provider.

    Claims are filtered before the joins.
    """
    claims = read_table(spark, source, "claims")
    filters = {
        request: query_string_filter(request, claims.schema) for request in requests
    }
    matches_any_request = any_of(filters.values())
    enriched_claims = with_provider_names(
        claims_with_patient(spark, source, "last_name", condition=matches_any_request),
        read_table(spark, source, "providers"),
        ["attending"],
        sample_from=claims.filter(matches_any_request),
    )
    return with_matching_requests(enriched_claims, "request", filters).select(
        "request", "claim_id", "patient_last_name", "attending_last_name"
    )


@job
def claim_line_star(
    spark: SparkSession, source: str, *, view: str = "claim_line_star"
) -> DataFrame:
    """Join claim lines to their claim, patient and four providers, and register a temp view."""
    lines = read_table(spark, source, "claim_lines")
    header_columns = [
        "claim_status",
        "place_of_service",
        "patient_last_name",
        "patient_birth_date",
    ]
    claims = claims_with_patient(spark, source, "last_name", "birth_date")
    lines_with_providers = with_provider_names(
        lines, read_table(spark, source, "providers"), PROVIDER_ROLES, sample_from=lines
    )
    denormalized_lines = join_dimension(
        lines_with_providers,
        claims.select("claim_id", *header_columns),
        "claim_id",
        spread_by="id",
        how="inner",
        sample_from=lines,
    ).selectExpr(
        "id AS line_id",
        "claim_id",
        "procedure_code",
        *header_columns,
        *[f"{role}_last_name" for role in PROVIDER_ROLES],
    )
    denormalized_lines.createOrReplaceTempView(view)
    return denormalized_lines


@job
def claim_line_listing(spark: SparkSession, source: str) -> DataFrame:
    """List claims with their lines; a claim without lines gets one row with null line columns."""
    claims = read_latest(spark, source, "claims").select(
        "claim_id", "patient_id", "claim_status"
    )
    lines = materialize(
        read_latest(spark, source, "claim_lines").select(
            "claim_id", "claimline_id", "procedure_code", "payment.paid_amount"
        )
    )
    # Use an inner join plus an anti join: an outer join cannot split the lines of a skewed claim.
    claims_with_lines = join_dimension(
        lines, claims, "claim_id", spread_by="claimline_id", how="inner"
    )
    claims_without_lines = claims.join(
        lines.select("claim_id").distinct(), "claim_id", "left_anti"
    )
    return union_all([claims_without_lines, claims_with_lines])


@job
def claim_api_search(
    spark: SparkSession,
    source: str,
    *,
    requests: str | Sequence[str] = STANDARD_REQUESTS,
    limit: int = 200,
) -> DataFrame:
    """Return the match count and first `limit` claims for each `column=value&...` request."""
    matches = materialize(matching_claims(spark, source, to_name_list(requests)))
    match_counts = matches.groupBy("request").agg(count("*").alias("record_count"))
    hits = materialize(top_per_key(matches, "request", ["claim_id"], limit, "hit_nbr"))
    paid_lines = read_latest_claim_lines(spark, source, hits).filter(
        "payment IS NOT NULL"
    )
    return embed_many(
        hits.join(match_counts, "request"),
        paid_lines,
        "claimline_ids",
        key="claim_id",
        child_key="claim_id",
        item="claimline_id",
        order="claimline_id",
    ).selectExpr(
        "request",
        "claim_id",
        "record_count",
        f"record_count > {limit:d} AS too_many",
        "patient_last_name",
        "attending_last_name AS provider_last_name",
        "claimline_ids",
    )


@job
def claim_age_by_place(
    spark: SparkSession,
    source: str,
    *,
    claim_type: str = "Dental",
    now: TimestampLike = NOW,
) -> DataFrame:
    """Compute the average patient age (years) and claim age (days) per place of service."""
    return (
        claims_with_patient(spark, source, "birth_date")
        .filter(col("claim_type") == claim_type)
        .groupBy(coalesce_unknown("place_of_service").alias("place_of_service"))
        .agg(
            count("*").alias("claim_count"),
            avg(years_crossed("patient_birth_date", at(now))).alias("avg_age"),
            avg(days_crossed("service_from_date", at(now))).alias("avg_claim_days"),
        )
    )


@job
def claim_integrity_report(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    checks: Sequence[KeyCheck] = KEY_CHECKS,
) -> DataFrame:
    """Count missing, orphaned and duplicate keys before a migration, and write `offending_keys`."""
    checks = [KeyCheck(*check_args) for check_args in checks]
    table_names = {path.split(".")[0] for check in checks for path in check if path}
    summary, violations = check_keys(
        {name: read_table(spark, source, name) for name in table_names}, checks
    )
    Store(spark, output).replace("offending_keys", violations)
    return summary


@job
def claim_percent_sample(
    spark: SparkSession, source: str, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of claims for auditing."""
    sampled_claims = sample_fraction(
        read_table(spark, source, "claims"), "id", fraction, seed
    )
    return sampled_claims.select("id", "claim_id", "claim_type", "claim_status")
