"""Convert claims between relational tables and nested documents."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit, struct, when

from recordloom.catalog import job
from recordloom.functions.arrays import coalesce_empty
from recordloom.functions.columns import any_of, to_name_list
from recordloom.operators.execution import materialize, union_all
from recordloom.operators.nesting import (
    booleans_as_flags,
    explode_children,
    embed_many,
    embed_one,
    flags_as_booleans,
    nested_columns,
)
from recordloom.plans.entities import read_latest, read_latest_claim_lines
from recordloom.plans.members.profiles import known_addresses
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table


class EmbedSpec(NamedTuple):
    """Settings for embedding `fields` from `table` in a claim as the struct column `name`.

    The join keys are `key` on the claim and `related_key` on `table`.
    """

    name: str
    table: str
    key: str
    related_key: str
    fields: Sequence[str]


CLAIM_ARRAYS = ("diagnosis_codes", "notes", "payments")
_PERSON = ("last_name", "first_name", "birth_date", "gender")
EMBED_SPECS = (
    EmbedSpec(
        "attending_provider",
        "providers",
        "attending_provider_id",
        "provider_id",
        (*_PERSON, "npi"),
    ),
    EmbedSpec(
        "patient_member", "members", "patient_id", "member_id", (*_PERSON, "phone")
    ),
)

# Map flat parent tables to nested tables, and child tables to (parent table, nested column).
PARENT_TABLES = {"claim": "claims", "claim_claimline": "claim_lines"}
CHILD_TABLES = {
    "claim_diagnosiscode": ("claim", "diagnosis_codes"),
    "claim_notes": ("claim", "notes"),
    "claim_payment": ("claim", "payments"),
    "claim_claimline_diagnosiscodes": ("claim_claimline", "diagnosis_codes"),
    "claim_claimline_payment": ("claim_claimline", "payment"),
}


def assemble_claims(
    claims: DataFrame,
    lines: DataFrame,
    members: DataFrame,
    lines_per_page: int | None = None,
) -> DataFrame:
    """Build one document per claim, embedding its patient and its lines in load order.

    Null arrays are replaced with empty arrays.
    """
    array_cols = [coalesce_empty(name).alias(name) for name in CLAIM_ARRAYS]
    headers = claims.select("claim_id", "patient_id", "claim_status", *array_cols)
    line_struct = struct(
        "claimline_id",
        "procedure_code",
        "quantity",
        coalesce_empty("diagnosis_codes").alias("diagnosis_codes"),
        "payment",
    )
    # Join the patient first to avoid reshuffling the lines, which make up most of a document.
    with_patient = embed_one(
        headers,
        members,
        "member_detail",
        key="patient_id",
        related_key="member_id",
        fields=["member_id", "first_name", "last_name", "birth_date"],
        spread_by="claim_id",
    )
    documents = embed_many(
        with_patient,
        lines,
        "claim_lines",
        key="claim_id",
        child_key="claim_id",
        item=line_struct,
        order="id",
        page_size=lines_per_page,
    )
    page_cols = ["page_nbr"] if lines_per_page else []
    return documents.select(
        "claim_id",
        *page_cols,
        "claim_status",
        *CLAIM_ARRAYS,
        "claim_lines",
        "member_detail",
    )


@job
def claim_document_build(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    lines_per_page: int | None = None,
) -> DataFrame:
    """Assemble claims with their lines and patients into the `claim_documents` table.

    If `lines_per_page` is set, claims that exceed it are paginated across multiple rows.
    """
    input_dfs = (
        read_latest(spark, source, table)
        for table in ("claims", "claim_lines", "members")
    )
    return Store(spark, output).replace(
        "claim_documents", assemble_claims(*input_dfs, lines_per_page)
    )


@job
def claim_detail_lookup(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    claim_ids: str | Sequence[str] | None = None,
    lines_per_page: int = 1_000,
) -> DataFrame:
    """Write selected claims to `claim_details` with all fields, lines, patient and addresses.

    `claim_ids` defaults to all claims with at least one update. Only the selected claims, their
    lines and their patients are shuffled. Claims that exceed `lines_per_page` are paginated across
    multiple rows, numbered by `page_nbr`.
    """
    if claim_ids is None:
        claim_filter = (
            read_table(spark, source, "claim_updates").select("claim_id").distinct()
        )
    else:
        claim_filter = col("claim_id").isin(to_name_list(claim_ids))
    claims = materialize(read_latest(spark, source, "claims", claim_filter))
    lines = read_latest_claim_lines(spark, source, claims)
    with_patient = embed_one(
        claims.withColumns({name: coalesce_empty(name) for name in CLAIM_ARRAYS}),
        read_latest(spark, source, "members", claims.select("patient_id").distinct()),
        "patient",
        key="patient_id",
        related_key="member_id",
        fields=[
            "member_id",
            *_PERSON,
            "phone",
            "email",
            known_addresses().alias("addresses"),
        ],
        spread_by="claim_id",
    )
    line_struct = struct(*lines.drop("id", "claim_id").columns)
    documents = embed_many(
        with_patient.drop("id"),
        lines.withColumn("diagnosis_codes", coalesce_empty("diagnosis_codes")),
        "claim_lines",
        key="claim_id",
        child_key="claim_id",
        item=line_struct,
        order="id",
        page_size=lines_per_page,
    )
    return Store(spark, output).replace("claim_details", documents)


@job
def claim_thumbnail_embed(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    thumbnails: Sequence[EmbedSpec] = EMBED_SPECS,
) -> DataFrame:
    """Denormalize selected provider and patient fields onto `claims` to avoid joins on read."""
    thumbnails = [EmbedSpec(*spec) for spec in thumbnails]
    claims = enriched = read_table(spark, source, "claims")
    for name, table, key, related_key, fields in thumbnails:
        enriched = embed_one(
            enriched.drop(name),
            read_latest(spark, source, table),
            name,
            key=key,
            related_key=related_key,
            fields=fields,
            spread_by="id",
            sample_from=claims,
        )
    written = Store(spark, output).replace("claims", enriched)
    return written.select("id", "claim_id", *[spec.name for spec in thumbnails])


@job
def claim_table_shred(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Flatten nested claims and lines into relational tables and return all child rows."""
    parents = {
        flat_name: read_table(spark, source, nested_name)
        for flat_name, nested_name in PARENT_TABLES.items()
    }
    foreign_keys = [col("id").alias("parent_id"), "claim_id"]
    tables = {
        name: booleans_as_flags(df.drop(*nested_columns(df)))
        for name, df in parents.items()
    }
    for name, (parent, column) in CHILD_TABLES.items():
        tables[name] = explode_children(parents[parent], column, foreign_keys)
    written = Store(spark, output).replace_all(tables)

    child_rows = union_all(
        written[name]
        .withColumnRenamed(column, "text_value")
        .withColumn("child_table", lit(name))
        for name, (_, column) in CHILD_TABLES.items()
    )
    return child_rows.select(
        "child_table",
        "parent_id",
        "child_nbr",
        "claim_id",
        "text_value",
        "paid_amount",
        "patient_paid_amount",
    )


@job
def claim_table_nest(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild nested `claims` and `claim_lines` from relational claim tables.

    This reverses `claim_table_shred` and expects its output tables as the source. Output arrays
    are never null, and a child row whose values are all null becomes a null element.
    """
    parents = {
        flat_name: read_table(spark, source, flat_name) for flat_name in PARENT_TABLES
    }
    parents["claim"] = flags_as_booleans(parents["claim"], "prior_authorization")
    for name, (parent, column) in CHILD_TABLES.items():
        children = read_table(spark, source, name)
        fields = children.drop("parent_id", "claim_id", "child_nbr").columns
        has_value = any_of(map(isnotnull, fields))
        parents[parent] = embed_many(
            parents[parent],
            children,
            column,
            key="id",
            child_key="parent_id",
            item=column if fields == [column] else when(has_value, struct(*fields)),
            order="child_nbr",
        )
    parents["claim_claimline"] = parents["claim_claimline"].withColumn(
        "payment", get("payment", 0)
    )
    nested_tables = {PARENT_TABLES[flat_name]: df for flat_name, df in parents.items()}
    return Store(spark, output).replace_all(nested_tables)["claims"]
