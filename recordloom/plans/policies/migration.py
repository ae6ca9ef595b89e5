"""Migration of policies and products to a versioned model and relational tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, transform
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from recordloom.catalog import job
from recordloom.functions.arrays import coalesce_empty
from recordloom.functions.columns import coalesce_zero
from recordloom.functions.times import TimestampLike, at
from recordloom.operators.execution import materialize, union_all
from recordloom.operators.joins import join_dimension
from recordloom.operators.nesting import booleans_as_flags, shred
from recordloom.operators.ordering import number_rows
from recordloom.plans.periods import NOW
from recordloom.sources.landing import (
    parse_json_records,
    read_landing_lines,
    get_latest_records,
)
from recordloom.sources.store import Store
from recordloom.sources.templates import read_template

FIRST_VERSION = "1.0"

POLICY_SCHEMA = """
    policy_id string, product_id string, policy_type string, expiration_date date, premium double,
    holder struct<member_id: string>, policy_details struct<year: bigint>
"""
PRODUCT_SCHEMA = """
    product_id string, name string, is_active boolean, premium double, remark string,
    coverage array<struct<
        name: string, coverage_type: string,
        limits: array<struct<limit_type: string, limit_value: double>>
    >>
"""


def read_latest_documents(
    spark: SparkSession, source: str, kind: str, schema: str | StructType
) -> DataFrame:
    """Read the landing files for `kind` and return the latest record per `<kind>_id`."""
    return get_latest_records(
        parse_json_records(read_landing_lines(spark, source, kind), schema),
        f"{kind}_id",
    )


def build_initial_version(start: TimestampLike) -> Column:
    """Build the struct for an active initial version with no end date."""
    return struct(
        lit(FIRST_VERSION).alias("version_name"),
        at(start).alias("start_date"),
        lit(None).cast("timestamp_ntz").alias("end_date"),
        lit(True).alias("is_active"),
    )


@job
def policy_coverage_migration(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    now: TimestampLike = NOW,
) -> DataFrame:
    """Add product coverage and a version to each policy, dropping those with no matching product.

    Writes `policies`, the pre-migration snapshot `policies_old`, and versioned `products`.
    """
    products = read_latest_documents(spark, source, "product", PRODUCT_SCHEMA)
    store = Store(spark, output)
    with store.transaction():
        written_tables = store.replace_all(
            {
                "policies_old": read_latest_documents(
                    spark, source, "policy", POLICY_SCHEMA
                ),
                "products": products.withColumn("version", build_initial_version(now)),
            }
        )
        coverage = transform(
            coalesce_empty("coverage"),
            lambda entry: entry.withField("limits", coalesce_empty(entry["limits"])),
        )
        product_coverage = written_tables["products"].select(
            "product_id", coverage.alias("coverage")
        )
        enriched_policies = join_dimension(
            written_tables["policies_old"],
            product_coverage,
            "product_id",
            spread_by="policy_id",
            how="inner",
        )
        store.replace(
            "policies",
            enriched_policies.withColumn("policy_version", lit(FIRST_VERSION)),
        )
    return store.read("policies").selectExpr(
        "policy_id",
        "holder.member_id AS holder_member_id",
        "expiration_date",
        "premium",
        "coverage",
        "policy_version",
    )


@job
def product_version_backfill(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    now: TimestampLike = NOW,
    version_id: str = "PV-5555",
) -> DataFrame:
    """Append an active initial version to `product_versions` for each unversioned product."""
    store = Store(spark, output)
    records = parse_json_records(
        read_landing_lines(spark, source, "product"), "product_id string"
    )
    products = records.select("product_id").dropna().distinct()
    last_id = 0
    if store.has("product_versions"):
        versions = store.read("product_versions")
        products = products.join(versions, "product_id", "left_anti")
        last_id = versions.agg(coalesce_zero(F.max("row_id"))).first()[0]
    new_versions = number_rows(
        materialize(products), [], "product_id", "row_id"
    ).select(
        "product_id",
        (col("row_id") + last_id).alias("row_id"),
        lit(version_id).alias("product_version_id"),
        inline(array(build_initial_version(now))),
    )
    store.append("product_versions", new_versions)
    return store.read("product_versions")


@job
def product_template_shred(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Read products using the template file's schema and write a typed table per nesting level.

    Returns the union of those tables, unpivoted to one row per source row and field.
    """
    template_schema = read_template(spark, source, "product")
    missing_keys = [] if "product_id" in template_schema.names else ["product_id"]
    schema = StructType(
        [*template_schema, *[StructField(n, StringType()) for n in missing_keys]]
    )
    products = materialize(read_latest_documents(spark, source, "product", schema))
    tables = shred(products, "product", col("product_id"))
    tables["product"] = tables["product"].drop(*missing_keys)
    written_tables = Store(spark, output).replace_all(tables)
    return union_all(
        _unpivot_to_cells(name, booleans_as_flags(df))
        for name, df in written_tables.items()
    )


@job
def policy_expiry_rule_counts(
    spark: SparkSession,
    source: str,
    *,
    after: str = "2025-07-01",
    before: str = "2025-08-01",
    year_limits: Sequence[int] = range(2010, 2025, 2),
) -> DataFrame:
    """For each year limit, count the expiring auto policies with an earlier vehicle model year."""
    expiry = col("expiration_date")
    expiring_policies = read_latest_documents(
        spark, source, "policy", POLICY_SCHEMA
    ).filter((col("policy_type") == "auto") & (expiry > after) & (expiry < before))
    counts = [
        struct(
            lit(limit).alias("year_limit"),
            count_if(col("policy_details.year") < limit).alias("policy_count"),
        )
        for limit in year_limits
    ]
    return expiring_policies.agg(array(*counts).alias("counts")).select(
        inline("counts")
    )


def _unpivot_to_cells(table: str, df: DataFrame) -> DataFrame:
    cells = []
    for field in df.drop("row_id", "parent_row_id").schema:
        value, null_value = df[field.name], lit(None)
        is_numeric = isinstance(field.dataType, NumericType)
        text, number = (null_value, value) if is_numeric else (value, null_value)
        cells.append(
            struct(lit(field.name), text.cast("string"), number.cast("double"))
        )
    typed_cells = array(*cells).cast(
        "array<struct<field_name:string, text:string, number:double>>"
    )
    return df.select(
        lit(table).alias("table_name"), "row_id", "parent_row_id", inline(typed_cells)
    ).selectExpr(
        "table_name",
        "row_id",
        "field_name",
        "parent_row_id",
        "text AS text_value",
        "number AS number_value",
    )
