"""Claim update timelines and status history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from recordloom.catalog import job
from recordloom.functions.arrays import collect_sorted_set
from recordloom.functions.columns import coalesce_unknown, lookup_code
from recordloom.operators.execution import materialize
from recordloom.operators.ordering import number_rows
from recordloom.sources.tables import read_table

# Display name for each claim status code.
STATUS_NAMES = {
    "500": "submitted",
    "600": "adjudicating",
    "700": "preliminary-approval",
    "701": "information-requested",
    "720": "type_change",
    "721": "rejected",
    "727": "deductible-not-met",
    "770": "out-of-network",
    "800": "approved",
}


def read_deduplicated_updates(
    spark: SparkSession, source: str, *fields: str
) -> DataFrame:
    """Read distinct claim updates with their update ID, claim ID, timestamp and given `fields`."""
    updates = read_table(spark, source, "claim_updates")
    return updates.select("update_id", "claim_id", "updated_at", *fields).distinct()


@job
def claim_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Number each claim's updates chronologically and add readable status labels."""
    updates = materialize(
        read_deduplicated_updates(spark, source, "claim_type", "claim_status")
    )
    status_name = coalesce_unknown(lookup_code("claim_status", STATUS_NAMES))
    return number_rows(updates, "claim_id", ["updated_at", "update_id"], "step").select(
        "update_id",
        "claim_id",
        col("step").cast("int").alias("step_nbr"),
        (col("step") == 1).alias("is_header"),
        "updated_at",
        "claim_type",
        concat("claim_status", lit("-"), status_name).alias("status_label"),
    )


@job
def claim_status_sets(spark: SparkSession, source: str) -> DataFrame:
    """Count each claim's updates and collect its distinct statuses, types and sequence IDs."""
    fields_by_alias = {
        "statuses": "claim_status",
        "status_texts": "claim_status_text",
        "claim_types": "claim_type",
        "sequence_ids": "sequence_id",
    }
    return (
        read_deduplicated_updates(spark, source, *fields_by_alias.values())
        .groupBy("claim_id")
        .agg(
            count("*").alias("update_count"),
            *[
                collect_sorted_set(field).alias(name)
                for name, field in fields_by_alias.items()
            ],
            F.max("updated_at").alias("last_updated_at"),
        )
    )
