"""Readers for the latest version of each claim, claim line and member.

These tables are append-only, so a business key may reappear with a higher `id`.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from recordloom.operators.execution import materialize
from recordloom.operators.joins import join_dimension
from recordloom.operators.ranking import last_per_key
from recordloom.sources.tables import read_table

# The business key of each append-only table.
BUSINESS_KEYS = {
    "claims": "claim_id",
    "claim_lines": "claimline_id",
    "members": "member_id",
}


def read_latest(
    spark: SparkSession,
    source: str,
    table: str,
    key_filter: DataFrame | Column | None = None,
) -> DataFrame:
    """Read a table, deduplicated to the latest row per business key.

    `key_filter` is a predicate on the business key or a DataFrame of keys to keep. It is applied
    before the deduplication shuffle. Tables not in `BUSINESS_KEYS` are returned unchanged.
    """
    df = read_table(spark, source, table)
    if table not in BUSINESS_KEYS:
        return df
    key = BUSINESS_KEYS[table]
    if isinstance(key_filter, DataFrame):
        df = join_dimension(
            df, key_filter.toDF(key), key, spread_by="id", how="left_semi"
        )
    elif key_filter is not None:
        df = df.filter(key_filter)
    return last_per_key(df, key, "id")


def read_latest_claim_lines(
    spark: SparkSession, source: str, claims: DataFrame
) -> DataFrame:
    """Read the latest lines for the given claims without shuffling unrelated lines.

    A later load may reassign a line to another claim, so every version of the line is checked.
    """
    join_options = {"on": "claim_id", "spread_by": "id", "how": "left_semi"}
    lines = read_table(spark, source, "claim_lines")
    claim_ids = claims.select("claim_id")
    line_ids = materialize(
        join_dimension(lines, claim_ids, **join_options).select("claimline_id")
    )
    return join_dimension(
        read_latest(spark, source, "claim_lines", line_ids), claim_ids, **join_options
    )
