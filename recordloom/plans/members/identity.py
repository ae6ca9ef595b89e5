"""Identity resolution: clustering records that refer to the same person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    lower,
    posexplode,
    regexp_replace,
    trim,
    when,
)

from recordloom.catalog import job
from recordloom.operators.execution import materialize
from recordloom.operators.graph import connected_components
from recordloom.operators.joins import join_dimension
from recordloom.sources.tables import read_table

# Two records refer to the same person if they match on every field of at least one rule.
MATCH_RULES = (
    ("member_id",),
    ("email",),
    ("phone", "birth_date"),
    ("first_name", "last_name", "birth_date"),
)


def build_identity_edges(members: DataFrame) -> DataFrame:
    """Build `(a, b)` edges connecting the ids of all records that share a match key.

    Each record links to the minimum id for its key, so n matching records produce n - 1 edges
    plus a self-loop.
    """
    normalized_fields = {
        name: lower(trim(name)) for name in ("email", "first_name", "last_name")
    }
    normalized_fields["member_id"] = col("member_id")
    normalized_fields["phone"] = regexp_replace("phone", "[^0-9]", "")
    normalized_fields["birth_date"] = col("birth_date").cast("string")
    match_keys = (
        members.select(
            "id", *[value.alias(name) for name, value in normalized_fields.items()]
        )
        .select(
            "id", posexplode(array(*map(_match_key, MATCH_RULES))).alias("rule", "key")
        )
        .filter("key IS NOT NULL")
    )
    shared_keys = (
        match_keys.groupBy("rule", "key")
        .agg(F.min("id").alias("first_id"), count("*").alias("records"))
        .filter("records > 1")
    )
    edges = join_dimension(
        match_keys, shared_keys, ["rule", "key"], spread_by="id", how="inner"
    )
    return edges.selectExpr("first_id AS a", "id AS b")


@job
def party_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster records from all source systems by person, across name, email and phone changes."""
    members = read_table(spark, source, "members")
    components = connected_components(build_identity_edges(members)).withColumnRenamed(
        "vertex", "id"
    )
    member_components = materialize(
        members.join(components, "id", "left").selectExpr(
            "id", "source_system", "coalesce(component, id) AS component"
        )
    )
    cluster_stats = member_components.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_distinct("source_system").cast("int").alias("system_count"),
    )
    clustered_members = join_dimension(
        member_components, cluster_stats, "component", spread_by="id", how="inner"
    )
    return clustered_members.select("id", "cluster_id", "cluster_size", "system_count")


def _match_key(rule: tuple[str, ...]) -> Column:
    all_fields_present = " AND ".join(f"{field} != ''" for field in rule)
    return when(expr(all_fields_present), array(*rule))
