"""Fleet-wide asset reports."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    col,
    concat,
    count,
    count_if,
    exists,
    expr,
    get,
    inline,
    isnull,
    size,
)

from recordloom.catalog import job
from recordloom.functions import parsing
from recordloom.functions.arrays import coalesce_empty
from recordloom.functions.columns import all_of, to_name_list, coalesce_unknown
from recordloom.functions.times import TimestampLike, at, interval
from recordloom.operators.filtering import query_string_filter, with_matching_requests
from recordloom.operators.graph import find_roots
from recordloom.plans.periods import NOW
from recordloom.sources.tables import read_table

TOLERANCE = 100


def tags_of_type(*types: str) -> Column:
    """Filter an asset's `parents` to tags of the given types, preserving order."""
    return F.filter(coalesce_empty("parents"), lambda tag: tag["rtype"].isin(*types))


def is_selected(
    assets: DataFrame, where: str, tags: Mapping[str, str] | None = None
) -> Column:
    """Build an asset filter from a query like `tenant_id=T-1` and tags like `{"floor": "4"}`."""
    tag_predicates = [
        array_contains(tags_of_type(rtype)["rvalue"], str(rvalue))
        for rtype, rvalue in (tags or {}).items()
    ]
    return all_of([query_string_filter(where, assets.schema), *tag_predicates])


def open_alarms() -> Column:
    """Return an asset's active alarms."""
    return F.filter(coalesce_empty("alarms"), lambda alarm: alarm["is_active"])


def fleet_questions(now: TimestampLike, tolerance: float) -> dict[str, Column]:
    """Return the standard asset status predicates, keyed by name."""
    day_ago, month_ago = (at(now) - interval(timedelta(days=days)) for days in (1, 30))
    return {
        "active": col("is_active"),
        "inactive": ~col("is_active"),
        "unassigned": isnull("location_id"),
        "new_24h": col("in_service_at") > day_ago,
        "new_30d": col("in_service_at") > month_ago,
        "heard_24h": col("updated_at") >= day_ago,
        "out_of_tolerance": exists(
            "current_state.field_value", lambda text: parsing.number(text) > tolerance
        ),
        "alarmed": size(open_alarms()) > 0,
        "alarmed_24h": array_max(open_alarms()["last_active_at"]) >= day_ago,
    }


@job
def asset_room_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count assets per building, and per floor and room within each building."""
    building = expr("struct('building' AS rtype, location_id AS rvalue)")
    location_tags = array_distinct(
        concat(array(building), tags_of_type("floor", "room"))
    )
    return (
        read_table(spark, source, "assets")
        .filter("location_id IS NOT NULL")
        .select("location_id", inline(location_tags))
        .filter("rvalue IS NOT NULL")
        .groupBy("location_id", "rtype", "rvalue")
        .agg(count("*").alias("asset_count"))
    )


@job
def asset_fleet_status(
    spark: SparkSession,
    source: str,
    *,
    now: TimestampLike = NOW,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Count open alarms and the assets matching each status predicate, per tenant and vendor."""
    predicates = fleet_questions(now, tolerance)
    return (
        read_table(spark, source, "assets")
        .groupBy(
            *[coalesce_unknown(name).alias(name) for name in ("tenant_id", "vendor")]
        )
        .agg(
            count("*").alias("asset_count"),
            *[
                count_if(predicate).alias(name)
                for name, predicate in predicates.items()
            ],
            F.sum(size(open_alarms())).alias("open_alarms"),
        )
        .withColumnsRenamed({"active": "active_count", "inactive": "inactive_count"})
    )


@job
def asset_search(
    spark: SparkSession,
    source: str,
    *,
    questions: str | Sequence[str] | None = None,
    where: str = "",
    tags: Mapping[str, str] | None = None,
    now: TimestampLike = NOW,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """List the assets matching each status predicate named in `questions` (all by default).

    `where` and `tags` filter the assets; see `is_selected`.
    """
    assets = read_table(spark, source, "assets")
    predicates = fleet_questions(now, tolerance)
    selected_predicates = {
        name: predicates[name] for name in to_name_list(questions or list(predicates))
    }
    return with_matching_requests(
        assets.filter(is_selected(assets, where, tags)), "question", selected_predicates
    ).select(
        "question",
        "asset_id",
        "asset_name",
        "tenant_id",
        "location_id",
        open_alarms()["alarm_code"].alias("open_alarm_codes"),
    )


@job
def asset_gateway_roots(spark: SparkSession, source: str) -> DataFrame:
    """Find each asset's root gateway by traversing its edge-device links."""
    gateway = get(tags_of_type("edge_device"), 0)["rvalue"]
    edges = read_table(spark, source, "assets").select(
        col("asset_id").alias("node"), gateway.alias("parent")
    )
    return find_roots(edges).selectExpr(
        "node AS asset_id",
        "root AS root_asset_id",
        "int(hops) AS hops",
        "root IS NULL AS in_loop",
    )
