"""Paginated telemetry lookups and enrichment with asset context."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, size

from recordloom.catalog import job
from recordloom.functions.columns import holds
from recordloom.functions.times import seconds_crossed
from recordloom.operators.execution import materialize
from recordloom.operators.joins import join_dimension
from recordloom.operators.paging import keyset_pages, filter_by_keys
from recordloom.operators.ranking import first_per_key
from recordloom.plans.assets.fleet import open_alarms, tags_of_type
from recordloom.plans.assets.locations import current_locations
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

READING_FIELDS = ("reading_id", "device_id", "ts", "measures")


@job
def telemetry_keyset_lookup(
    spark: SparkSession,
    source: str,
    *,
    table: str = "telemetry",
    key: str = "device_id",
    keys: Sequence | DataFrame | None = None,
    fields: Sequence[str] = READING_FIELDS,
    order: Sequence[str] = ("device_id", "ts", "reading_id"),
    page_size: int = 100,
    after: Sequence | None = None,
) -> DataFrame:
    """Look up all readings for the given devices using keyset pagination.

    `keys` is a list or a DataFrame containing the `key` column, and defaults to the keys of assets
    with an active alarm. Set `table` to query another table. `after` is a cursor holding a row's
    `order` column values; if it is set, only the page following that row is returned.
    """
    if keys is None:
        keys = read_table(spark, source, "assets").filter(size(open_alarms()) > 0)
    order_cols = [name.removesuffix(":desc") for name in order]
    matched = filter_by_keys(
        read_table(spark, source, table), key, keys, spread_by=order_cols
    )
    return keyset_pages(matched, order, page_size, fields, after)


def build_device_context(assets: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the asset with the lowest ID per `device_id`, with its tenant and location."""
    tag_cols = [
        get(tags_of_type(tag), 0)["rvalue"].alias(f"{tag}_name")
        for tag in ("floor", "room")
    ]
    device_assets = assets.dropna(subset="device_id").select(
        "device_id",
        "asset_id",
        "tenant_id",
        "category",
        "vendor",
        "location_id",
        *tag_cols,
    )
    location_dim = locations.selectExpr(
        "location_id", "address.name AS location_name", "address.city"
    )
    deduplicated = first_per_key(device_assets, "device_id", "asset_id")
    return join_dimension(
        deduplicated,
        location_dim,
        "location_id",
        spread_by="asset_id",
        sample_from=device_assets,
    )


@job
def telemetry_context_build(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    max_delay_s: int = 10_000,
) -> DataFrame:
    """Write `merged_readings`, enriching each reading with its asset, tenant and location.

    Readings that reached the gateway more than `max_delay_s` after their event time are dropped.
    If the asset, a tag or the location is missing, the corresponding columns are null.
    """
    is_late = holds(seconds_crossed("ts", "server_ts") > max_delay_s)
    readings = (
        read_table(spark, source, "telemetry").filter(~is_late).select(*READING_FIELDS)
    )
    context = build_device_context(
        read_table(spark, source, "assets"), current_locations(spark, source)
    )
    enriched = join_dimension(
        readings, materialize(context), "device_id", spread_by="reading_id"
    )
    return Store(spark, output).replace("merged_readings", enriched)
