"""Asset location sync, relocation and proximity search."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    isnull,
    lit,
    size,
    struct,
    when,
)

from recordloom.catalog import job
from recordloom.functions import geo, parsing
from recordloom.indexes.places import SpatialIndex
from recordloom.operators.execution import materialize, union_all
from recordloom.operators.joins import join_dimension
from recordloom.operators.ordering import number_rows
from recordloom.operators.proximity import count_nearby, within_radius
from recordloom.plans.assets.fleet import is_selected
from recordloom.sources.landing import read_landing_csv, get_latest_records
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

LOCATION_FIELDS = ("location_id", "name", "city", "state", "longitude", "latitude")
MOVE_FIELDS = ("from_location_id", "to_location_id")
# (longitude, latitude, radius in metres) for Washington, Fiji (antimeridian) and the South Pole.
STANDARD_CIRCLES = (
    (-76.72803, 39.00622, 160_000),
    (179.9, -17.5, 200_000),
    (0, -89, 900_000),
)
_RESULT_FIELDS = ("asset_id", "asset_name", "tenant_id", "distance_m")


def current_locations(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest `address` and `site` for each `location_id`.

    `site` is a point with the same schema as an asset's `geo`. It is null unless both coordinates
    are numeric.
    """
    records = read_landing_csv(spark, source, "location", LOCATION_FIELDS)
    coordinates = array_compact(
        array(parsing.number("longitude"), parsing.number("latitude"))
    )
    site = struct(lit("Point").alias("geo_type"), coordinates.alias("coordinates"))
    return get_latest_records(records, "location_id").select(
        "location_id",
        struct("name", "city", "state").alias("address"),
        when(size(coordinates) == 2, site).alias("site"),
    )


def validate_move_orders(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the destination `site` and the validation `outcome` to each move order."""
    destinations = locations.selectExpr("location_id AS to_location_id", "site")
    outcome = (
        when(isnull("to_location_id"), "unassigned")
        .when(isnull("site"), "rejected")
        .otherwise("moved")
    )
    joined = join_dimension(
        orders, destinations, "to_location_id", spread_by="from_location_id"
    )
    return joined.withColumn("outcome", outcome)


@job
def asset_location_sync(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Update the `assets` table with the address and coordinates of each asset's location."""
    outcome = (
        when(isnull("location_id"), "unassigned")
        .when(isnull("address"), "unknown")
        .when(isnull("site"), "no_point")
        .otherwise("synced")
    )
    assets = read_table(spark, source, "assets").drop("address")
    synced = (
        join_dimension(
            assets,
            current_locations(spark, source),
            "location_id",
            spread_by="asset_id",
        )
        .withColumns({"sync_outcome": outcome, "geo": coalesce("site", "geo")})
        .drop("site")
    )
    return (
        Store(spark, output)
        .replace("assets", synced)
        .select(
            "asset_id",
            "location_id",
            col("sync_outcome").alias("outcome"),
            col("address.name").alias("location_name"),
            "address.city",
            *_coordinates(),
        )
    )


@job
def asset_relocation(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    where: str = "",
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply move orders in bulk, reassigning or unassigning all assets at each origin location.

    Orders are not applied transitively. `where` and `tags` filter the affected assets; see
    `is_selected`. Writes `assets`, plus `rejected_orders` for orders whose destination is unknown
    or has no coordinates.
    """
    records = read_landing_csv(spark, source, "asset_move", MOVE_FIELDS)
    orders = get_latest_records(records, "from_location_id")
    orders = materialize(validate_move_orders(orders, current_locations(spark, source)))
    assets = read_table(spark, source, "assets")
    orders_by_origin = orders.selectExpr(
        "from_location_id AS location_id", "struct(*) AS move"
    )
    should_move = col("move.outcome").isin("moved", "unassigned")
    updates = {
        "location_id": when(should_move, col("move.to_location_id")).otherwise(
            col("location_id")
        ),
        "geo": coalesce("move.site", "geo"),
        "move_outcome": coalesce("move.outcome", lit("kept")),
    }
    updated_assets = (
        join_dimension(assets, orders_by_origin, "location_id", spread_by="asset_id")
        .withColumn("move", when(is_selected(assets, where, tags), col("move")))
        .withColumns(updates)
    )
    written = Store(spark, output).replace_all(
        {
            "assets": updated_assets.drop("move"),
            "rejected_orders": orders.filter("outcome = 'rejected'").select(
                *MOVE_FIELDS
            ),
        }
    )
    outcome = col("move_outcome").alias("outcome")
    return written["assets"].select("asset_id", outcome, "location_id", *_coordinates())


def get_or_build_place_index(
    spark: SparkSession, source: str, path: str | None
) -> SpatialIndex:
    """Return the asset spatial index at `path`, building it from the source if it is missing."""
    index = SpatialIndex(spark, path)
    if not index.exists():
        index.build(read_table(spark, source, "assets"), _asset_point())
    return index


@job
def asset_index_build(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the asset spatial index from the source and return its entries.

    Run this after assets are added, moved or removed. Only the changes are written.
    """
    index = SpatialIndex(spark, output)
    index.refresh(read_table(spark, source, "assets"), _asset_point())
    return index.entries().select(
        "asset_id", "place.longitude", "place.latitude", "place_key"
    )


@job
def asset_radius_search(
    spark: SparkSession,
    source: str,
    *,
    longitude: float = -76.72803,
    latitude: float = 39.00622,
    radius_m: float = 160_000,
    where: str = "",
    index: str | None = None,
) -> DataFrame:
    """Find all assets within `radius_m` of a point, ranked nearest first.

    `where` filters the assets; see `is_selected`. Without `index`, each search is a full scan. With
    an `index` path, the first search builds a spatial index there and later searches read only the
    files covering the area.
    """
    if index:
        nearby_assets = get_or_build_place_index(spark, source, index).within(
            longitude, latitude, radius_m
        )
    else:
        assets = read_table(spark, source, "assets")
        nearby_assets = within_radius(
            assets, _asset_point(), longitude, latitude, radius_m
        )
    matches = materialize(
        nearby_assets.filter(is_selected(nearby_assets, where)).select(*_RESULT_FIELDS)
    )
    return number_rows(matches, [], ["distance_m", "asset_id"], "nearness")


@job
def asset_area_search(
    spark: SparkSession,
    source: str,
    *,
    circles: Sequence[tuple[float, float, float]] = STANDARD_CIRCLES,
    where: str = "",
    index: str | None = None,
) -> DataFrame:
    """Query the spatial index for the assets in each of a few circles, ranked nearest first.

    Each circle is (longitude, latitude, radius in metres) and may contain a pole or cross the
    antimeridian. The `index` is built if missing; use `asset_index_build` to refresh it.
    """
    spatial_index = get_or_build_place_index(spark, source, index)
    nearby_assets = union_all(
        spatial_index.within(*circle).withColumn("circle_nbr", lit(circle_nbr))
        for circle_nbr, circle in enumerate(circles, start=1)
    )
    matches = materialize(
        nearby_assets.filter(is_selected(nearby_assets, where)).select(
            "circle_nbr", *_RESULT_FIELDS
        )
    )
    return number_rows(matches, "circle_nbr", ["distance_m", "asset_id"], "nearness")


@job
def location_nearby_assets(
    spark: SparkSession, source: str, *, radius_m: float = 16_000
) -> DataFrame:
    """Count the assets within `radius_m` of each location and identify the nearest one."""
    centres = current_locations(spark, source).select(
        col("location_id").alias("centre_id"),
        geo.point_from_pair("site.coordinates").alias("place"),
    )
    points = read_table(spark, source, "assets").select(
        col("asset_id").alias("point_id"), _asset_point().alias("place")
    )
    has_coordinates = col("place").isNotNull()
    nearby_counts = count_nearby(
        materialize(centres).filter(has_coordinates),
        points.filter(has_coordinates),
        radius_m,
    )
    return nearby_counts.toDF(
        "location_id", "nearby_assets", "nearest_asset_id", "nearest_m"
    )


def _asset_point() -> Column:
    return geo.point_from_pair("geo.coordinates")


def _coordinates() -> list[Column]:
    axes = ("longitude", "latitude")
    return [
        get("geo.coordinates", index).alias(axis) for index, axis in enumerate(axes)
    ]
