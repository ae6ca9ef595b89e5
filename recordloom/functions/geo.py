"""Points on a spherical Earth, as `struct<longitude, latitude>` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    get,
    least,
    lit,
    radians,
    sin,
    size,
    sqrt,
    struct,
    when,
)

from recordloom.functions.columns import ColumnOrName, column

EARTH_RADIUS_M = 6_378_100.0


def point(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Build a point, or return null if either coordinate is missing or out of range."""
    longitude = column(longitude)
    latitude = column(latitude)
    is_valid = longitude.between(-180, 180) & latitude.between(-90, 90)
    return when(
        is_valid, struct(longitude.alias("longitude"), latitude.alias("latitude"))
    )


def point_from_pair(coordinates: ColumnOrName) -> Column:
    """The point of a GeoJSON `[longitude, latitude]` array; null unless it holds just these two."""
    return when(size(coordinates) == 2, point(get(coordinates, 0), get(coordinates, 1)))


def distance_m(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    start, end = column(start), column(end)

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(end[axis] - start[axis]) / 2), 2)

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    distance = 2 * EARTH_RADIUS_M * asin(least(half_chord, lit(1.0)))
    return when(start.isNotNull() & end.isNotNull(), distance)


def to_cartesian(location: ColumnOrName) -> dict[str, Column]:
    """Convert a point to Earth-centred x, y and z coordinates in metres.

    These have no discontinuities at the antimeridian or the poles.
    """
    longitude, latitude = (
        radians(column(location)[axis]) for axis in ("longitude", "latitude")
    )
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }
