"""A Z-order spatial index that lets radius queries read only the files with nearby points.

A point's `place_key` interleaves the bits of its longitude and latitude. Each quadtree cell is
then a contiguous key range, and a few cells cover a circle. The key's leading bits determine the
partition, and Parquet statistics skip the remaining data outside the ranges.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, floor, least, lit, shiftright

from recordloom.functions import geo
from recordloom.functions.columns import any_of
from recordloom.indexes.entries import DIGEST, IndexEntryTable, with_digest
from recordloom.operators.proximity import within_radius
from recordloom.sources.store import Store

# Gives a key resolution of a few metres and at most 64 partitions.
_BITS_PER_AXIS = 24
_PARTITION_SHIFT = 2 * (_BITS_PER_AXIS - 3)
_MAX_CELLS_PER_BOX = 32
# Pad bounding boxes well beyond any rounding error, so only exact distances determine the result.
_MARGIN_DEGREES = 1e-4

DegreeRange = tuple[float, float]


class SpatialIndex:
    """A spatial index stored at `path`. Without a path, it lasts until the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._entries = IndexEntryTable(
            Store(spark, path), "places", ["region", "place_key"], _partition_by_z_order
        )

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self._entries.exists()

    def build(self, df: DataFrame, point: Column) -> None:
        """Index the rows with a non-null `point`, replacing any existing entries."""
        self._entries.replace(_with_spatial_key(df, point))

    def refresh(self, df: DataFrame, point: Column) -> None:
        """Like `build`, but write only inserted, updated or deleted rows, in one commit."""
        changes = self._entries.changes(_with_spatial_key(df, point))
        if changes is None:
            self.build(df, point)
        elif changes.size:
            self._entries.apply(changes.added, changes.retired)

    def entries(self) -> DataFrame:
        """Return the indexed rows with their `place` and `place_key`."""
        return self._entries.read().drop("region")

    def within(self, longitude: float, latitude: float, radius_m: float) -> DataFrame:
        """Return the indexed rows at most `radius_m` from a point, with their `distance_m`."""
        ranges = covering_key_ranges(longitude, latitude, radius_m)
        regions = {
            region
            for first, last in ranges
            for region in range(
                first >> _PARTITION_SHIFT, (last >> _PARTITION_SHIFT) + 1
            )
        }
        in_range = any_of(
            col("place_key").between(first, last) for first, last in ranges
        )
        candidates_df = self._entries.read(
            col("region").isin(sorted(regions)) & in_range
        )
        matches_df = within_radius(
            candidates_df, col("place"), longitude, latitude, radius_m
        )
        return matches_df.drop("place", "place_key", "region")


def covering_key_ranges(
    longitude: float, latitude: float, radius_m: float
) -> list[tuple[int, int]]:
    """Return sorted, disjoint, inclusive key ranges that cover a circle."""
    ranges: list[tuple[int, int]] = []
    boxes = _bounding_boxes(longitude, latitude, radius_m)
    for first, last in sorted(
        key_range for box in boxes for key_range in _box_key_ranges(*box)
    ):
        if ranges and first <= ranges[-1][1] + 1:
            ranges[-1] = ranges[-1][0], max(last, ranges[-1][1])
        else:
            ranges.append((first, last))
    return ranges


def _bounding_boxes(
    longitude: float, latitude: float, radius_m: float
) -> list[tuple[DegreeRange, DegreeRange]]:
    """Return a circle's bounding boxes as longitude and latitude ranges.

    A box spans all longitudes at a pole, and is split in two at the antimeridian.
    """
    radius_deg = math.degrees(max(radius_m, 0) / geo.EARTH_RADIUS_M) + _MARGIN_DEGREES
    latitudes = latitude - radius_deg, latitude + radius_deg
    if abs(latitude) + radius_deg >= 90:
        return [((-180, 180), latitudes)]
    half_width = math.degrees(
        math.asin(math.sin(math.radians(radius_deg)) / math.cos(math.radians(latitude)))
    )
    centres = (longitude + offset for offset in (-360, 0, 360))
    return [
        ((mid - half_width, mid + half_width), latitudes)
        for mid in centres
        if abs(mid) - half_width <= 180
    ]


def _box_key_ranges(
    longitudes: DegreeRange, latitudes: DegreeRange
) -> list[tuple[int, int]]:
    """Return key ranges covering a box, at the finest quadtree level within the cell limit."""

    def get_cell_indices(bounds: DegreeRange, extent: int, shift: int) -> range:
        endpoints = (
            math.floor((degrees + extent) / (2 * extent) * 2**_BITS_PER_AXIS)
            for degrees in bounds
        )
        first, last = (
            min(max(index, 0), 2**_BITS_PER_AXIS - 1) >> shift for index in endpoints
        )
        return range(first, last + 1)

    for shift in range(_BITS_PER_AXIS + 1):
        x_cells, y_cells = get_cell_indices(longitudes, 180, shift), get_cell_indices(
            latitudes, 90, shift
        )
        if len(x_cells) * len(y_cells) <= _MAX_CELLS_PER_BOX:
            break
    # Parsing binary digits as base 4 puts a zero bit between them, ready for interleaving.
    cell_keys = (
        int(f"{x:b}", 4) + 2 * int(f"{y:b}", 4) for x, y in product(x_cells, y_cells)
    )
    return [(key * 4**shift, (key + 1) * 4**shift - 1) for key in cell_keys]


def _with_spatial_key(df: DataFrame, point: Column) -> DataFrame:
    points_df = with_digest(df.withColumn("place", point).dropna(subset="place"))
    keyed_df = points_df.withColumn("place_key", _z_order_key(col("place")))
    return keyed_df.withColumn("region", shiftright("place_key", _PARTITION_SHIFT))


def _partition_by_z_order(keyed: DataFrame) -> DataFrame:
    """Range-partition and sort by Z-order key. The digest splits skewed keys across tasks."""
    return keyed.repartitionByRange("place_key", DIGEST).sortWithinPartitions(
        "region", "place_key"
    )


def _z_order_key(point: Column) -> Column:
    def spread_bits(axis: str, extent: int) -> Column:
        index = floor((point[axis] + extent) / (2 * extent) * 2**_BITS_PER_AXIS)
        return conv(F.bin(least(index, lit(2**_BITS_PER_AXIS - 1))), 4, 10).cast(
            "bigint"
        )

    return spread_bits("longitude", 180) + 2 * spread_bits("latitude", 90)
