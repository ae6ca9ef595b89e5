"""Geospatial radius searches around one or many centres."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    when,
)

from recordloom.functions import geo
from recordloom.operators.execution import materialize
from recordloom.operators.joins import join_dimension

_AXES = "xyz"
_SPLIT_FACTOR = 8
_MAX_DEPTH = 8
_POINTS_PER_LEAF = 256
_SAMPLE_FRACTION = 1 / 16
# Boxes within this margin of a threshold are expanded, so only exact distances decide the result.
_MARGIN_M = 1e-3


def within_radius(
    df: DataFrame, location: Column, longitude: float, latitude: float, radius_m: float
) -> DataFrame:
    """Return rows whose `location` is at most `radius_m` from the centre, adding `distance_m`."""
    lat_delta = math.degrees((radius_m + _MARGIN_M) / geo.EARTH_RADIUS_M)
    centre = geo.point(lit(float(longitude)), lit(float(latitude)))
    return (
        df.withColumn("_place", location)
        .filter(
            col("_place.latitude").between(latitude - lat_delta, latitude + lat_delta)
        )
        .withColumn("distance_m", geo.distance_m(centre, "_place"))
        .filter(col("distance_m") <= radius_m)
        .drop("_place")
    )


def count_nearby(centres: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """Count the points within `radius_m` of each centre and find the nearest one.

    Takes centres as `(centre_id, place)` and points as `(point_id, place)`. Returns
    `centre_id, nearby, nearest_id, nearest_m`; ties go to the lowest ID. The result is exact, but
    avoids joining each centre to every nearby point. Points are aggregated into bounding boxes on
    progressively finer grids. A box fully inside the radius adds its count, one fully outside is
    pruned, and only boxes that cross the boundary or may contain the nearest point are expanded.
    The densest area determines the grid depth, and cells matched by many centres are salted.
    """
    chord = (
        2
        * geo.EARTH_RADIUS_M
        * math.sin(min(radius_m / geo.EARTH_RADIUS_M, math.pi) / 2)
    )
    root_size = 2 * (chord + _MARGIN_M)
    locations = materialize(
        points.groupBy(col("place").alias("spot"))
        .agg(count("*").alias("weight"), F.min("point_id").alias("point_id"))
        .withColumns(geo.to_cartesian("spot"))
    )

    depth = _estimate_grid_depth(locations, root_size)
    frontier = _find_candidate_cells(centres, root_size)
    for level in range(1, depth + 1):
        frontier = materialize(
            _expand_frontier(
                frontier, _build_bounding_boxes(locations, root_size, level), chord
            )
        )

    leaves = locations.select(
        _grid_cell(root_size / _SPLIT_FACTOR**depth).alias("cell"),
        "spot",
        "weight",
        "point_id",
    )
    nearby_stats = (
        join_dimension(frontier, leaves, "cell", spread_by="centre_id", how="inner")
        .withColumn("metres", geo.distance_m("place", "spot"))
        .filter(col("metres") <= radius_m)
        .groupBy("centre_id")
        .agg(
            expr("max(settled) + sum(if(counted, 0, weight)) AS nearby"),
            expr("min_by(point_id, struct(metres, point_id)) AS nearest_id"),
            F.min("metres").alias("nearest_m"),
        )
    )
    return (
        centres.select("centre_id")
        .join(nearby_stats, "centre_id", "left")
        .fillna(0, "nearby")
    )


def _grid_cell(size: float) -> Column:
    return expr(f"struct({', '.join(f'floor({a} / {size!r}D) AS {a}' for a in _AXES)})")


def _estimate_grid_depth(locations: DataFrame, root_size: float) -> int:
    """Estimate from a sample the first grid level at which no cell exceeds the leaf capacity."""
    cells = array(
        *[
            _grid_cell(root_size / _SPLIT_FACTOR**level)
            for level in range(1, _MAX_DEPTH)
        ]
    )
    deepest_dense_level = (
        locations.sample(_SAMPLE_FRACTION, seed=0)
        .select(posexplode(cells).alias("index", "cell"))
        .groupBy("index", "cell")
        .count()
        .filter(col("count") > _POINTS_PER_LEAF * _SAMPLE_FRACTION)
        .agg(F.max("index") + 1)
        .first()[0]
    )
    return 1 + (deepest_dense_level or 0)


def _find_candidate_cells(centres: DataFrame, root_size: float) -> DataFrame:
    """Pair each centre with the root cells its search sphere may intersect: two along each axis."""
    frontier = centres.withColumns(geo.to_cartesian("place"))
    for axis in _AXES:
        lower_cell = floor(col(axis) / root_size - 0.5)
        frontier = frontier.withColumn(
            f"cell_{axis}", explode(array(lower_cell, lower_cell + 1))
        )
    return frontier.selectExpr(
        "centre_id",
        "place",
        *_AXES,
        "struct(cell_x AS x, cell_y AS y, cell_z AS z) AS cell",
        "0L AS settled",
        "false AS counted",
    )


def _build_bounding_boxes(
    locations: DataFrame, root_size: float, level: int
) -> DataFrame:
    size = root_size / _SPLIT_FACTOR**level
    return locations.groupBy(
        _grid_cell(size * _SPLIT_FACTOR).alias("cell"),
        _grid_cell(size).alias("inner_cell"),
    ).agg(
        F.sum("weight").alias("weight"),
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    )


def _expand_frontier(frontier: DataFrame, boxes: DataFrame, chord: float) -> DataFrame:
    """Replace each frontier cell with its child boxes that still need to be expanded.

    `settled` is the centre's running count, and `counted` marks a box already included in it.
    """
    min_dist_sq = " + ".join(
        f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0), 2)" for a in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - low_{a}, high_{a} - {a}), 2)" for a in _AXES
    )
    min_dist = col("closest")
    max_dist = col("farthest")
    is_inside = max_dist < chord - _MARGIN_M
    # Boxes per centre are bounded by the circle's perimeter, regardless of the number of points.
    centre_window = Window.partitionBy("centre_id")
    count_increment = F.sum(
        when(is_inside & ~col("counted"), col("weight")).otherwise(0)
    )
    return (
        join_dimension(frontier, boxes, "cell", spread_by="centre_id", how="inner")
        .selectExpr(
            "*", f"sqrt({min_dist_sq}) AS closest", f"sqrt({max_dist_sq}) AS farthest"
        )
        .filter(min_dist <= chord + _MARGIN_M)
        .select(
            "centre_id",
            "place",
            *_AXES,
            col("inner_cell").alias("cell"),
            (col("settled") + count_increment.over(centre_window)).alias("settled"),
            (is_inside | col("counted")).alias("counted"),
            (min_dist <= F.min(max_dist).over(centre_window) + _MARGIN_M).alias(
                "may_be_nearest"
            ),
        )
        .filter("may_be_nearest OR NOT counted")
        .drop("may_be_nearest")
    )
