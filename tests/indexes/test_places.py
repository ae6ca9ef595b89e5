"""Tests comparing the spatial index with a brute-force distance scan."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from recordloom.indexes.places import covering_key_ranges
from recordloom.plans.assets.locations import (
    asset_area_search,
    asset_index_build,
    asset_radius_search,
)
from tests.brute_force import great_circle_m
from tests.tables import spoilt, collect_sorted_tuples, append_to_table

rng = random.Random(2)
POINTS = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(1_500)]
POINTS += [(sign * rng.uniform(179, 180), rng.uniform(-1, 1)) for sign in [-1, 1] * 50]
POINTS += [
    (180, 0),
    (-180, 0),
    (0, 0),
    (0, 0),
    (0, 90),
    (180, 90),
    (-180, -90),
    (45, 22.5),
]
CIRCLES = [
    (180, 0, 90_000),
    (-179.7, 0.2, 70_000),
    (-180, 0, 1),
    (0, 0, 0),
    (45, 22.5, 0.5),
    (10, 90, 400_000),
    (100, -87, 600_000),
    (170, 80, 1_100_000),
    (-60, 10, 9_500_000),
    (0, 0, 21_000_000),
]


def assets() -> list[dict]:
    invalid_points = [None, [], [0, None], [200, 0]]
    return [
        {
            "asset_id": f"a{n:04d}",
            "tenant_id": f"t{n % 2}",
            "geo": {"coordinates": point},
        }
        for n, point in enumerate([*POINTS, *invalid_points])
    ]


def test_area_search_matches_brute_force_at_poles_and_antimeridian(spark, source):
    result_df = asset_area_search(spark, source(assets=assets()), circles=CIRCLES)
    assert collect_sorted_tuples(result_df, "circle_nbr", "asset_id") == [
        (circle_nbr, f"a{n:04d}")
        for circle_nbr, (*centre, radius) in enumerate(CIRCLES, start=1)
        for n, point in enumerate(POINTS)
        if great_circle_m(centre, point) <= radius
    ]


def test_small_radius_yields_few_narrow_key_ranges():
    ranges = covering_key_ranges(180, 0, 50_000)
    assert len(ranges) <= 64
    assert sum(last - first + 1 for first, last in ranges) < 4**24 / 10_000


def test_indexed_search_prunes_region_partitions(spark, source, output):
    def is_distant(file: Path) -> bool:
        points = pq.read_table(file, columns=["place"])["place"].to_pylist()
        return all(abs(point["longitude"]) < 135 for point in points)

    source_dir = source(assets=assets())
    search_kwargs = {
        "longitude": 180,
        "latitude": 0,
        "radius_m": 90_000,
        "where": "tenant_id=t1",
    }
    full_scan_rows = collect_sorted_tuples(
        asset_radius_search(spark, source_dir, **search_kwargs)
    )
    asset_radius_search(spark, source_dir, index=output)
    region_files = [
        list(region_dir.glob("*.parquet"))
        for region_dir in Path(output).glob("data/*/region=*")
    ]
    distant_files = [
        file for files in region_files if all(map(is_distant, files)) for file in files
    ]
    assert len(distant_files) >= 48 and len(full_scan_rows) > 10
    with spoilt([*distant_files, *Path(source_dir).glob("assets.parquet/*")]):
        assert (
            collect_sorted_tuples(
                asset_radius_search(spark, source_dir, index=output, **search_kwargs)
            )
            == full_scan_rows
        )


def test_refreshed_index_reflects_updated_locations(spark, source, output, tmp_path):
    asset_rows = assets()
    asset_index_build(spark, source(assets=asset_rows), output=output)
    asset_rows[0]["geo"], asset_rows[1_600]["geo"] = {"coordinates": (-180, 0)}, None
    asset_rows[1_601]["tenant_id"] = "renamed"
    append_to_table(
        tmp_path / "later", "assets", asset_rows[:1_500] + asset_rows[1_550:]
    )
    updated_dir = str(tmp_path / "later")

    asset_index_build(spark, updated_dir, output=output)
    search_kwargs = {"longitude": 180, "latitude": 0, "radius_m": 90_000}
    actual = collect_sorted_tuples(
        asset_radius_search(spark, updated_dir, index=output, **search_kwargs)
    )
    assert actual == collect_sorted_tuples(
        asset_radius_search(spark, updated_dir, **search_kwargs)
    )
    assert actual[0][0] == "a0000"
