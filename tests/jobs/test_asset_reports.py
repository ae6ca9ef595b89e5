"""Tests for boundary values, ties and nulls in asset, telemetry and monitoring reports."""

import math
from datetime import date

import pytest

from recordloom.plans.assets import fleet, locations
from recordloom.plans.assets.state import asset_state_refresh
from recordloom.plans.monitoring import samples
from recordloom.plans.telemetry import devices, readings, series
from recordloom.sources.store import Store
from tests.tables import make_landing_file_rows, make_rows, collect_sorted_tuples, when

METRES_PER_DEGREE = 6_378_100 * math.pi / 180
DEEPLY_NESTED_JSON = "[" * 200 + "1.50" + "]" * 200
LOCATIONS_HEADER = "location_id,name,city,state,longitude,latitude\n"
NOON = when("2025-06-20 12:00")
ONE = when("2025-06-20 13:00")


def point(*coordinates) -> dict:
    return {"coordinates": list(coordinates)}


def tags(*pairs: tuple) -> list[dict]:
    return make_rows("rtype rvalue", *pairs)


def telemetry(columns: str, *rows: tuple) -> list[dict]:
    rows_with_ids = [(reading_id, *row) for reading_id, row in enumerate(rows, start=1)]
    return make_rows(
        f"reading_id {columns}", *rows_with_ids, device_id="d", ts=NOON, arrival_ts=NOON
    )


def test_fleet_status_at_period_boundaries(spark, source):
    day_ago = when("2025-06-30")
    month_ago = when("2025-06-01")
    alarms = make_rows(
        "is_active last_active_at", (True, month_ago), (False, day_ago), (True, day_ago)
    )
    states = make_rows("field_value", ("100",), ("NaN",), ("100.5",))
    assets = make_rows(
        "asset_id is_active location_id in_service_at updated_at current_state alarms",
        ("a", True, "L", day_ago, day_ago, states[:2], alarms[:2]),
        ("b", False, None, month_ago, month_ago, states, alarms),
        ("c",),
    )
    assert collect_sorted_tuples(
        fleet.asset_fleet_status(spark, source(assets=assets))
    ) == [("unknown", "unknown", 3, 1, 1, 2, 0, 1, 1, 1, 2, 1, 3)]


def test_only_the_first_gateway_tag_is_followed(spark, source):
    gateways_by_asset = {
        "a": ["gone", "c"],
        "b": ["a"],
        "c": ["b", "a"],
        "self": ["self"],
        "tail": ["self"],
    }
    assets = [
        {
            "asset_id": asset,
            "parents": tags(("room", "b"), *[("edge_device", g) for g in gateways]),
        }
        for asset, gateways in gateways_by_asset.items()
    ]
    assert collect_sorted_tuples(
        fleet.asset_gateway_roots(spark, source(assets=assets))
    ) == [
        ("a", "a", 0, False),
        ("b", "a", 1, False),
        ("c", "a", 2, False),
        ("self", None, None, True),
        ("tail", None, None, True),
    ]


def test_room_counts_deduplicate_asset_tags(spark, source):
    assets = make_rows(
        "asset_id location_id parents",
        ("a", "L", tags(("room", "1"), ("room", "1"), ("floor", "1"), ("floor", None))),
        ("b", "L", None),
        ("c", None, tags(("room", "1"))),
    )
    assert collect_sorted_tuples(
        fleet.asset_room_counts(spark, source(assets=assets))
    ) == [
        ("L", "building", "L", 2),
        ("L", "floor", "1", 1),
        ("L", "room", "1", 1),
    ]


def test_location_sync_applies_latest_record_to_stored_assets(spark, source, output):
    files = {
        "1": LOCATIONS_HEADER + "L,Old,A,,1,1\nM,Hut,B,,x,2",
        "2": LOCATIONS_HEADER + 'L,"New, too",,,3,4',
    }
    assets = make_rows(
        "asset_id location_id",
        ("a", "L"),
        ("b", "M"),
        ("c", "l"),
        ("d", None),
        geo=point(9.0),
    )
    input_dir = source(
        assets=assets, landing_files=make_landing_file_rows("location", files)
    )
    synced_df = locations.asset_location_sync(spark, input_dir, output=output)
    assert collect_sorted_tuples(synced_df.drop("location_id")) == [
        ("a", "synced", "New, too", None, 3, 4),
        ("b", "no_point", "Hut", "B", 9, None),
        ("c", "unknown", None, None, 9, None),
        ("d", "unassigned", None, None, 9, None),
    ]
    assert collect_sorted_tuples(
        Store(spark, output).read("assets"), "asset_id", "geo.coordinates"
    )[0][1] == [3, 4]


def test_radius_search_breaks_ties_by_asset_id(spark, source):
    assets = make_rows(
        "asset_id geo",
        ("b", point(0, 1)),
        ("a", point(0, 1)),
        ("c", point(0, 0)),
        ("beyond", point(0, 1.001)),
        ("three", point(0, 0, 0)),
        ("invalid", point(360, 0)),
    )
    search_area = {"longitude": 0, "latitude": 0, "radius_m": METRES_PER_DEGREE + 1}
    result_df = locations.asset_radius_search(
        spark, source(assets=assets), **search_area
    )
    assert collect_sorted_tuples(result_df, "nearness", "asset_id", "distance_m") == [
        (1, "c", 0),
        (2, "a", pytest.approx(METRES_PER_DEGREE)),
        (3, "b", pytest.approx(METRES_PER_DEGREE)),
    ]


def test_nearby_assets_with_skewed_grid_cell_at_antimeridian(unbroadcast, source):
    location_ids = [f"L{n:03d}" for n in range(100)]
    csv_text = (
        LOCATIONS_HEADER
        + "".join(f"{location_id},,,,179.95,0\n" for location_id in location_ids)
        + "M,,,,0,0\nN,,,,0,91"
    )
    asset_points = [
        ("b", point(-179.95, 0)),
        ("a", point(-179.95, 0)),
        ("c", point(179.8, 0)),
        ("d",),
    ]
    input_dir = source(
        assets=make_rows("asset_id geo", *asset_points),
        landing_files=make_landing_file_rows("location", {"f": csv_text}),
    )
    assert collect_sorted_tuples(
        locations.location_nearby_assets(unbroadcast, input_dir)
    ) == [
        *[
            (location_id, 2, "a", pytest.approx(METRES_PER_DEGREE / 10))
            for location_id in location_ids
        ],
        ("M", 0, None, None),
    ]


def test_measure_jobs_handle_deeply_nested_json(spark, source):
    rows = telemetry(
        "ts measures",
        (ONE, f'{{"t":2,"x":{DEEPLY_NESTED_JSON}}}'),
        (NOON, '{"t":"1","x":null}'),
    )
    input_dir = source(telemetry=rows, assets=[{"asset_id": "a", "device_id": "d"}])
    assert collect_sorted_tuples(devices.device_field_profile(spark, input_dir)) == [
        ("d", "t", 2, 100, ["number", "string"], "2", ["1", "2"]),
        ("d", "x", 2, 100, ["array", "null"], DEEPLY_NESTED_JSON, [DEEPLY_NESTED_JSON]),
    ]
    for job in (devices.device_current_values, asset_state_refresh):
        assert collect_sorted_tuples(
            job(spark, input_dir), "field_name", "field_value"
        ) == [("t", "2"), ("x", DEEPLY_NESTED_JSON)]
    assert (
        collect_sorted_tuples(
            series.telemetry_trend(spark, input_dir), "field_name", "avg_value"
        )
        == [
            ("t", 2),
        ]
        * 2
    )


def test_current_values_skip_nulls_and_break_ties_by_reading_id(spark, source):
    rows = telemetry(
        "ts measures", (NOON, '{"a":9}'), (NOON, '{"a":1.0}'), (ONE, '{"a":null,"A":2}')
    )
    assert collect_sorted_tuples(
        devices.device_current_values(spark, source(telemetry=rows))
    ) == [
        ("d", "A", "2", ONE),
        ("d", "a", "1.0", NOON),
    ]


def test_device_dimension_uses_first_reading_in_period(spark, source, output):
    start = when("2025-06-18")
    end = when("2025-06-30")
    rows = telemetry(
        "ts device_type", (start, "early"), (NOON, None), (NOON, "tie"), (end, "tie")
    )
    input_dir = source(telemetry=[*rows, {"reading_id": 9, "ts": NOON}])
    devices.device_dimension_build(spark, input_dir, output=output)
    assert collect_sorted_tuples(Store(spark, output).read("devices")) == [
        ("d", None, None, None, 3, NOON, end)
    ]
    counts = [
        tuple(row) for row in devices.device_type_counts(spark, input_dir).collect()
    ]
    assert counts == [("tie", 2, 1), ("unknown", 2, 1), ("early", 1, 1)]


def test_duplicate_report_lists_all_readings_for_hot_key(unbroadcast, source):
    non_duplicates = [
        ("d", NOON + NOON.resolution),
        ("e", NOON),
        (None, NOON),
        (None, NOON),
    ]
    input_dir = source(
        telemetry=telemetry("device_id ts", *[("d", NOON)] * 200, *non_duplicates)[::-1]
    )
    report_df = readings.telemetry_duplicate_report(unbroadcast, input_dir)
    assert collect_sorted_tuples(report_df) == [("d", NOON, 200, list(range(1, 201)))]


def test_moving_average_lookback_is_exactly_99_minutes(spark, source):
    boundary_ts = when("2025-06-20 13:39")
    values = [
        (NOON, 1),
        (NOON, 3),
        (boundary_ts, 8),
        (boundary_ts + boundary_ts.resolution, '"9"'),
        (when("2025-06-21"), "null"),
    ]
    rows = telemetry(
        "ts measures", *[(ts, f'{{"air_temp":{value}}}') for ts, value in values]
    )
    result_df = series.telemetry_moving_average(spark, source(telemetry=rows))
    assert [
        mean for _, mean in collect_sorted_tuples(result_df, "reading_id", "avg_temp")
    ] == [2, 2, 4, 8, None]


def test_server_window_filters_before_deduplicating(spark, source):
    rows = telemetry(
        "ts server_ts device_id",
        (NOON, when("2025-06-30")),
        (NOON, when("2025-06-30 00:01")),
        (ONE, ONE),
        (when("1970-01-01"), ONE),
        (when("2025-06-25"), when("2025-06-18")),
        (ONE, ONE, "unregistered"),
    )
    input_dir = source(
        telemetry=rows, assets=make_rows("asset_id", "a", "b", device_id="d")
    )
    result_df = readings.telemetry_server_window(spark, input_dir, limit=2)
    assert collect_sorted_tuples(
        result_df, "device_id", "record_count", "records.reading_id"
    ) == [("d", 2, [3, 1])]


def test_a_reading_on_a_boundary_belongs_to_the_earlier_slice(spark, source):
    rows = telemetry(
        "device_id ts",
        ("12999", NOON),
        ("12999", NOON),
        ("5000", NOON),
        ("7", ONE),
        ("x7",),
    )
    assert collect_sorted_tuples(
        series.telemetry_slice_counts(spark, source(telemetry=rows))
    ) == [
        (when("2025-06-20 06:00"), "air_handler", 3, 2),
        (NOON, "unknown", 1, 1),
    ]


def test_trends_use_latest_duplicate_and_lowest_asset_id(spark, source):
    rows = telemetry(
        "ts measures", (NOON, '{"t":99}'), (NOON, '{"t":1,"s":"2"}'), (ONE, '{"t":4}')
    )
    assets = make_rows(
        "asset_id state_code category", ("b", "X", "fan"), ("a", "Y"), device_id="d"
    )
    expected_stats = ("t", date(2025, 6, 20), 2, 2.5, 1, 4)
    assert collect_sorted_tuples(
        series.telemetry_trend(spark, source(telemetry=rows, assets=assets))
    ) == [
        ("asset_type", "unknown", *expected_stats),
        ("geography", "Y", *expected_stats),
    ]


def test_size_comparison_excludes_samples_on_window_boundaries(spark, source):
    first_ts = when("2025-06-22")
    last_ts = when("2025-07-01")
    sizes = [
        (when("2025-06-21 12:00"), 1),
        (first_ts, 20),
        (first_ts, 30),
        (last_ts, 15),
        (last_ts, None),
    ]
    sizes_with_ids = [
        (n, *size) for n, size in enumerate([*sizes, (when("2025-07-01 12:00"), 2)])
    ]
    rows = make_rows(
        "sample_id ts total_size", *sizes_with_ids, sample_kind="collection", ns="d.c"
    )
    comparison_df = samples.collection_size_comparison(
        spark, source(monitor_samples=rows)
    )
    assert collect_sorted_tuples(comparison_df) == [
        ("d.c", first_ts, 20, last_ts, 15, -5)
    ]


def test_index_sizes_parse_only_unquoted_integers(spark, source):
    json_strings = [
        f'{{"a.b":7,"quoted":"7","part":7.5,"deep":{DEEPLY_NESTED_JSON}}}',
        "{}",
        '{"cut":1',
        None,
    ]
    rows = make_rows(
        "sample_id index_sizes", *enumerate(json_strings), sample_kind="collection"
    )
    result_df = samples.index_size_rows(spark, source(monitor_samples=rows))
    sizes = dict(collect_sorted_tuples(result_df, "index_name", "index_size"))
    assert sizes == {"a.b": 7, "quoted": None, "part": None, "deep": None}


def test_counter_deltas_start_at_zero_and_go_negative_on_a_restart(
    spark, source, output
):
    counters = make_rows("inserts queries", (5, "*10"), (9, "13"), (2, "x"))
    defaults = {"sample_kind": "server", "host_name": "a.b:1@,"}
    rows = make_rows(
        "sample_id ts counters",
        *zip((2, 3, 1), (NOON, NOON, ONE), counters),
        **defaults,
    )
    samples.server_counter_deltas(spark, source(monitor_samples=rows), output=output)
    columns = "sample_id host_key inserts_delta queries_delta updates_delta".split()
    assert collect_sorted_tuples(
        Store(spark, output).read("server_samples"), *columns
    ) == [
        (1, "a_b-1", -7, None, None),
        (2, "a_b-1", 0, 0, 0),
        (3, "a_b-1", 4, 3, None),
    ]
