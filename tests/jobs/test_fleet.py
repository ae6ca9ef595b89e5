"""Tests for telemetry and asset jobs: options, output tables and idempotency."""

import random
from datetime import timedelta

from recordloom.catalog import get_job_sql
from recordloom.plans.assets.fleet import asset_search
from recordloom.plans.assets.locations import asset_relocation
from recordloom.plans.assets.state import (
    asset_identifier_assignment,
    asset_state_refresh,
)
from recordloom.plans.telemetry.clocks import telemetry_cleanup, telemetry_clock_audit
from recordloom.plans.telemetry.devices import (
    device_field_profile,
    device_reach_estimate,
)
from recordloom.plans.telemetry.readings import telemetry_latest_records
from recordloom.plans.telemetry.series import telemetry_day_buckets
from recordloom.sources.store import Store
from tests.comparison import assert_matches_sql
from tests.tables import (
    make_landing_file_rows,
    get_physical_plan,
    collect_sorted_tuples,
    when,
)

NOON = when("2025-06-20 12:00")
RESET = when("1970-01-01")


def readings(*rows: dict) -> list[dict]:
    defaults = {"device_id": "1", "ts": NOON, "arrival_ts": NOON}
    return [defaults | {"reading_id": n} | row for n, row in enumerate(rows)]


def test_latest_records_options(spark, source):
    later_ts = NOON + timedelta(hours=1)
    rows = readings(
        {"arrival_ts": later_ts},
        {},
        {"ts": later_ts},
        {"device_id": "2"},
        {"device_id": None},
    )
    input_dir = source(telemetry=rows)

    def get_reading_ids(**options):
        return [
            n
            for (n,) in collect_sorted_tuples(
                telemetry_latest_records(spark, input_dir, **options), "reading_id"
            )
        ]

    assert get_reading_ids() == [0, 2, 3]
    assert get_reading_ids(limit=1) == [2, 3]
    assert get_reading_ids(devices=[1], collapse_resends=False) == [0, 1, 2]
    assert (
        get_reading_ids(after=NOON),
        get_reading_ids(until=NOON),
        get_reading_ids(devices=[]),
    ) == ([2], [0, 3], [])


def test_latest_records_pushes_down_filter_and_prunes_columns(spark, tiny):
    scan = get_physical_plan(telemetry_latest_records(spark, tiny)).partition(
        "FileScan"
    )[2]
    assert "IsNotNull(device_id)" in scan and "metadata" not in scan


def test_cleanup_reports_each_rule_and_is_idempotent(spark, source, output):
    boundary_ts = NOON + timedelta(seconds=10_000, microseconds=999_999)
    server_timestamps = [RESET, boundary_ts, boundary_ts + boundary_ts.resolution, None]
    rows = readings({"ts": RESET}, *[{"server_ts": ts} for ts in server_timestamps])
    cleaned_df = telemetry_cleanup(spark, source(telemetry=rows), output=output)
    assert collect_sorted_tuples(cleaned_df, "reading_id", "time_diff") == [
        (1, 0),
        (2, 10_000),
        (4, None),
    ]
    assert (
        collect_sorted_tuples(Store(spark, output).read("cleanup_report"), "readings")
        == [(1,)] * 3
    )
    assert collect_sorted_tuples(
        telemetry_cleanup(spark, f"store:{output}")
    ) == collect_sorted_tuples(cleaned_df)


def test_clock_audit_handles_empty_input(spark, source):
    assert collect_sorted_tuples(
        telemetry_clock_audit(spark, source(telemetry=[]))
    ) == [(0, 0, 0, 0, 0, None, 0, [])]


def test_profile_counts_empty_objects_and_rounds_half_to_even(spark, source):
    rows = readings(
        {"measures": '{"a":1.50}'}, *[{"measures": "{}"}] * 31, {"measures": "{"}
    )
    (profile,) = collect_sorted_tuples(
        device_field_profile(spark, source(telemetry=rows))
    )
    assert profile == ("1", "a", 1, 3.12, ["number"], "1.50", ["1.50"])


def test_buckets_over_capacity_are_split_into_segments(spark, source, output):
    values = [3, 1, 9, 1, 9, 4, 2]
    input_dir = source(
        telemetry=readings(*[{"measures": f'{{"air_temp":{v}}}'} for v in values])
    )
    buckets_df = telemetry_day_buckets(spark, input_dir, output=output, capacity=3)
    assert_matches_sql(buckets_df, get_job_sql(telemetry_day_buckets), input_dir)
    stored_rows = collect_sorted_tuples(
        Store(spark, output).read("day_buckets"), "segment_nbr", "data_points"
    )
    assert stored_rows == [(0, [3, 1, 9]), (1, [1, 9, 4]), (2, [2])]


def test_reach_estimate_is_within_tolerance_and_ignores_duplicates(spark, source):
    rng = random.Random(9)
    events = [
        ("big", rng.choice([0, 1, 6, 7]), str(rng.randrange(20_000)))
        for _ in range(30_000)
    ]
    events += [
        ("small", 0, ""),
        ("small", 6, "x"),
        ("small", 7, "x"),
        (None, 0, "x"),
        ("none", 0, None),
    ]
    rows = readings(
        *[
            {
                "metadata": {"tenant_id": tenant},
                "ts": NOON + timedelta(day),
                "device_id": device,
            }
            for tenant, day, device in events
        ]
    )
    actual = collect_sorted_tuples(device_reach_estimate(spark, source(telemetry=rows)))
    assert len(actual) == 7
    for tenant, date, count, *estimates in actual:
        day = (date - NOON.date()).days
        assert count == sum(row[:2] == (tenant, day) for row in events)
        for estimate, lookback_days in zip(estimates, (0, 6)):
            exact_count = len(
                {
                    d
                    for t, n, d in events
                    if t == tenant and day - lookback_days <= n <= day
                }
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count
    with_duplicates = collect_sorted_tuples(
        device_reach_estimate(spark, source(telemetry=rows[::-3]))
    )
    assert [row[3:] for row in with_duplicates] == [row[3:] for row in actual]


def test_state_refresh_is_idempotent(spark, tiny, tmp_path):
    first_output = str(tmp_path / "first")
    second_output = str(tmp_path / "second")
    asset_state_refresh(spark, tiny, output=first_output)
    asset_state_refresh(spark, f"store:{first_output}|{tiny}", output=second_output)
    assert collect_sorted_tuples(
        Store(spark, first_output).read("assets")
    ) == collect_sorted_tuples(Store(spark, second_output).read("assets"))


def test_assigned_devices_are_written_to_the_assets(spark, source, output):
    assets = [
        {"asset_id": "b"},
        {"asset_id": "a"},
        {"asset_id": "c", "device_id": "1"},
        {"asset_id": "d"},
    ]
    input_dir = source(
        assets=assets, telemetry=readings({}, {"device_id": "9"}, {"device_id": "10"})
    )
    asset_identifier_assignment(spark, input_dir, output=output)
    stored_rows = collect_sorted_tuples(
        Store(spark, output).read("assets"), "asset_id", "device_id"
    )
    assert stored_rows == [("a", "10"), ("b", "9"), ("c", "1"), ("d", None)]


def test_relocation_and_search_filter_by_floor_tag(spark, source, output):
    assets = [
        {
            "asset_id": asset_id,
            "location_id": location_id,
            "is_active": True,
            "parents": [("floor", floor)],
        }
        for asset_id, location_id, floor in [
            ("a", "old", "4"),
            ("b", "old", "5"),
            ("c", "shed", "4"),
        ]
    ]
    files = make_landing_file_rows("location", {"l": "header\nnew,Name,City,ST,1.5,2"})
    files += make_landing_file_rows(
        "asset_move", {"m": "header\nold,new\nnew,\nshed,nowhere"}
    )
    input_dir = source(assets=assets, landing_files=files)
    tag_filter = {"floor": 4}
    assert collect_sorted_tuples(
        asset_relocation(spark, input_dir, output=output, tags=tag_filter)
    ) == [
        ("a", "moved", "new", 1.5, 2.0),
        ("b", "kept", "old", None, None),
        ("c", "rejected", "shed", None, None),
    ]
    assert collect_sorted_tuples(Store(spark, output).read("rejected_orders")) == [
        ("shed", "nowhere")
    ]
    result_df = asset_search(
        spark, input_dir, questions="active", where="location_id=old", tags=tag_filter
    )
    assert collect_sorted_tuples(result_df, "asset_id") == [("a",)]
