"""Tests for pagination and telemetry enrichment on synthetic data."""

import pytest

from recordloom.plans.members.profiles import member_profile_pages
from recordloom.plans.messages.history import HistoryRequest, comm_recipient_history
from recordloom.plans.telemetry.lookups import (
    telemetry_context_build,
    telemetry_keyset_lookup,
)
from recordloom.sources.store import Store
from tests.tables import (
    collect_dicts,
    make_landing_file_rows,
    make_rows,
    collect_sorted_tuples,
    when,
)

EARLY = when("2025-03-09 02:30:00.000001")
LATE = when("2025-06-01")
CURSOR_FIELDS = ("after_device_id", "after_ts", "after_reading_id")


@pytest.fixture
def fleet(source) -> str:
    active = [{"is_active": None}, {"is_active": True}]
    inactive = [{"is_active": False}]
    assets = [
        ("1", "b", active),
        ("2", "b", active),
        ("3", "a", active),
        ("4", None, active),
    ]
    readings = [
        (5, "a", LATE),
        (1, "b", LATE),
        (4, "b", EARLY),
        (2, "b", EARLY),
        (3, "b", EARLY),
    ]
    return source(
        assets=make_rows(
            "asset_id device_id alarms",
            *assets,
            ("5", "calm", inactive),
            ("6", "x", None),
        ),
        telemetry=make_rows(
            "reading_id device_id ts", *readings, (6, "calm", LATE), (7, None, LATE)
        ),
    )


def test_keyset_pagination_handles_device_and_timestamp_ties(spark, fleet):
    pages_df = telemetry_keyset_lookup(spark, fleet, page_size=2)
    assert collect_sorted_tuples(
        pages_df, "page_nbr", "hit_nbr", "reading_id", *CURSOR_FIELDS
    ) == [
        (1, 1, 5, None, None, None),
        (1, 2, 2, None, None, None),
        (2, 1, 3, "b", EARLY, 2),
        (2, 2, 4, "b", EARLY, 2),
        (3, 1, 1, "b", EARLY, 4),
    ]
    for page_nbr, cursor in [(1, []), (2, ["b", EARLY, 2])]:
        page_df = telemetry_keyset_lookup(
            spark, fleet, keys=["a", "b"], page_size=2, after=cursor
        )
        expected_df = pages_df.filter(f"page_nbr = {page_nbr}")
        assert collect_sorted_tuples(page_df.drop("page_nbr")) == collect_sorted_tuples(
            expected_df.drop("page_nbr")
        )


def test_keyset_pagination_supports_custom_table_and_order_across_partitions(
    spark, source
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    source_dir = source(
        claims=make_rows("id plan_id", *[(n, "pq"[n % 2]) for n in range(200)])
    )
    options = {"table": "claims", "key": "plan_id", "keys": ["q"], "fields": ["id"]}
    pages_df = telemetry_keyset_lookup(
        session, source_dir, **options, order=["id:desc"], page_size=7
    )
    ids = range(199, 0, -2)
    assert collect_sorted_tuples(pages_df, "page_nbr", "hit_nbr", "id", "after_id") == [
        (n // 7 + 1, n % 7 + 1, ids[n], ids[n // 7 * 7 - 1] if n >= 7 else None)
        for n in range(100)
    ]


def test_recipient_history_is_filtered_and_paginated(spark, source):
    rows = [
        (1, LATE, "SMS", "flu shot", None),
        (2, LATE, "email", "shot", "flu"),
        (3, EARLY, "sms/mms", None, "Shot for FLU"),
        (4, None, "sms", None, None),
        (5, when("2024-06-30"), None, None, None),
    ]
    columns = "message_id activity_at channel campaign_name activity"
    other_recipient_rows = make_rows(
        columns, (6, LATE, "sms"), constituent_identifier="other"
    )
    source_dir = source(
        comm_messages=make_rows(columns, *rows, constituent_identifier="r")
        + other_recipient_rows
    )
    result_columns = ("request_nbr", "page_nbr", "hit_nbr", "message_id", "total_hits")

    requests = [
        HistoryRequest("r"),
        HistoryRequest("r", "sms", "flu shot"),
        HistoryRequest("none"),
    ]
    pages_df = comm_recipient_history(spark, source_dir, requests=requests, page_size=2)
    assert collect_sorted_tuples(pages_df, *result_columns) == [
        (1, 1, 1, 2, 3),
        (1, 1, 2, 1, 3),
        (1, 2, 1, 3, 3),
        (2, 1, 1, 1, 2),
        (2, 1, 2, 3, 2),
    ]
    all_time_options = {"requests": "r", "since": None, "until": None, "page_size": 3}
    last_page = [(1, 2, 1, 5, 5), (1, 2, 2, 4, 5)]
    assert (
        collect_sorted_tuples(
            comm_recipient_history(spark, source_dir, **all_time_options, page=2),
            *result_columns,
        )
        == last_page
    )
    assert (
        collect_sorted_tuples(
            comm_recipient_history(spark, source_dir, **all_time_options),
            *result_columns,
        )[3:]
        == last_page
    )


def test_profile_pages_repeat_provider_and_include_each_claim_once(
    spark, source, output
):
    members = [(1, "busy", "gone"), (2, "busy", "p"), (3, "idle", "gone")]
    claims = [
        (1, "c", "idle"),
        (2, "c", "busy"),
        (3, "B", "busy"),
        (4, "a", "busy"),
        (5, "d"),
    ]
    source_dir = source(
        members=make_rows("id member_id primary_provider_id", *members),
        providers=make_rows("provider_id npi", ("p", "7")),
        claims=make_rows("id claim_id patient_id", *claims),
    )
    member_profile_pages(spark, source_dir, output=output, page_size=2)
    columns = ("member_id", "page_nbr", "primary_provider_id", "primary_provider.npi")
    pages_df = Store(spark, output).read("profile_pages")
    assert collect_sorted_tuples(pages_df, *columns, "claim_summaries.claim_id") == [
        ("busy", 1, None, "7", ["B", "a"]),
        ("busy", 2, None, "7", ["c"]),
        ("idle", 1, "gone", None, []),
    ]


def test_readings_are_enriched_with_first_asset_and_latest_location(spark, source):
    parents = make_rows(
        "rtype rvalue", ("room", None), ("floor", "2"), ("floor", "3"), ("room", "9")
    )
    header = "location_id,name,city,state,longitude,latitude\n"
    within_limit = when("2025-06-01 02:46:40.9")
    over_limit = when("2025-06-01 02:46:41")
    readings = [
        (1, "d", within_limit),
        (2, "d", over_limit),
        (3, "unknown", None),
        (4, None, None),
    ]
    assets = [
        ("b", "d", "other", None),
        ("B", "d", "L", parents),
        ("c", None, "L", None),
    ]
    source_dir = source(
        telemetry=make_rows("reading_id device_id server_ts", *readings, ts=LATE),
        assets=make_rows("asset_id device_id location_id parents", *assets),
        landing_files=make_landing_file_rows(
            "location", {"1": f"{header}L,Old,A,,,", "2": f"{header}L,New,,,,"}
        ),
    )
    enriched_by_id = {
        row["reading_id"]: row
        for row in collect_dicts(telemetry_context_build(spark, source_dir))
    }
    columns = ("asset_id", "floor_name", "room_name", "location_name", "city")
    assert {
        reading_id: [row[name] for name in columns]
        for reading_id, row in enriched_by_id.items()
    } == {
        1: ["B", "2", None, "New", None],
        3: [None] * 5,
        4: [None] * 5,
    }
