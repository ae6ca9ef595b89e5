"""Tests for streams that upsert events into one row per key, using synthetic data."""

import json

from recordloom.streaming.changes import counter_stamp_stream, wellness_activity_upsert
from recordloom.streaming.runner import Pace
from recordloom.streaming.telemetry import telemetry_bucket_stream
from tests.tables import make_rows, collect_sorted_tuples, when

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def inserts(namespace: str, documents: dict[int, dict]) -> list[dict]:
    rows = [(seq, json.dumps(document)) for seq, document in documents.items()]
    return make_rows("seq full_document", *rows, ns=namespace, operation_type="insert")


def test_only_counters_without_updated_field_are_stamped(spark, source):
    stamped_counter = {"counter": 2, "tally": 1, "updated": {"counter": 0}}
    source(
        change_events=inserts(
            "ops.counters", {5: {"counter": 1, "tally": 50}, 6: stamped_counter}
        )
    )
    later_documents = {
        3: {"counter": 1, "tally": 30},
        5: {"counter": 1, "tally": 50},
        7: {"counter": 3},
    }
    other_namespace_events = inserts("test.counters", {8: {"counter": 4}})
    source_dir = source(
        change_events=inserts("ops.counters", later_documents) + other_namespace_events
    )
    stamps_df = counter_stamp_stream(spark, source_dir, pace=ONE_FILE_PER_BATCH)
    assert collect_sorted_tuples(stamps_df) == [
        (1, 100_001, 100_050, 5, 2),
        (3, 100_003, None, 7, 1),
    ]


def test_activity_upsert_keeps_latest_version_by_sequence(spark, source):
    def make_batch(**categories: str) -> dict:
        return {
            "data": [
                {"id": activity_id, "category": category}
                for activity_id, category in categories.items()
            ]
        }

    source(
        change_events=inserts("wellness.batches", {2: make_batch(a="run", b="swim")})
    )
    later_documents = {1: make_batch(a="walk"), 3: make_batch(b="dive")}
    source_dir = source(change_events=inserts("wellness.batches", later_documents))
    activities_df = wellness_activity_upsert(spark, source_dir, pace=ONE_FILE_PER_BATCH)
    assert collect_sorted_tuples(activities_df, "activity_id", "category") == [
        ("a", "run"),
        ("b", "dive"),
    ]


def test_bucket_deduplicates_values_and_counts_all_points(spark, source):
    def make_readings(*rows: tuple) -> list[dict]:
        reading_rows = [
            (
                reading_id,
                device_id,
                when(f"2025-06-{day}"),
                json.dumps({"power": value}),
            )
            for reading_id, device_id, day, value in rows
        ]
        return make_rows("reading_id device_id ts measures", *reading_rows)

    source(
        telemetry=make_readings(
            (1, "a", 30, 2), (2, "a", 10, 5), (3, "b", 29, 1), (4, "c", 30, "7")
        )
    )
    source_dir = source(
        telemetry=make_readings((5, "a", 20, 5), (6, "a", 11, 0.5), (7, "b", 30, None))
    )
    buckets_df = telemetry_bucket_stream(spark, source_dir, pace=ONE_FILE_PER_BATCH)
    columns = (
        "device_id",
        "data_points",
        "point_count",
        "last_point_value",
        "active_24h",
    )
    assert collect_sorted_tuples(buckets_df, *columns) == [
        ("a", [0.5, 2, 5], 4, 2, True),
        ("b", [1], 1, 1, False),
    ]
