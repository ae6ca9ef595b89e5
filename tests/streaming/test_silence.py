"""Tests for device inactivity detection, using synthetic readings."""

import pytest

from recordloom.sources.store import Store
from recordloom.streaming.runner import Pace
from recordloom.streaming.silence import device_silence_stream
from tests.tables import collect_sorted_tuples, when


def june_timestamp(day_time: str | None):
    return day_time and when(f"2025-06-{day_time}")


def make_reading(
    device_id: str | None, event_time: str, arrival_time: str | None = None
) -> dict:
    return {
        "device_id": device_id,
        "ts": june_timestamp(event_time),
        "arrival_ts": june_timestamp(arrival_time or event_time),
    }


def spells(silences_df) -> list[tuple]:
    return collect_sorted_tuples(
        silences_df, "device_id", "last_heard_ts", "resumed_ts"
    )


def listed(*rows: tuple) -> list[tuple]:
    return [
        (device_id, june_timestamp(last_seen), june_timestamp(resumed))
        for device_id, last_seen, resumed in rows
    ]


def test_other_devices_advance_watermark_and_late_readings_correct_gaps(
    spark, source, output
):
    def process_readings(*readings: dict) -> list[tuple]:
        source_dir = source(telemetry=list(readings))
        return spells(device_silence_stream(spark, source_dir, output=output, now=None))

    assert (
        process_readings(
            make_reading("a", "01"),
            make_reading("b", "01"),
            make_reading("c", "01"),
            make_reading("c", "02"),
        )
        == []
    )
    assert process_readings(make_reading("c", "03")) == listed(
        ("a", "01", None), ("b", "01", None)
    )
    late_readings = [
        make_reading("a", "02", "01"),
        make_reading("b", "02 12:00", "01"),
        make_reading("d", "01", "01"),
    ]
    assert process_readings(*late_readings) == listed(
        ("b", "01", "02 12:00"), ("d", "01", None)
    )


def test_now_has_microsecond_precision_and_defers_future_readings(
    spark, source, output
):
    def run_as_of(now: str, **options):
        return device_silence_stream(
            spark, source_dir, output=output, now=june_timestamp(now), **options
        )

    source(
        telemetry=[
            make_reading("on time", "10 04:00:00.000500"),
            make_reading(None, "01"),
        ]
    )
    source(telemetry=[make_reading("overdue", "10 04:00:00.000499")] * 2)
    clock_reset_reading = {
        "device_id": "ahead",
        "ts": when("1969-12-31"),
        "arrival_ts": june_timestamp("01"),
    }
    source_dir = source(
        telemetry=[clock_reset_reading, make_reading("ahead", "11", "01")]
    )

    initial_df = run_as_of("10 06:00:00.000500", hours=2, pace=Pace(files_per_batch=2))
    assert collect_sorted_tuples(initial_df) == [
        ("ahead", when("1969-12-31"), when("1969-12-31 02:00"), None),
        (
            "overdue",
            june_timestamp("10 04:00:00.000499"),
            june_timestamp("10 06:00:00.000499"),
            None,
        ),
    ]
    assert spells(run_as_of("11", hours=2)) == [
        ("ahead", when("1969-12-31"), june_timestamp("11")),
        *listed(
            ("on time", "10 04:00:00.000500", None),
            ("overdue", "10 04:00:00.000499", None),
        ),
    ]
    with pytest.raises(ValueError, match="cannot be earlier"):
        run_as_of("10", hours=2)
    with pytest.raises(ValueError, match="was written with"):
        run_as_of("12", hours=3)


def test_pending_timers_fire_on_restart_without_new_input(spark, source, output):
    source_dir = source(telemetry=[make_reading("a", "01")])
    early_stop_session = spark.newSession()
    early_stop_session.conf.set(
        "spark.sql.streaming.noDataMicroBatches.enabled", "false"
    )
    assert (
        spells(device_silence_stream(early_stop_session, source_dir, output=output))
        == []
    )
    assert spells(device_silence_stream(spark, source_dir, output=output)) == listed(
        ("a", "01", None)
    )


def test_devices_share_state_rows(spark, source, output):
    device_ids = [f"d{n:04d}" for n in range(2_000)]
    source_dir = source(
        telemetry=[make_reading(device_id, "01") for device_id in device_ids]
    )
    silences_df = device_silence_stream(spark, source_dir, output=output)
    assert spells(silences_df) == listed(
        *[(device_id, "01", None) for device_id in device_ids]
    )
    assert (
        spark.read.format("statestore").load(f"{output}/position").count()
        < len(device_ids) / 10
    )


@pytest.mark.parametrize("groups", [1, None])
def test_each_device_has_its_own_timer_with_and_without_groups(
    spark, source, output, groups
):
    def process_readings(*readings: dict) -> list[tuple]:
        source_dir = source(telemetry=list(readings))
        return spells(device_silence_stream(spark, source_dir, output=output, now=None))

    Store(spark, output).fixed("fold_groups", lambda: groups)
    edge_cases = [
        make_reading(None, "01"),
        make_reading("timeless", None, "01"),
        make_reading("", "01"),
        make_reading("", "01"),
    ]
    later_readings = [make_reading("b", "01 18:00"), make_reading("c", "02 06:00")]
    assert process_readings(*edge_cases, *later_readings) == listed(("", "01", None))
    assert process_readings(make_reading("c", "03")) == listed(
        ("", "01", None), ("b", "01 18:00", None)
    )
    assert process_readings(make_reading("", "02", "03")) == listed(
        ("b", "01 18:00", None)
    )


def test_stream_can_start_before_source_table_exists(spark, source, output):
    source_dir = source(assets=[{"asset_id": "a"}])
    assert spells(device_silence_stream(spark, source_dir, output=output)) == []
    source(telemetry=[make_reading("a", "01")])
    assert spells(device_silence_stream(spark, source_dir, output=output)) == listed(
        ("a", "01", None)
    )
