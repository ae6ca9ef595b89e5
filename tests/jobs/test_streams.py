"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from recordloom.catalog import all_jobs, get_job_sql
from recordloom.sources.store import Store
from recordloom.sources.tables import stream_table
from recordloom.streaming.runner import Pace, run_stream
from tests.comparison import assert_matches_sql
from tests.tables import (
    make_edge_case_rows,
    read_sample_rows,
    collect_sorted_tuples,
    when,
    append_to_table,
)

# Streaming source table for each job.
STREAMS = {
    "asset_state_stream": "telemetry",
    "device_silence_stream": "telemetry",
    "telemetry_activity_stream": "telemetry",
    "telemetry_bucket_stream": "telemetry",
    "telemetry_dedup_stream": "telemetry",
    "change_audit_log": "change_events",
    "change_replica_stream": "change_events",
    "claim_cdc_assembly": "change_events",
    "counter_stamp_stream": "change_events",
    "party_source_change_stream": "change_events",
    "replica_progress_stream": "change_events",
    "wellness_activity_upsert": "change_events",
    "claim_change_history": "claim_updates",
    "claim_notice_suppression": "claim_updates",
    "comm_topic_ingest": "landing_files",
}
REDELIVERED_TABLES = ("change_events", "claim_updates")
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def simulate_crash_before_checkpoint(output: str) -> None:
    """Delete the last checkpoint commit to simulate a crash right after the sink commit."""
    commits_dir = Path(output, "position", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_pieces(spark, name: str, folder: Path) -> None:
    job, table = all_jobs()[name], STREAMS[name]
    source_dir = folder / "source"
    output = str(folder / "output")
    for static_table in ("assets", "claims", "members"):
        append_to_table(source_dir, static_table, read_sample_rows(static_table))
    rows = make_edge_case_rows(table)
    if table in REDELIVERED_TABLES:
        rows += rows[::4]
    random.Random(8).shuffle(rows)

    chunk_size = len(rows) // 3
    append_to_table(source_dir, table, rows[:chunk_size])
    job(spark, str(source_dir), output=output)
    simulate_crash_before_checkpoint(output)
    append_to_table(source_dir, table, rows[chunk_size : 2 * chunk_size])
    append_to_table(source_dir, table, rows[2 * chunk_size :])
    result_df = job(spark, str(source_dir), output=output, pace=ONE_FILE_PER_BATCH)
    assert assert_matches_sql(result_df, get_job_sql(job), str(source_dir)) > 0
    assert Store(spark, output).last_batch >= 2


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        n: pool.submit(run_in_pieces, spark, n, tmp_path_factory.mktemp(n))
        for n in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_batching_restarts_and_redelivery(runs, name):
    runs[name].result()


def test_failed_batch_is_applied_exactly_once_after_restart(spark, source, output):
    for row_id in (1, 2, 3):
        folder = source(claims=[{"id": row_id}])

    def run_query(fail_after: int | None):
        store = Store(spark, output)

        def process_batch(batch_df):
            store.append("seen", batch_df)
            if store.last_batch == fail_after:
                raise RuntimeError("stopped")

        run_stream(
            stream_table(spark, folder, "claims", "id bigint", 1), store, process_batch
        )

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_query(fail_after=0)
    assert collect_sorted_tuples(Store(spark, output).read("seen")) == [(1,)]
    run_query(fail_after=None)
    assert collect_sorted_tuples(Store(spark, output).read("seen")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_running_stream_picks_up_new_files(spark, source, output):
    session = spark.newSession()
    job = all_jobs()["telemetry_dedup_stream"]

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while Store(spark, output).last_batch < batch_id:
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    folder = source(telemetry=[{"reading_id": 1, "device_id": "a"}])
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            job, session, folder, output=output, pace=Pace(every="1 second")
        )
        try:
            wait_for_batch(0)
            source(telemetry=[{"reading_id": 2, "device_id": "a"}])
            wait_for_batch(1)
        finally:
            for query in session.streams.active:
                query.stop()
    assert collect_sorted_tuples(job_future.result(), "reading_id", "copies") == [
        (2, 2)
    ]


def test_stream_without_input_creates_empty_tables(spark, tmp_path):
    (tmp_path / "telemetry.parquet").mkdir()
    assert all_jobs()["telemetry_dedup_stream"](spark, str(tmp_path)).count() == 0


def make_reading(
    reading_id: int, arrival_time: str, event_time: str, measures: str = "{}"
) -> dict:
    timestamps = {
        "arrival_ts": when(f"2025-06-{arrival_time}"),
        "ts": when(f"2025-06-{event_time}"),
    }
    return {
        "reading_id": reading_id,
        "device_id": "d",
        "measures": measures,
        **timestamps,
    }


def test_out_of_order_files_are_applied_in_arrival_time_order(spark, source):
    nested_json = "[" * 200 + "]" * 200
    source(assets=[{"asset_id": "a", "device_id": "d"}])
    source(
        telemetry=[
            make_reading(2, "22", "21", f'{{"air_temp":5.0,"mode":{nested_json}}}')
        ]
    )
    folder = source(
        telemetry=[
            make_reading(1, "21", "20", '{"power":1}'),
            make_reading(3, "23", "21"),
        ]
    )
    result_df = all_jobs()["asset_state_stream"](spark, folder, pace=ONE_FILE_PER_BATCH)
    assert collect_sorted_tuples(result_df) == [
        ("a", when("2025-06-21"), 2, 1, "5.0", "1", nested_json)
    ]


def test_null_fields_preserve_state_and_malformed_measures_are_skipped(spark, source):
    # These edge-case and malformed payloads are synthetic.
    payloads = [
        '{"air_temp":1.50,"power":true,"mode":"null"}',
        '{"air_temp":2,"air_temp":null,"mode":null}',
        '{"power": null}',
        "{}",
        '{"power":9',
        None,
    ]
    source(assets=[{"asset_id": "a", "device_id": "d"}])
    readings = [
        make_reading(day, str(day), str(day), payload)
        for day, payload in enumerate(payloads, 10)
    ]
    result_df = all_jobs()["asset_state_stream"](spark, source(telemetry=readings))
    assert collect_sorted_tuples(result_df) == [
        ("a", when("2025-06-13"), 4, 0, "1.50", "true", "null")
    ]


def test_late_readings_are_counted_in_their_window(spark, source):
    for reading_id, arrival_time in enumerate(
        ["20 10:00", "29 00:00", "29 00:59", "20 10:30"]
    ):
        folder = source(
            telemetry=[make_reading(reading_id, arrival_time, arrival_time[:2])]
        )
    result_df = all_jobs()["telemetry_activity_stream"](
        spark, folder, pace=ONE_FILE_PER_BATCH
    )
    assert collect_sorted_tuples(result_df) == [
        ("unknown", when("2025-06-20 10:00"), 2, 37_800),
        ("unknown", when("2025-06-29 00:00"), 2, 3_540),
    ]
