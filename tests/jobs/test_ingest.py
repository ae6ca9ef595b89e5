"""Tests for the tables and files written by ingestion jobs."""

import json

from recordloom.plans.replication.lag import replication_lag
from recordloom.plans.replication.polling import warehouse_incremental_poll
from recordloom.sources.landing import LOSSLESS_CSV
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table
from recordloom.streaming.assembly import AssemblyPlan, claim_cdc_assembly
from recordloom.streaming.changes import change_audit_log, change_replica_stream
from recordloom.streaming.claims import claim_folder_watch
from recordloom.streaming.messages import comm_topic_ingest
from tests.tables import make_landing_file_rows, collect_sorted_tuples, when

NOON = when("2025-06-20 12:00")


def make_event(seq: int, operation: str, document=None, ns: str = "shop.raw") -> dict:
    return {
        "seq": seq,
        "operation_type": operation,
        "ns": ns,
        "document_key": "key",
        "full_document": document and json.dumps(document),
        "cluster_time": NOON,
    }


def test_late_event_corrects_audit_log_without_restoring_deleted_record(
    spark, source, tmp_path
):
    def process_events(*events):
        source_dir = source(change_events=list(events))
        replica_df = change_replica_stream(
            spark, source_dir, output=str(tmp_path / "replica"), excluded=["x.y"]
        )
        audit_df = change_audit_log(
            spark, source_dir, output=str(tmp_path / "log"), excluded=["x.y"]
        )
        return replica_df.count(), dict(
            collect_sorted_tuples(audit_df, "seq", "logged_document")
        )

    first_run = process_events(
        make_event(1, "insert", "a"),
        make_event(4, "delete"),
        make_event(5, "insert", "z", ns="x.y"),
    )
    assert first_run == (0, {1: '"a"', 4: '"a"'})
    second_run = process_events(
        make_event(2, "replace", "b"), make_event(3, "update"), make_event(6, "delete")
    )
    assert second_run == (
        0,
        {1: '"a"', 2: '"b"', 3: "ERROR Missing document", 4: '"b"', 6: "key"},
    )


def test_child_records_stay_pending_until_parent_arrives(spark, source, output):
    plan = AssemblyPlan(
        "shop.raw", "order_id", ["placed_at"], "items", "item_id", ["colour"]
    )

    def process_events(*events):
        documents_df = claim_cdc_assembly(
            spark, source(change_events=list(events)), output=output, plan=plan
        )
        return collect_sorted_tuples(documents_df), collect_sorted_tuples(
            Store(spark, output).read("raw_records"), "seq", "processed"
        )

    item = {"order_id": "o", "item_id": "i", "colour": "red"}
    assert process_events(make_event(1, "insert", item)) == ([], [(1, False)])
    documents, processed_flags = process_events(
        make_event(2, "insert", {"order_id": "o", "placed_at": 1_000_001})
    )
    assert documents == [
        ("o", when("1970-01-01 00:00:01.000001"), [{"item_id": "i", "colour": "red"}])
    ]
    assert processed_flags == [(1, True), (2, True)]


def test_folder_watch_loads_files_once_and_archives_them(
    spark, source, tmp_path, output
):
    # Synthetic notes covering CSV quoting, escaping and whitespace edge cases.
    notes = [
        ' "a", b\\ ',
        "x\ny\r\nz\r",
        "é\t",
        '"',
        "\\",
        " ",
        "#",
        "null",
        "\n",
        "",
        None,
    ]
    rows = [
        {
            "update_id": n,
            "claim_id": "c",
            "updated_at": when("2025-03-09 02:30:00.000001"),
            "notes": text,
        }
        for n, text in enumerate(notes)
    ]
    updates_df = read_table(spark, source(claim_updates=rows), "claim_updates")
    input_dir = tmp_path / "in box"

    def write_and_ingest(condition: str):
        updates_df.filter(condition).write.mode("append").options(**LOSSLESS_CSV).csv(
            str(input_dir)
        )
        return claim_folder_watch(spark, str(input_dir), output=output)

    write_and_ingest("update_id < 6")
    write_and_ingest("false")
    history_df = write_and_ingest("update_id > 3")
    expected = [
        (row["update_id"], row["updated_at"], row["notes"] or None) for row in rows
    ]
    assert (
        collect_sorted_tuples(history_df, "update_id", "updated_at", "notes")
        == expected
    )
    assert not list(input_dir.glob("*.csv"))
    assert len(list(tmp_path.glob("in box-processed/*/*.csv"))) == 3


def test_invalid_messages_are_quarantined_once(spark, source, output):
    # Synthetic input with deliberately malformed lines.
    text = '{"taxonomy_identifier":"a","_id":"1"}\n{"taxonomy_identifier":7}\n{"taxo\n'
    source_dir = source(
        landing_files=make_landing_file_rows(
            "comm_topic", {"f": text + '{"taxonomy_identifier":"a"}'}
        )
    )
    comm_topic_ingest(spark, source_dir, output=output)
    messages_df = comm_topic_ingest(spark, source_dir, output=output)
    assert collect_sorted_tuples(messages_df, "message_key", "old_id") == [("a", "1")]
    assert collect_sorted_tuples(
        Store(spark, output).read("quarantine"), "line_nbr"
    ) == [(2,), (3,)]


def test_polling_handles_timestamp_ties_without_loss_or_duplicates(
    spark, source, output
):
    def poll(*rows):
        options = {"output": output, "tables": {"claims": "id"}, "rows_per_cycle": 4}
        change_log_df = warehouse_incremental_poll(
            spark, source(claims=list(rows)), **options
        )
        return sorted(
            int(key) for (key,) in collect_sorted_tuples(change_log_df, "row_key")
        )

    excluded_rows = [{"id": 90, "modified_at": when("2025-06-18")}, {"id": 91}]
    assert poll(
        *excluded_rows, *[{"id": n, "modified_at": NOON} for n in range(1, 10)]
    ) == list(range(1, 10))
    assert poll({"id": 0, "modified_at": NOON, "claim_id": "late"}) == list(range(10))
    assert poll() == list(range(10))
    store = Store(spark, output)
    assert collect_sorted_tuples(store.read("poll_log"), "cycle", "mark") == [
        (cycle, NOON) for cycle in (1, 2, 3, 4)
    ]
    assert collect_sorted_tuples(
        store.read("change_log").select("claims.claim_id").dropna()
    ) == [("late",)]


def test_lag_percentiles(spark, source):
    lags = [*range(-1, 199)]
    events = [
        make_event(n, "insert")
        | {"received_at": NOON + (NOON.resolution * (lag * 1000 + 500))}
        for n, lag in enumerate(lags)
    ]
    excluded_events = [
        make_event(900, "insert"),
        make_event(901, "insert", ns="test.mytest") | {"received_at": NOON},
    ]
    (lag_stats,) = collect_sorted_tuples(
        replication_lag(
            spark, source(change_events=events + events[:50] + excluded_events)
        )
    )
    assert lag_stats[:4] == ("shop.raw", NOON, 200, 198)
    for quantile, lag in zip((0.5, 0.99), lag_stats[4:]):
        assert abs(lags.index(lag) / len(lags) - quantile) <= 0.01
