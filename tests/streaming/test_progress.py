"""Tests for replica progress metrics, using synthetic change events."""

from queue import Queue

from pyspark.sql.streaming import StreamingQueryListener

from recordloom.sources.store import Store
from recordloom.streaming.progress import INTAKE_METRICS, replica_progress_stream
from recordloom.streaming.runner import Pace
from tests.tables import collect_sorted_tuples, when


def seconds_after_noon(seconds: str | None):
    return seconds and when(f"2025-06-20 12:00:{seconds}")


def make_event(
    seq: int,
    event_seconds: str,
    received_seconds: str | None,
    operation="insert",
    ns="shop.raw",
) -> dict:
    document = {"ns": ns, "document_key": f"k{seq}", "full_document": "{}"}
    timestamps = {
        "cluster_time": seconds_after_noon(event_seconds),
        "received_at": seconds_after_noon(received_seconds),
    }
    return {"seq": seq, "operation_type": operation} | document | timestamps


class ProgressListener(StreamingQueryListener):
    """Collects the `position` metric reported by each micro-batch."""

    def __init__(self):
        self.positions = Queue()

    def onQueryProgress(self, event):
        self.positions.put(event.progress.observedMetrics[INTAKE_METRICS].position)

    def onQueryStarted(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def test_checks_and_batch_progress_report_replication_lag(spark, source, output):
    source(
        change_events=[
            make_event(1, "10", "09.9"),
            make_event(2, "01.9", "10", ns="test.mytest"),
        ]
    )
    unconsumed_events = [make_event(3, "15.9", None), make_event(4, "20", "21", "drop")]
    source(change_events=[make_event(1, "10", "09.9"), *unconsumed_events])
    source_dir = source(
        change_events=[make_event(5, "12.1", "45"), make_event(6, "11", "49.9")]
    )
    session = spark.newSession()
    listener = ProgressListener()
    session.streams.addListener(listener)

    checks_df = replica_progress_stream(
        session, source_dir, output=output, pace=Pace(files_per_batch=1)
    )
    assert collect_sorted_tuples(checks_df) == [
        (
            seconds_after_noon("10"),
            1,
            seconds_after_noon("10"),
            seconds_after_noon("01.9"),
            -9,
        ),
        (
            seconds_after_noon("20"),
            0,
            seconds_after_noon("10"),
            seconds_after_noon("15.9"),
            5,
        ),
        (
            seconds_after_noon("50"),
            2,
            seconds_after_noon("12.1"),
            seconds_after_noon("20"),
            8,
        ),
    ]
    store = Store(spark, output)
    assert collect_sorted_tuples(store.read("progress")) == [
        (0, 2, 2, seconds_after_noon("10"), seconds_after_noon("20"), 10),
        (1, 0, 2, seconds_after_noon("10"), seconds_after_noon("20"), 10),
        (2, 2, 6, seconds_after_noon("12.1"), seconds_after_noon("20"), 8),
    ]
    assert collect_sorted_tuples(store.read("replica"), "document_key") == [
        ("k1",),
        ("k5",),
        ("k6",),
    ]
    assert [listener.positions.get(timeout=30) for _ in range(3)] == [2, 1, 6]

    replica_progress_stream(
        spark, source(change_events=[make_event(5, "12.1", "45")]), output=output
    )
    *_, redelivery_progress = collect_sorted_tuples(
        Store(spark, output).read("progress")
    )
    assert redelivery_progress == (
        3,
        0,
        6,
        seconds_after_noon("12.1"),
        seconds_after_noon("20"),
        8,
    )
