"""Tests for partition-based retention on synthetic messages."""

from pathlib import Path

from recordloom.plans.messages.retention import comm_retention
from recordloom.sources.store import Store
from tests.tables import make_rows, spoilt, collect_sorted_tuples, when


def test_only_cutoff_partition_is_read_and_rewritten(spark, source, output):
    def run_retention(now: str):
        return collect_sorted_tuples(
            comm_retention(spark, source_dir, output=output, now=now, days=10)
        )

    def list_data_files(day: str = "*") -> set[Path]:
        return set(Path(output).glob(f"data/*/archive_day={day}/*.parquet"))

    dates = ["01-31 23:00", "02-01 06:00", "02-01 18:00", "02-02 00:00", None]
    rows = [(n, date and when(f"2025-{date}")) for n, date in enumerate(dates)]
    source_dir = source(
        comm_messages=make_rows("message_id archive_date", *rows, doc_type="t")
    )
    initial_report = run_retention("2025-02-01")
    initial_files = list_data_files()
    with spoilt(initial_files):
        assert run_retention("2025-02-01") == initial_report
    assert list_data_files() == initial_files and len(initial_files) == 4

    with spoilt(initial_files - list_data_files("2025-02-01")):
        assert run_retention("2025-02-11 18:00") == [
            ("t", "2025-01", 1, 0, None),
            ("t", "2025-02", 1, 2, when("2025-02-01 18:00")),
            ("t", "none", 0, 1, None),
        ]
    assert [file.parent.name for file in list_data_files() - initial_files] == [
        "archive_day=2025-02-01"
    ]

    unused_partitions = [
        path
        for path in map(Path, Store(spark, output).unused_folders())
        if "=" in path.name
    ]
    assert [path.name for path in unused_partitions] == [
        "archive_day=2025-01-31",
        "archive_day=2025-02-01",
    ]
    with spoilt(file for path in unused_partitions for file in path.iterdir()):
        assert collect_sorted_tuples(
            Store(spark, output).read("messages"), "message_id"
        ) == [(2,), (3,), (4,)]


def test_fully_expired_table_can_be_repopulated(spark, source, output):
    def run_retention(now: str, *rows: tuple):
        source_dir = source(
            comm_messages=make_rows("message_id archive_date", *rows, doc_type="t")
        )
        comm_retention(spark, source_dir, output=output, now=now, days=0)
        return collect_sorted_tuples(
            Store(spark, output).read("messages"), "message_id"
        )

    assert run_retention("2025-02-01", (1, when("2025-01-01"))) == []
    assert run_retention("2025-02-01", (2, when("2025-03-01"))) == [(2,)]
    assert run_retention("2025-04-01") == []
