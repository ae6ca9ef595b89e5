"""Tests for incrementally updating index entries as the source table changes."""

from pathlib import Path

import pytest

from recordloom.indexes.entries import IndexEntryTable, with_digest
from recordloom.sources.store import Store
from tests.tables import create_dataframe, spoilt, collect_sorted_tuples

UNCHANGED_ROWS = [(f"item {n}", None, n % 3) for n in range(20)]


@pytest.fixture
def table(unbroadcast):
    schema = "name string, note string, shelf int"
    return lambda rows: with_digest(create_dataframe(unbroadcast, rows, schema))


@pytest.fixture
def entries(unbroadcast, output, table) -> IndexEntryTable:
    entry_table = IndexEntryTable(
        Store(unbroadcast, output), "items", ["shelf"], lambda df: df.coalesce(1)
    )
    entry_table.replace(table([*UNCHANGED_ROWS, ("a", None, 0), ("a", None, 0)]))
    return entry_table


def test_tracks_duplicates_nulls_and_reinserted_rows(spark, output, table, entries):
    for extra_rows in ([("a", None, 0)], [(None, "a", 0)], [("a", None, 0)] * 3):
        entries.apply(*entries.changes(table(UNCHANGED_ROWS + extra_rows))[:2])
        assert collect_sorted_tuples(entries.read()) == collect_sorted_tuples(
            table(UNCHANGED_ROWS + extra_rows), "name", "note", "shelf"
        )
    assert entries.changes(table(UNCHANGED_ROWS + extra_rows)).size == 0
    assert (
        Store(spark, output).read("items").count()
        == len(UNCHANGED_ROWS) + 2 + 1 + 1 + 3
    )


def test_filtered_read_prunes_tombstone_partitions(output, table, entries):
    entries.apply(*entries.changes(table(UNCHANGED_ROWS[6:]))[:2])
    with spoilt(Path(output).glob("data/*/shelf=[01]/*.parquet")):
        assert collect_sorted_tuples(entries.read("shelf = 2")) == sorted(
            UNCHANGED_ROWS[8::3]
        )


def test_requires_rebuild_when_changes_exceed_build_size(table, entries):
    entries.apply(*entries.changes(table(UNCHANGED_ROWS[:5]))[:2])
    assert entries.changes(table(UNCHANGED_ROWS)) is None
    entries.replace(table(UNCHANGED_ROWS))
    assert collect_sorted_tuples(entries.read()) == sorted(UNCHANGED_ROWS)
