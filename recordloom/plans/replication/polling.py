"""Timestamp-based change data capture for tables without a change stream."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from recordloom.catalog import job
from recordloom.functions.columns import floor_div, lookup_code
from recordloom.functions.times import TimestampLike, at
from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    required_partitions,
    union_all,
)
from recordloom.operators.ordering import number_rows
from recordloom.plans.periods import PERIOD_START
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

# Maps each polled table to its primary key column.
POLLED_TABLES = {
    "providers": "provider_id",
    "members": "id",
    "claims": "id",
    "claim_lines": "id",
}

_CHANGE_KEY = ["modified_at", "doc_type", "row_key"]


def read_high_water_marks(store: Store) -> tuple[dict[str, str], int]:
    """Return the recorded high-water marks by `doc_type` and the last cycle number."""
    if not store.has("poll_log"):
        return {}, 0
    grouped_log = store.read("poll_log").groupBy("doc_type")
    latest_per_table = grouped_log.agg(
        F.max("mark").cast("string"), F.max("cycle")
    ).collect()
    high_water_marks = {doc_type: mark for doc_type, mark, _ in latest_per_table}
    return high_water_marks, max((cycle for _, _, cycle in latest_per_table), default=0)


def get_unlogged_changes(
    store: Store,
    df: DataFrame,
    table: str,
    key: str,
    start: TimestampLike,
    high_water_mark: str | None,
) -> DataFrame:
    """Return a table's unlogged changes, with each full row in a struct named after the table.

    Rows at the high-water mark are anti-joined to the log so ties are neither lost nor duplicated.
    """
    changes = df.filter(col("modified_at") > at(start)).select(
        "modified_at",
        lit(_doc_type(table)).alias("doc_type"),
        col(key).cast("string").alias("row_key"),
        struct("*").alias(table),
    )
    if high_water_mark is None:
        return changes
    logged_keys = (
        store.read("change_log")
        .filter(col("modified_at") == at(high_water_mark))
        .select(*_CHANGE_KEY)
    )
    return changes.filter(col("modified_at") >= at(high_water_mark)).join(
        logged_keys, _CHANGE_KEY, "left_anti"
    )


def stage_backlog_chunks(
    backlog: DataFrame, target_chunks: int, max_rows: int
) -> list[DataFrame]:
    """Stage a backlog as consecutive chunks of at most `max_rows`, each in its own directory."""
    changes, row_count = materialize_with_metrics(backlog, "count(*)")
    if not row_count:
        return []
    chunk_size = min(required_partitions(row_count, target_chunks), max_rows)
    numbered = number_rows(changes, [], _CHANGE_KEY, "part")
    staged = materialize(
        numbered.withColumn("part", floor_div(col("part") - 1, chunk_size)), "part"
    )
    return [
        staged.filter(col("part") == n).drop("part")
        for n in range(required_partitions(row_count, chunk_size))
    ]


@job
def warehouse_incremental_poll(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    tables: Mapping[str, str] = POLLED_TABLES,
    start: TimestampLike = PERIOD_START,
    cycles: int = 3,
    rows_per_cycle: int = 10_000_000,
) -> DataFrame:
    """Append every row changed since the last poll to `change_log`, oldest first.

    The tables are scanned once. The backlog is then processed in `cycles` chunks, or more if a
    chunk would exceed `rows_per_cycle`. Each cycle reads only its own chunk and commits the rows
    in the same transaction as their counts and high-water marks in `poll_log`.
    """
    store = Store(spark, output)
    high_water_marks, last_cycle = read_high_water_marks(store)
    backlog = union_all(
        get_unlogged_changes(
            store,
            read_table(spark, source, table),
            table,
            key,
            start,
            high_water_marks.get(_doc_type(table)),
        )
        for table, key in tables.items()
    )
    for cycle, changes in enumerate(
        stage_backlog_chunks(backlog, cycles, rows_per_cycle), last_cycle + 1
    ):
        with store.transaction():
            grouped_changes = store.append("change_log", changes).groupBy("doc_type")
            summary = grouped_changes.agg(
                count("*").alias("rows"), F.max("modified_at").alias("mark")
            )
            store.append("poll_log", summary.withColumn("cycle", lit(cycle)))

    change_log = store.read("change_log") if store.has("change_log") else backlog
    high_water_marks = {
        **{_doc_type(table): str(start) for table in tables},
        **read_high_water_marks(store)[0],
    }
    final_mark = lookup_code("doc_type", high_water_marks).cast("timestamp_ntz")
    return change_log.select(
        "doc_type", "row_key", "modified_at", final_mark.alias("final_mark")
    )


def _doc_type(table: str) -> str:
    return f"{table}_change"
