"""Exactly-once processing of streaming micro-batches into a store."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    union_all,
)
from recordloom.operators.joins import join_dimension
from recordloom.operators.ranking import last_per_key
from recordloom.session import passing_scratch
from recordloom.sources.store import Store


class Pace(NamedTuple):
    """Trigger settings for a streaming query.

    `files_per_batch` limits the batch size. With `every`, such as "10 seconds", the job polls for
    new data at that interval until it is stopped, instead of exiting once it has caught up.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame], object],
    pace: Pace = AVAILABLE_NOW,
    *,
    after_commit: Callable[[], None] | None = None,
) -> None:
    """Call `apply_batch` on each micro-batch in its own store transaction.

    Spark checkpoints a batch only after it completes, so it replays the last batch after a crash.
    The store commits the batch ID with its writes, and already committed batches are skipped.
    `after_commit` runs in either case and must be idempotent. Data materialized during a batch is
    cleaned up when the batch ends.
    """

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id < store.last_batch:
            raise RuntimeError(
                f"the stream position in {store.path} is older than its tables"
            )
        if batch_id > store.last_batch:
            with passing_scratch(), store.transaction(batch_id):
                apply_batch(batch)
        else:
            # A replayed batch must still be evaluated for keyed state to advance.
            batch.write.format("noop").mode("append").save()
        if after_commit:
            after_commit()

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(apply_once)
        .outputMode("update")
        .trigger(**trigger)
        .option("checkpointLocation", f"{store.path}/position")
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.last_batch < 0:
        # No data has arrived yet, so apply an empty batch to create the tables.
        with store.transaction():
            apply_batch(store.spark.createDataFrame([], stream.schema))


def append_new_rows(
    store: Store, log_table: str, batch: DataFrame, id_column: str
) -> DataFrame:
    """Append the rows whose ID is not yet in `log_table`, and return them."""
    return store.append(log_table, _filter_new_rows(store, log_table, batch, id_column))


def with_adjacent_log_rows(
    store: Store,
    log_table: str,
    batch: DataFrame,
    key: Sequence[str],
    id_column: str,
    adjacency_filter: Column,
    *,
    append: bool = False,
) -> DataFrame:
    """Return a batch's new rows, flagged as `fresh`, plus adjacent log rows with the same key.

    Only rows matching `adjacency_filter` count as adjacent. The batch must come from
    `with_previous_rows`, which supplies all the context needed while IDs arrive in order. Adjacent
    rows are looked up in the log only for keys with out-of-order rows.

    With `append`, the new rows are also appended to the log unchanged.
    """
    new_rows = _filter_new_rows(
        store, log_table, batch.filter("NOT recalled").drop("recalled"), id_column
    )
    if not store.has(log_table):
        # The first batch, often an entire backlog, has no previous rows to join with.
        written = store.append(log_table, new_rows) if append else materialize(new_rows)
        # The store reads in its own session, but the result must keep the stream's session config.
        return new_rows.limit(0).union(written).withColumn("fresh", lit(True))

    previous_rows = batch.filter("recalled").drop("recalled")
    latest_ids = previous_rows.select(*key, col(id_column).alias("_newest"))
    is_late = f"{id_column} < _newest"
    joined = join_dimension(
        new_rows, latest_ids, key, spread_by=id_column, sample_from=batch
    )
    rows = union_all([joined.withColumn("fresh", lit(True)), previous_rows])
    rows, min_late_id = materialize_with_metrics(
        rows, f"min(if({is_late}, {id_column}, NULL))"
    )
    if min_late_id is not None:
        late_keys = rows.filter(is_late).select(*key).distinct()
        history = store.read(log_table, matching=late_keys).filter(adjacency_filter)
        is_recent = col(id_column) >= min_late_id
        adjacent = [
            history.filter(is_recent),
            last_per_key(history.filter(~is_recent), key, id_column),
        ]
        rows = materialize(union_all([rows, *adjacent]).dropDuplicates([id_column]))
    rows = rows.drop("_newest").fillna({"fresh": False})
    if append:
        store.append(log_table, rows.filter("fresh").drop("fresh"))
    return rows


def _filter_new_rows(
    store: Store, log_table: str, batch: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate a batch by ID and drop rows already in the log.

    IDs increase over time, so file statistics limit the scan to the tail of the log.
    """
    deduplicated = batch.dropDuplicates([id_column])
    if not store.has(log_table):
        return deduplicated
    min_id = batch.agg(F.min(id_column)).first()[0]
    existing_ids = (
        store.read(log_table).filter(col(id_column) >= lit(min_id)).select(id_column)
    )
    return deduplicated.join(existing_ids, id_column, "left_anti").select(
        *batch.columns
    )
