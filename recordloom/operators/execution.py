"""Helpers that control where and how often Spark evaluates a plan."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, rand

from recordloom.session import create_scratch_folder

# Input size thresholds: the minimum that justifies a task, the size below which shuffling is
# cheaper than an extra scan, and the size above which an input already has many partitions.
_TASK_BYTES = 1 << 17
_SMALL_BYTES = 1 << 23
_LARGE_BYTES = 1 << 30


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate without reading any data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work such as parsing.

    A file with a single row group, or one long file split into lines, would otherwise run in a
    single task. Inputs that are large or already have a file per core are not shuffled.
    """
    size_bytes = estimated_bytes(rows)
    n_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // _TASK_BYTES
    )
    if (
        n_partitions < 2
        or size_bytes > _LARGE_BYTES
        or len(rows.inputFiles()) >= n_partitions
    ):
        return rows
    return rows.repartition(n_partitions)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Evaluate a DataFrame once by writing it to the shared scratch folder and reading it back.

    Unlike a cache, the table survives executor loss. Unlike `checkpoint()`, it gives downstream
    steps accurate size statistics, cheap counts, column pruning and, with `partition_by`, one
    partition directory per value.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(rows: DataFrame, *aggregates: str) -> tuple:
    """Like `materialize`, but also return the SQL aggregates observed during the same write."""
    observation = Observation()
    metrics = [F.expr(expr).alias(f"measure_{n}") for n, expr in enumerate(aggregates)]
    materialized = materialize(rows.observe(observation, *metrics))
    return materialized, *(
        observation.get[f"measure_{n}"] for n in range(len(aggregates))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame, such as a streaming micro-batch, for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but evaluate the value only once per row.

    The optimiser inlines a projected expression into every filter that references it, but does not
    inline the output of a generator such as `explode`.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def sample_about(rows: DataFrame, size: int) -> DataFrame:
    """Return a uniform sample of about `size` rows. Used only for planning, never for results."""
    if estimated_bytes(rows) <= _SMALL_BYTES:
        return rows.orderBy(rand(0)).limit(size)
    return rows.sample(min(1.0, size / max(rows.count(), 1)), seed=0)


def required_partitions(total: int, max_per_partition: int) -> int:
    """Return the number of partitions (at least one) needed to stay within `max_per_partition`."""
    return max(1, math.ceil(total / max_per_partition))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
