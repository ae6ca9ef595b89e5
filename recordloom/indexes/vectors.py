"""An inverted file (IVF) vector index, partitioned by cell so queries probe only the nearest cells.

Centroids are trained by spherical k-means on a bounded sample, and each vector is assigned to its
nearest centroid. The number of candidates a query must score (its budget) depends on the data, so
the index calibrates it by running exact searches for vectors held out from training.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, explode

from recordloom.indexes.entries import IndexEntryTable, with_digest
from recordloom.operators.execution import materialize, repartition_small_input
from recordloom.operators.neighbours import (
    cosine_blocks,
    find_nearest,
    find_nearest_in_groups,
    rows_as_matrix,
    to_unit_matrix,
)
from recordloom.operators.sampling import sample_exactly, sample_fraction
from recordloom.operators.tiles import TILING, Tiling
from recordloom.sources.store import Store

# These two limits bound the broadcast centroids and the training sample collected to the driver.
MAX_CELLS = 8_192
SAMPLES_PER_CELL = 32
TARGET_RECALL = 0.97

_TRAINING_STEPS = 12
_TRIAL_SEARCHES = 256
_TRIAL_NEIGHBOURS = 10


class Cells(NamedTuple):
    """The unit-length centroid and vector count of each cell."""

    centres: np.ndarray
    sizes: np.ndarray

    def budgets_to_reach(self, similarities: np.ndarray) -> np.ndarray:
        """Return the minimum budget to probe each cell, given query-centroid cosine similarities."""
        probe_order = np.argsort(-similarities, kind="stable")
        budgets = np.empty_like(self.sizes)
        budgets[probe_order] = np.cumsum(self.sizes[probe_order])
        return budgets - self.sizes + 1


class VectorIndex:
    """A vector index stored at `path`. Without a path, it lasts until the application exits.

    Indexed rows and queries must have a bigint `id` and a `vector` that passes `is_valid_vector`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self._store = Store(spark, path)
        self._entries = IndexEntryTable(
            self._store, "vectors", ["cell"], _partition_by_cell
        )

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self._entries.exists()

    def build(self, vectors_df: DataFrame, seed: int = 0) -> None:
        """Train centroids, assign vectors to cells and calibrate budgets, in one commit."""
        vector_count = vectors_df.count()
        calibration_queries, sample = _sample_trial_and_training_vectors(
            vectors_df, vector_count, seed
        )
        centroids = train_centroids(
            to_unit_matrix(sample["vector"]), _cell_count(vector_count), seed
        )
        hashed_df = with_digest(
            repartition_small_input(vectors_df).select("id", "vector")
        )
        with self._store.transaction():
            self._entries.replace(
                hashed_df.withColumn("cell", self._nearest_cell(centroids))
            )
            self._measure(centroids, calibration_queries)

    def refresh(self, vectors_df: DataFrame, seed: int = 0) -> None:
        """Like `build`, but reuse the centroids and write only inserted, updated or deleted vectors.

        Budgets are recalibrated on a sample of the current vectors, so recall is maintained even
        if new vectors fit the centroids poorly. Centroids are retrained once the cumulative changes
        exceed the row count of the last build.
        """
        changes = self._entries.changes(with_digest(vectors_df.select("id", "vector")))
        if changes is None:
            self.build(vectors_df, seed)
        elif changes.size:
            centroids = self._cells().centres
            calibration_queries, _ = _sample_trial_and_training_vectors(
                vectors_df, vectors_df.count(), seed
            )
            added_df = changes.added.withColumn("cell", self._nearest_cell(centroids))
            with self._store.transaction():
                self._entries.apply(added_df, changes.retired)
                self._measure(centroids, calibration_queries)

    def entries(self) -> DataFrame:
        """Return the `id`, `vector` and `cell` of every indexed vector."""
        return self._entries.read()

    def budget_for(self, recall: float) -> int:
        """Return the number of candidates per query expected to achieve `recall`.

        Fall back to the index size if there are too few calibration samples for an estimate.
        """
        budgets = sorted(row.budget for row in self._store.read("trials").collect())
        rank = math.ceil(recall * (len(budgets) + 1))
        return budgets[max(rank, 1) - 1] if 0 < len(budgets) >= rank else self.size()

    def size(self) -> int:
        """Return the number of indexed vectors."""
        return int(self._cells().sizes.sum())

    def search(
        self,
        searches: DataFrame,
        limit: int,
        budget: int | None = None,
        tiling: Tiling = TILING,
    ) -> DataFrame:
        """Return `limit` approximate nearest neighbours per query, in the format of `find_nearest`.

        Each query probes cells, nearest first, until they contain at least `max(budget, limit)`
        candidates. Candidates are scored exactly. The default budget aims for `TARGET_RECALL`.
        """
        budget = max(
            limit, self.budget_for(TARGET_RECALL) if budget is None else budget
        )
        # Broadcast a plain tuple, since executors can deserialise only types they can import.
        broadcast_cells = self._spark.sparkContext.broadcast(tuple(self._cells()))

        @arrow_udf("array<int>")
        def select_probe_cells(vectors: pa.Array) -> pa.Array:
            cells = Cells(*broadcast_cells.value)
            probe_cells = [
                np.flatnonzero(cells.budgets_to_reach(similarities) <= budget)
                for _, block in cosine_blocks(to_unit_matrix(vectors), cells.centres)
                for similarities in block
            ]
            return pa.array(probe_cells or [[]] * len(vectors), pa.list_(pa.int32()))

        routed_df = searches.select(
            "id", "vector", select_probe_cells("vector").alias("cells")
        )
        probes_df = materialize(routed_df).select(
            "id", "vector", explode("cells").alias("group")
        )
        cell_ids = [row.group for row in probes_df.select("group").distinct().collect()]
        candidates_df = self._entries.read(col("cell").isin(cell_ids))
        return find_nearest_in_groups(
            probes_df, candidates_df.withColumnRenamed("cell", "group"), limit, tiling
        )

    def _measure(self, centroids: np.ndarray, calibration_queries: pa.Table) -> None:
        """Write the centroids, cell sizes and the budgets required by the calibration queries."""
        entries_df = self.entries()
        sizes = dict(entries_df.groupBy("cell").count().collect())
        cells = Cells(
            centroids, np.array([sizes.get(n, 0) for n in range(len(centroids))], int)
        )
        budgets = (
            _trial_budgets(cells, calibration_queries, entries_df)
            if len(calibration_queries)
            else []
        )
        tables = {
            "cells": {
                "cell": pa.array(range(len(centroids)), pa.int32()),
                "centre": pa.array(list(centroids), pa.list_(pa.float64())),
                "size": cells.sizes,
            },
            "trials": {"budget": pa.array(budgets, pa.int64())},
        }
        for name, columns in tables.items():
            self._store.replace(
                name, self._spark.createDataFrame(pa.table(columns)).coalesce(1)
            )

    def _cells(self) -> Cells:
        cells = self._store.read("cells").toArrow().sort_by("cell")
        return Cells(rows_as_matrix(cells["centre"]), cells["size"].to_numpy())

    def _nearest_cell(self, centroids: np.ndarray) -> Column:
        broadcast_centroids = self._spark.sparkContext.broadcast(centroids)

        @arrow_udf("int")
        def find_nearest_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                _assign_cells(to_unit_matrix(vectors), broadcast_centroids.value)
            )

        return find_nearest_cell("vector")


def train_centroids(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Fit up to `k` unit centroids to unit vectors by spherical k-means, ignoring duplicates."""
    if not len(sample):
        return sample
    points = np.unique(sample, axis=0)
    centroids = np.random.default_rng(abs(seed)).permutation(points)[:k]
    for _ in range(_TRAINING_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _assign_cells(points, centroids), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _partition_by_cell(filed: DataFrame) -> DataFrame:
    """Rebalance by cell, splitting skewed cells across multiple tasks and files."""
    return filed.hint("rebalance", "cell")


def _cell_count(vector_count: int) -> int:
    return min(math.isqrt(vector_count) * 2, MAX_CELLS)


def _sample_trial_and_training_vectors(
    vectors_df: DataFrame, vector_count: int, seed: int
) -> tuple[pa.Table, pa.Table]:
    """Return disjoint calibration and training samples, both selected by a hash of the id."""
    holdout_size = min(_TRIAL_SEARCHES, vector_count // 4)
    sample_size = holdout_size + _cell_count(vector_count) * SAMPLES_PER_CELL
    # Downsample first, or every partition would send a full-size sample to a single task.
    downsampled_df = sample_fraction(
        vectors_df, "id", min(1, 2 * sample_size / max(vector_count, 1)), seed + 1
    )
    sample = (
        sample_exactly(downsampled_df, "id", sample_size, seed)
        .select("id", "vector")
        .toArrow()
    )
    return sample[:holdout_size], sample[holdout_size:]


def _assign_cells(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    cell_ids = np.empty(len(points), np.int32)
    for rows, similarities in cosine_blocks(points, centroids):
        cell_ids[rows] = similarities.argmax(axis=1)
    return cell_ids


def _trial_budgets(
    cells: Cells, calibration_queries: pa.Table, entries_df: DataFrame
) -> list[int]:
    """Return the minimum budget that retrieves each exact neighbour of each calibration query."""
    ground_truth_df = find_nearest(
        entries_df.sparkSession.createDataFrame(calibration_queries),
        entries_df,
        _TRIAL_NEIGHBOURS + 1,
    )
    neighbours_df = broadcast(ground_truth_df.filter("id != neighbour_id"))
    neighbour_cells_df = entries_df.selectExpr("id AS neighbour_id", "cell").join(
        neighbours_df, "neighbour_id"
    )
    similarities = to_unit_matrix(calibration_queries["vector"]) @ cells.centres.T
    budgets = dict(
        zip(
            calibration_queries["id"].to_pylist(),
            map(cells.budgets_to_reach, similarities),
        )
    )
    return [
        budgets[query_id][cell]
        for query_id, cell in neighbour_cells_df.select("id", "cell").collect()
    ]
