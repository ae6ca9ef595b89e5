"""Exact and approximate nearest-neighbour search by cosine similarity.

Inputs have a bigint `id` and a `vector` that satisfies `is_valid_vector`. Results have `id`,
`neighbour_id`, `score` (cosine similarity rescaled to [0, 1]) and `hit_nbr`. Spark partitions the
vectors; each task scores its share by matrix multiplication and emits only the top matches.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.random import default_rng
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, struct

from recordloom.functions.arrays import collect_ordered_list
from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    required_partitions,
    repartition_small_input,
)
from recordloom.operators.joins import join_dimension
from recordloom.operators.ranking import top_per_key
from recordloom.operators.sampling import sample_exactly
from recordloom.operators.tiles import TILING, Tiling, compare_in_tiles

SCORE_DECIMALS = 9
MAX_BROADCAST_VECTORS = 65_536
TILE_SIZE = 16_384
RECALL = 0.92

# Each pass assigns a vector to a few cells and splits oversized cells into chunks of bounded size.
_CELLS_PER_VECTOR = 8
_CELL_SIZES = (20, 2_048)
_CHUNK_SIZE_IN_CELLS = 3
_FRUITLESS_PASSES = 6
_MAX_DIRECTIONS = 256
_CALIBRATION_QUERIES = 256
_DENSE_SCORE_THRESHOLD = 0.95
_MAX_SCORES_IN_MEMORY = 4_000_000
MATCH_SCHEMA = "id bigint, neighbour_id bigint, score double"

Vectors = tuple[np.ndarray, np.ndarray]


def find_nearest(
    searches: DataFrame,
    vectors: DataFrame,
    limit: int,
    max_broadcast: int = MAX_BROADCAST_VECTORS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the exact `limit` nearest vectors to each query, breaking ties by lowest id.

    Up to `max_broadcast` queries are broadcast to avoid shuffling `vectors`. Larger query sets are
    compared with the vectors tile by tile.
    """
    queries = searches.select("id", "vector").limit(max_broadcast + 1).toArrow()
    if queries.num_rows > max_broadcast:
        sides = (side.withColumn("group", lit(0)) for side in (searches, vectors))
        return find_nearest_in_groups(*sides, limit, Tiling(0, tile_size, tile_size))
    queries_bc = vectors.sparkSession.sparkContext.broadcast(
        extract_unit_vectors(queries)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from best_matches(
                queries_bc.value, extract_unit_vectors(batch), limit
            ).to_batches()

    return rank_matches(
        vectors.select("id", "vector").mapInArrow(score_batches, MATCH_SCHEMA), limit
    )


def find_nearest_in_groups(
    searches: DataFrame, vectors: DataFrame, limit: int, tiling: Tiling = TILING
) -> DataFrame:
    """Like `find_nearest`, within each query's `group`. A query may have rows in several groups."""

    def score_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        return best_matches(
            extract_unit_vectors(query_tile),
            extract_unit_vectors(candidate_tile),
            limit,
        )

    sides = (side.select("id", "vector", "group") for side in (searches, vectors))
    return rank_matches(
        compare_in_tiles(*sides, score_tile, MATCH_SCHEMA, tiling), limit
    )


def rank_matches(matches: DataFrame, limit: int) -> DataFrame:
    """Rank each query's matches by score and keep the top `limit`."""
    order = [F.round("score", SCORE_DECIMALS).desc(), "neighbour_id"]
    return top_per_key(matches, "id", order, limit, "hit_nbr")


def approximate_neighbours(
    vectors: DataFrame, limit: int, recall: float = RECALL, seed: int = 0
) -> DataFrame:
    """Return each vector's approximate `limit` nearest neighbours, with exact scores.

    Uses locality-sensitive filtering (Becker, Ducas, Gama and Laarhoven, 2016): a cell is a sum of
    a few random directions, each vector is assigned to its most similar cells, and vectors are
    compared only within a cell. Passes repeat with new directions until the target `recall` is
    reached, as measured by exact search on a small sample. Cell size grows with the square root of
    the row count, up to a cap, since a larger matrix product costs far less than another shuffle.
    Falls back to exact search if progress stalls. Duplicate vectors are searched only once, and
    self-matches are excluded.
    """
    duplicate_ids = collect_ordered_list("id", "id").alias("twins")
    deduplicated = materialize(
        top_per_key(vectors, "vector", ["id"], limit + 1, "copy")
        .groupBy("vector")
        .agg(F.min("id").alias("id"), duplicate_ids)
    )
    # Request one extra match because each vector also matches itself.
    matches = _search_in_passes(
        deduplicated.select("id", "vector"), limit + 1, recall, seed
    )
    duplicates = deduplicated.selectExpr("id AS neighbour_id", "twins")
    nearest_first = collect_ordered_list(
        struct("neighbour_id", "score"), ["distance", "neighbour_id"]
    )
    neighbour_lists = (
        join_dimension(
            matches, duplicates, "neighbour_id", spread_by="id", sample_from=duplicates
        )
        .selectExpr(
            "id", "explode(twins) AS neighbour_id", "score", "-score AS distance"
        )
        .groupBy("id")
        .agg(nearest_first.alias("near"))
        .join(deduplicated, "id")
        .select("vector", "near")
    )
    neighbours = F.slice(
        F.filter("near", lambda hit: hit["neighbour_id"] != col("id")), 1, limit
    )
    return (
        join_dimension(vectors, neighbour_lists, "vector", spread_by="id", how="inner")
        .select("id", posexplode(neighbours).alias("index", "hit"))
        .selectExpr("id", "hit.*", "index + 1 AS hit_nbr")
    )


def _search_in_passes(
    vectors: DataFrame, limit: int, recall: float, seed: int
) -> DataFrame:
    if not 0 <= recall < 1:
        raise ValueError("recall must be below 1; `nearest` searches exactly")
    total, dimensions = vectors.agg(count("*"), F.max(F.size("vector"))).first()
    sample = materialize(
        sample_exactly(
            vectors,
            "id",
            min(_CALIBRATION_QUERIES, required_partitions(total, 8)),
            seed,
        )
    )
    unit_vectors = dict(zip(*extract_unit_vectors(sample.toArrow())))
    ground_truth = (
        find_nearest(sample, vectors, limit).filter("id != neighbour_id").groupBy("id")
    )
    cutoffs = {
        qid: score - 10**-SCORE_DECIMALS
        for qid, score in ground_truth.min("score").collect()
    }
    cutoff_sql = f"try_element_at(map({', '.join(f'{n}L, {v}D' for n, v in cutoffs.items())}), id)"
    is_true_neighbour = (
        f"id != neighbour_id AND score >= {cutoff_sql if cutoffs else 'NULL'}"
    )
    hits_sql = f"to_json(collect_list(if({is_true_neighbour}, id, NULL)))"

    top_matches = vectors.sparkSession.createDataFrame([], MATCH_SCHEMA).limit(0)
    k = min(limit, total)
    expected = Counter(dict.fromkeys(cutoffs, k - 1))
    rng = default_rng(abs(seed))
    centre = 0.0
    cell_size = max(int(np.clip(math.isqrt(total) // 2, *_CELL_SIZES)), 3 * limit)
    outcome_counts = Counter()
    while max(outcome_counts.values(), default=0) <= _FRUITLESS_PASSES:
        directions = _sample_directions(total / cell_size, dimensions or 1, rng)
        matches = _search_cells(vectors, cell_size, centre, directions, limit)
        merged = (
            top_matches.union(matches)
            .groupBy("id", "neighbour_id")
            .agg(F.max("score").alias("score"))
        )
        ranked = rank_matches(merged, limit).drop("hit_nbr")
        top_matches, num_matches, hits_json = materialize_with_metrics(
            ranked, "count(*)", hits_sql
        )
        misses = sorted((expected - Counter(json.loads(hits_json))).elements())
        if num_matches == total * k and len(misses) <= (1 - recall) * expected.total():
            return top_matches
        # A dense cluster maps to the same cells in every pass unless centred on one of its members.
        query_id = rng.choice(misses) if misses else None
        centre = (
            unit_vectors[query_id]
            if cutoffs.get(query_id, 0) > _DENSE_SCORE_THRESHOLD
            else 0.0
        )
        outcome_counts[num_matches, len(misses)] += 1
    return find_nearest(vectors, vectors, limit).drop("hit_nbr")


def _sample_directions(
    base_cells: float, dimensions: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample sets of random unit vectors. Each combination of one vector per set defines a cell."""
    num_cells = max(1, base_cells * _CELLS_PER_VECTOR)
    num_sets = max(2, math.ceil(math.log(num_cells, _MAX_DIRECTIONS)))
    samples = rng.standard_normal(
        (num_sets, math.ceil(num_cells ** (1 / num_sets)), dimensions)
    )
    return samples / np.linalg.norm(samples, axis=2, keepdims=True)


def _search_cells(
    vectors: DataFrame,
    size: int,
    centre: np.ndarray | float,
    directions: np.ndarray,
    limit: int,
) -> DataFrame:
    """Run one search pass over cells of about `size` vectors.

    Oversized cells are sorted by similarity to the cell's direction and split into chunks.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, similarities = _best_cells(
                extract_unit_vectors(batch)[1] - centre, directions
            )
            replicated = batch.take(np.repeat(np.arange(len(batch)), cells.shape[1]))
            replicated = replicated.append_column("cell", pa.array(cells.ravel()))
            yield replicated.append_column("agreement", pa.array(similarities.ravel()))

    def score_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (ids, matrix), matches = extract_unit_vectors(batch), []
            offsets = _chunk_boundaries(
                batch["cell"].to_numpy(), limit, _CHUNK_SIZE_IN_CELLS * size
            )
            for start, stop in pairwise(offsets):
                unique_ids, indices = np.unique(ids[start:stop], return_index=True)
                chunk = unique_ids, matrix[start + indices]
                matches.append(best_matches(chunk, chunk, limit))
            yield from pa.concat_tables(matches).combine_chunks().to_batches()

    schema = f"{vectors.schema.toDDL()}, cell bigint, agreement double"
    assigned = (
        repartition_small_input(vectors)
        .mapInArrow(assign_cells, schema)
        .hint("rebalance", "cell")
    )
    return assigned.sortWithinPartitions("cell", "agreement", "id").mapInArrow(
        score_cells, MATCH_SCHEMA
    )


def _best_cells(
    matrix: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's top cells by summed dot product, along with those sums."""
    cells, sums = np.zeros((len(matrix), 1), np.int64), np.zeros((len(matrix), 1))
    for codebook in directions:
        products = matrix @ codebook.T
        codes = np.argsort(-products, axis=1)[:, :_CELLS_PER_VECTOR]
        top_products = np.take_along_axis(products, codes, axis=1)
        cells = (cells[:, :, None] * len(codebook) + codes[:, None]).reshape(
            len(matrix), -1
        )
        sums = (sums[:, :, None] + top_products[:, None]).reshape(len(matrix), -1)
        top_indices = np.argsort(-sums, axis=1)[:, :_CELLS_PER_VECTOR]
        cells, sums = (
            np.take_along_axis(values, top_indices, axis=1) for values in (cells, sums)
        )
    return cells, sums


def _chunk_boundaries(cells: np.ndarray, limit: int, chunk_size: int) -> list[int]:
    """Return chunk offsets for sorted cells, splitting large ones and merging small ones."""
    cell_offsets = [0, *np.flatnonzero(np.diff(cells)) + 1, len(cells)]
    offsets = [0]
    for start, stop in pairwise(cell_offsets):
        for offset in range(start, stop, chunk_size):
            if offsets[-1] + limit <= offset <= len(cells) - limit:
                offsets.append(offset)
    return [*offsets, len(cells)]


def rows_as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a float64 matrix, with NaN for null."""
    if not len(lists):
        return np.empty((0, 0))
    flat = np.asarray(pc.list_flatten(lists), np.float64)
    return flat.reshape(len(lists), len(flat) // len(lists))


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix with L2-normalised rows."""
    matrix = rows_as_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def extract_unit_vectors(rows: pa.Table | pa.RecordBatch) -> Vectors:
    """Return the row ids and their vectors, normalised by `to_unit_matrix`."""
    return rows["id"].to_numpy(), to_unit_matrix(rows["vector"])


def cosine_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield cosine similarities of unit vectors in blocks of `left` rows to bound memory use."""
    if not len(right):
        return
    block_size = max(1, _MAX_SCORES_IN_MEMORY // len(right))
    for start in range(0, len(left), block_size):
        block = slice(start, start + block_size)
        yield block, left[block] @ right.T


def best_matches(
    searches: Vectors,
    candidates: Vectors,
    limit: int,
    weight: float = 1.0,
    mask_fn: Callable[[slice], np.ndarray | bool] = lambda searches: True,
) -> pa.Table:
    """Return each query's top candidates by weighted score, among those `mask_fn` allows."""
    id_order = np.argsort(candidates[0])
    ids = candidates[0][id_order]
    k = min(limit, len(id_order))
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for block, cosines in cosine_blocks(searches[1], candidates[1][id_order]):
        scores = (1 + cosines) * (weight / 2)
        # Pack the score, rounded to ranking precision, and the id tiebreaker into one integer key.
        quantised = np.rint(scores * 10**SCORE_DECIMALS).astype(np.int64)
        sort_keys = (quantised + 1) * len(ids) - np.arange(len(ids))
        if (mask := mask_fn(block)) is not True:
            sort_keys *= mask[:, id_order]
        top_k = np.argpartition(sort_keys, -k, axis=1)[:, -k:]
        query_idx, top_k_idx = np.nonzero(np.take_along_axis(sort_keys, top_k, axis=1))
        match_idx = top_k[query_idx, top_k_idx]
        matches.append(
            (
                searches[0][block][query_idx],
                ids[match_idx],
                scores[query_idx, match_idx],
            )
        )
    return pa.table(
        [np.concatenate(c) for c in zip(*matches)],
        names=["id", "neighbour_id", "score"],
    )
