"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

Each distinct fingerprint is mapped to coordinates: its Hamming distances to a fixed set of pivot
fingerprints. By the triangle inequality, a pair's maximum coordinate difference is a lower bound on
its distance. Pairs are pruned on that bound, and only the remaining candidates are verified.

With 64 bits, a pivot prunes only about half of all pairs, too few to partition the work by pivots
alone. Rows are therefore partitioned by blocking keys built from blocks of bits, which guarantees
that every near-duplicate pair shares at least one bucket.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain, combinations, count, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    char,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from recordloom.llm.batches import map_texts
from recordloom.llm.carrying import (
    DOC_ID,
    PassthroughColumns,
    join_results,
    pack_passthrough,
    unpack_passthrough,
    text_or_empty,
)
from recordloom.llm.clusters import UnionFind
from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    required_partitions,
)
from recordloom.operators.graph import connected_components
from recordloom.operators.joins import join_dimension
from recordloom.session import get_shuffle_partitions

HASH_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")
_EXPECTED_BUCKET_SIZE = 32
_ROWS_PER_CALL = 100_000


def group_near_duplicates(
    docs: DataFrame,
    *,
    carry: PassthroughColumns = DOC_ID,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's hex `fingerprint`, `component_id` and `kept`.

    Fingerprints match within a Hamming distance of `max_distance`, with no false negatives. A
    component's id is its minimum `doc_id`, and exactly one row with that id is marked `kept`.
    Fingerprints are deduplicated before comparison, so exact duplicates add only linear cost.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are
    never truncated. Only one of a set of duplicate rows is kept. Null ids sort last, and a
    component with only null ids has a null `component_id`. Empty input gives empty output.
    Result columns overwrite passthrough columns of the same name; other columns are ignored.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [
            np.array([fingerprint(text, shingle_words) for text in encoded], np.int64)
        ]

    texts = pack_passthrough(
        docs, carry, "doc_id", xxhash64(text_or_empty()).alias("lot"), text_or_empty()
    )
    fingerprinted = map_texts(texts, compute_fingerprints, "vertex long")
    indexed_docs = materialize(
        fingerprinted.withColumn("row", monotonically_increasing_id())
    )

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "lot", "row")
    distinct_fingerprints = materialize(
        indexed_docs.groupBy("vertex").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints.select("vertex"), max_distance)
    )
    duplicates = materialize(
        distinct_fingerprints.join(components, "vertex", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("vertex", "first", "coalesce(component, vertex) AS component")
    )
    canonical_by_component = duplicates.groupBy("component").agg(
        F.min("first").alias("first")
    )
    canonical_by_vertex = join_dimension(
        duplicates.drop("first"),
        canonical_by_component,
        "component",
        spread_by="vertex",
    ).selectExpr("vertex", "first.doc_id AS leader_id", "first.row AS leader_row")
    return unpack_passthrough(
        join_results(indexed_docs, canonical_by_vertex, "vertex", spread_by="row"),
        lower(lpad(F.hex("vertex"), 16, "0")).alias("fingerprint"),
        coalesce("leader_id", "doc_id").alias("component_id"),
        (coalesce("leader_row", "row") == col("row")).alias("kept"),
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: the bits set in over half its shingle hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words forms a single shingle. Long texts are processed in chunks.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    word_iters = tee(chain(first_words, words), len(first_words))
    shingles = map(
        b" ".join,
        zip(*(islice(word_iter, n, None) for n, word_iter in enumerate(word_iters))),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
        num_shingles += len(batch) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    num_pivots: int = 24,
    tile_rows: int = 512,
) -> DataFrame:
    """Build edges `(a, b)` connecting near-duplicates among the distinct fingerprints in `vertex`.

    Each task emits a spanning forest instead of every verified pair, which preserves the
    connected components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    with_coordinates = fingerprints.select(
        "vertex", _pivot_distances(num_pivots).alias("coordinates")
    )
    pivot_index, num_fingerprints = materialize_with_metrics(
        with_coordinates, "count(*)"
    )

    masks = build_blocking_masks(num_fingerprints, max_distance)
    blocking_keys = [
        xxhash64(lit(mask), col("vertex").bitwiseAND(mask)) for mask in masks
    ]
    tiled = _split_skewed_buckets(
        pivot_index.withColumn("bucket", explode(array(*blocking_keys))), tile_rows
    )
    num_groups = required_partitions(
        num_fingerprints * len(masks), _ROWS_PER_CALL
    ) + 4 * get_shuffle_partitions(pivot_index.sparkSession)

    def build_edges(group: pa.Table) -> pa.Table:
        return _build_spanning_forest(group, max_distance)

    keyed_tiles = tiled.select(
        pmod("tile", lit(num_groups)).alias("call"), "tile", *pivot_index.columns
    )
    return keyed_tiles.groupBy("call").applyInArrow(build_edges, "a long, b long")


def build_blocking_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` match on at least one.

    The bits are split into blocks, and each mask excludes `max_distance` blocks. The block count
    grows with `num_fingerprints` to keep buckets small; this does not change the matches found.
    """
    required_bits = math.log2(max(num_fingerprints, 1) / _EXPECTED_BUCKET_SIZE)
    valid_block_counts = (
        n
        for n in range(max_distance + 1, 64)
        if 64 * (1 - max_distance / n) >= required_bits
    )
    bit_ranges = np.array_split(np.arange(64), next(valid_block_counts, 64))
    block_masks = [np.bitwise_or.reduce(np.int64(1) << bits) for bits in bit_ranges]
    return [~int(sum(excluded)) for excluded in combinations(block_masks, max_distance)]


def _pivot_distances(num_pivots: int) -> Column:
    """Encode the Hamming distances from `vertex` to the pivots as binary, one byte per pivot."""
    pivots = (
        np.random.default_rng(HASH_SEED)
        .integers(-(1 << 63), 1 << 63, num_pivots)
        .tolist()
    )
    distances = [bit_count(col("vertex").bitwiseXOR(pivot)) for pivot in pivots]
    return concat(*map(char, distances)).cast("binary")


def _split_skewed_buckets(bucketed: DataFrame, tile_rows: int) -> DataFrame:
    """Add a `tile` key: one per bucket, or one per pair of slices in an oversized bucket.

    Rows in an oversized bucket are replicated to every tile that includes their slice.
    """
    slice_counts = bucketed.groupBy("bucket").agg(
        ceil(F.count("*") / tile_rows).alias("slices")
    )
    sliced = join_dimension(
        bucketed,
        materialize(slice_counts.filter("slices > 1")),
        "bucket",
        spread_by="vertex",
    )
    num_slices = coalesce("slices", lit(1))
    slice_id = pmod(xxhash64("vertex"), num_slices)
    replicated = sliced.withColumn("other", explode(sequence(lit(0), num_slices - 1)))
    tile = xxhash64("bucket", least(slice_id, "other"), greatest(slice_id, "other"))
    return replicated.withColumn("tile", tile)


def _build_spanning_forest(group: pa.Table, max_distance: int) -> pa.Table:
    packed = b"".join(group["coordinates"].to_numpy())
    coordinates = np.frombuffer(packed, np.int8).reshape(len(group), -1)
    vertices = group["vertex"].to_numpy()
    union_find = UnionFind(len(group))
    for left, right in _find_candidate_pairs(
        group["tile"].to_numpy(), coordinates, max_distance
    ):
        is_match = (
            np.bitwise_count((vertices[left] ^ vertices[right]).view(np.uint64))
            <= max_distance
        )
        union_find.join(left[is_match], right[is_match])
    min_vertices = union_find.least(vertices)
    return pa.table({"a": min_vertices, "b": vertices}).filter(min_vertices != vertices)


def _find_candidate_pairs(
    tiles: np.ndarray, coordinates: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows in the same tile that pass every pivot filter.

    The first pivot is applied by sorting on it and scanning a window of width `max_distance`.
    """
    sort_keys = np.unique(tiles, return_inverse=True)[1] * 256 + coordinates[:, 0]
    order = np.argsort(sort_keys)
    window_ends = np.searchsorted(
        sort_keys[order], sort_keys[order] + max_distance, "right"
    )
    positions = np.arange(len(order))
    for lag in count(1):
        positions = positions[positions + lag < window_ends[positions]]
        if not len(positions):
            return
        left = order[positions]
        right = order[positions + lag]
        is_candidate = (
            np.abs(coordinates[left] - coordinates[right]).max(1) <= max_distance
        )
        yield left[is_candidate], right[is_candidate]
