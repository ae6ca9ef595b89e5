"""Near-duplicate vector detection using a product-quantised index and exact cosine reranking."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from recordloom.functions.arrays import collect_ordered_list
from recordloom.functions.columns import holds
from recordloom.functions.vectors import similarity
from recordloom.llm.batches import (
    limit_arrow_batch_size,
    lists_to_matrix,
    matrix_to_lists,
)
from recordloom.llm.clusters import UnionFind
from recordloom.llm.quantisation import (
    Quantiser,
    quantise_to_bytes,
    train_quantiser,
    normalise_vectors,
)
from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    required_partitions,
    union_all,
)
from recordloom.operators.graph import connected_components
from recordloom.operators.joins import join_dimension

_INDEX_SCHEMA = (
    "node long, copies long, width int, probes array<long>, "
    "codes array<tinyint>, error float, sketch array<tinyint>, blur float"
)
_LIST_KEYS = ["width", "list"]
_TILE_KEYS = [*_LIST_KEYS, "member_slice", "query_slice"]
_ASSIGNMENT_COLUMNS = [*_TILE_KEYS, "node", "is_member", "at_home"]
# Allows for rounding error in single-precision table lookups.
_TOLERANCE = 1e-4


def link_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.98,
    list_size: int = 256,
    tile_rows: int = 1024,
    training_rows: int = 20_000,
) -> DataFrame:
    """Cluster rows by `embedding` and return `vec_id`, `n_links`, `component_id` and `kept`.

    Two rows are linked only if their double-precision cosine similarity is at least `threshold`.
    Each connected component is identified by its minimum id, and the row with that id is kept.

    The index is trained on at most `training_rows` vectors and stores all vectors in inverted lists
    of about `list_size`. Each vector probes enough lists to achieve `recall` for neighbours at the
    threshold, and higher recall for closer ones. List members are shuffled as PQ codes and queries
    as one byte per dimension. Candidate filtering accounts for both quantisation errors, so it adds
    no false negatives. Full vectors are fetched for exact reranking only if they have a candidate.

    Large lists are split into tiles of `tile_rows` by `tile_rows`, which return link counts and a
    spanning forest instead of pairs. Exact duplicates are merged first, and links within a dense
    cluster of near duplicates are counted without pairwise comparison.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other and are all
    returned. A row with a null id is never kept. Other columns are ignored regardless of name,
    and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    hashed = _with_vector_digest(vectors)
    by_digest = hashed.filter("digest IS NOT NULL").groupBy("digest")
    nodes = materialize(
        by_digest.agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        ).withColumns({"node": monotonically_increasing_id(), "width": size("vector")})
    )
    sample, total = _training_sample(nodes, training_rows)
    quantiser = train_quantiser(
        sample, required_partitions(total, list_size), threshold, recall
    )

    def filter_tile(tile: pa.Table) -> pa.Table:
        return _filter_candidates(tile, quantiser, threshold).select(
            _ASSIGNMENT_COLUMNS
        )

    def rerank(tile: pa.Table) -> pa.Table:
        return _exact_links(tile, threshold)

    entries = _entries(
        materialize(_quantise_vectors(nodes, quantiser)), threshold, tile_rows
    )
    sizes = materialize(_list_sizes(entries, tile_rows))
    sized_entries = join_dimension(
        entries, sizes, _LIST_KEYS, spread_by="node", how="inner"
    )
    tiles = _build_tiles(sized_entries)
    candidates = materialize(
        tiles.groupBy(_TILE_KEYS).applyInArrow(
            filter_tile, tiles.select(_ASSIGNMENT_COLUMNS).schema
        )
    )
    full_vectors = nodes.select("node", "copies", "vector")
    candidate_vectors = join_dimension(
        candidates, full_vectors, "node", spread_by=_TILE_KEYS, how="inner"
    )
    reranked = candidate_vectors.groupBy(_TILE_KEYS).applyInArrow(
        rerank, "node long, links long, root long"
    )
    links = materialize(reranked.union(_core_links(sized_entries)))

    ids = hashed.select("vec_id", "digest")
    component_id = coalesce("component_id", "vec_id")
    return join_dimension(
        ids, _summarise_links(nodes, links), "digest", spread_by="vec_id"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _with_vector_digest(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit `digest` of each vector, or null if the vector cannot be normalised."""
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    hashes = [xxhash64(lit(name), vector).alias(name) for name in ("high", "low")]
    digest = when(is_valid, struct(*hashes))
    return vectors.select("vec_id", vector.alias("vector"), digest.alias("digest"))


def _training_sample(nodes: DataFrame, sample_size: int) -> tuple[np.ndarray, int]:
    """Return hash-sampled unit vectors of the most common dimension, and its total vector count."""
    most_common = nodes.groupBy("width").count().orderBy(desc("count"), "width").first()
    if most_common is None:
        return np.ones((1, 1)), 0
    width, total = most_common
    sampled_nodes = nodes.filter(
        f"width = {width} AND pmod(digest.low, {total}) < {sample_size + 100}"
    )
    sample = (
        sampled_nodes.orderBy("digest.high")
        .select("vector")
        .limit(sample_size)
        .toArrow()
    )
    return normalise_vectors(lists_to_matrix(sample["vector"])), total


def _quantise_vectors(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Replace each vector with the lists that it `probes` and two quantised representations.

    Members use residual `codes` and queries use a `sketch`; `error` and `blur` are their errors.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in batch["width"].unique():
                rows = batch.filter(pc.equal(batch["width"], width))
                unit_vectors = normalise_vectors(lists_to_matrix(rows["vector"]))
                projected = quantiser.project(unit_vectors)
                probes = quantiser.nearest_lists(projected)
                codes, code_errors = quantiser.encode(
                    quantiser.residuals(projected, probes[:, 0])
                )
                sketches, sketch_errors = quantise_to_bytes(unit_vectors)
                yield pa.record_batch(
                    {
                        **{name: rows[name] for name in ("node", "copies", "width")},
                        "probes": matrix_to_lists(probes),
                        "codes": matrix_to_lists(codes.view(np.int8)),
                        "error": code_errors,
                        "sketch": matrix_to_lists(sketches),
                        "blur": sketch_errors,
                    }
                )

    limit_arrow_batch_size(nodes.sparkSession)
    return nodes.select("node", "copies", "width", "vector").mapInArrow(
        encode_batches, _INDEX_SCHEMA
    )


def _entries(index: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return one row per vector and probed `list`, with `at_home` and `in_core` flags.

    `at_home` marks the vector's nearest list. A cross-list pair is compared only once, from the
    vector in the lower-numbered list. An oversized list's core is the set of vectors within half
    the threshold angle of its mean. These are guaranteed to link, so they skip pairwise comparison.
    """
    entries = index.selectExpr(
        "*", "explode(filter(probes, list -> list >= probes[0])) AS list"
    ).selectExpr("* EXCEPT (probes)", "list = probes[0] AS at_home")
    members = entries.filter("at_home")
    counts = members.groupBy(_LIST_KEYS).count().filter(col("count") > tile_rows)
    oversized_lists, has_oversized = materialize_with_metrics(
        counts.select(_LIST_KEYS), "count(*) > 0"
    )
    if not has_oversized:
        return entries.withColumn("in_core", lit(False))
    means = materialize(
        join_dimension(
            members, oversized_lists, _LIST_KEYS, spread_by="node", how="left_semi"
        )
        .select(*_LIST_KEYS, posexplode("sketch").alias("axis", "element"))
        .groupBy(*_LIST_KEYS, "axis")
        .agg(avg("element").alias("element"))
        .groupBy(_LIST_KEYS)
        .agg(collect_ordered_list("element", "axis").alias("mean"))
    )
    cosine = 2 * similarity("mean", "sketch") - 1
    max_distance = sqrt(F.abs(2 - 2 * cosine)) + col("blur") + _TOLERANCE
    in_core = holds(max_distance <= _cosine_to_distance(math.sqrt((1 + threshold) / 2)))
    regular_entries, oversized_entries = (
        join_dimension(entries, means, _LIST_KEYS, spread_by="node", how=how)
        for how in ("left_anti", "inner")
    )
    flagged_entries = materialize(
        oversized_entries.withColumn("in_core", in_core).drop("mean")
    )
    return regular_entries.withColumn("in_core", lit(False)).union(flagged_entries)


def _list_sizes(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Compute non-core and total slice counts, and `core` totals, for each list with members."""
    slice_counts = []
    for role, role_filter in (("member", "at_home"), ("query", "true")):
        outer_slices, core_slices = (
            ceil(expr(f"count_if({role_filter} AND {core_filter})") / tile_rows)
            for core_filter in ("NOT in_core", "in_core")
        )
        slice_counts.append(
            struct(
                outer_slices.alias("outer"), (outer_slices + core_slices).alias("all")
            ).alias(role)
        )
    core_stats = expr("""struct(
        sum(if(in_core, copies, 0)) AS rows,
        sum(if(in_core AND at_home, copies, 0)) AS rows_at_home,
        min(if(in_core, node, NULL)) AS root
    ) AS core""")
    return (
        entries.groupBy(_LIST_KEYS)
        .agg(*slice_counts, core_stats)
        .filter("member.all > 0")
    )


def _core_links(sized_entries: DataFrame) -> DataFrame:
    """Derive each core's links from its totals. Pairs of non-members are handled in another list."""
    return sized_entries.filter("in_core AND core.rows_at_home > 0").selectExpr(
        "node",
        "if(at_home, core.rows - copies, core.rows_at_home) AS links",
        "core.root",
    )


def _build_tiles(sized_entries: DataFrame) -> DataFrame:
    """Pair every member slice of a list with every query slice, unless both are in the core."""

    def replicate_to_tiles(df: DataFrame, role: str, other_role: str) -> DataFrame:
        start = f"if(in_core, {role}.outer, 0)"
        end = f"if(in_core, {role}.all, {role}.outer)"
        return df.filter(f"NOT in_core OR {other_role}.outer > 0").selectExpr(
            "* EXCEPT (copies, in_core, member, query, core)",
            f"{role == 'member'} AS is_member",
            f"{start} + pmod(xxhash64(node), {end} - {start}) AS {role}_slice",
            f"explode(sequence(0, if(in_core, {other_role}.outer, {other_role}.all) - 1)) AS {other_role}_slice",
        )

    members = replicate_to_tiles(
        sized_entries.filter("at_home").drop("sketch", "blur"), "member", "query"
    )
    return union_all(
        [
            members,
            replicate_to_tiles(sized_entries.drop("codes", "error"), "query", "member"),
        ]
    )


def _cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's members, its queries, and a pair mask that counts same-list pairs once."""
    members = tile.filter(tile["is_member"])
    queries = tile.filter(pc.invert(tile["is_member"]))
    is_ascending = members["node"].to_numpy()[:, None] < queries["node"].to_numpy()
    return members, queries, is_ascending | ~queries["at_home"].to_numpy()


def _filter_candidates(
    tile: pa.Table, quantiser: Quantiser, threshold: float
) -> pa.Table:
    """Keep the rows of a tile that have at least one candidate match by approximate distance."""
    members, queries, pair_mask = _split_tile(tile)
    if not pair_mask.any():
        return tile[:0]
    projected = quantiser.project(normalise_vectors(lists_to_matrix(queries["sketch"])))
    residuals = quantiser.residuals(projected, tile["list"].to_numpy()[:1])
    codes = lists_to_matrix(members["codes"]).view(np.uint8)
    radius = (
        _cosine_to_distance(threshold)
        + members["error"].to_numpy()[:, None]
        + queries["blur"].to_numpy()
    )
    is_candidate = pair_mask & (
        quantiser.asymmetric_distances(residuals, codes)
        <= np.square(radius) + _TOLERANCE
    )
    return pa.concat_tables(
        [members.filter(is_candidate.any(1)), queries.filter(is_candidate.any(0))]
    )


def _exact_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the linked row count and minimum reachable node for each linked node of a tile."""
    members, queries, pair_mask = _split_tile(tile)
    left, right = (
        normalise_vectors(lists_to_matrix(side["vector"]))
        for side in (members, queries)
    )
    member_idx, query_idx = np.nonzero(pair_mask & (left @ right.T >= threshold))
    combined = pa.concat_tables([members, queries])
    query_idx = len(members) + query_idx

    nodes, node_idx = np.unique(combined["node"].to_numpy(), return_inverse=True)
    row_counts = combined["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, node_idx[member_idx], row_counts[query_idx])
    np.add.at(link_counts, node_idx[query_idx], row_counts[member_idx])
    forest = UnionFind(len(nodes))
    forest.join(node_idx[member_idx], node_idx[query_idx])
    return pa.table(
        {"node": nodes, "links": link_counts, "root": forest.least(nodes)}
    ).filter(link_counts > 0)


def _summarise_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each `digest` that has duplicates or links."""
    components = connected_components(links.selectExpr("root AS a", "node AS b"))
    linked_nodes = materialize(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .filter("copies > 1 OR links > 0")
        .join(components.withColumnRenamed("vertex", "node"), "node", "left")
        .selectExpr(
            "digest",
            "least_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labelled_nodes = join_dimension(
        linked_nodes, component_ids, "component", spread_by="digest"
    )
    return materialize(labelled_nodes.select("digest", "n_links", "component_id"))
