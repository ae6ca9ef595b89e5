"""Hard negative mining: training triplets whose negative scores at or just below the positive."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    forall,
    least,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from recordloom.functions.vectors import is_finite
from recordloom.llm.batches import limit_arrow_batch_size, lists_to_matrix
from recordloom.llm.carrying import quoted_columns
from recordloom.llm.kronecker import packed_inner_products
from recordloom.operators.execution import materialize
from recordloom.operators.ranking import first_per_key, top_per_key
from recordloom.operators.tiles import TILING, Tiling, compare_in_tiles

_LEAST_LONG, _GREATEST_LONG = -(2**63), 2**63 - 1
_HIT_COLUMNS = ["anchor_id", "band_id", "band_score", "id", "score"]


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    percent_band: tuple[int, int] = (80, 100),
    scale: int = 256,
    columns: tuple[str, str, str] = ("vec_id", "embedding", "label"),
    tiling: Tiling = TILING,
) -> DataFrame:
    """Find the hardest negatives for each anchor-positive pair by exact search over all rows.

    `columns` names an integer id, a vector and a label. Each component x is quantised to
    floor(scale * x), and a row's score is its inner product with the anchor. Rows are ranked by
    descending score, then ascending id. Positives are the top other rows with the anchor's label.
    Negatives are the top rows with a different label whose score is within `percent_band` percent
    of the positive's, inclusive. A positive that scores below zero has no negatives.

    Returns `anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Only
    vectors of the same dimension are compared; empty ones score 0. Components may have any
    magnitude, but pairs whose score overflows 64 bits are skipped. Rows are deduplicated by id,
    keeping the one with the smallest label and vector. Other columns are ignored regardless of
    name, and empty input produces empty output.
    """
    limit_arrow_batch_size(rows.sparkSession)
    valid_vectors = _prepare_vectors(rows, is_anchor, scale, columns)
    vectors = materialize(
        first_per_key(valid_vectors, "id", ["label", "vector", "is_anchor"])
    )
    anchors = vectors.filter("is_anchor")
    dimensions = size("vector")

    full_range = _score_band(lit(0), lit(0), lit(_LEAST_LONG), lit(_GREATEST_LONG))
    top_positives = _top_k_in_bands(
        anchors.withColumn("bands", array(full_range)),
        vectors,
        same=to_json(struct(dimensions, "label")),
        different=col("id"),
        limit=positives,
        tiling=tiling,
    )

    min_score, max_score = (
        col("score").cast("decimal(20,0)") * percent / 100 for percent in percent_band
    )
    low = ceil(min_score)
    high = least(floor(max_score), lit(_GREATEST_LONG))
    bands = (
        top_positives.filter((col("score") >= 0) & (low <= high))
        .groupBy("anchor_id")
        .agg(collect_list(_score_band(col("id"), col("score"), low, high)))
        .toDF("id", "bands")
    )
    hard_negatives = _top_k_in_bands(
        anchors.join(bands, "id"),
        vectors,
        same=dimensions,
        different=to_json(struct("label")),
        limit=negatives,
        tiling=tiling,
    )
    return hard_negatives.selectExpr(
        "anchor_id",
        "band_id AS positive_id",
        "rank",
        "id AS negative_id",
        "band_score AS positive_score",
        "score AS negative_score",
    )


def _prepare_vectors(
    rows: DataFrame, is_anchor: Column, scale: int, columns: tuple[str, str, str]
) -> DataFrame:
    """Drop invalid rows and quantise components to integers, stored as doubles to avoid overflow."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    identifier, vector, label = quoted_columns(columns)
    all_finite = forall(
        vector, lambda component: is_finite(component.cast("double") * scale)
    )
    return rows.filter(identifier.isNotNull() & label.isNotNull() & all_finite).select(
        identifier.cast("long").alias("id"),
        label.alias("label"),
        transform(vector, quantise).alias("vector"),
        is_anchor.alias("is_anchor"),
    )


def _score_band(band_id: Column, score: Column, low: Column, high: Column) -> Column:
    """Build a struct holding a score range and the id and score of its source row."""
    fields = {"id": band_id, "score": score, "low": low, "high": high}
    return struct(*[value.cast("long").alias(name) for name, value in fields.items()])


def _top_k_in_bands(
    anchors: DataFrame,
    candidates: DataFrame,
    *,
    same: Column,
    different: Column,
    limit: int,
    tiling: Tiling,
) -> DataFrame:
    """Return the top candidates per anchor and band that match on `same` but not on `different`."""
    common_columns = ["id", "vector", same.alias("group"), different.alias("side")]
    hits = compare_in_tiles(
        anchors.select(*common_columns, "bands"),
        candidates.select(*common_columns),
        lambda tile_anchors, tile_candidates: _top_k_in_tile(
            tile_anchors, tile_candidates, limit
        ),
        ", ".join(f"{name} long" for name in _HIT_COLUMNS),
        tiling,
    )
    return top_per_key(
        hits, ["anchor_id", "band_id"], [desc("score"), "id"], limit, "rank"
    )


def _top_k_in_tile(anchors: pa.Table, candidates: pa.Table, limit: int) -> pa.Table:
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    exclusion_keys = pc.unique(candidates["side"])
    anchor_keys, candidate_keys = (
        pc.index_in(rows["side"], exclusion_keys).fill_null(-1).to_numpy()
        for rows in (anchors, candidates)
    )
    products = packed_inner_products(
        lists_to_matrix(anchors["vector"]), lists_to_matrix(candidates["vector"])
    )
    anchor_rows = zip(
        anchors["id"].to_pylist(), anchor_keys, anchors["bands"].to_pylist(), products
    )

    hits = [np.empty((0, len(_HIT_COLUMNS)), np.int64)]
    for anchor_id, anchor_key, bands, scores in anchor_rows:
        eligible = candidate_keys != anchor_key
        for band in bands:
            match_idx = np.flatnonzero(
                eligible & (scores >= band["low"]) & (scores <= band["high"])
            )
            if len(match_idx):
                match_scores = scores[match_idx].astype(np.int64)
                # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
                top_idx = np.argsort(~match_scores, kind="stable")[:limit]
                fields = (
                    anchor_id,
                    band["id"],
                    band["score"],
                    ids[match_idx[top_idx]],
                    match_scores[top_idx],
                )
                hits.append(np.column_stack(np.broadcast_arrays(*fields)))
    return pa.table(list(np.concatenate(hits).T), names=_HIT_COLUMNS)
