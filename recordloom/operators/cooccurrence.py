"""Top-k item co-occurrence counts across baskets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from recordloom.functions.arrays import array_length, collect_sorted_set
from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    required_partitions,
    union_all,
)
from recordloom.operators.joins import join_dimension
from recordloom.operators.ranking import top_per_key
from recordloom.session import get_shuffle_partitions

MAX_SHORT_BASKET_SIZE = 256
# Approximate number of pairs counted per tile, and how many tiles a task can sort without spilling.
TILE_PAIRS = 1 << 20
_TILES_PER_TASK = 8
_PAIR_KEY = ["item", "companion"]
_RANK_ORDER = ("-shared", "companion")


def top_cooccurring_items(
    baskets: DataFrame,
    limit: int,
    max_short_size: int = MAX_SHORT_BASKET_SIZE,
    tile_pairs: int = TILE_PAIRS,
) -> DataFrame:
    """Return the top `limit` co-occurring items for each item, breaking ties by the lowest id.

    `baskets` must have an `items` array of distinct, non-null numeric or string ids. The result is
    exact and has the columns `item, companion, shared, place`.

    Pairs are counted directly only in baskets of at most `max_short_size` items, which bounds the
    cost per entry. Items that appear in exactly the same long baskets form an equivalence class
    (`kind`), and only the lowest few ids in each class are paired.
    """
    with_ids = baskets.select("items", monotonically_increasing_id().alias("basket"))
    is_long = f"size(items) > {max_short_size:d}"
    baskets, n_long_baskets, n_pairs = materialize_with_metrics(
        with_ids.filter("size(items) > 1"),
        f"count_if({is_long})",
        f"coalesce(sum(if({is_long}, 0, bigint(size(items)) * size(items))), 0)",
    )
    n_tiles = required_partitions(n_pairs, tile_pairs)
    n_tasks = max(
        required_partitions(n_tiles, _TILES_PER_TASK),
        min(n_tiles, get_shuffle_partitions(baskets.sparkSession)),
    )
    short_baskets = baskets.filter(f"NOT {is_long}").repartition(n_tasks, "basket")
    counts = _top_pairs_in_tiles(
        _assign_tiles(short_baskets, n_tiles, tile_pairs).repartition(n_tasks, "tile"),
        limit,
    )
    if n_long_baskets:
        # Long baskets only increase counts, so a pair they do not contain cannot rise in rank.
        merged_counts = _merge_long_basket_counts(
            short_baskets, baskets.filter(is_long), limit
        )
        counts = (
            union_all([counts, merged_counts])
            .groupBy(_PAIR_KEY)
            .agg(F.max("shared").alias("shared"))
        )
    return top_per_key(counts, "item", list(map(expr, _RANK_ORDER)), limit, "place")


def _entries(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr("basket", "explode(items) AS item")


def _sum(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("item != companion")
        .groupBy(_PAIR_KEY)
        .agg(F.sum("shared").alias("shared"))
    )


def _assign_tiles(baskets: DataFrame, n_tiles: int, tile_pairs: int) -> DataFrame:
    """Explode baskets into one row per item, keeping `items`, and assign each row to a `tile`.

    Most pairs occur once, so map-side aggregation saves little, and arrays take a fraction of the
    space of one row per pair. Hot items with more pairs than fit in a tile are salted by basket and
    flagged with `is_split`.
    """
    # Small enough to broadcast: fewer than one row per tile.
    hot_items = (
        baskets.selectExpr("size(items) AS pairs", "explode(items) AS item")
        .groupBy("item")
        .agg(ceil(F.sum("pairs") / tile_pairs).alias("parts"))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("basket"), "parts")
    tile = pmod(xxhash64("item", salt), lit(n_tiles))
    return (
        baskets.withColumn("item", explode("items"))
        .join(broadcast(materialize(hot_items)), "item", "left")
        .select(
            tile.alias("tile"), "item", "items", isnotnull("parts").alias("is_split")
        )
    )


def _top_pairs_in_tiles(tiled_rows: DataFrame, limit: int) -> DataFrame:
    """Return counts for the top `limit` pairs of each item, and for all pairs of salted items."""

    def count_pairs(tile: pa.Table) -> pa.Table:
        dict_encoded = (
            pc.list_flatten(tile["items"]).combine_chunks().dictionary_encode()
        )
        # Index items in ascending order, so that sorting by index breaks ties by id.
        sorted_items = dict_encoded.dictionary.sort()
        companion_indices = (
            pc.index_in(dict_encoded.dictionary, sorted_items)
            .take(dict_encoded.indices)
            .to_numpy()
        )
        item_indices = (
            pc.index_in(tile["item"], sorted_items).to_numpy().astype(np.int64)
        )
        pair_keys = (
            np.repeat(
                item_indices * len(sorted_items), pc.list_value_length(tile["items"])
            )
            + companion_indices
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        item, companion = np.divmod(pair_keys, len(sorted_items))
        order = np.lexsort((-counts, item))
        order = order[(item != companion)[order]]
        ranked = item[order]
        rank = np.arange(len(ranked)) - np.searchsorted(ranked, ranked)
        selected = order[
            (rank < limit) | np.isin(ranked, item_indices[tile["is_split"].to_numpy()])
        ]
        columns = [
            sorted_items.take(item[selected]),
            sorted_items.take(companion[selected]),
            counts[selected],
        ]
        return pa.table(columns, [*_PAIR_KEY, "shared"])

    output_template = tiled_rows.selectExpr("item", "item AS companion", "0L AS shared")
    output_schema = ", ".join(map(" ".join, output_template.dtypes))
    return _sum(tiled_rows.groupBy("tile").applyInArrow(count_pairs, output_schema))


def _merge_long_basket_counts(
    short_baskets: DataFrame, long_baskets: DataFrame, limit: int
) -> DataFrame:
    """Return total counts for candidate pairs of items that appear in long baskets.

    Candidates are pairs that co-occur in a short basket, plus the top pairs in long baskets. No
    other pair can qualify: it co-occurs only in long baskets, where `limit` other pairs outrank it.
    """
    item_classes = materialize(
        _entries(long_baskets)
        .groupBy("item")
        .agg(collect_sorted_set("basket").alias("kind"))
    )
    entries = materialize(_entries(short_baskets))
    pairs = (
        join_dimension(
            entries,
            item_classes.select("item"),
            "item",
            spread_by="basket",
            how="left_semi",
        )
        .repartition(get_shuffle_partitions(item_classes.sparkSession), "basket")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .selectExpr("explode(items) AS item", "items")
        .selectExpr("item", "explode(items) AS companion", "1L AS shared")
    )
    counts = materialize(
        _sum(union_all([pairs, _top_long_basket_pairs(item_classes, limit + 1)]))
    )
    with_classes = counts
    for join_key, other_key in (_PAIR_KEY, _PAIR_KEY[::-1]):
        class_lookup = item_classes.toDF(join_key, f"{join_key}_kind")
        with_classes = join_dimension(
            with_classes,
            class_lookup,
            join_key,
            spread_by=other_key,
            sample_from=counts,
        )
    long_basket_count = array_length(array_intersect("item_kind", "companion_kind"))
    return with_classes.select(
        *_PAIR_KEY, (col("shared") + long_basket_count).alias("shared")
    )


def _top_long_basket_pairs(item_classes: DataFrame, wanted: int) -> DataFrame:
    """Return each item's top `wanted` co-occurring items in long baskets, including self-pairs."""
    lowest_items = materialize(
        top_per_key(item_classes, "kind", ["item"], wanted, "place")
    )
    leaders = lowest_items.filter("place = 1").selectExpr("item AS leader", "kind")
    leader_entries = leaders.selectExpr("leader", "explode(kind) AS basket")
    candidate_entries = lowest_items.selectExpr(
        "item AS companion", "explode(kind) AS basket"
    )
    pairs = join_dimension(
        candidate_entries, leader_entries, "basket", spread_by="companion", how="inner"
    )
    counts = pairs.groupBy("leader", "companion").agg(count("*").alias("shared"))
    top_pairs = top_per_key(
        counts, "leader", list(map(expr, _RANK_ORDER)), wanted, "place"
    )
    per_item = join_dimension(
        item_classes,
        top_pairs.join(leaders, "leader"),
        "kind",
        spread_by="item",
        how="inner",
    )
    return per_item.selectExpr(*_PAIR_KEY, "0L AS shared")
