"""Build product recommendation shelves for cardholders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    col,
    concat_ws,
    element_at,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from recordloom.catalog import job
from recordloom.functions.arrays import coalesce_empty, collect_ordered_list
from recordloom.functions.columns import evaluate_once, floor_div
from recordloom.operators.joins import join_dimension
from recordloom.operators.sampling import sampling_hash, sample_exactly
from recordloom.plans.retail.products import read_latest_products
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table


def top_ranked_skus(limit: int) -> Column:
    """Return a card's top `limit` distinct SKUs, each with its best rank; null ranks sort last."""
    ranks_with_sku = F.filter("sku_ranks", lambda rank: rank["sku_nbr"].isNotNull())
    sortable_ranks = transform(
        ranks_with_sku,
        lambda rank: struct(
            rank["sku_rank_nbr"].isNull().alias("unranked"),
            rank["sku_rank_nbr"].alias("sku_rank_nbr"),
            rank["sku_nbr"].alias("sku_nbr"),
        ),
    )

    def deduplicate_and_limit(sorted_ranks: Column) -> Column:
        return evaluate_once(
            sorted_ranks["sku_nbr"],
            lambda skus: transform(
                F.slice(array_distinct(skus), 1, limit),
                lambda sku: element_at(
                    sorted_ranks, array_position(skus, sku).cast("int")
                ),
            ),
        )

    return evaluate_once(sort_array(sortable_ranks), deduplicate_and_limit)


@job
def card_ranked_shelves(
    spark: SparkSession, source: str, *, limit: int = 60, shelf_size: int = 20
) -> DataFrame:
    """Split each card's top recommendations into shelves and join the product names."""
    recommendations = (
        read_table(spark, source, "cards")
        .select("card_nbr", posexplode(top_ranked_skus(limit)).alias("index", "pick"))
        .select(
            "card_nbr",
            (col("index") + 1).alias("list_nbr"),
            (floor_div(col("index"), shelf_size) + 1).cast("int").alias("shelf_nbr"),
            "pick.sku_nbr",
            "pick.sku_rank_nbr",
        )
    )
    product_names = read_latest_products(spark, source).select(
        "sku_nbr", "product_name"
    )
    return join_dimension(
        recommendations, product_names, "sku_nbr", spread_by="card_nbr"
    )


@job
def card_shelf_build(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    size: int = 60,
    seed: int = 0,
) -> DataFrame:
    """Write the same default shelf of randomly sampled products to `recommendations` for all cards."""
    sampled_products = sample_exactly(
        read_latest_products(spark, source), "sku_nbr", size, seed
    )
    shelf = sampled_products.withColumn("lot", sampling_hash("sku_nbr", seed)).agg(
        collect_ordered_list(struct("sku_nbr", "product_name"), ["lot", "sku_nbr"])
    )
    item_id = concat_ws("-", lit("SH"), "card_nbr", "slot_nbr").alias("shelf_item_id")
    items = (
        read_table(spark, source, "cards")
        .select("card_nbr", shelf.scalar().alias("shelf"))
        .select("card_nbr", posexplode("shelf").alias("slot_nbr", "product"))
        .select(item_id, "card_nbr", "slot_nbr", "product.*")
    )
    return Store(spark, output).replace("recommendations", items)


@job
def card_sample_recommendations(
    spark: SparkSession,
    source: str,
    *,
    size: int = 20,
    rank_type: str = "affinity",
    seed: int = 0,
) -> DataFrame:
    """Sample cards and return their recommendations of the given `rank_type` for spot checks."""
    ranks = F.filter(
        coalesce_empty("sku_ranks"), lambda rank: rank["rank_type_cd"] == rank_type
    )
    return sample_exactly(
        read_table(spark, source, "cards"), "card_nbr", size, seed
    ).select(
        "card_nbr",
        ranks["sku_nbr"].alias(f"{rank_type}_skus"),
        array_max(ranks["create_dttm"]).alias("shelf_date"),
    )
