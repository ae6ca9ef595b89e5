"""Build SKU, market and store datasets from cards and their stored SKU ranks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    posexplode,
    struct,
)

from recordloom.catalog import job
from recordloom.functions import parsing
from recordloom.functions.arrays import collect_sorted_set
from recordloom.functions.columns import floor_div
from recordloom.operators.cooccurrence import top_cooccurring_items
from recordloom.operators.nesting import embed_many
from recordloom.operators.ranking import first_per_key, top_per_key
from recordloom.sources.landing import LOSSLESS_CSV
from recordloom.sources.store import TableLayout, Store
from recordloom.sources.tables import read_table

_EXPORT_LAYOUT = TableLayout("csv", LOSSLESS_CSV, partition_by=["chunk_nbr"])


def explode_sku_ranks(cards: DataFrame) -> DataFrame:
    """Return one row per rank with a non-null SKU, including its `position`, card and segment."""
    return (
        cards.select(
            "card_nbr",
            "market_segment",
            posexplode("sku_ranks").alias("position", "rank"),
        )
        .select("card_nbr", "position", "market_segment.*", "rank.*")
        .filter("sku_nbr IS NOT NULL")
    )


@job
def sku_market_ranks(
    spark: SparkSession, source: str, *, output: str | None = None, markets: int = 100
) -> DataFrame:
    """Build `sku_master`: every SKU on any card, with one rank per market, up to `markets`."""
    ranks = explode_sku_ranks(read_table(spark, source, "cards"))
    card_order = ["card_nbr", "position"]
    first_ranks = first_per_key(
        ranks.filter("market_cd IS NOT NULL"), ["sku_nbr", "market_cd"], card_order
    )
    market_rank = struct(
        "market_cd",
        "market_nbr",
        "home_store_nbr",
        "tgt_geo_mkt_cd",
        "sku_rank_nbr",
        "sku_rank_score",
        "create_dttm",
    )
    sku_master = embed_many(
        ranks.select("sku_nbr").distinct(),
        top_per_key(first_ranks, "sku_nbr", card_order, markets, "market_nbr"),
        "market_ranks",
        key="sku_nbr",
        child_key="sku_nbr",
        item=market_rank,
        order="market_nbr",
    )
    written = Store(spark, output).replace("sku_master", sku_master)
    return written.select("sku_nbr", inline("market_ranks"))


@job
def market_top_skus(spark: SparkSession, source: str, *, limit: int = 50) -> DataFrame:
    """Return the top-ranked SKUs per market, breaking ties by descending card count."""
    sku_stats = (
        explode_sku_ranks(read_table(spark, source, "cards"))
        .filter("market_cd IS NOT NULL AND sku_rank_nbr IS NOT NULL")
        .groupBy("market_cd", "sku_nbr")
        .agg(
            F.min("sku_rank_nbr").alias("best_rank"),
            count_distinct("card_nbr").alias("card_count"),
        )
    )
    order = ["best_rank", desc("card_count"), "sku_nbr"]
    top_skus = top_per_key(sku_stats, "market_cd", order, limit, "list_nbr")
    return top_skus.select(
        "market_cd", "list_nbr", "sku_nbr", "best_rank", "card_count"
    )


@job
def sku_ranked_together(
    spark: SparkSession, source: str, *, limit: int = 10
) -> DataFrame:
    """For each SKU, return the SKUs that most often co-occur with it in card recommendations."""
    items = array_distinct(array_compact("sku_ranks.sku_nbr")).alias("items")
    baskets = read_table(spark, source, "cards").select(items)
    return top_cooccurring_items(baskets, limit).selectExpr(
        "item AS sku_nbr",
        "place AS list_nbr",
        "companion AS companion_sku_nbr",
        "shared AS shared_cards",
    )


@job
def store_dimension_build(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Build the `stores` dimension table from the home stores referenced by cards."""
    stores = (
        read_table(spark, source, "cards")
        .filter("market_segment.home_store_nbr IS NOT NULL")
        .groupBy(col("market_segment.home_store_nbr").alias("store_nbr"))
        .agg(
            count("*").alias("card_count"),
            collect_sorted_set("market_segment.tgt_geo_mkt_cd").alias("geo_markets"),
        )
    )
    return Store(spark, output).replace(
        "stores", stores.withColumn("store_version", lit("1.0"))
    )


@job
def sku_rank_export(
    spark: SparkSession, source: str, *, output: str | None = None, chunks: int = 20
) -> DataFrame:
    """Export all stored ranks as CSV, partitioned into equal-width card number ranges.

    Writes `sku_ranks` and `export_log`, then reads back and returns the export. Each task writes
    its own files to the partition directories, avoiding a shuffle and bottlenecks from data skew.
    """
    records = (
        read_table(spark, source, "cards")
        .withColumn("card_number", parsing.key_number("card_nbr"))
        .filter("card_number IS NOT NULL")
        .select("card_number", "card_nbr", inline(array_compact("sku_ranks")))
    )
    min_card, max_card = (
        records.agg(F.min("card_number"), F.max("card_number")).fillna(0).first()
    )
    width = (max_card - min_card) // chunks + 1
    chunk = (
        floor_div(col("card_number") - min_card, width).cast("int").alias("chunk_nbr")
    )
    first_card = col("chunk_nbr").cast("bigint") * width + min_card
    log = records.groupBy(chunk).agg(count("*").alias("records"))
    log = log.withColumns(
        {"first_card": first_card, "last_card": first_card + (width - 1)}
    )

    store = Store(spark, output)
    with store.transaction():
        store.replace(
            "sku_ranks", records.select(chunk, "*").drop("card_number"), _EXPORT_LAYOUT
        )
        store.replace("export_log", log)
    return store.read("sku_ranks")
