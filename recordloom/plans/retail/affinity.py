"""Matrix factorisation model for card-SKU pairs that the external system has not scored."""

from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    try_element_at,
    xxhash64,
)

from recordloom.catalog import job
from recordloom.functions import parsing
from recordloom.functions.vectors import dot, is_finite
from recordloom.operators.execution import materialize, required_partitions
from recordloom.operators.joins import join_dimension
from recordloom.operators.ordering import number_rows
from recordloom.plans.retail.ranks import explode_sku_ranks
from recordloom.session import get_shuffle_partitions
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

# Standardised scores are centred on this value instead of zero. One latent factor then stays
# roughly constant, which lets the model learn per-card and per-SKU biases.
_SCORE_CENTRE = 3.0
# Minimum cards per shard when splitting a SKU, so each shard has enough data to fit independently.
_MIN_SHARD_SIZE = 1_000
_SCORES_PER_BLOCK = 5_000_000


class AffinityModel(NamedTuple):
    """Model tables: the score `scale`, and the means and latent factors of `cards` and `skus`."""

    scale: DataFrame
    cards: DataFrame
    skus: DataFrame

    def save(self, store: Store) -> "AffinityModel":
        """Write the model tables and return a model backed by the saved tables."""
        store.replace_all({f"model_{name}": df for name, df in self._asdict().items()})
        return self.load(store)

    @classmethod
    def load(cls, store: Store) -> "AffinityModel":
        """Load the most recently saved model from the store."""
        return cls(*[store.read(f"model_{name}") for name in cls._fields])

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_score` to each (`card_nbr`, `sku_nbr`) pair.

        Cold-start pairs use the mean of the known card or SKU, or the global mean if both are new.
        """
        mean, stddev = self.scale.first()
        joined = join_dimension(pairs, self.cards, "card_nbr", spread_by="sku_nbr")
        joined = join_dimension(
            joined, self.skus, "sku_nbr", spread_by="card_nbr", sample_from=pairs
        )
        z_score = (
            dot("card_factors", try_element_at("sku_factors", _shard_id()))
            - _SCORE_CENTRE
        )
        prediction = coalesce(
            mean + stddev * z_score, "card_mean", "sku_mean", lit(mean)
        )
        return joined.select(*pairs.columns, prediction.alias("predicted_score"))


def fit_affinity(
    scores: DataFrame,
    rank: int = 8,
    iterations: int = 8,
    reg_param: float = 0.1,
    seed: int = 0,
) -> AffinityModel:
    """Fit an alternating least squares (ALS) model to one `score` per `card_nbr` and `sku_nbr`.

    ALS solves each item in a single task. To avoid skew, a SKU with too many cards for one task is
    split into shards, each with its own factors for its subset of the cards.
    """
    spark = scores.sparkSession
    count, mean, stddev = scores.selectExpr(
        "count(*)", "avg(score)", "std(score)"
    ).first()
    mean, stddev = mean or 0.0, stddev or 1.0
    # Factors are shuffled between every pair of blocks, so use no more blocks than needed.
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        required_partitions(count, _SCORES_PER_BLOCK),
    )
    shard_size = max(
        _MIN_SHARD_SIZE, count / (4 * max(num_blocks, get_shuffle_partitions(spark)))
    )

    cards = scores.groupBy("card_nbr").agg(avg("score").alias("card_mean"))
    cards = _with_ids(cards, ["card_nbr"], "user")
    skus = scores.groupBy("sku_nbr").agg(
        avg("score").alias("sku_mean"), ceil(F.count("*") / shard_size).alias("shards")
    )
    shards = skus.withColumn("shard", expr("explode(sequence(0, shards - 1))"))
    shards = _with_ids(shards, ["sku_nbr", "shard"], "item")

    def collect_shards_by_sku(
        df: DataFrame, value_column: str, output_column: str
    ) -> DataFrame:
        shard_map = map_from_entries(collect_list(struct("shard", value_column)))
        return df.groupBy(*skus.columns).agg(shard_map.alias(output_column))

    items = collect_shards_by_sku(shards, "item", "items")
    ratings = join_dimension(scores, cards, "card_nbr", spread_by="sku_nbr")
    ratings = join_dimension(
        ratings, items, "sku_nbr", spread_by="card_nbr", sample_from=scores
    ).select(
        "user",
        element_at("items", _shard_id()).alias("item"),
        ((col("score") - mean) / stddev + _SCORE_CENTRE).alias("rating"),
    )
    user_factors = item_factors = spark.createDataFrame(
        [], "id int, features array<float>"
    )
    if count:
        als = ALS(rank=rank, maxIter=iterations, regParam=reg_param, seed=seed)
        als_model = als.setNumBlocks(num_blocks).fit(materialize(ratings))
        user_factors = als_model.userFactors
        item_factors = als_model.itemFactors
    return AffinityModel(
        scale=spark.range(1, numPartitions=1).select(
            lit(mean).alias("mean"), lit(stddev).alias("deviation")
        ),
        cards=cards.join(user_factors.toDF("user", "card_factors"), "user").drop(
            "user"
        ),
        skus=collect_shards_by_sku(
            shards.join(item_factors.toDF("item", "factors"), "item"),
            "factors",
            "sku_factors",
        ),
    )


@job
def sku_affinity_model(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    hold_out_one_in: int = 7,
) -> DataFrame:
    """Train on the supplied recommendation scores and predict scores for a holdout set.

    Saves the model for `AffinityModel.load`, the predictions in `held_out_scores`, and the RMSE of
    both the model and a mean-prediction baseline in `held_out_error`.
    """
    pairs = materialize(
        explode_sku_ranks(read_table(spark, source, "cards"))
        .filter(
            parsing.key_number("card_nbr").isNotNull() & isnotnull("sku_rank_score")
        )
        .groupBy("card_nbr", "sku_nbr")
        .agg(avg("sku_rank_score").alias("score"))
    )
    is_holdout = (
        parsing.key_number("card_nbr") + col("sku_nbr")
    ) % hold_out_one_in == 0
    store = Store(spark, output)
    with store.transaction():
        model = fit_affinity(pairs.filter(~is_holdout & is_finite(col("score")))).save(
            store
        )
        holdout_pairs = pairs.filter(is_holdout).withColumnRenamed(
            "score", "actual_score"
        )
        predictions = store.replace("held_out_scores", model.score(holdout_pairs))
        metrics = predictions.agg(
            F.count("*").alias("pairs"),
            _rmse(col("predicted_score")).alias("model_rmse"),
            _rmse(model.scale.select("mean").scalar()).alias("baseline_rmse"),
        )
        store.replace("held_out_error", metrics)
    return predictions


def _with_ids(df: DataFrame, key_columns: list[str], id_column: str) -> DataFrame:
    return materialize(number_rows(materialize(df), [], key_columns, id_column))


def _shard_id() -> Column:
    return pmod(xxhash64("card_nbr"), "shards")


def _rmse(prediction: Column) -> Column:
    return sqrt(avg(F.pow(prediction - col("actual_score"), 2)))
