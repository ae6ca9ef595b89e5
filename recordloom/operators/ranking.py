"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from recordloom.functions.columns import ColumnOrName, Names, to_name_list


def top_per_key(
    df: DataFrame, key: Names, order: Sequence[ColumnOrName], limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key in the given order, numbered from 1 in `rank_col`.

    Each input partition is reduced to `limit` rows per key before the final shuffle, so no single
    task receives all rows of a hot key. Spark does this itself for small limits (a partial
    `WindowGroupLimit` below the shuffle); for larger ones it is done explicitly here.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    keys = to_name_list(key)

    def rank_and_limit(candidates: DataFrame, *extra_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *extra_keys).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df.withColumn("_part", spark_partition_id()), "_part").drop(
            "_part"
        )
    return rank_and_limit(df)


def last_per_key(df: DataFrame, key: Names, order: Names) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in the `order` columns."""
    descending = [desc(name) for name in to_name_list(order)]
    return top_per_key(df, key, descending, 1, "_rank").drop("_rank")


def first_per_key(df: DataFrame, key: Names, order: Names) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest values in the `order` columns."""
    return top_per_key(df, key, to_name_list(order), 1, "_rank").drop("_rank")
