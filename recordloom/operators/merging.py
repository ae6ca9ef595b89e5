"""Upserts by key: replace matching rows and insert new ones."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    flatten,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)

from recordloom.operators.execution import union_all


class MergeRule(NamedTuple):
    """A rule for merging rows with the same `key` into one.

    The row with the highest `order` values is kept, with ties going to the latest write;
    `keep_first` selects the lowest and earliest instead. Some columns are aggregated over all rows
    of the key: `summed` columns are summed, `greatest` columns take the maximum, and `unioned`
    arrays are combined, deduplicated and sorted. The rule is associative, so merging incrementally
    gives the same result as merging everything at once.
    """

    key: Sequence[str]
    order: Sequence[str] = ()
    keep_first: bool = False
    summed: Sequence[str] = ()
    greatest: Sequence[str] = ()
    unioned: Sequence[str] = ()


def merge_rows(rule: MergeRule, *batches: DataFrame) -> DataFrame:
    """Merge batches with the same columns, oldest first, in one partially aggregated shuffle."""
    return merge_ordered(rule, union_in_write_order(batches))


def union_in_write_order(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches, oldest first, recording each row's batch index in the `_write` column."""
    return union_all(
        df.withColumn("_write", lit(index)) for index, df in enumerate(batches)
    )


def merge_ordered(rule: MergeRule, df: DataFrame) -> DataFrame:
    """Apply a merge rule to the output of `union_in_write_order`."""
    columns = [name for name in df.columns if name != "_write"]
    combined_cols = {*rule.key, *rule.summed, *rule.greatest, *rule.unioned}
    winner_cols = [name for name in columns if name not in combined_cols]
    select_winner = min_by if rule.keep_first else max_by
    merged = df.groupBy(*rule.key).agg(
        select_winner(struct(*winner_cols), struct(*rule.order, "_write")).alias(
            "_winner"
        ),
        *[F.sum(name).alias(name) for name in rule.summed],
        *[F.max(name).alias(name) for name in rule.greatest],
        *[
            sort_array(array_distinct(flatten(collect_set(name)))).alias(name)
            for name in rule.unioned
        ],
    )
    return merged.select(
        *[col if col in combined_cols else f"_winner.{col}" for col in columns]
    )
