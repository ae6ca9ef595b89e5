"""Time series operators."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from recordloom.functions.columns import Names, floor_to, to_name_list, coalesce_zero
from recordloom.functions.times import epoch_micros, to_micros
from recordloom.operators.execution import materialize
from recordloom.operators.joins import join_dimension
from recordloom.operators.ordering import slice_number, with_previous, with_running_sums


def trailing_average(
    df: DataFrame,
    key: Names,
    time_col: str,
    value_col: str,
    span: timedelta,
    *,
    row_id: str,
    name: str,
) -> DataFrame:
    """Add the per-key moving average of `value_col` over the `span` ending at each row's time.

    Both bounds are inclusive. A range frame would sort a whole series in one task and re-aggregate
    the frame for every row. Instead, time is split into blocks of length `span`, so each frame is
    a suffix of one block plus a prefix of the next. These two running sums take linear time
    regardless of row density, and avoid the rounding error of subtracting cumulative totals.

    Normally the input rows are shuffled once, without aggregation. If one block holds a large share
    of them, they are pre-aggregated by timestamp, which handles skew even at a single timestamp.
    """
    span_micros = to_micros(span)
    keys = to_name_list(key)
    if span_micros < 1:
        raise ValueError("span must be positive")
    block_keys = [*keys, "_block"]
    order_cols = ["_offset", "_in_next_block"]
    time_micros = epoch_micros(time_col)
    in_next_block = col("_in_next_block")
    current_values = {
        f"_own{metric}": when(~in_next_block, col(metric)) for metric in ("_sum", "_n")
    }
    previous_values = {
        f"_earlier{metric}": when(in_next_block, col(metric))
        for metric in ("_sum", "_n")
    }
    mean = expr("try_divide(_own_sum + _earlier_sum, _own_n + _earlier_n)").alias(name)

    def assign_blocks(metrics_df: DataFrame) -> DataFrame:
        """Assign time blocks, copying rows with values into the next block for its lookback."""
        next_block_flags = when(col("_n") > 0, lit([False, True])).otherwise(
            lit([False])
        )
        block_start = floor_to(time_micros, span_micros) + when(
            in_next_block, span_micros
        ).otherwise(0)
        exploded_df = metrics_df.withColumn("_in_next_block", explode(next_block_flags))
        return exploded_df.withColumns(
            {"_block": block_start, "_offset": pmod(time_micros, lit(span_micros))}
        )

    if (
        slice_number(
            df.withColumn("_block", floor_to(time_micros, span_micros)),
            block_keys,
            time_col,
        )
        is None
    ):
        # These are range frames, so each includes all rows with the same timestamp.
        asc_window = Window.partitionBy(*block_keys).orderBy("_offset")
        desc_window = Window.partitionBy(*block_keys).orderBy(desc("_offset"))
        sums = {
            sum_col: coalesce_zero(F.sum(value).over(asc_window))
            for sum_col, value in current_values.items()
        }
        sums |= {
            sum_col: coalesce_zero(F.sum(value).over(desc_window))
            for sum_col, value in previous_values.items()
        }
        metrics_df = df.withColumns(
            {"_sum": col(value_col), "_n": isnotnull(value_col).cast("int")}
        )
        return (
            assign_blocks(metrics_df)
            .withColumns(sums)
            .filter(~in_next_block)
            .select(*df.columns, mean)
        )

    totals_df = df.groupBy(*keys, time_col).agg(
        F.sum(value_col).alias("_sum"), count(value_col).alias("_n")
    )
    blocks_df = assign_blocks(materialize(totals_df))
    running_sums_df = with_running_sums(
        blocks_df, block_keys, order_cols, up_to=current_values, onward=previous_values
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*keys, time_col).alias("_moment")
    means_df = running_sums_df.filter(~in_next_block).select(join_key, mean)
    return join_dimension(
        df.select("*", join_key), means_df, "_moment", spread_by=row_id
    ).drop("_moment")


def with_deltas(
    df: DataFrame, key: Names, order: Names, counters: Mapping[str, Column]
) -> DataFrame:
    """Add each named cumulative counter's delta from the previous row; 0 in a series' first row."""
    values = struct(*[counter.alias(name) for name, counter in counters.items()])
    lagged_df = with_previous(
        df.withColumn("_now", values), key, order, "_now", "_before"
    )
    deltas = {
        name: expr(
            f"if(_before IS NULL, 0, try_subtract(_now.`{name}`, _before._now.`{name}`))"
        )
        for name in counters
    }
    return lagged_df.withColumns(deltas).drop("_now", "_before")
