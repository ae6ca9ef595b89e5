"""Skew-resistant row numbers, lag values and running aggregates.

A plain window sends all rows of a key, or of the table if there is no key, to one task. Here a
small sample identifies oversized groups and splits each into slices of consecutive rows.
The window runs per slice, and the contribution of the other slices is merged in from a summary
with one row per slice. Sampling only affects load balancing: results are always exact.

The input is read more than once, so it must be deterministic, and should be materialized first if
it is expensive. The `order` columns sort ascending and should be unique within each group.
"""

from collections.abc import Callable, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    from_json,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from recordloom.functions.arrays import count_below
from recordloom.functions.columns import (
    ColumnOrName,
    Names,
    to_name_list,
    coalesce_zero,
)
from recordloom.operators.execution import sample_about
from recordloom.session import get_shuffle_partitions

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
# Slice boundaries are embedded in the plan, which must stay small for any shuffle partition count.
_MAX_SLICES = 8_192
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def number_rows(df: DataFrame, key: Names, order: Names, output_col: str) -> DataFrame:
    """Add a 1-based bigint row number per group. An empty `key` numbers the whole table."""
    scan = _WindowScan(
        within_slice=lambda window: F.row_number().over(window).cast("bigint"),
        summary=count("*"),
        across_slices=lambda counts, window: F.sum(counts).over(_before(window)),
        combine=lambda row_number, offset: row_number + coalesce_zero(offset),
    )
    return _apply_scans(df, key, order, {output_col: scan})


def with_previous(
    df: DataFrame,
    key: Names,
    order: Names,
    fields: Names,
    output_col: str,
    *,
    skewed: bool = True,
) -> DataFrame:
    """Add a struct with the previous row's `fields`; null for a group's first row.

    Pass `skewed=False` to skip skew detection and read the input only once.
    """
    value = struct(*to_name_list(fields))
    scan = _WindowScan(
        within_slice=lambda window: lag(value).over(window),
        summary=max_by(value, struct(*to_name_list(order))),
        across_slices=lambda last_rows, window: lag(last_rows).over(window),
        combine=coalesce,
    )
    if skewed:
        return _apply_scans(df, key, order, {output_col: scan})
    return df.withColumn(
        output_col,
        scan.within_slice(scan.window(to_name_list(key), to_name_list(order))),
    )


def with_preceding_max(
    df: DataFrame, key: Names, order: Names, value: ColumnOrName, output_col: str
) -> DataFrame:
    """Add the maximum `value` over the group's preceding rows; null if there is none."""
    scan = _WindowScan(
        within_slice=lambda window: F.max(value).over(_before(window)),
        summary=F.max(value),
        across_slices=lambda maxima, window: F.max(maxima).over(_before(window)),
        combine=greatest,
    )
    return _apply_scans(df, key, order, {output_col: scan})


def with_running_maxima(
    df: DataFrame, key: Names, order: Names, values: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add the running maximum of each named value within its group, including the current row."""

    def build_scan(value: ColumnOrName) -> _WindowScan:
        return _WindowScan(
            within_slice=lambda window: F.max(value).over(_cumulative_window(window)),
            summary=F.max(value),
            across_slices=lambda maxima, window: F.max(maxima).over(_before(window)),
            combine=greatest,
        )

    return _apply_scans(
        df, key, order, {name: build_scan(value) for name, value in values.items()}
    )


def with_running_sums(
    df: DataFrame,
    key: Names,
    order: Names,
    *,
    up_to: Mapping[str, ColumnOrName] | None = None,
    onward: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add named prefix sums (`up_to`) and suffix sums (`onward`) within each group.

    Both include the current row. A sum with no non-null values is 0.
    """

    def build_scan(value: ColumnOrName, backwards: bool) -> _WindowScan:
        return _WindowScan(
            within_slice=lambda window: coalesce_zero(
                F.sum(value).over(_cumulative_window(window))
            ),
            summary=F.sum(value),
            across_slices=lambda sums, window: F.sum(sums).over(_before(window)),
            combine=lambda total, offset: total + coalesce_zero(offset),
            backwards=backwards,
        )

    scans = {name: build_scan(value, False) for name, value in (up_to or {}).items()}
    scans |= {name: build_scan(value, True) for name, value in (onward or {}).items()}
    return _apply_scans(df, key, order, scans)


def slice_number(df: DataFrame, key: Names, order: Names) -> Column | None:
    """Return an ascending slice index for large groups, null for others; None if none is large."""
    keys = to_name_list(key)
    group_hash = xxhash64(*keys) if keys else lit(0)
    sort_key = struct(*keys, *to_name_list(order))
    large_groups, boundaries = _find_slice_boundaries(
        df, group_hash, sort_key, always=not keys
    )
    if not boundaries:
        return None
    slice_index = count_below(
        _literal_array(df, boundaries, sort_key), sort_key, len(boundaries)
    )
    return when(group_hash.isin(large_groups), slice_index)


def split_into_ranges(df: DataFrame, order: Names, num_ranges: int) -> list[DataFrame]:
    """Split a table into at most `num_ranges` non-empty ranges of similar size, in sort order."""
    sort_key = struct(*to_name_list(order))
    sample = [
        key_json for _, key_json in _sorted_sample(df, lit(0), sort_key, num_ranges * 8)
    ]
    if not sample:
        return []
    quantiles = (
        sample[len(sample) * index // num_ranges] for index in range(1, num_ranges)
    )
    boundaries = [
        boundary for boundary in dict.fromkeys(quantiles) if boundary != sample[-1]
    ]

    # The leading-column predicates are redundant, but unlike the struct ones they are pushed down.
    leading_name = to_name_list(order)[0]
    boundary_array = _literal_array(df, boundaries, sort_key)
    ranges, remaining_df = [], df
    for boundary in (boundary_array[index] for index in range(len(boundaries))):
        leading_col = col(leading_name)
        bound = boundary[leading_name]
        ranges.append(
            remaining_df.filter(
                (sort_key <= boundary) & (leading_col.isNull() | (leading_col <= bound))
            )
        )
        remaining_df = df.filter(
            (sort_key > boundary) & (bound.isNull() | (leading_col >= bound))
        )
    return [*ranges, remaining_df]


class _WindowScan(NamedTuple):
    """A running aggregate in four steps: per-slice window, summary, cross-slice window, merge."""

    within_slice: Callable[[WindowSpec], Column]
    summary: Column
    across_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def window(self, keys: list[ColumnOrName], order: list[str]) -> WindowSpec:
        direction = desc if self.backwards else asc
        return Window.partitionBy(*keys).orderBy(*map(direction, order))


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _apply_scans(
    df: DataFrame, key: Names, order: Names, scans: Mapping[str, _WindowScan]
) -> DataFrame:
    keys, order = to_name_list(key), to_name_list(order)

    def apply_windows(input_df: DataFrame, partition_cols: list[str]) -> DataFrame:
        return input_df.withColumns(
            {
                name: scan.within_slice(scan.window(partition_cols, order))
                for name, scan in scans.items()
            }
        )

    slice_index = slice_number(df, keys, order)
    if slice_index is None:
        return apply_windows(df, keys)

    sliced_df = df.withColumn("_slice", slice_index)
    summary_df = (
        sliced_df.filter("_slice IS NOT NULL")
        .groupBy(*keys, "_slice")
        .agg(*[scan.summary.alias(name) for name, scan in scans.items()])
    )
    # Avoid Spark's unpartitioned-window warning; this window only sorts the summaries.
    summary_keys = keys or [isnull("_slice")]
    carry_cols = [
        scan.across_slices(name, scan.window(summary_keys, ["_slice"])).alias(name)
        for name, scan in scans.items()
    ]
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*keys, "_slice").alias("_part")
    # Safe to broadcast: one row per slice, so a few thousand at most regardless of input size.
    carry_df = broadcast(
        summary_df.select(join_key, struct(*carry_cols).alias("_carry"))
    )
    combined_cols = {
        name: scan.combine(col(name), col("_carry")[name])
        for name, scan in scans.items()
    }
    return (
        apply_windows(sliced_df, [*keys, "_slice"])
        .select("*", join_key)
        .join(carry_df, "_part", "left")
        .withColumns(combined_cols)
        .drop("_slice", "_part", "_carry")
    )


def _find_slice_boundaries(
    df: DataFrame, group_col: Column, sort_key: Column, always: bool
) -> tuple[list[int], list[str]]:
    """Return the hashes of groups larger than one slice, and their sorted slice boundaries."""
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    sample = _sorted_sample(df, group_col, sort_key, num_slices)
    large_groups, boundaries = [], []
    for group_hash, group_rows in groupby(sample, key=lambda row: row[0]):
        group_boundaries = [key_json for _, key_json in group_rows][
            ::_SAMPLES_PER_SLICE
        ]
        if len(group_boundaries) > 1 or always:
            large_groups.append(group_hash)
            boundaries += group_boundaries
    return large_groups, boundaries


def _sorted_sample(
    df: DataFrame, group_col: Column, sort_key: Column, num_slices: int
) -> list[tuple[int, str]]:
    """Sample a few (group hash, JSON sort key) pairs per slice, in Spark's sort order."""
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample_df = sample_about(
        df.select(group_col.alias("group"), sort_key.alias("place")), sample_size
    )
    sorted_df = sample_df.orderBy("place").select(
        "group", to_json("place", _JSON_OPTIONS)
    )
    return [tuple(row) for row in sorted_df.take(2 * sample_size)]


def _literal_array(
    df: DataFrame, json_values: list[str], reference_col: Column
) -> Column:
    element_type = df.select(reference_col).schema[0].dataType
    return from_json(
        lit(f"[{','.join(json_values)}]"), ArrayType(element_type), _JSON_OPTIONS
    )
