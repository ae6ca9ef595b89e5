"""Helpers for building non-null, deterministically ordered array columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    collect_set,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from recordloom.functions.columns import (
    ColumnOrName,
    Names,
    evaluate_once,
    column,
    holds,
    to_name_list,
)


def coalesce_empty(array: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def array_length(array: ColumnOrName) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return size(coalesce_empty(array))


def collect_sorted_set(value: ColumnOrName) -> Column:
    """Aggregate the distinct non-null values into an array in ascending order."""
    return sort_array(collect_set(value))


def collect_ordered_list(item: ColumnOrName, order_by: Names) -> Column:
    """Aggregate items into an array, sorted ascending by the `order_by` columns."""
    entry = struct(*to_name_list(order_by), column(item).alias("_item"))
    return sort_array(collect_list(entry))["_item"]


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in the order given."""
    empty_array = F.array().cast("array<string>")
    label_arrays = [
        when(condition, lit([label])).otherwise(empty_array)
        for label, condition in conditions.items()
    ]
    return concat(empty_array, *label_arrays)


def deduplicate_by_field(entries: Column, field_name: str) -> Column:
    """Deduplicate a struct array by `field_name`, keeping the last occurrence of each key.

    Elements with a null key are all kept.
    """

    def get_last_indices(sorted_keys: Column) -> Column:
        last_occurrences = F.filter(
            sorted_keys,
            lambda key, i: ~holds(key["name"] == get(sorted_keys, i + 1)["name"]),
        )
        return sort_array(last_occurrences["index"])

    def keep_last(array: Column) -> Column:
        indexed_keys = transform(
            array[field_name],
            lambda key, i: struct(key.alias("name"), i.alias("index")),
        )
        return transform(
            evaluate_once(sort_array(indexed_keys), get_last_indices),
            lambda i: get(array, i),
        )

    return evaluate_once(entries, keep_last)


def count_below(
    sorted_array: Column, value: Column, max_length: int = 2**31 - 1
) -> Column:
    """Count the elements less than `value` using binary search.

    The array must be sorted ascending and have at most `max_length` elements.
    """
    steps = lit([1 << bit for bit in reversed(range(max_length.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return when(
                get(sorted_array, count + step - 1) < target, count + step
            ).otherwise(count)

        return aggregate(steps, lit(0), advance)

    return evaluate_once(value, binary_search)
