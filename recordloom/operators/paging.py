"""Key filtering and keyset (cursor-based) pagination."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from recordloom.functions.columns import floor_div, to_name_list
from recordloom.operators.execution import materialize
from recordloom.operators.filtering import find
from recordloom.operators.joins import join_dimension

# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def filter_by_keys(
    df: DataFrame,
    key: str,
    key_values: str | Sequence | DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    """Keep rows whose `key` is in a list (a pushed-down filter) or in a DataFrame (a semi join).

    Duplicate keys count once, and a null key matches nothing.
    """
    if not isinstance(key_values, DataFrame):
        return df.filter(col(key).isin(to_name_list(key_values)))
    keys_df = materialize(key_values.select(key).distinct())
    return join_dimension(df, keys_df, key, spread_by=spread_by, how="left_semi")


def keyset_pages(
    df: DataFrame,
    order: Sequence[str],
    page_size: int,
    fields: Sequence[str],
    after: Sequence | None = None,
) -> DataFrame:
    """Return the `fields` of each row with `page_nbr`, `hit_nbr` and the page's cursor.

    Each `order` entry is `a` or `a:desc`, and the ordering must have no ties. The cursor has one
    `after_a` column per entry, taken from the last row of the previous page. Passing those values
    as `after` returns only the next page, with a null `page_nbr`, at the cost of a top-k scan
    regardless of its offset. An empty `after` requests the first page.
    """
    if page_size < 1 or not order or len(after or order) != len(order):
        raise ValueError(
            "pages need a size, an order, and a cursor with a value per order column"
        )
    keys = [name.removesuffix(":desc") for name in order]
    df = df.select(*dict.fromkeys([*fields, *keys]))
    limit = None if after is None else page_size
    indexed_df = _add_row_index(
        find(df, order=order, limit=limit, start_after=after or None)
    )
    paged_df = indexed_df.withColumns(
        {
            "page_nbr": floor_div(col("_position"), page_size) + 1,
            "hit_nbr": (col("_position") % page_size + 1).cast("int"),
        }
    )

    cursor_cols = [f"after_{name}" for name in keys]
    if after is None:
        cursors_df = paged_df.filter(col("hit_nbr") == page_size).select(
            col("page_nbr") + 1, *keys
        )
        paged_df = paged_df.join(
            cursors_df.toDF("page_nbr", *cursor_cols), "page_nbr", "left"
        )
    else:
        cursor_strings = [
            None if value is None else str(value)
            for value in after or [None] * len(keys)
        ]
        literals = [
            lit(text).cast(df.schema[key].dataType)
            for key, text in zip(keys, cursor_strings)
        ]
        paged_df = paged_df.withColumns(
            dict(zip(cursor_cols, literals), page_nbr=lit(None).cast("bigint"))
        )
    return paged_df.select(*fields, "page_nbr", "hit_nbr", *cursor_cols)


def _add_row_index(sorted_df: DataFrame) -> DataFrame:
    """Add a 0-based index to sorted rows. Only partition sizes are collected to the driver."""
    with_ids_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(with_ids_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    return with_ids_df.withColumn(
        "_position", offset + col("_place") % (1 << _ROW_BITS)
    )
