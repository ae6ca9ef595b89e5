"""Conversions between relational tables and nested documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat_ws,
    flatten,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from recordloom.functions.arrays import coalesce_empty, collect_ordered_list
from recordloom.functions.columns import ColumnOrName, Names, floor_div, to_name_list
from recordloom.functions.json import member_fields, object_members
from recordloom.operators.execution import (
    fits_broadcast,
    materialize,
    with_column_evaluated_once,
)
from recordloom.operators.joins import join_dimension
from recordloom.operators.ordering import number_rows, slice_number


def embed_one(
    df: DataFrame,
    related: DataFrame,
    name: str,
    *,
    key: str,
    related_key: str,
    fields: Sequence[ColumnOrName],
    spread_by: Names,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Embed `fields` of the single related row as the struct column `name`, null if unmatched.

    `spread_by` and `sample_from` are passed to `join_dimension`.
    """
    dimension = related.select(
        F.col(related_key).alias(key), struct(*fields).alias(name)
    )
    return join_dimension(
        df, dimension, key, spread_by=spread_by, sample_from=sample_from
    )


def embed_many(
    parents: DataFrame,
    children: DataFrame,
    name: str,
    *,
    key: str,
    child_key: str,
    item: ColumnOrName,
    order: Names,
    page_size: int | None = None,
) -> DataFrame:
    """Embed each parent's child `item` values as the array column `name`, empty if it has none.

    Children are aggregated before the join, so both sides have one row per key. Unless the children
    are small enough to broadcast, orphans are dropped first, and large groups are sorted in slices
    that are then concatenated. A document must still fit in one row. If it might not, set
    `page_size`: the parent is then repeated for each `page_nbr`, and no task holds all its children.
    """
    sort_cols = [f"_order{i}" for i, _ in enumerate(to_name_list(order))]
    children = children.select(child_key, item, *to_name_list(order)).toDF(
        key, "_item", *sort_cols
    )
    children, page_cols, slice_nbr = children.filter(isnotnull(key)), [], None
    if not fits_broadcast(children):
        parent_keys = parents.select(key).distinct()
        children = materialize(
            join_dimension(
                children, parent_keys, key, spread_by=sort_cols, how="left_semi"
            )
        )
        slice_nbr = None if page_size else slice_number(children, key, sort_cols)
    if page_size is not None:
        children, page_cols = with_page_numbers(children, key, sort_cols, page_size), [
            "page_nbr"
        ]
    items = collect_ordered_list("_item", sort_cols).alias(name)
    if slice_nbr is None:
        arrays = children.groupBy(key, *page_cols).agg(items)
    else:
        slices = children.groupBy(key, slice_nbr.alias("_slice")).agg(items)
        arrays = slices.groupBy(key).agg(
            flatten(collect_ordered_list(name, "_slice")).alias(name)
        )
    page_defaults = {col: coalesce(col, lit(1)) for col in page_cols}
    return parents.join(arrays, key, "left").withColumns(
        {name: coalesce_empty(name), **page_defaults}
    )


def with_page_numbers(
    df: DataFrame, key: Names, order: Names, page_size: int
) -> DataFrame:
    """Paginate each group, adding `page_nbr` and the `page_row` within it, both 1-based."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    position = F.col("_position") - 1
    return (
        number_rows(df, key, order, "_position")
        .withColumns(
            {
                "page_nbr": floor_div(position, page_size) + 1,
                "page_row": (position % page_size + 1).cast("int"),
            }
        )
        .drop("_position")
    )


def explode_children(
    df: DataFrame, column: str, parent_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Explode the array `column` into one row per element, with `parent_cols` and `child_nbr`.

    Struct elements are flattened into columns; other elements keep the array's name. A struct
    column is treated as a single child, or as no children if it is null.
    """
    element_type = df.schema[column].dataType
    elements = F.col(column)
    if isinstance(element_type, ArrayType):
        element_type = element_type.elementType
    else:
        elements = array_compact(array(elements))
    children = df.select("*", posexplode(elements).alias("_index", "_element"))
    is_struct = isinstance(element_type, StructType)
    return children.select(
        *parent_cols,
        (F.col("_index") + 1).alias("child_nbr"),
        "_element.*" if is_struct else F.col("_element").alias(column),
    )


def explode_json_members(
    df: DataFrame, json_col: str, keep_empty: bool = False
) -> DataFrame:
    """Explode a column of JSON objects into one row per member, with `member_fields` as columns.

    `member_index` is 0-based. With `keep_empty`, an empty object produces a row of nulls. Values
    that are not JSON objects never produce rows.
    """
    explode = posexplode_outer if keep_empty else posexplode
    members = with_column_evaluated_once(df, "_members", object_members(json_col)).drop(
        json_col
    )
    return (
        members.filter("_members IS NOT NULL")
        .select("*", explode("_members").alias("member_index", "_member"))
        .withColumns(member_fields("_member"))
        .drop("_members", "_member")
    )


def shred(documents: DataFrame, table: str, row_id: Column) -> dict[str, DataFrame]:
    """Split documents of any depth into flat tables, named by their path: `a`, `a_b`, `a_b_c`.

    Every table starts with `row_id` and `parent_row_id`. A child's id has the form
    `<parent id>/<1-based position>`, so ids are deterministic and need no shuffle.
    """
    root = documents.select(
        row_id.alias("row_id"), lit(None).cast("string").alias("parent_row_id"), "*"
    )
    return _shred_level(root, table)


def booleans_as_flags(df: DataFrame) -> DataFrame:
    """Encode boolean columns as `T`/`F` flags, for databases without a boolean type."""
    flags = {
        name: when(F.col(name), "T").when(~F.col(name), "F")
        for name, data_type in df.dtypes
        if data_type == "boolean"
    }
    return df.withColumns(flags)


def flags_as_booleans(df: DataFrame, columns: Names) -> DataFrame:
    """Convert the given `T`/`F` flag columns back to booleans."""
    return df.withColumns({name: F.col(name) == "T" for name in to_name_list(columns)})


def nested_columns(df: DataFrame) -> list[str]:
    """Return the names of the array and struct columns."""
    return [f.name for f in df.schema if isinstance(f.dataType, ArrayType | StructType)]


def _shred_level(df: DataFrame, table: str) -> dict[str, DataFrame]:
    nested_cols = nested_columns(df)
    tables = {table: df.drop(*nested_cols)}
    for name in nested_cols:
        children = explode_children(df, name, [F.col("row_id").alias("parent_row_id")])
        child_id = concat_ws("/", "parent_row_id", "child_nbr").alias("row_id")
        tables |= _shred_level(
            children.select(child_id, "*").drop("child_nbr"), f"{table}_{name}"
        )
    return tables
