"""Filtering and pagination for external requests. Input is treated as values, never as SQL."""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import parse_qs

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, lit
from pyspark.sql.types import AtomicType, DataType, IntegralType, StructType

from recordloom.functions.arrays import matching_labels


def query_string_filter(query: str, schema: StructType) -> Column:
    """Build an equality filter from a URL query string such as `a=1&b.c=x`.

    Values are cast to the column's type; a value that cannot be cast matches nothing. A repeated
    column matches any of its values. Dot notation selects struct fields. An unknown column raises
    ValueError, and an empty query matches every row.
    """
    condition = lit(True)
    for path, values in parse_qs(
        query, keep_blank_values=True, strict_parsing=bool(query)
    ).items():
        data_type = _type_at(schema, path.split("."))
        if isinstance(data_type, IntegralType):
            values = [re.sub(r"\.0*\Z", "", value) for value in values]
        condition &= col(path).isin(
            [lit(value).try_cast(data_type) for value in values]
        )
    return condition


def find(
    rows: DataFrame,
    query: str = "",
    fields: Sequence[str] = ("*",),
    order: Sequence[str] = (),
    skip: int = 0,
    limit: int | None = None,
    start_after: str | Sequence | None = None,
) -> DataFrame:
    """Select `fields` from a page of rows matching a query string. Order by `a` or `a:desc`.

    `skip` is the row offset. For deep pages, keyset pagination is cheaper: set `start_after` to the
    sort key values of the previous page's last row. The sort keys should then be unique per row.
    """
    if (skip or start_after is not None) and not (order and limit):
        raise ValueError("a later page needs an order and a limit")
    matches = rows.filter(query_string_filter(query, rows.schema))
    keys = [(key.removesuffix(":desc"), key.endswith(":desc")) for key in order]
    if start_after is not None:
        cursor = start_after if isinstance(start_after, list | tuple) else [start_after]
        matches = matches.filter(_is_after_cursor(rows.schema, keys, cursor))
    if keys:
        matches = matches.orderBy(
            *[desc(key) if descending else key for key, descending in keys]
        )
    page = matches if limit is None else matches.offset(skip).limit(limit)
    return page.select(*fields)


def with_matching_requests(
    rows: DataFrame, name: str, requests: Mapping[str, Column]
) -> DataFrame:
    """Evaluate several requests in one scan, emitting each row once per matching request."""
    return rows.withColumn(name, explode(matching_labels(requests)))


def _is_after_cursor(
    schema: StructType, keys: Sequence[tuple[str, bool]], cursor: Sequence
) -> Column:
    """Return whether a row sorts after the cursor. Nulls are smallest, as in Spark's sort."""
    is_after = lit(False)
    for (path, descending), cursor_value in reversed(list(zip(keys, cursor))):
        key = col(path)
        if cursor_value is None:
            is_after = (
                (key.isNull() & is_after)
                if descending
                else (key.isNotNull() | is_after)
            )
        else:
            value = lit(str(cursor_value)).cast(_type_at(schema, path.split(".")))
            key_is_after = (key < value) | key.isNull() if descending else key > value
            is_after = key_is_after | ((key == value) & is_after)
    return is_after


def _type_at(data_type: DataType, path: Sequence[str]) -> DataType:
    for field_name in path:
        if not isinstance(data_type, StructType) or field_name not in data_type.names:
            raise ValueError(f"unknown column {'.'.join(path)}")
        data_type = data_type[field_name].dataType
    if not isinstance(data_type, AtomicType):
        raise ValueError(f"column {'.'.join(path)} does not hold single values")
    return data_type
