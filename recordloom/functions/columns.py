"""Shared helpers for building column expressions."""

import operator
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    map_from_arrays,
    pmod,
    transform,
    try_element_at,
)

ColumnOrName = Column | str
Names = str | Sequence[str]


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def to_name_list(names: Names) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Convert raw names to safe, case-insensitively unique column names."""
    used_names: dict[str, str] = {}
    for raw_name in names:
        name = re.sub(r"\W", "_", raw_name) or "_"
        while name.lower() in used_names:
            name += "_"
        used_names[name.lower()] = name
    return list(used_names.values())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating `value` only once per row."""
    return transform(array(value), lambda x: func(x))[0]


def lookup_code(code: ColumnOrName, labels: Mapping) -> Column:
    """Look up a code in a small static mapping, returning null if it is missing."""
    lookup_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return try_element_at(lookup_map, column(code))


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def coalesce_unknown(text: ColumnOrName) -> Column:
    """Replace a null grouping label with `unknown`."""
    return coalesce(text, lit("unknown"))


def coalesce_zero(number: ColumnOrName) -> Column:
    """Replace a null count or total with 0."""
    return coalesce(number, lit(0))


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step` without floating-point error."""
    return number - pmod(number, lit(step))


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", floor_to(number, divisor), lit(divisor))
