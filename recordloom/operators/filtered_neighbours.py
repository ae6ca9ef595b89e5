"""An exact nearest-neighbour join with a separate filter for each query.

A filter is a query string such as `lang=de&lang=fr&n_chars>=200`. Equality predicates become join
keys: a candidate gets one key per column combination used by any filter, so it joins only to the
queries that match its values. Numeric range predicates then mask the scores within each tile.
"""

import operator
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    exists,
    explode,
    get,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.types import AtomicType, DataType, DoubleType, NumericType

from recordloom.functions.columns import all_of, any_of
from recordloom.operators.execution import materialize_with_metrics
from recordloom.operators.neighbours import (
    MATCH_SCHEMA,
    best_matches,
    rank_matches,
    rows_as_matrix,
    extract_unit_vectors,
)
from recordloom.operators.tiles import TILING, Tiling, compare_in_tiles

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
# Splits a term into its predicate (column name and operator) and its value.
_FILTER_TERM_PATTERN = r"(?s)\A([^<>=]*[<>]?=?)(.*)"


def nearest_where(
    queries: DataFrame,
    candidates: DataFrame,
    limit: int,
    *,
    weight: float = 1.0,
    tiling: Tiling = TILING,
) -> DataFrame:
    """Return the `limit` nearest candidates that satisfy each query's filter.

    Queries have `id`, `vector` and `filter`; candidates have `id`, `vector` and a `fields` struct
    of filterable columns. The output is the same as for `find_nearest`, with weighted scores.

    Multiple `=` predicates on one column are combined with OR, and everything else with AND. A null
    or empty filter matches every row. Null fields and values that cannot be cast never match. An
    unknown column, or a range predicate on a non-numeric column, raises ValueError.
    """
    types = {
        field.name: field.dataType
        for field in candidates.schema["fields"].dataType
        if isinstance(field.dataType, AtomicType)
    }
    queries, predicate_sets = _parsed(queries, types)
    key_sets = {
        tuple(name for name in types if f"{name}=" in preds) for preds in predicate_sets
    }
    keys = [name for name in types if any(name in key_set for key_set in key_sets)]
    comparisons = [
        (name, op)
        for name in types
        for op in _COMPARISONS
        if any(name + op in preds for preds in predicate_sets)
    ]

    def score_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        bounds = rows_as_matrix(query_tile["bounds"])
        values = rows_as_matrix(candidate_tile["figures"])

        def build_mask(block: slice) -> np.ndarray | bool:
            mask = True
            for (_, op), bound, value in zip(
                comparisons, bounds[block].T[..., None], values.T
            ):
                mask = mask & (np.isnan(bound) | _COMPARISONS[op](value, bound))
            return mask

        return best_matches(
            extract_unit_vectors(query_tile),
            extract_unit_vectors(candidate_tile),
            limit,
            weight,
            build_mask,
        )

    left = _add_query_join_keys(
        queries, {name: types[name] for name in keys}, comparisons
    )
    right = _add_candidate_join_keys(
        candidates, keys, sorted(key_sets) or [()], comparisons
    )
    return rank_matches(
        compare_in_tiles(left, right, score_tile, MATCH_SCHEMA, tiling), limit
    )


def _parsed(
    queries: DataFrame, types: Mapping[str, DataType]
) -> tuple[DataFrame, list[list]]:
    """Return the queries with their filters parsed into `terms`, and the distinct predicate sets.

    The sets are collected to the driver; the filterable columns limit how many there can be.
    """

    def parse_term(text: Column) -> Column:
        predicate, value = (
            regexp_extract(text, _FILTER_TERM_PATTERN, group) for group in (1, 2)
        )
        return struct(predicate.alias("test"), try_url_decode(value).alias("value"))

    numeric_cols = [
        name for name, dtype in types.items() if isinstance(dtype, NumericType)
    ]
    valid = [f"{name}=" for name in types] + [
        c + op for c in numeric_cols for op in _COMPARISONS
    ]
    raw_terms = array_remove(split(coalesce("filter", lit("")), "&"), "")
    parsed = queries.select(
        "id", "vector", transform(raw_terms, parse_term).alias("terms")
    )
    unknown = get(F.filter("terms.test", lambda predicate: ~predicate.isin(valid)), 0)
    parsed, invalid = materialize_with_metrics(
        parsed.withColumn("unknown", unknown), "min(unknown)"
    )
    if invalid is not None:
        raise ValueError(
            f"a filter cannot test {invalid!r}; the columns are {', '.join(types)}"
        )
    predicate_sets = parsed.select(sort_array(array_distinct("terms.test"))).distinct()
    return parsed, [predicates for (predicates,) in predicate_sets.collect()]


def _add_query_join_keys(
    queries: DataFrame,
    key_types: Mapping[str, DataType],
    comparisons: Sequence[tuple[str, str]],
) -> DataFrame:
    """Return one row per query and key value combination, with the tightest range bounds."""

    def get_values(predicate: str, data_type: DataType) -> Column:
        matching_terms = F.filter("terms", lambda term: term["test"] == predicate)
        return transform(
            matching_terms["value"], lambda value: value.try_cast(data_type)
        )

    key_cols = [f"choice_{i}" for i in range(len(key_types))]
    for key_col, (name, data_type) in zip(key_cols, key_types.items()):
        values = get_values(f"{name}=", data_type).cast("array<string>")
        valid_values = when(size(values) > 0, array_distinct(array_compact(values)))
        queries = queries.withColumn(
            key_col, explode(valid_values.otherwise(lit([None])))
        )

    operands = {
        (name, op): get_values(name + op, DoubleType()) for name, op in comparisons
    }
    bounds = [
        (array_min if "<" in op else array_max)(v) for (_, op), v in operands.items()
    ]
    is_invalid = any_of(
        exists(v, lambda x: x.isNull() | x.isNaN()) for v in operands.values()
    )
    return queries.filter(~is_invalid).select(
        "id",
        "vector",
        _build_join_key(key_cols).alias("group"),
        _to_double_array(bounds).alias("bounds"),
    )


def _add_candidate_join_keys(
    candidates: DataFrame,
    keys: Sequence[str],
    key_sets: Sequence[Sequence[str]],
    comparisons: Sequence[tuple[str, str]],
) -> DataFrame:
    """Return one row per candidate and key column set, with the values for range predicates."""
    fields = col("fields")

    def build_group_key(key_set: Sequence[str]) -> Column:
        values = [
            fields[name].cast("string") if name in key_set else lit(None)
            for name in keys
        ]
        return when(
            all_of(fields[name].isNotNull() for name in key_set),
            _build_join_key(values),
        )

    group_key = explode(array_compact(array(*map(build_group_key, key_sets)))).alias(
        "group"
    )
    range_values = _to_double_array([fields[name] for name, _ in comparisons]).alias(
        "figures"
    )
    return candidates.select("id", "vector", group_key, range_values)


def _build_join_key(values: Sequence[Column | str]) -> Column:
    """Build a join key in which null marks a column with no equality predicate."""
    return to_json(array(*values).cast("array<string>"))


def _to_double_array(values: Sequence[Column]) -> Column:
    return array(*[value.cast("double") for value in values]).cast("array<double>")
