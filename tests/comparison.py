"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, source: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `source` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(source).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, source: str) -> int:
    """Assert that column names, types and rows match, ignoring row order. Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(query, source)
    assert _column_types(actual.schema) == _column_types(expected.schema)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that two lists contain the same rows in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _column_types(fields) -> list:
    return [(field.name, _type_name(field.type)) for field in fields]


def _type_name(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return _column_types(data_type)
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return [_type_name(data_type.value_type)]
    return str(data_type).removeprefix("large_")


def _sort_key(row) -> tuple:
    """Build a sort key that compares floats last, so rounding error does not reorder rows."""
    exact_values, float_values = [], []

    def visit(value) -> None:
        if isinstance(value, dict | list | tuple):
            exact_values.append("[")
            for item in value.values() if isinstance(value, dict) else value:
                visit(item)
            exact_values.append("]")
        elif isinstance(value, float):
            float_values.append(math.inf if math.isnan(value) else value)
        else:
            exact_values.append(repr(value))

    visit(row)
    return exact_values, float_values


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[name], wanted[name]) for name in got
        )
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
