"""Foreign key and uniqueness checks for tables without database-enforced constraints."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, expr, lit

from recordloom.operators.execution import materialize, union_all

_CHECK = ["check_kind", "column_name"]


class KeyCheck(NamedTuple):
    """A constraint on `table.column`: a foreign key to `parent` if set, otherwise uniqueness."""

    column: str
    parent: str | None = None

    @property
    def kind(self) -> str:
        """The type of violation this check reports."""
        return "orphan" if self.parent else "repeated"


def check_keys(
    tables: Mapping[str, DataFrame], checks: Sequence[KeyCheck]
) -> tuple[DataFrame, DataFrame]:
    """Run all checks in one shuffle. Return a summary row per check and the violating keys.

    Child and parent keys are aggregated together instead of joined, so hot keys are partially
    aggregated before the shuffle and duplicate parents cause no fan-out. Values are compared as
    strings.
    """

    def select_keys(check: KeyCheck, path: str, is_parent: bool) -> DataFrame:
        table, column = path.split(".", 1)
        return tables[table].select(
            lit(check.kind).alias("check_kind"),
            lit(check.column).alias("column_name"),
            col(column).cast("string").alias("value"),
            lit(is_parent).alias("is_parent"),
        )

    child_keys = [select_keys(check, check.column, False) for check in checks]
    parent_keys = [
        select_keys(check, check.parent, True) for check in checks if check.parent
    ]
    results = materialize(
        union_all(child_keys + parent_keys)
        .groupBy(*_CHECK, "value")
        .agg(
            expr("count_if(NOT is_parent) AS uses"),
            expr("max(is_parent) AS has_parent"),
        )
        .selectExpr(
            "*",
            "if(if(check_kind = 'orphan', NOT has_parent, uses > 1), value, NULL) AS bad_key",
        )
        .groupBy(*_CHECK, "bad_key")
        .agg(
            expr("sum(uses) AS row_count"),
            expr("sum(nvl2(value, 0, uses)) AS null_rows"),
        )
    )

    # Add a zero-count row per check so that checks on empty tables still appear in the summary.
    check_ids = arrays_zip(
        lit([c.kind for c in checks]), lit([c.column for c in checks])
    )
    all_checks = results.sparkSession.tvf.inline(check_ids).toDF(*_CHECK)
    summary = (
        union_all(
            [results, all_checks.selectExpr("*", "0L AS row_count", "0L AS null_rows")]
        )
        .groupBy(*_CHECK)
        .agg(
            F.sum("row_count").alias("checked_rows"),
            F.sum("null_rows").alias("null_rows"),
            count("bad_key").alias("bad_keys"),
            expr("sum(nvl2(bad_key, row_count, 0)) AS bad_rows"),
        )
    )
    return summary, results.filter("bad_key IS NOT NULL").drop("null_rows")
