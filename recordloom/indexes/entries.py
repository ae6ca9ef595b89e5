"""Index entries that are synchronised incrementally with a source table.

Rows are identified by a content digest, so the source needs neither a primary key nor a change log.
New rows are appended. Deleted rows are recorded as tombstones that include the lookup columns, so
a query reads only the tombstones for the part of the index that it already scans.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, struct, unhex, when

from recordloom.functions.json import to_lossless_json
from recordloom.operators.execution import materialize_with_metrics
from recordloom.sources.store import TableLayout, Store

DIGEST = "_digest"
# The commit version that added a row, or 0 for a full build. A reinserted row gets a new version.
_LOAD_COLUMN = "_load"


class IndexChanges(NamedTuple):
    """The rows to add, the entries to delete, and the number of rows that differ from the source."""

    added: DataFrame
    retired: DataFrame
    size: int


def with_digest(df: DataFrame) -> DataFrame:
    """Add a digest of all columns, which `IndexEntryTable` uses to identify a row."""
    return df.withColumn(DIGEST, unhex(md5(to_lossless_json(struct("*")))))


class IndexEntryTable:
    """Index entries in the store table `name`, which queries filter by `lookup_columns`.

    The table is partitioned by the first lookup column. `partitioner` repartitions rows for
    writing; its input has the lookup columns and a digest.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        lookup_columns: Sequence[str],
        partitioner: Callable[[DataFrame], DataFrame],
    ):
        self._store = store
        self._name = name
        self._retired = f"retired_{name}"
        self._identity = [DIGEST, _LOAD_COLUMN, *lookup_columns]
        self._arrange = partitioner
        self._layout = TableLayout(partition_by=lookup_columns[:1])

    def exists(self) -> bool:
        """Return whether a build has been committed."""
        return self._store.has(self._name)

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Return the active rows that match a predicate on the lookup columns."""
        return self._current(predicate).drop(DIGEST, _LOAD_COLUMN)

    def replace(self, df: DataFrame) -> None:
        """Overwrite all entries with `df`, which must have a digest and the lookup columns."""
        with self._store.transaction():
            partitioned_df = self._arrange(df.withColumn(_LOAD_COLUMN, lit(0)))
            stored_df = self._store.replace(self._name, partitioned_df, self._layout)
            if self._store.has(self._retired):
                empty_df = stored_df.select(*self._identity).limit(0)
                self._store.replace(self._retired, empty_df, self._layout)

    def changes(self, source_df: DataFrame) -> IndexChanges | None:
        """Diff the source rows against the active entries, comparing only their digests.

        Return None if a full build is needed: none exists, or the changes since the last build
        exceed its row count. This bounds the fraction of tombstones and amortises the rebuild cost.
        """
        if not self.exists():
            return None
        active_df = self._current("true").select(*self._identity)
        signed_df = source_df.selectExpr(DIGEST, "1 AS surplus").union(
            active_df.selectExpr(DIGEST, "-1")
        )
        net_counts_df = signed_df.groupBy(DIGEST).agg(F.sum("surplus").alias("surplus"))
        changed_df, change_count = materialize_with_metrics(
            net_counts_df.filter("surplus != 0"), "coalesce(sum(abs(surplus)), 0)"
        )
        if change_count and change_count > self._room():
            return None
        # If only a row's duplicate count changed, all its copies are deleted and reinserted.
        added_df, deleted_df = (
            df.join(changed_df, DIGEST, "left_semi") for df in (source_df, active_df)
        )
        return IndexChanges(
            added_df.to(source_df.schema), deleted_df.distinct(), change_count
        )

    def apply(self, added_df: DataFrame, deleted_df: DataFrame) -> None:
        """Append new rows and tombstones in one commit. `added_df` must have the lookup columns."""
        with self._store.transaction():
            versioned_df = added_df.withColumn(_LOAD_COLUMN, lit(self._store.version))
            self._store.append(self._name, self._arrange(versioned_df))
            self._store.append(self._retired, self._arrange(deleted_df), self._layout)

    def _current(self, predicate: Column | str) -> DataFrame:
        df = self._store.read(self._name).filter(predicate)
        if not self._store.has(self._retired):
            return df
        return df.join(
            self._store.read(self._retired).filter(predicate),
            [DIGEST, _LOAD_COLUMN],
            "left_anti",
        )

    def _room(self) -> int:
        """Return the last build's row count minus the rows added or deleted since."""
        weight = when(col(_LOAD_COLUMN) == 0, 1).otherwise(-1)
        change_budget = self._store.read(self._name).agg(F.sum(weight)).first()[0] or 0
        if self._store.has(self._retired):
            change_budget -= self._store.read(self._retired).count()
        return change_budget
