"""A job's output folder: named tables with atomic multi-table commits.

Plain Parquet supports neither safe overwrites during reads nor updates by key. Every write
therefore goes to a new folder under `data/`, and a versioned manifest under `manifests/` lists the
folders that make up each table. A job that fails before writing its manifest leaves the tables
unchanged. Files are never overwritten or deleted; `unused_folders` lists what can be cleaned up.

A store supports a single writer and any number of concurrent readers.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordloom.operators.joins import join_dimension
from recordloom.operators.merging import (
    MergeRule,
    union_in_write_order,
    merge_ordered,
    merge_rows,
)
from recordloom.session import create_scratch_folder
from recordloom.sources.filesystem import Folder, escape_glob

# Compact this many increments of one generation into one of the next, so that a table written by n
# batches is read from O(log n) folders and no batch has to rewrite the whole table.
INCREMENTS_PER_GENERATION = 8
_CONCURRENT_WRITES = 4


class TableLayout(NamedTuple):
    """File format, format options and partition columns of a table."""

    file_format: str = "parquet"
    options: Mapping[str, str] = {}
    partition_by: Sequence[str] = ()


PARQUET_LAYOUT = TableLayout()
Tables = Mapping[str, DataFrame]


class Store:
    """The latest committed tables under `path`, which defaults to a scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or create_scratch_folder(spark)
        self._manifests = Folder(spark, f"{self.path}/manifests")
        self._in_transaction = False
        self._load()

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._manifest["last_batch"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    def tables(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of a table, unaffected by later commits.

        `matching` holds distinct values of some key columns and filters the rows before merging.
        """
        if not self.has(name):
            raise LookupError(f"{self.path} has no table {name}, only {self.tables()}")
        metadata = self._tables[name]
        return self._combine(metadata, metadata["folders"], matching)

    def stream_as_replaced(self, name: str) -> DataFrame:
        """Stream the rows from a Parquet table's last `replace` as a single micro-batch."""
        metadata = self._tables[name]
        reader = self.spark.readStream.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(
            escape_glob(f"{self.path}/data/{metadata['folders'][0]['name']}")
        )

    def insist_on(self, **settings: object) -> None:
        """Record settings the tables depend on in the next commit; raise if stored ones differ."""
        stored_settings = self._manifest.setdefault("settings", settings)
        if stored_settings != settings:
            raise ValueError(
                f"{self.path} was written with {stored_settings}, not with {settings}"
            )

    def fixed(self, name: str, value_factory: Callable[[], object]) -> object:
        """Return a write-once JSON value, computing and committing it on first access."""
        if name not in self._manifest.get("fixed", {}):
            with self.transaction():
                self._manifest.setdefault("fixed", {})[name] = value_factory()
        return self._manifest["fixed"][name]

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout = PARQUET_LAYOUT
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        with self.transaction():
            self._tables[name] = self._describe(
                df, layout, None, [self._write(df, layout, 0)]
            )
        return self.read(name)

    def exchange_partitions(
        self,
        name: str,
        column: str,
        should_drop: Callable[[str], bool],
        new_df: DataFrame,
    ) -> None:
        """Drop the partitions whose `column` value satisfies `should_drop`, and append `new_df`."""
        layout = TableLayout(partition_by=[column])
        folders = []
        with self.transaction():
            for folder in self._tables[name]["folders"] if self.has(name) else []:
                retained = [
                    part
                    for part in folder["partitions"]
                    if not should_drop(part.split("=")[1])
                ]
                folders.append(folder | {"partitions": retained})
            new_folder = self._write(new_df.hint("rebalance", column), layout, 0)
            new_folder["partitions"] = Folder(
                self.spark, *self._paths(new_folder)
            ).names("*=*")
            active_folders = [
                folder for folder in [*folders, new_folder] if folder["partitions"]
            ]
            self._tables[name] = self._describe(
                new_df, layout, None, active_folders or [new_folder]
            )

    def append(
        self, name: str, df: DataFrame, layout: TableLayout = PARQUET_LAYOUT
    ) -> DataFrame:
        """Append `df` and return the written rows. An existing table keeps its layout."""
        return self._add(name, df, None, layout)

    def merge(
        self,
        name: str,
        df: DataFrame,
        rule: MergeRule,
        layout: TableLayout = PARQUET_LAYOUT,
    ) -> DataFrame:
        """Upsert rows by the rule's key and return the written increment.

        Only the increment is written, so the cost scales with batch size rather than table size.
        The rule is applied across increments at read time (merge-on-read).
        """
        return self._add(name, merge_rows(rule, df), rule, layout)

    def replace_all(self, tables: Tables) -> Tables:
        """Overwrite several independent tables concurrently in one commit."""
        return self._side_by_side(self.replace, tables)

    def append_all(self, tables: Tables) -> Tables:
        """Append to several independent tables concurrently in one commit."""
        return self._side_by_side(self.append, tables)

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll back if it raises."""
        if self._in_transaction:
            yield
            return
        self._in_transaction = True
        try:
            yield
            self._manifest["version"] += 1
            if batch_id is not None:
                self._manifest["last_batch"] = batch_id
            name = f"{self._manifest['version']:012d}.json"
            self._manifests.publish_text(name, json.dumps(self._manifest))
        except BaseException:
            self._load()
            raise
        finally:
            self._in_transaction = False

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: replaced versions, dropped partitions and failed writes."""
        referenced = {
            f["name"]: f
            for metadata in self._tables.values()
            for f in metadata["folders"]
        }
        unused = []
        for name in Folder(self.spark, f"{self.path}/data").names():
            folder = Folder(self.spark, f"{self.path}/data/{name}")
            if name not in referenced:
                unused.append(folder.path)
            elif "partitions" in referenced[name]:
                dropped = set(folder.names("*=*")) - set(referenced[name]["partitions"])
                unused += [
                    f"{folder.path}/{partition}" for partition in sorted(dropped)
                ]
        return unused

    @property
    def _tables(self) -> dict[str, dict]:
        return self._manifest["tables"]

    def _load(self) -> None:
        latest_name = self._manifests.last_name("[0-9]*.json")
        empty = {"version": 0, "last_batch": -1, "tables": {}}
        self._manifest = (
            json.loads(self._manifests.read_text(latest_name)) if latest_name else empty
        )

    def _side_by_side(
        self, write: Callable[[str, DataFrame], DataFrame], tables: Tables
    ) -> Tables:
        with self.transaction(), ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(write), name, df
                )
                for name, df in tables.items()
            }
            return {name: future.result() for name, future in futures.items()}

    def _add(
        self, name: str, df: DataFrame, rule: MergeRule | None, layout: TableLayout
    ) -> DataFrame:
        folders = []
        if self.has(name):
            stored_schema = StructType.fromJson(
                self._tables[name]["schema"]
            ).simpleString()
            if stored_schema != df.schema.simpleString():
                raise ValueError(
                    f"table {name} holds {stored_schema}, not {df.schema.simpleString()}"
                )
            folders = self._tables[name]["folders"]
            layout = TableLayout(**self._tables[name]["layout"])
        with self.transaction():
            increment = self._write(df, layout, 1)
            metadata = self._tables[name] = self._describe(
                df, layout, rule, [*folders, increment]
            )
            self._consolidate(metadata, layout)
        return self._combine(metadata, [increment])

    def _consolidate(self, metadata: dict, layout: TableLayout) -> None:
        while True:
            candidates = metadata["folders"][-INCREMENTS_PER_GENERATION:]
            generation = candidates[-1]["generation"]
            if (
                sum(f["generation"] == generation for f in candidates)
                < INCREMENTS_PER_GENERATION
            ):
                return
            compacted = self._write(
                self._combine(metadata, candidates), layout, generation + 1
            )
            metadata["folders"][-INCREMENTS_PER_GENERATION:] = [compacted]

    def _write(self, df: DataFrame, layout: TableLayout, generation: int) -> dict:
        name = uuid.uuid4().hex
        writer = df.write.format(layout.file_format).options(**layout.options)
        writer.partitionBy(*layout.partition_by).save(f"{self.path}/data/{name}")
        return {"name": name, "generation": generation}

    def _combine(
        self, metadata: dict, folders: list[dict], matching: DataFrame | None = None
    ) -> DataFrame:
        layout = TableLayout(**metadata["layout"])
        schema = StructType.fromJson(metadata["schema"])
        reader = (
            self.spark.read.format(layout.file_format)
            .options(**layout.options)
            .schema(schema)
        )
        folder_dfs = [
            reader.option("basePath", f"{self.path}/data/{folder['name']}").load(
                [escape_glob(path) for path in self._paths(folder)]
            )
            for folder in folders
        ]
        df = union_in_write_order(folder_dfs)
        if matching is not None:
            df = join_dimension(
                df, matching, matching.columns, spread_by=schema.names, how="left_semi"
            )
        if metadata["rule"] and len(folder_dfs) > 1:
            df = merge_ordered(MergeRule(**metadata["rule"]), df)
        return df.select(*[f"`{name}`" for name in schema.names])

    def _paths(self, folder: dict) -> list[str]:
        """Return the folder's active partition paths, or its own path if none are listed."""
        path = f"{self.path}/data/{folder['name']}"
        return [f"{path}/{name}" for name in folder.get("partitions", ())] or [path]

    @staticmethod
    def _describe(
        df: DataFrame, layout: TableLayout, rule: MergeRule | None, folders: list[dict]
    ) -> dict:
        return {
            "schema": df.schema.jsonValue(),
            "layout": layout._asdict(),
            "rule": rule and rule._asdict(),
            "folders": folders,
        }
