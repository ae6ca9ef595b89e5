"""Distributed file listing for arbitrarily large folder trees."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from recordloom.operators.execution import materialize, union_all
from recordloom.session import get_shuffle_partitions
from recordloom.sources.filesystem import Folder

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
)


def walk_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list every file's relative `file_path`, `size_bytes` and `modified_at`.

    Spark's file sources skip empty files and names starting with `.` or `_`, and hold the whole
    listing on the driver. This lists each tree level in parallel as a DataFrame instead.
    """
    root = Folder(spark, folder).qualified_path()

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root.removeprefix("file:"))
        for batch in batches:
            for prefix in batch["prefix"].to_pylist():
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{prefix}")
                )
                yield _entries(prefix, file_infos)

    levels = []
    pending_folders = spark.range(1, numPartitions=1).selectExpr("'' AS prefix")
    while not pending_folders.isEmpty():
        levels.append(
            materialize(pending_folders.mapInArrow(list_folders, _ENTRY_SCHEMA))
        )
        subfolders = (
            levels[-1].filter("is_folder").selectExpr("file_path || '/' AS prefix")
        )
        pending_folders = subfolders.repartition(
            get_shuffle_partitions(spark), "prefix"
        )
    return union_all(levels).filter("NOT is_folder").drop("is_folder")


def _entries(prefix: str, file_infos: list[fs.FileInfo]) -> pa.RecordBatch:
    mtime_micros = [entry.mtime_ns and entry.mtime_ns // 1000 for entry in file_infos]
    return pa.record_batch(
        {
            "file_path": pa.array(
                [prefix + entry.base_name for entry in file_infos], pa.string()
            ),
            "is_folder": pa.array(
                [entry.type == fs.FileType.Directory for entry in file_infos], "bool"
            ),
            "size_bytes": pa.array([entry.size for entry in file_infos], pa.int64()),
            "modified_at": pa.array(mtime_micros, pa.timestamp("us")),
        }
    )
