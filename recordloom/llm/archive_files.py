"""Shared ARC and WARC reading utilities: gzip, length-delimited records and HTTP blocks."""

import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from recordloom.llm.archive_ranges import ArchiveFile, Parser
from recordloom.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from recordloom.operators.execution import materialize, union_all
from recordloom.sources.filesystem import escape_glob

_SHARED_SCHEMA = "http_headers binary, payload binary, problem string"
_SPLIT_SCHEMA = "path string, start long, stop long, inflated long"
_END_OF_HEADERS = re.compile(rb"\n\r?\n|\Z")
_READ_BYTES = 1 << 24


def read_archive_files(
    spark: SparkSession,
    directory: str,
    pattern: str = "*",
    whole_bytes: int = 64 << 20,
    range_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the `path` and `content` of the files in a directory.

    Files larger than `whole_bytes` are not loaded. They are marked `streamed` and later read as
    `n_ranges` splits of about `range_bytes` each. Each task opens the file through PyArrow and
    buffers only a few records at a time, so there is no limit on file size.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    files = reader.load(escape_glob(directory))
    length = col("length")
    n_ranges = ceil(length / range_bytes).cast("int")
    small_df = files.where(length <= whole_bytes).select(
        "path", "content", lit(False), lit(1)
    )
    large_df = files.where(length > whole_bytes).select(
        "path", lit(None), lit(True), n_ranges
    )
    return small_df.union(large_df).toDF("path", "content", "streamed", "n_ranges")


def parse_files(files: DataFrame, parser: Parser, record_schema: str) -> DataFrame:
    """Parse each file into records tagged with their `path`, emitted in evenly sized batches.

    Compressed files are decompressed on the fly. If the compressed data is corrupt, the records
    read so far are followed by a final row that reports the `problem`. Null files produce no
    records. Records and offsets are the same whether a file is loaded whole or read in splits.
    """
    schema = DataType.fromDDL(
        f"path string, offset long, {record_schema}, {_SHARED_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_split(split: dict) -> Iterator[dict]:
        content = split["content"]
        with (
            _open_file(split["path"]) if content is None else pa.BufferReader(content)
        ) as source:
            file = ArchiveFile(source, parser)
            yield from file.records(
                split["start"], split.get("stop") or file.size, split["offset"]
            )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            for record in read_split(split):
                buffer.append(record | {"path": split["path"]})
                buffered_bytes += 256 + len(record.get("payload", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    limit_arrow_batch_size(files.sparkSession)
    return _plan_input_splits(files, parser).mapInArrow(parse_partition, schema)


def _plan_input_splits(files: DataFrame, parser: Parser) -> DataFrame:
    """Plan one split per loaded file, and about one byte range per task for streamed files.

    Splits of streamed files have no `content`.
    """
    whole_file_exprs = (
        "path",
        "coalesce(content, X'') AS content",
        "0L AS start",
        "0L AS offset",
    )
    if not {("streamed", "boolean"), ("n_ranges", "int")} <= set(files.dtypes):
        return files.selectExpr(*whole_file_exprs)
    loaded_df = files.where("NOT streamed").selectExpr(*whole_file_exprs)
    streamed_df = files.where("streamed")
    if not (n_tasks := streamed_df.agg(F.sum("n_ranges")).first()[0]):
        return loaded_df
    ranges = materialize(
        streamed_df.select("path").join(
            _verified_ranges(streamed_df, parser, n_tasks), "path"
        )
    )
    return union_all([loaded_df, ranges.repartitionByRange(n_tasks, "path", "start")])


def _verified_ranges(files: DataFrame, parser: Parser, n_tasks: int) -> DataFrame:
    """Return the `start`, `stop` and uncompressed `offset` of each verified byte range.

    Files are divided into equal segments. Each task finds the first candidate split point in its
    segment and the first one after it, then verifies the second by parsing from the first. The
    start of a file is always a valid split point, as is every candidate before the first that
    fails verification. The last range of a file has a null `stop` and extends to the end.
    """
    schema = to_arrow_schema(DataType.fromDDL(_SPLIT_SCHEMA))

    def probe_segment(path: str, number: int, n_ranges: int) -> list[dict]:
        with _open_file(path) as source:
            file = ArchiveFile(source, parser)
            segment_start, segment_end = (
                file.size * n // n_ranges for n in (number, number + 1)
            )
            if (start := file.guess_cut(segment_start, segment_end)) is None:
                return []
            stop = file.guess_cut(segment_end, file.size)
            uncompressed_size = None if stop is None else file.prove_cut(start, stop)
            return [
                {
                    "path": path,
                    "start": start,
                    "stop": stop,
                    "inflated": uncompressed_size,
                }
            ]

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(probe_segment(**segment), schema)

    segment_index = explode(sequence(lit(0), col("n_ranges") - 1))
    segments = (
        files.select("path", "n_ranges").distinct().withColumn("number", segment_index)
    )
    candidates = segments.repartition(n_tasks, "path", "number").mapInArrow(
        probe_partition, _SPLIT_SCHEMA
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges = candidates.select(
        "path",
        "start",
        when(isnotnull("inflated"), col("stop")).alias("stop"),
        coalesce(F.sum("inflated").over(preceding_window), lit(0)).alias("offset"),
        count_if(isnull("inflated")).over(preceding_window).alias("refuted"),
    )
    return ranges.where("refuted = 0").drop("refuted")


def _open_file(path: str) -> pa.NativeFile:
    """Open a Spark path with PyArrow. Spark reports unescaped URIs and uses its own S3 schemes."""
    uri = quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    filesystem, fs_path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(fs_path)


def read_block(stream: BinaryIO, length: int, may_be_http: bool) -> dict:
    """Read `length` bytes into `http_headers` and `payload`, setting `problem` if truncated."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    block = b"".join(chunks)
    body_start = (
        _END_OF_HEADERS.search(block).end()
        if may_be_http and block[:5] == b"HTTP/"
        else 0
    )
    problem = "truncated" if remaining else None
    return {
        "http_headers": block[:body_start],
        "payload": block[body_start:],
        "problem": problem,
    }


def decode_header_line(line: bytes) -> str:
    """Strip and decode a header line as UTF-8, falling back to Latin-1 for older crawlers."""
    try:
        return line.strip().decode()
    except UnicodeDecodeError:
        return line.strip().decode("latin-1")
