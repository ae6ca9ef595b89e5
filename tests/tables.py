"""Test helpers for building input tables and collecting results."""

import os
import random
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Non-nullable columns per table. The first is the row key, which only exact duplicates share.
REQUIRED_COLUMNS = {
    "telemetry": ["reading_id", "ts", "arrival_ts"],
    "assets": ["asset_id"],
    "claims": ["id", "claim_id", "created_at"],
    "claim_lines": ["id", "claim_id", "claimline_id"],
    "claim_updates": ["update_id", "claim_id", "updated_at"],
    "members": ["id", "first_name", "last_name", "member_id", "source_system"],
    "providers": ["provider_id"],
    "change_events": ["seq", "cluster_time", "ns", "operation_type"],
    "comm_messages": ["message_id", "doc_type", "taxonomy_identifier"],
    "cards": ["card_nbr"],
    "landing_files": ["file_path", "file_kind", "modified_at"],
    "monitor_samples": ["sample_id", "host_name", "sample_kind", "ts"],
    "documents": ["doc_id"],
    "embeddings": ["vec_id"],
    "pages": ["page_id"],
    "benchmark": ["item_id", "text"],
}
# Column groups that `make_edge_case_rows` skews by assigning one value to a third of the rows.
SKEWED_KEY_PATHS = {
    "telemetry": [["device_id"], ["ts"]],
    "assets": [["device_id"], ["location_id", "geo"]],
    "claims": [
        ["patient_id"],
        ["attending_provider_id"],
        ["claim_id"],
        ["modified_at"],
    ],
    "claim_lines": [["claim_id"], ["attending_provider_id"]],
    "claim_updates": [["claim_id"], ["member_id"], ["updated_at"]],
    "members": [["first_name", "last_name"], ["member_id"], ["primary_provider_id"]],
    "change_events": [["document_key"]],
    "comm_messages": [
        ["constituent_identifier"],
        ["taxonomy_identifier"],
        ["activity_at"],
    ],
    "cards": [["market_segment"], ["sku_ranks"]],
    "monitor_samples": [["host_name"], ["ns"]],
    "documents": [["text"]],
    "embeddings": [["embedding"], ["label"]],
}

when = datetime.fromisoformat


def get_sample_path(table: str) -> Path:
    """Return the path to a table's smallest sample dataset."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{table}.parquet"


def read_sample_rows(table: str) -> list[dict]:
    return pq.read_table(get_sample_path(table)).to_pylist()


@cache
def schema_of(table: str) -> pa.Schema:
    return pq.read_schema(get_sample_path(table))


def append_to_table(source_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows as a Parquet file with the table's latest mtime. Missing columns are null."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = table_dir / ".draft"
    pq.write_table(pa.Table.from_pylist(rows, schema_of(table)), temp_path)
    os.utime(temp_path, (time.time(), time.time() + part_number))
    temp_path.rename(table_dir / f"part-{part_number:03d}.parquet")


def make_landing_file_rows(
    file_kind: str, text_by_path: dict[str, str | None]
) -> list[dict]:
    """Build `landing_files` rows from a mapping of file paths to contents."""
    return [
        {
            "file_path": path,
            "file_kind": file_kind,
            "modified_at": when("2025-06-20"),
            "file_text": text,
        }
        for path, text in text_by_path.items()
    ]


def make_edge_case_rows(table: str, seed: int = 0) -> list[dict]:
    """Return sample rows with skewed keys, plus nulls and empty values at every nesting level."""
    rng = random.Random(f"{table}{seed}")
    rows = read_sample_rows(table)

    def inject_missing(value, rate: float):
        if rng.random() < rate:
            return None
        if isinstance(value, dict):
            return {name: inject_missing(child, rate) for name, child in value.items()}
        if isinstance(value, str | list) and rng.random() < rate / 3:
            return value[:0]
        if isinstance(value, list):
            return [
                inject_missing(child, rate / (1 + len(value) // 16) ** 3)
                for child in value
            ]
        return value

    for columns in SKEWED_KEY_PATHS.get(table, []):
        hot_key_row = dict(rng.choice(rows))
        for row in rng.sample(rows, len(rows) // 3):
            row.update({name: hot_key_row[name] for name in columns})
    first_row_by_key = {}
    for row in rows:
        if row.get("file_kind") != "template":
            row.update(
                {
                    n: inject_missing(v, 0.04)
                    for n, v in row.items()
                    if n not in REQUIRED_COLUMNS[table]
                }
            )
        row.update(first_row_by_key.setdefault(row[REQUIRED_COLUMNS[table][0]], row))
    return rows


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in Spark's ascending sort order."""
    selected_df = rows.select(*columns) if columns else rows
    return [
        tuple(row.values())
        for row in collect_dicts(selected_df.orderBy(*selected_df.columns).limit(10**6))
    ]


def apply_column_function(
    spark: SparkSession, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value."""
    df = create_dataframe(
        spark, list(enumerate(values)), f"n int, value {data_type}"
    ).repartition(1)
    return [
        row["result"]
        for row in collect_dicts(
            df.sort("n").select(column_fn("value").alias("result"))
        )
    ]


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def make_rows(columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build row dicts from space-separated column names and tuples, adding `defaults` to each."""
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


@contextmanager
def spoilt(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that any job that reads them fails."""
    originals = {file: (file.read_bytes(), file.stat()) for file in files}
    assert originals

    def write_preserving_timestamps(file: Path, content: bytes) -> None:
        file.write_bytes(content)
        os.utime(
            file, ns=(originals[file][1].st_atime_ns, originals[file][1].st_mtime_ns)
        )

    for file, (content, _) in originals.items():
        write_preserving_timestamps(file, bytes(len(content)))
    try:
        yield
    finally:
        for file, (content, _) in originals.items():
            write_preserving_timestamps(file, content)
