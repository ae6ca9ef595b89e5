"""Read input tables by name.

A *source* specifies the location of a job's tables:

* a folder, in which table `t` is the Parquet file or folder `t.parquet`;
* `catalog:NAME`, a database in the session's catalog;
* a JDBC URL;
* `store:FOLDER`, the output of another job, or `store:FOLDER|SOURCE` to fall back to a second
  source for tables missing from the store. This is how jobs are chained.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from recordloom.session import configure_session
from recordloom.sources.filesystem import escape_glob
from recordloom.sources.store import Store

Bound = int | date

JDBC_CONNECTIONS_SETTING = "spark.recordloom.jdbc.connections"
_CATALOG_PREFIX = "catalog:"
_JDBC_PREFIX = "jdbc:"
_STORE_PREFIX = "store:"


def read_table(
    spark: SparkSession, source: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read table `name` from a source. Its folder may be empty if `schema` is provided."""
    configure_session(spark)
    if source.startswith(_STORE_PREFIX):
        path, _, fallback = source.removeprefix(_STORE_PREFIX).partition("|")
        store = Store(spark, path)
        if fallback and not store.has(name):
            return read_table(spark, fallback, name, schema)
        return store.read(name)
    if source.startswith(_CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(_CATALOG_PREFIX)}.{name}")
    if source.startswith(_JDBC_PREFIX):
        return _read_jdbc(spark, source, name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{escape_glob(source)}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    source: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the `schema` columns of a table, picking up new files oldest first."""
    reader = configure_session(spark).readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.startswith(_CATALOG_PREFIX):
        df = reader.table(f"{source.removeprefix(_CATALOG_PREFIX)}.{name}")
        return df.select(*DataType.fromDDL(schema).names)
    if source.startswith((_JDBC_PREFIX, _STORE_PREFIX)):
        raise ValueError(
            "only folders and catalog tables can be streamed; poll other sources"
        )
    # A file stream rejects a single-file path, but accepts a glob that matches only that file.
    return reader.schema(schema).parquet(f"{escape_glob(source)}/{{{name}.parquet}}")


def build_range_predicates(
    column: str, low: Bound, high: Bound, num_partitions: int
) -> list[str]:
    """Build SQL predicates for equal-width ranges.

    Every row matches exactly one predicate, even if its value is null or outside the bounds.
    """
    boundaries = sorted(
        {low + (high - low) * i // num_partitions for i in range(1, num_partitions)}
    )
    literals = [
        str(bound) if isinstance(bound, int) else f"'{bound}'" for bound in boundaries
    ]
    if not literals:
        return ["1 = 1"]
    inner = [
        f"{column} > {start} AND {column} <= {end}" for start, end in pairwise(literals)
    ]
    return [
        f"{column} <= {literals[0]} OR {column} IS NULL",
        *inner,
        f"{column} > {literals[-1]}",
    ]


def _read_jdbc(spark: SparkSession, url: str, name: str) -> DataFrame:
    """Read a JDBC table in parallel, partitioned by the first suitable non-constant column.

    Integer columns are preferred, then timestamps, then dates.
    """
    options = {"preferTimestampNTZ": "true"}
    df = spark.read.jdbc(url, name, properties=options)
    dtypes = (IntegralType, TimestampNTZType | TimestampType, DateType)
    candidates = [
        f.name for dtype in dtypes for f in df.schema if isinstance(f.dataType, dtype)
    ]
    for column in candidates:
        bounds_query = (
            f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}) bounds"
        )
        low, high = spark.read.jdbc(url, bounds_query, properties=options).first()
        if low != high:
            num_connections = int(spark.conf.get(JDBC_CONNECTIONS_SETTING, "8"))
            predicates = build_range_predicates(column, low, high, num_connections)
            return spark.read.jdbc(url, name, predicates=predicates, properties=options)
    return df
