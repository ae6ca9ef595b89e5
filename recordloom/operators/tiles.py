"""Pairwise comparison of queries and candidates without materializing a row per pair.

Spark co-locates the rows to compare. Each task receives them as two Arrow tables and returns only
the relevant results, typically the top-k candidates for each query.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    repartition_small_input,
)
from recordloom.operators.joins import join_dimension

Compare = Callable[[pa.Table, pa.Table], pa.Table]


class Tiling(NamedTuple):
    """Broadcast threshold and tile sizes for a pairwise comparison.

    Queries totalling up to `broadcast_bytes`, measured as JSON, are broadcast. Otherwise the sides
    are hashed into buckets of about `search_rows` and `candidate_rows` rows, and each pair of a
    query bucket and a candidate bucket within a group forms a tile.
    """

    broadcast_bytes: int = 32 << 20
    search_rows: int = 16_384
    candidate_rows: int = 16_384


TILING = Tiling()


def compare_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    compare: Compare,
    schema: str,
    tiling: Tiling = TILING,
) -> DataFrame:
    """Union the results of `compare(queries, candidates)` over batches that cover each pair once.

    Both sides need an `id`, used to split large groups, and a `group` of a primitive type. Only
    rows in the same group are compared, and a null group matches nothing. `compare` is never called
    with an empty table.
    """
    result_schema = to_arrow_schema(DataType.fromDDL(schema))

    def compare_and_cast(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if query_table.num_rows and candidate_table.num_rows:
            return compare(query_table, candidate_table).cast(result_schema)
        return result_schema.empty_table()

    queries, size_bytes = materialize_with_metrics(
        queries.dropna(subset="group"), "sum(octet_length(to_json(struct(*))))"
    )
    if (size_bytes or 0) <= tiling.broadcast_bytes:
        return _compare_with_broadcast(queries, candidates, compare_and_cast, schema)
    query_tiles, candidate_tiles = _group_by_tile(queries, candidates, tiling)
    return query_tiles.cogroup(candidate_tiles).applyInArrow(compare_and_cast, schema)


def _compare_with_broadcast(
    queries: DataFrame, candidates: DataFrame, compare: Compare, schema: str
) -> DataFrame:
    """Broadcast the queries to avoid shuffling the candidates by group."""
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        _index_by_group(queries.toArrow())
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_table, query_slices = broadcast_queries.value
        for batch in batches:
            candidate_table, candidate_slices = _index_by_group(pa.table(batch))
            results = [
                compare(query_table[query_slices[group]], candidate_table[row_slice])
                for group, row_slice in candidate_slices.items()
            ]
            if results:
                yield from pa.concat_tables(results).combine_chunks().to_batches()

    query_groups = broadcast(queries.select("group"))
    return (
        repartition_small_input(candidates)
        .join(query_groups, "group", "left_semi")
        .mapInArrow(compare_batches, schema)
    )


def _index_by_group(table: pa.Table) -> tuple[pa.Table, dict]:
    """Return the table sorted by group, and a mapping from each group to its row slice."""
    table = table.sort_by("group")
    group_slices = {}
    start = 0
    for group_count in pc.value_counts(table["group"]).to_pylist():
        group_slices[group_count["values"]] = slice(
            start, start + group_count["counts"]
        )
        start += group_count["counts"]
    return table, group_slices


def _group_by_tile(
    queries: DataFrame, candidates: DataFrame, tiling: Tiling
) -> tuple[GroupedData, GroupedData]:
    """Group both sides by tile, bucketing each row and replicating it per opposite-side bucket."""

    def count_buckets(df: DataFrame, bucket_size: int, bucket_col: str) -> DataFrame:
        return df.groupBy("group").agg(
            ceil(count("*") / bucket_size).alias(f"{bucket_col}s")
        )

    bucket_counts = materialize(
        count_buckets(queries, tiling.search_rows, "_row").join(
            count_buckets(candidates, tiling.candidate_rows, "_column"), "group"
        )
    )

    def assign_tiles(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> GroupedData:
        # Both sides may derive from one table; re-aliasing avoids ambiguous columns in the cogroup.
        return (
            join_dimension(df, bucket_counts, "group", spread_by="id", how="inner")
            .select(
                *[col(name).alias(name) for name in df.columns],
                pmod(xxhash64("id"), f"{bucket_col}s").alias(bucket_col),
                explode(sequence(lit(0), col(f"{other_bucket_col}s") - 1)).alias(
                    other_bucket_col
                ),
            )
            .groupBy("group", "_row", "_column")
        )

    return assign_tiles(queries, "_row", "_column"), assign_tiles(
        candidates, "_column", "_row"
    )
