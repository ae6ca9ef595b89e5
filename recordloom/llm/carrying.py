"""Pass a caller's columns through an operator without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from recordloom.operators.execution import materialize_with_metrics
from recordloom.operators.joins import join_dimension

PassthroughColumns = Sequence[str]
DOC_ID: PassthroughColumns = ("doc_id",)
# Broadcast threshold for `join_results`, measured on the results serialized as JSON.
_BROADCAST_BYTES = 32 << 20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def quoted_columns(names: PassthroughColumns) -> list[Column]:
    """Return quoted column references, so that names may contain dots or backticks."""
    return [col("`" + name.replace("`", "``") + "`") for name in names]


def pack_passthrough(
    df: DataFrame, carry: PassthroughColumns, *input_cols: Column | str
) -> DataFrame:
    """Select an operator's input columns and pack the `carry` columns into the `carried` struct."""
    if not carry:
        raise ValueError("carry at least one column, or results cannot be told apart")
    return df.select(struct(*quoted_columns(carry)).alias("carried"), *input_cols)


def unpack_passthrough(df: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Select the passthrough columns, then `result_cols`, which replace any of the same name."""
    result_names = {name.lower() for name in df.select(*result_cols).columns}
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *[col("carried")[name].alias(name) for name in names], *result_cols
    )


def join_results(
    df: DataFrame, results: DataFrame, join_key: str, **salt_options
) -> DataFrame:
    """Left-join `results`, which has one row per `join_key`, to rows that may contain full texts.

    Shuffling such wide rows costs far more than Spark's default broadcast threshold assumes. The
    results are therefore materialized and measured, then broadcast if they are small and the
    session has not disabled broadcast joins. Otherwise this falls back to `join_dimension`, which
    receives `salt_options`.
    """
    json_expr = f"to_json(struct({', '.join(results.columns)}))"
    lookup_df, size_bytes = materialize_with_metrics(
        results, f"sum(octet_length({json_expr}))"
    )
    session_threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if not session_threshold.startswith("-") and (size_bytes or 0) <= _BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), join_key, "left")
    return join_dimension(df, lookup_df, join_key, **salt_options)
