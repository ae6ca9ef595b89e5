"""Many-to-one joins that handle data skew by salting hot keys."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from recordloom.functions.columns import Names, to_name_list
from recordloom.operators.execution import fits_broadcast, sample_about
from recordloom.session import get_shuffle_partitions

_SALTS_PER_TASK = 4
_SAMPLES_PER_SALT = 32


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: Names,
    *,
    spread_by: Names,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a `dimension` table that has one or a few rows per join key `on`.

    If either side is below the session's broadcast threshold, this is a plain join. Otherwise hot
    keys in `rows`, including null, are salted with a hash of the `spread_by` columns (ideally a
    row id), and only their dimension rows are replicated. Adaptive query execution alone is not
    enough: it cannot split a skewed join whose dimension comes directly from an aggregate or a
    window on the same key.

    `how` is left, inner, left_semi or left_anti. When chaining joins, pass the source table as
    `sample_from` so that hot key detection does not execute the upstream joins.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = to_name_list(on)
    dim_cols = [
        name
        for name in dimension.columns
        if name not in keys and how in ("left", "inner")
    ]
    output_cols = [*rows.columns, *dim_cols]

    sample_source = rows if sample_from is None else sample_from
    if not (fits_broadcast(dimension) or fits_broadcast(sample_source)):
        num_salts = _salts_per_key(sample_source, keys)
        if num_salts is not None:
            rows = rows.withColumn(
                "_salt", pmod(xxhash64(*to_name_list(spread_by)), num_salts)
            )
            dimension = dimension.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            )
            keys = [*keys, "_salt"]
    return rows.join(dimension, keys, how).selectExpr(
        *[f"`{name}`" for name in output_cols]
    )


def is_hot_key(spark: SparkSession, key_rows: int, total_rows: int) -> bool:
    """Return whether a key has enough of a table's rows to be worth splitting across tasks."""
    return key_rows > max(
        _SAMPLES_PER_SALT,
        total_rows / (_SALTS_PER_TASK * get_shuffle_partitions(spark)),
    )


def _salts_per_key(rows: DataFrame, keys: list[str]) -> Column | None:
    """Return an expression for each key's salt count, or None if no key needs salting."""
    key_hash = xxhash64(
        *[col(name).try_cast(rows.schema[name].dataType) for name in keys]
    )
    total_salts = _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    sample = sample_about(
        rows.select(key_hash.alias("key_hash")), total_salts * _SAMPLES_PER_SALT
    )
    hot_keys = (
        sample.groupBy("key_hash").count().filter(col("count") > _SAMPLES_PER_SALT)
    )
    keys_by_salt_count = defaultdict(list)
    for hot_key, sample_count in hot_keys.take(total_salts):
        keys_by_salt_count[
            1 << (sample_count // _SAMPLES_PER_SALT).bit_length()
        ].append(hot_key)
    cases = [
        when(key_hash.isin(hashes), count)
        for count, hashes in keys_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None
