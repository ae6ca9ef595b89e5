"""Deterministic hash-based sampling.

Rows are selected by a hash of their key rather than a random number, so the sample does not depend
on the table's file layout, and a retried task selects the same rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_RESOLUTION = 1 << 53


def sampling_hash(key: str, seed: int) -> Column:
    """Return a uniformly distributed bigint that depends only on the row's key and the seed."""
    return xxhash64(lit(seed), key)


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each row independently with probability `fraction`."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1")
    hash_bucket = pmod(sampling_hash(key, seed), lit(_RESOLUTION))
    return df.filter(hash_bucket < int(fraction * _RESOLUTION))


def sample_exactly(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows uniformly, or return all rows if there are fewer."""
    return df.orderBy(sampling_hash(key, seed), key).limit(size)
