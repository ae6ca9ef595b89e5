"""Hash-based text embeddings that require no trained model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    char_length,
    coalesce,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from recordloom.functions.columns import ColumnOrName, evaluate_once
from recordloom.functions.text import words

DIMENSIONS = 64


def hashed_embedding(text: ColumnOrName) -> Column:
    """Embed text as a 64-dimensional unit vector whose cosine similarity estimates word overlap.

    Uses a random projection of the distinct words. Each word's hash bits set its direction and its
    length sets its weight, since short words tend to be common. The vector depends only on the
    text, so embeddings are comparable across runs. Text with no words is treated as a single token.
    """
    distinct_words = evaluate_once(
        array_distinct(words(text)), lambda tokens: when(size(tokens) > 0, tokens)
    )
    features = transform(coalesce(distinct_words, array(text)), _word_feature)
    return arrow_udf(_project, "array<float>")(features)


def _word_feature(word: Column) -> Column:
    weight = greatest(char_length(word), lit(1))
    return struct(xxhash64(word).alias("bits"), weight.alias("weight"))


def _project(features: pa.Array) -> pa.Array:
    flat_features = features.flatten()
    offsets = features.offsets.to_numpy()
    bits = np.unpackbits(flat_features.field("bits").to_numpy().view(np.uint8)).reshape(
        -1, DIMENSIONS
    )
    weights = flat_features.field("weight").to_numpy().astype(np.float32)[:, None]
    sums = np.add.reduceat(
        (bits - np.float32(0.5)) * weights, offsets[:-1] - offsets[0]
    )
    unit_vectors = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return pa.ListArray.from_arrays(
        np.arange(len(unit_vectors) + 1, dtype=np.int32) * DIMENSIONS,
        unit_vectors.ravel(),
    )
