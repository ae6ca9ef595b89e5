"""Token counting without sending token ids back to Spark."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from recordloom.llm.batches import map_texts, segment_sums
from recordloom.llm.carrying import (
    DOC_ID,
    PassthroughColumns,
    pack_passthrough,
    unpack_passthrough,
    text_or_empty,
)
from recordloom.llm.vocabularies import broadcast_encoder


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    carry: PassthroughColumns = DOC_ID,
    batch_bytes: int = 1 << 22
) -> DataFrame:
    """Compute the UTF-8 length `n_bytes` and the token count `n_tokens` of each `text`.

    The count matches the tokenizer library's result for the full text, without added special
    tokens, truncation or padding. Rows are regrouped into Arrow batches of `batch_bytes`, texts are
    split at safe boundaries, and the distinct segments are batch-encoded, so a very long text is
    encoded in many small calls. Only counts are returned from Python, and there is no shuffle.

    Null and empty texts have a count of 0. Duplicate rows are preserved, and empty input produces
    empty output. Output columns overwrite passthrough columns of the same name; other columns are
    ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words, offsets = get_encoder().split(texts)
        return [segment_sums(get_encoder().lengths(words), offsets)]

    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = pack_passthrough(docs, carry, n_bytes, text_or_empty())
    return unpack_passthrough(
        map_texts(texts, count_batch, "n_tokens long", batch_bytes),
        "n_bytes",
        "n_tokens",
    )
