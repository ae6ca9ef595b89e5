"""Per-language text likelihoods, modelled on hashed byte trigrams of words."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lower, regexp_extract, when

from recordloom.llm.batches import limit_arrow_batch_size, segment_sums, utf8_bytes
from recordloom.llm.carrying import text_or_empty
from recordloom.operators.execution import materialize

UNDETERMINED = "und"
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# The fraction of each language's trigrams assumed to be noise, such as names and loan words.
_NOISE = 0.02
# Log-ratios are stored as fixed-point integers, so their sums do not depend on batching.
_FIXED_POINT_SCALE = 1024
_BYTES_PER_STEP = 1 << 18
# Keep ASCII letters and non-ASCII bytes; treat every other byte as a word separator.
_LETTERS = np.array(
    [b if b >= 0x80 or chr(b).isalpha() else 0 for b in range(256)], np.uint32
)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios against random text, for each language and hash bucket.

    The first language is UNDETERMINED, which represents the random baseline. It scores highest when
    most of a text's trigrams are unseen in every language, as in a script absent from training.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language score matrix, divided by 3 as each byte is in three trigrams."""
        totals = np.zeros((len(texts), len(self.languages)), np.int64)
        for buckets, offsets in _trigram_buckets(texts):
            for language_idx, ratios in enumerate(self.log_ratios[1:], start=1):
                totals[:, language_idx] += segment_sums(ratios.take(buckets), offsets)
        return totals / _FIXED_POINT_SCALE / 3


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as `pt-BR` or `EN_us`; null if none."""
    code = regexp_extract(lower(tag.cast("string")), r"^\s*([a-z]{2,3})(?![a-z0-9])", 1)
    return when(~code.isin("", UNDETERMINED), code)


def train_text_model(labelled: DataFrame, max_languages: int = 256) -> TextModel:
    """Train a trigram model on the full `text` of every row that has a `lang` label.

    The model takes 128 KB per language regardless of corpus size, and no more is collected to the
    driver. Only the `max_languages` languages with the most text are included, with ties broken by
    language code. Without any labelled text, the model contains only UNDETERMINED.
    """
    texts = labelled.select(
        language_code(col("lang")).alias("language"), text_or_empty()
    )
    limit_arrow_batch_size(labelled.sparkSession)
    partial_counts = texts.dropna().mapInArrow(
        _count_trigrams, "language string, bucket long, seen long"
    )
    counts = materialize(
        partial_counts.groupBy("language", "bucket").agg(F.sum("seen").alias("seen"))
    )

    totals = counts.groupBy("language").agg(F.sum("seen").alias("seen"))
    top_languages = totals.orderBy(desc("seen"), "language").take(max_languages)
    languages = sorted(row.language for row in top_languages)
    by_language = counts.filter(col("language").isin(languages)).groupBy("language")
    packed_ratios = dict(
        by_language.applyInArrow(
            _log_ratios, "language string, ratios binary"
        ).collect()
    )

    # Reserve a row of zeros for UNDETERMINED and a column of zeros for the separator bucket.
    log_ratios = np.zeros((1 + len(languages), _BUCKETS + 1), np.int16)
    for row, language in enumerate(languages, start=1):
        log_ratios[row, :_BUCKETS] = np.frombuffer(packed_ratios[language], "<i2")
    return TextModel((UNDETERMINED, *languages), log_ratios)


def _log_ratios(counts: pa.Table) -> pa.Table:
    """Compute one language's packed log-likelihood ratios from its bucket counts."""
    bucket_counts = np.bincount(
        counts["bucket"].to_numpy(), counts["seen"].to_numpy(), _BUCKETS
    )
    ratios = np.log(
        (1 - _NOISE) * _BUCKETS * bucket_counts / bucket_counts.sum() + _NOISE
    )
    packed = np.rint(_FIXED_POINT_SCALE * ratios).astype("<i2").tobytes()
    return pa.table({"language": counts["language"][:1], "ratios": [packed]})


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for buckets, _ in _trigram_buckets(texts):
                counts[language] += np.bincount(buckets, minlength=_BUCKETS + 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts[:_BUCKETS])
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"language": labels, "bucket": buckets, "seen": bucket_counts[buckets]}
        )


def _trigram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, the bucket of the trigram centred on each byte, and the text offsets."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    data, offsets = utf8_bytes(padded)
    for start in range(1, len(data) - 1, _BYTES_PER_STEP):
        letters = _LETTERS.take(data[start - 1 : start + _BYTES_PER_STEP + 1])
        trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        buckets = (trigrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
        buckets = np.where(letters[1:-1] > 0, buckets, _BUCKETS).astype(np.intp)
        yield buckets, np.clip(offsets - start, 0, len(buckets))
