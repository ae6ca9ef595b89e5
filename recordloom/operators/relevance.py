"""Full-text relevance scoring with BM25."""

from collections.abc import Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    size,
)

from recordloom.functions.text import words
from recordloom.operators.execution import (
    materialize,
    repartition_small_input,
    with_column_evaluated_once,
)

BM25_K1 = 1.2
BM25_B = 0.75
SCORE_DECIMALS = 6

Numbers = TypeVar("Numbers", Column, np.ndarray)


def inverse_document_frequency(doc_freq: Column, corpus_size: int) -> Column:
    """Compute the BM25 IDF of a term that occurs in `doc_freq` documents."""
    return log1p((corpus_size - doc_freq + 0.5) / (doc_freq + 0.5))


def term_frequency_weight(
    term_freq: Numbers, length: Numbers, mean_length: float
) -> Numbers:
    """Compute the BM25 term frequency weight, normalized by document length."""
    length_norm = 1 - BM25_B + BM25_B * length / mean_length
    return term_freq / (term_freq + BM25_K1 * length_norm)


def score_documents(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Score each `(doc_id, text)` that matches any of a few terms, without shuffling tokens."""
    terms = list(dict.fromkeys(terms))
    tokenized_df = with_column_evaluated_once(
        repartition_small_input(documents.select("doc_id", "text")),
        "words",
        words("text"),
    )
    length = size("words")
    counts = array(*[length - size(array_remove("words", term)) for term in terms])
    term_counts_df = materialize(
        tokenized_df.filter(length > 0).select(
            "doc_id", length.alias("length"), counts.cast("array<int>").alias("counts")
        )
    )
    term_freqs = [col("counts")[index] for index in range(len(terms))]
    corpus_size, mean_length, *doc_freqs = term_counts_df.agg(
        count("*"),
        avg("length"),
        *[count_if(term_freq > 0) for term_freq in term_freqs]
    ).first()
    term_scores = (
        inverse_document_frequency(lit(doc_freq), corpus_size)
        * term_frequency_weight(term_freq, col("length"), mean_length or 1.0)
        for term_freq, doc_freq in zip(term_freqs, doc_freqs)
    )
    score = sum(term_scores, lit(0.0))
    return term_counts_df.filter(array_max("counts") > 0).select(
        "doc_id", score.alias("score")
    )
