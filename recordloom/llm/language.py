"""Bayesian language identification from a page's text, declared language and host.

    P(language | evidence) ∝ P(text | language) · P(declared | language) · P(language | host)

The host prior uses hierarchical Dirichlet smoothing: corpus, top-level domain (TLD), domain, host.
Each level sums the text-only probabilities of its other rows and backs off to its parent, so an
unseen host inherits from its domain and an unseen domain from its TLD.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    expr,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from recordloom.llm.batches import map_texts, matrix_to_lists
from recordloom.llm.carrying import (
    DOC_ID,
    PassthroughColumns,
    pack_passthrough,
    unpack_passthrough,
    text_or_empty,
)
from recordloom.llm.language_model import UNDETERMINED, TextModel, language_code
from recordloom.operators.execution import materialize
from recordloom.operators.joins import join_dimension

# Country-code TLDs by the main language of their country.
COUNTRY_SUFFIXES = {
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "zh": "cn tw",
}
# Prior reliability of a country-code TLD and of a declared language, before observing any rows.
_SUFFIX_WEIGHT = 0.7
_MARKUP_WEIGHT = 0.8

_SUFFIX = r"\.([^.0-9][^.]*)$"
_DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.0-9][^.]*))$"
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_HTML_LANG = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)"""
_META_LANG = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
)
_MARKUP = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|$)|!--.*?(?:-->|$)|[^<>]*>)|&#?\w+;"


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Add or replace each page's visible `text`, `declared` language and `host` columns."""
    tags = [
        nullif(regexp_extract("html", p, 1), lit("")) for p in (_HTML_LANG, _META_LANG)
    ]
    signals = {
        "text": regexp_replace("html", _MARKUP, " "),
        "declared": coalesce(*tags),
        "host": regexp_extract(lower("url"), _HOST, 1),
    }
    return pages.withColumns(signals)


def identify_languages(
    df: DataFrame,
    model: TextModel,
    *,
    host: str | None = None,
    declared: str | None = None,
    carry: PassthroughColumns = DOC_ID,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.8,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict the `language` of each `text`, with its posterior `confidence` and a `kept` flag.

    `host` and `declared` name the optional columns holding those signals. `text_language` is the
    text-only prediction. A row is kept if it has letters and its language is in `wanted` (by
    default any language in the model) with at least `min_confidence`. `smoothing` is the number
    of rows a hierarchy level needs to have the same weight as its parent.

    The first pass sums probabilities by host and declared language, which also estimates how
    reliable declarations are. The second joins the priors, salting hot hosts. Texts are read in full.

    A null host or declaration is ignored. A null or empty text is classified from the other
    signals and is not kept. Ties resolve to `und`, then to the first language code. Duplicate
    rows each count towards their host, and empty input produces empty output.
    Output columns replace passthrough columns of the same name; other columns are ignored.
    """
    hostname = coalesce(lower(col(host)), lit("")) if host else lit("")
    code = language_code(col(declared) if declared else lit(None))
    declared_code = when(code.isin(*model.languages), code).when(
        code.isNotNull(), UNDETERMINED
    )
    signals = pack_passthrough(
        df,
        carry,
        hostname.alias("host"),
        declared_code.alias("declared"),
        text_or_empty(),
    )
    scored = _with_text_probabilities(signals, model)

    row_votes = scored.filter("has_letters").withColumnRenamed("belief", "votes")
    vote_totals = materialize(_sum_votes(row_votes, model, "host", "declared"))
    corpus_prior, declared_likelihood = _corpus_estimates(vote_totals, model, smoothing)
    with_votes = join_dimension(
        scored,
        _host_hierarchy_votes(vote_totals, model),
        "host",
        spread_by="lot",
        sample_from=signals,
    )

    prior = _suffix_prior(model, corpus_prior)
    for level in ("suffix_votes", "domain_votes", "host_votes"):
        prior = _leave_one_out_prior(col(level), prior, smoothing)
    unnormalised = _elementwise_product(
        _elementwise_product(col("belief"), prior), declared_likelihood
    )
    with_posterior = with_votes.withColumn("posterior", _normalise(unnormalised))

    language = _most_likely_language(model, "posterior")
    confidence = array_max("posterior")
    is_allowed = language.isin(list(model.languages[1:] if wanted is None else wanted))
    return unpack_passthrough(
        with_posterior,
        language.alias("language"),
        confidence.alias("confidence"),
        _most_likely_language(model, "belief").alias("text_language"),
        (col("has_letters") & is_allowed & (confidence >= min_confidence)).alias(
            "kept"
        ),
    )


def _with_text_probabilities(signals: DataFrame, model: TextModel) -> DataFrame:
    """Replace the text with `belief`, the text-only probability of each language."""
    broadcast_model = signals.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_ratios)
    )

    def score_texts(texts: pa.Array) -> list[pa.Array]:
        return [
            matrix_to_lists(TextModel(*broadcast_model.value).log_likelihoods(texts))
        ]

    scored = map_texts(signals, score_texts, "scores array<double>")
    relative_likelihoods = transform("scores", lambda score: exp(score - col("best")))
    return scored.withColumn("best", array_max("scores")).select(
        *signals.drop("text").columns,
        xxhash64(col("carried").cast("string")).alias("lot"),
        ((col("best") != 0) | (array_min("scores") != 0)).alias("has_letters"),
        _normalise(relative_likelihoods).alias("belief"),
    )


def _sum_votes(df: DataFrame, model: TextModel, *keys: str) -> DataFrame:
    sums = [F.sum(col("votes")[i]) for i in range(len(model.languages))]
    return df.groupBy(*keys).agg(array(*sums).alias("votes"))


def _host_hierarchy_votes(vote_totals: DataFrame, model: TextModel) -> DataFrame:
    """Return each host's vote totals, along with those of its domain and TLD where present."""
    levels = {"domain": _DOMAIN, "suffix": _SUFFIX}
    level_columns = {
        level: regexp_extract("host", pattern, 1) for level, pattern in levels.items()
    }
    with_levels = vote_totals.filter("host != ''").withColumns(level_columns)
    votes = _sum_votes(with_levels, model, "host", *levels).withColumnRenamed(
        "votes", "host_votes"
    )
    for level in levels:
        level_votes = _sum_votes(with_levels.filter(f"{level} != ''"), model, level)
        level_votes = level_votes.withColumnRenamed("votes", f"{level}_votes")
        votes = join_dimension(
            votes, level_votes, level, spread_by="host", sample_from=with_levels
        )
    return materialize(votes.drop(*levels))


def _corpus_estimates(
    vote_totals: DataFrame, model: TextModel, smoothing: float
) -> tuple[np.ndarray, Column]:
    """Estimate the corpus language distribution and each row's P(declared | language)."""
    n_languages = len(model.languages)
    by_declared = {
        code: np.array(v)
        for code, v in _sum_votes(vote_totals, model, "declared").collect()
    }
    corpus_votes = sum(by_declared.values(), np.ones(n_languages))
    confusion = np.array(
        [by_declared.get(code, np.zeros(n_languages)) for code in model.languages]
    )
    confusion += smoothing * (
        _MARKUP_WEIGHT * np.eye(n_languages) + (1 - _MARKUP_WEIGHT) / n_languages
    )
    likelihoods = dict(zip(model.languages, confusion / confusion.sum(0)))
    return corpus_votes / corpus_votes.sum(), _lookup_vector(
        col("declared"), likelihoods, np.ones(n_languages)
    )


def _suffix_prior(model: TextModel, corpus_prior: np.ndarray) -> Column:
    """Return the corpus prior, weighted towards the language of the host's country-code TLD."""
    priors_by_suffix = {}
    for language, suffixes in COUNTRY_SUFFIXES.items():
        code = language if language in model.languages else UNDETERMINED
        prior = (1 - _SUFFIX_WEIGHT) * corpus_prior + _SUFFIX_WEIGHT * (
            np.array(model.languages) == code
        )
        priors_by_suffix |= dict.fromkeys(suffixes.split(), prior)
    return _lookup_vector(
        regexp_extract("host", _SUFFIX, 1), priors_by_suffix, corpus_prior
    )


def _leave_one_out_prior(
    votes: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Compute a level's prior without the row's own vote, to avoid counting its text twice."""
    row_weight = col("has_letters").cast("int")
    other_votes = zip_with(
        votes, "belief", lambda total, vote: greatest(total - row_weight * vote, lit(0))
    )
    counts = coalesce(other_votes, array_repeat(lit(0.0), size("belief")))
    return _normalise(
        zip_with(counts, parent_prior, lambda count, prior: count + smoothing * prior)
    )


def _lookup_vector(
    key: Column, vectors: dict[str, np.ndarray], default: np.ndarray
) -> Column:
    def to_sql_array(vector: np.ndarray) -> str:
        return f"array({', '.join(f'{value}D' for value in vector)})"

    entries = ", ".join(
        f"'{name}', {to_sql_array(vector)}" for name, vector in vectors.items()
    )
    return coalesce(
        try_element_at(expr(f"map({entries})"), key), expr(to_sql_array(default))
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda total, value: total + value,
            lambda total: transform(values, lambda value: value / total),
        )

    # The one-element array binds the weights to a lambda variable, so they are evaluated once.
    return transform(array(weights), divide_by_sum)[0]


def _most_likely_language(model: TextModel, probability_column: str) -> Column:
    position = array_position(probability_column, array_max(probability_column)).cast(
        "int"
    )
    return element_at(lit(list(model.languages)), position)
