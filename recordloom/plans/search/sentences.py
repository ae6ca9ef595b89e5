"""Sentence-level keyword and vector search."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    char_length,
    count,
    desc,
    explode,
    lit,
    lower,
    min_by,
    size,
)

from recordloom.catalog import job
from recordloom.functions.columns import any_of
from recordloom.functions.embedding import hashed_embedding
from recordloom.functions.text import tokenize_query, sentences, squeeze_spaces, words
from recordloom.functions.vectors import similarity
from recordloom.operators.execution import repartition_small_input
from recordloom.operators.filtering import query_string_filter
from recordloom.plans.search.fulltext import STANDARD_QUERY
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table


def deduplicate_sentences(occurrences: DataFrame) -> DataFrame:
    """Return one row per distinct sentence, with its count in `copies` and its first document."""
    return occurrences.groupBy("sentence").agg(
        count("*").alias("copies"),
        F.min("doc_id").alias("first_doc_id"),
        min_by("source", "doc_id").alias("first_source"),
    )


def explode_sentences(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per `sentence`, keeping `doc_id` and `source`."""
    sentence = explode(sentences(squeeze_spaces("text"))).alias("sentence")
    return repartition_small_input(documents.select("doc_id", "source", "text")).select(
        "doc_id", "source", sentence
    )


@job
def sentence_search_collapse(
    spark: SparkSession,
    source: str,
    *,
    query: str = STANDARD_QUERY,
    min_length: int = 25,
) -> DataFrame:
    """Score deduplicated sentences by keyword matches, skipping those shorter than `min_length`."""
    keywords = tokenize_query(query)
    # Pre-filter by substring, which is far cheaper than tokenizing and rules out most sentences.
    contains_keyword = any_of(
        lower("sentence").contains(keyword) for keyword in keywords
    )
    matches = array_intersect(lit(keywords).cast("array<string>"), words("sentence"))
    candidates = explode_sentences(read_table(spark, source, "documents")).filter(
        (char_length("sentence") >= min_length) & contains_keyword
    )
    return (
        deduplicate_sentences(candidates)
        .select(
            "sentence",
            size(matches).alias("score"),
            "copies",
            "first_doc_id",
            "first_source",
        )
        .filter("score > 0")
    )


@job
def sentence_vector_backfill(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    encoder: Callable[[str], Column] = hashed_embedding,
) -> DataFrame:
    """Backfill `sentence_vectors` with embeddings for sentences that do not have one yet.

    Each distinct sentence is encoded only once across runs. `encoder` maps a text column to a
    vector column; pass a UDF that calls a language model to replace the default encoder.
    """
    store = Store(spark, output)
    pending = (
        explode_sentences(read_table(spark, source, "documents"))
        .groupBy("sentence")
        .agg(F.min("doc_id").alias("first_doc_id"))
    )
    if store.has("sentence_vectors"):
        pending = pending.join(store.read("sentence_vectors"), "sentence", "left_anti")
    store.append(
        "sentence_vectors", pending.withColumn("embedding", encoder("sentence"))
    )
    return store.read("sentence_vectors")


@job
def sentence_vector_search(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    prompt: str = STANDARD_QUERY,
    where: str = "",
    limit: int = 5,
    min_length: int = 25,
    encoder: Callable[[str], Column] = hashed_embedding,
) -> DataFrame:
    """Return the distinct sentences most similar to `prompt`, skipping those under `min_length`.

    Missing embeddings are backfilled in `output` first. A query string in `where`, such as
    `lang=de&source=web`, restricts the search to sentences from matching documents.
    """
    prompt_df = spark.range(1, numPartitions=1).select(lit(prompt).alias("prompt"))
    query_vector = lit(prompt_df.select(encoder("prompt")).first()[0])
    embeddings = sentence_vector_backfill(spark, source, output=output, encoder=encoder)
    if where:
        documents = read_table(spark, source, "documents")
        filtered = explode_sentences(
            documents.filter(query_string_filter(where, documents.schema))
        )
        embeddings = embeddings.join(
            filtered.select("sentence").distinct(), "sentence", "left_semi"
        )
    return (
        embeddings.filter(char_length("sentence") >= min_length)
        .select(
            "sentence",
            "first_doc_id",
            similarity(query_vector, "embedding").alias("score"),
        )
        .orderBy(desc("score"), "sentence")
        .limit(limit)
    )
