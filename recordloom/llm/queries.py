"""Queries that run each operator with production settings over a source's full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from recordloom.llm.byte_pairs import encode_texts
from recordloom.llm.embedding_duplicates import link_similar_vectors
from recordloom.llm.language import identify_languages, extract_page_signals
from recordloom.llm.language_model import train_text_model
from recordloom.llm.packing import pack_documents
from recordloom.llm.quality_classifier import score_documents, train_line_model
from recordloom.llm.quality_rules import judge_documents
from recordloom.llm.sentence_pieces import encode_pieces
from recordloom.llm.settings import (
    BYTE_RANKS,
    BYTE_TOKENIZER,
    END_ID,
    PIECE_MODEL,
    WORD_TOKENIZER,
    get_surrogate_key,
)
from recordloom.llm.simhash import group_near_duplicates
from recordloom.llm.surrogates import replace_entities
from recordloom.llm.token_counts import count_tokens
from recordloom.llm.vocabularies import vocabulary_path
from recordloom.operators.execution import union_all
from recordloom.sources.tables import read_table


def document_quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a line model trained without the `held_out` third of the labels.

    A document is `predicted` to be good if its score is at least 0.5.
    """
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, source, "documents")
    model = train_line_model(
        docs, read_table(spark, source, "labels").filter(~is_held_out)
    )
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size(F.filter("good_lines", lambda is_good: ~is_good)).alias("n_bad_lines"),
    )


def document_quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and outlier test."""
    return judge_documents(read_table(spark, source, "documents")).drop(
        "n_lines", "n_capitals"
    )


def pseudonymised_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace PII in each document with surrogates and return the text and its replacements."""
    replaced = replace_entities(
        read_table(spark, source, "documents"), get_surrogate_key(spark)
    )
    return replaced.withColumn("n_replacements", size("replacements").cast("long"))


def byte_pair_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and bytes."""
    ranks_path = vocabulary_path(BYTE_RANKS, tokenizer_dir)
    decoded = encode_texts(
        read_table(spark, source, "documents"), ranks_path, round_trip=True
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's degree and connected component at cosine similarity >= 0.95."""
    return link_similar_vectors(read_table(spark, source, "embeddings"), threshold=0.95)


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and connected component at Hamming distance <= 3."""
    docs = read_table(spark, source, "documents")
    return group_near_duplicates(docs, shingle_words=3, max_distance=3)


def packed_sequences(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, source, "documents")
    chunks = pack_documents(
        docs, vocabulary_path(WORD_TOKENIZER, tokenizer_dir), end_id=END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def corpus_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify the language of every page and document. Each row has a `page_id` or a `doc_id`.

    Pages provide additional signals from their markup and URL. A document's source is used as its
    host, and its `lang` is used only to train the text model.
    """
    docs = read_table(spark, source, "documents")
    pages = extract_page_signals(read_table(spark, source, "pages"))
    corpus = union_all(
        [
            docs.select("doc_id", "text", col("source").alias("host")),
            pages.select("page_id", "text", "host", "declared"),
        ]
    )
    passthrough = ["doc_id", "page_id", "host", "declared"]
    model = train_text_model(docs)
    return identify_languages(
        corpus, model, host="host", declared="declared", carry=passthrough
    )


def document_token_counts(
    spark: SparkSession,
    source: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, flagging those over `limit` tokens."""
    docs = read_table(spark, source, "documents")
    counts = count_tokens(docs, vocabulary_path(BYTE_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def sentence_piece_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    model_path = vocabulary_path(PIECE_MODEL, tokenizer_dir)
    decoded = encode_pieces(
        read_table(spark, source, "documents"), model_path, round_trip=True
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
