"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the source table location. All stages except the last preserve the input columns, including extra
columns with any name. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, struct

from recordloom.llm.carrying import quoted_columns
from recordloom.llm.language import identify_languages
from recordloom.llm.language_model import train_text_model
from recordloom.llm.packing import pack_documents
from recordloom.llm.quality_rules import judge_documents
from recordloom.llm.settings import (
    END_ID,
    SURROGATE_KEY_CONF,
    INSECURE_DEFAULT_KEY,
    WORD_TOKENIZER,
    get_surrogate_key,
)
from recordloom.llm.simhash import group_near_duplicates
from recordloom.llm.surrogates import replace_entities
from recordloom.llm.vocabularies import vocabulary_path
from recordloom.operators.execution import materialize
from recordloom.session import build_session
from recordloom.sources.tables import read_table

_DOCUMENT_COLUMNS = ["document"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and outliers within their language and source.

    A null language or source is treated as a regular group, and IDs are ignored. Duplicate rows
    each contribute to the estimates and are kept or dropped together.
    """
    evaluated_df = judge_documents(
        _select_with_document_struct(docs, "text", "lang", "source"),
        carry=_DOCUMENT_COLUMNS,
    )
    return evaluated_df.filter("kept").select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep texts confidently identified as a known language and set `lang` to that language.

    The text model is trained on the source's documents table, and `source` is used as the host.
    Texts that are null, empty, have no letters or tie between languages are dropped. A null source
    provides no signal, a null `lang` is filled in, and duplicate rows get the same result.
    """
    model = train_text_model(read_table(spark, sf_dir, "documents"))
    input_df = _select_with_document_struct(docs, "text", "source")
    identified_df = identify_languages(
        input_df, model, host="source", carry=_DOCUMENT_COLUMNS
    ).filter("kept")
    labelled_document = col("document").withField("lang", col("language"))
    return identified_df.select(labelled_document.alias("document")).select(
        "document.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest ID in each cluster.

    Fingerprints within a Hamming distance of 3 are linked into a cluster. Exact duplicates share a
    cluster, as do all null, empty and blank texts. Null IDs rank last, and a text hash breaks ties.
    """
    input_df = _select_with_document_struct(docs, "doc_id", "text")
    clustered_df = group_near_duplicates(
        input_df, carry=_DOCUMENT_COLUMNS, shingle_words=3, max_distance=3
    )
    return clustered_df.filter("kept").select("document.*")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update `n_chars` for the modified texts.

    No rows are dropped. Null and empty texts and all other columns are unchanged, and duplicate
    rows get identical replacements.
    """
    replaced_df = replace_entities(
        _select_with_document_struct(docs, "text"),
        get_surrogate_key(spark),
        carry=_DOCUMENT_COLUMNS,
    )
    n_chars = expr("if(size(replacements) > 0, length(text), document.n_chars)")
    updated_document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return replaced_df.select(updated_document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token IDs.

    Documents are packed in `doc_id` order, nulls first, and rows with duplicate IDs are all kept.
    A null or empty text produces only the end token. Only `doc_id` and `text` are read.
    """
    segments_df = pack_documents(docs, vocabulary_path(WORD_TOKENIZER), end_id=END_ID)
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_with_document_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus the full row as a struct, avoiding clashes with output columns."""
    return docs.select(
        struct(*quoted_columns(docs.columns)).alias("document"), *input_cols
    )


def _main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="where the table of documents is")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    spark = build_session()
    if get_surrogate_key(spark) in ("", INSECURE_DEFAULT_KEY):
        parser.error(
            f"set {SURROGATE_KEY_CONF} to a secret key; anybody can test guesses without one"
        )
    run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    _main()
