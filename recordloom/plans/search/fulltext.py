"""Full-text search, and hybrid search that combines it with vector search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, struct

from recordloom.catalog import job
from recordloom.functions.arrays import collect_ordered_list
from recordloom.functions.text import tokenize_query
from recordloom.indexes.text import TextIndex
from recordloom.operators.execution import union_all
from recordloom.operators.filtering import query_string_filter
from recordloom.operators.neighbours import SCORE_DECIMALS
from recordloom.operators.ordering import split_into_ranges
from recordloom.operators.relevance import score_documents
from recordloom.plans.search.vectors import (
    DIMENSIONS,
    score_document_similarity,
    read_valid_vectors,
)
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

STANDARD_QUERY = "thanea attion erble"

# Each branch's hybrid search weight, divided by the assumed scale of its raw scores.
TEXT_WEIGHT = 0.1 / 10
VECTOR_WEIGHT = 0.9 / 40


def get_or_build_text_index(
    spark: SparkSession, source: str, path: str | None
) -> TextIndex:
    """Return the text index at `path`, building it from the source documents if it is missing."""
    index = TextIndex(spark, path)
    if not index.exists():
        index.add(read_table(spark, source, "documents"))
    return index


@job
def text_index_build(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    loads: int = 3,
    prune: bool = False,
) -> DataFrame:
    """Add unindexed documents to a stored text index and return all index entries.

    Documents are indexed in ID order, in batches that commit independently. If `prune` is set,
    documents that are no longer in the source are then removed from the index.
    """
    index = TextIndex(spark, output)
    documents = read_table(spark, source, "documents")
    for batch in split_into_ranges(documents, "doc_id", loads) or [documents]:
        index.add(batch)
    if prune:
        index.remove(
            index.documents().join(documents.select("doc_id"), "doc_id", "left_anti")
        )
    return index.entries()


@job
def text_search_ranked(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    index: str | None = None,
    prompt: str | None = None,
    prompts_table: str = "benchmark",
    limit: int = 5,
) -> DataFrame:
    """Return the most relevant documents for each `item_id` and `text` in a table of prompts.

    A single `prompt` overrides the table. Passing an `index` from `text_index_build` avoids reading
    the documents. If `output` is set, the scored and total pair counts are appended to `search_log`.
    """
    if prompt is None:
        prompts = read_table(spark, source, prompts_table).select("item_id", "text")
    else:
        prompts = spark.range(1, numPartitions=1).withColumn("text", lit(prompt))
    result = get_or_build_text_index(spark, source, index).search(
        prompts.toDF("prompt_id", "text"), limit
    )
    if output:
        metrics = {"pairs_scored": result.pairs_scored, "pairs": result.pairs}
        log_cols = [
            lit(count).cast("bigint").alias(name) for name, count in metrics.items()
        ]
        Store(spark, output).append(
            "search_log", spark.range(1, numPartitions=1).select(*log_cols)
        )
    return result.hits.selectExpr("prompt_id AS item_id", "hit_nbr", "doc_id", "score")


@job
def hybrid_search(
    spark: SparkSession,
    source: str,
    *,
    query: str = STANDARD_QUERY,
    vector: Sequence[float] | None = None,
    like_label: int = 0,
    where: str = "",
    limit: int = 5,
    text_weight: float = TEXT_WEIGHT,
    vector_weight: float = VECTOR_WEIGHT,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Combine the top full-text and vector search hits into one list ranked by weighted score.

    A document found by both branches appears twice. `vector` defaults to the `like_label` centroid.
    A query string in `where`, such as `lang=de`, pre-filters both branches before top-k selection.
    """
    documents = read_table(spark, source, "documents")
    filtered_docs = documents.filter(query_string_filter(where, documents.schema))
    vectors = read_valid_vectors(spark, source, dimensions)
    vector_scores = score_document_similarity(
        filtered_docs, vectors, vector, like_label, dimensions
    )
    text_scores = score_documents(filtered_docs, tokenize_query(query))

    def get_top_hits(branch: str, scores: DataFrame, weight: float) -> DataFrame:
        weighted_score = col("score") * weight
        hits = scores.select(
            lit(branch).alias("branch"),
            "doc_id",
            col("score").alias("raw_score"),
            weighted_score.alias("score"),
            (-F.round(weighted_score, SCORE_DECIMALS)).alias("deficit"),
        )
        return hits.orderBy("deficit", "doc_id").limit(limit)

    hit = struct("branch", "doc_id", "raw_score", "score")
    branches = [
        get_top_hits("textSearch", text_scores, text_weight),
        get_top_hits("vectorSearch", vector_scores, vector_weight),
    ]
    return (
        union_all(branches)
        .agg(collect_ordered_list(hit, ["deficit", "doc_id", "branch"]).alias("hits"))
        .select(posexplode("hits").alias("index", "hit"))
        .selectExpr("hit.*", "index + 1 AS hit_nbr")
    )
