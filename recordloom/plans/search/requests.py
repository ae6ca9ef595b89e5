"""Batch hybrid search over a table of search requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from recordloom.catalog import job
from recordloom.functions.columns import to_name_list
from recordloom.functions.vectors import is_valid_vector
from recordloom.operators.execution import materialize, union_all
from recordloom.operators.filtered_neighbours import nearest_where
from recordloom.operators.neighbours import SCORE_DECIMALS
from recordloom.operators.ranking import first_per_key, top_per_key
from recordloom.plans.search.fulltext import (
    TEXT_WEIGHT,
    VECTOR_WEIGHT,
    get_or_build_text_index,
)
from recordloom.plans.search.vectors import DIMENSIONS, read_valid_vectors
from recordloom.sources.tables import read_table

BY_TEXT, BY_VECTOR = "textSearch", "vectorSearch"
# Optional request columns and their types; only `item_id` is required.
REQUEST_FIELDS = {"prompt": "string", "vector": "array<double>", "filter": "string"}


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Add missing columns as null and deduplicate by `item_id`, keeping the first in sort order."""
    fields = [
        (col(name) if name in requests.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in REQUEST_FIELDS.items()
    ]
    normalized = requests.select(col("item_id").cast("bigint").alias("id"), *fields)
    return first_per_key(normalized.dropna(subset="id"), "id", list(REQUEST_FIELDS))


@job
def hybrid_batch_search(
    spark: SparkSession,
    source: str,
    *,
    requests: str | DataFrame = "search_requests",
    branches: str | Sequence[str] = (BY_TEXT, BY_VECTOR),
    limit: int = 5,
    index: str | None = None,
    text_weight: float = TEXT_WEIGHT,
    vector_weight: float = VECTOR_WEIGHT,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Run hybrid search for a batch of requests, each with its own prompt, vector and filter.

    `requests` is a table with an `item_id` and any of `prompt`, `vector` and `filter`. The text
    branch ranks all documents against the prompt, using a stored `index` if given. The vector
    branch applies the filter, such as `lang=de&n_chars<500`, before ranking, so a selective filter
    still gets its full top-k. It returns no hits without a valid vector. Both branches are exact.

    Each of the `branches` returns its top `limit` hits, and `hit_nbr` ranks the combined hits by
    weighted score. A document found by both branches appears twice.
    """
    if not {BY_TEXT, BY_VECTOR} >= set(to_name_list(branches)) > set():
        raise ValueError(f"the branches are {BY_TEXT} and {BY_VECTOR}")
    if isinstance(requests, str):
        requests = read_table(spark, source, requests)
    requests = materialize(normalize_requests(requests))
    results = {}

    if BY_TEXT in to_name_list(branches):
        prompts = requests.selectExpr("id AS prompt_id", "prompt AS text")
        options = {"weight": text_weight, "decimals": SCORE_DECIMALS}
        results[BY_TEXT] = (
            get_or_build_text_index(spark, source, index)
            .search(prompts, limit, **options)
            .hits
        )
    if BY_VECTOR in to_name_list(branches):
        documents = read_table(spark, source, "documents")
        doc_fields = documents.selectExpr("doc_id AS id", "struct(*) AS fields")
        doc_vectors = read_valid_vectors(spark, source, dimensions).join(
            doc_fields, "id"
        )
        queries = requests.filter(is_valid_vector("vector", dimensions))
        results[BY_VECTOR] = nearest_where(
            queries, doc_vectors, limit, weight=vector_weight
        )

    hits = union_all(
        branch_hits.toDF("item_id", "doc_id", "score", "place").withColumn(
            "branch", lit(branch)
        )
        for branch, branch_hits in results.items()
    ).select("item_id", "branch", "doc_id", "score")
    order = [F.round("score", SCORE_DECIMALS).desc(), "doc_id", "branch"]
    return top_per_key(hits, "item_id", order, limit * len(results), "hit_nbr")
