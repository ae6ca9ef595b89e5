"""Similarity search over stored embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, posexplode

from recordloom.catalog import job
from recordloom.functions.arrays import collect_ordered_list
from recordloom.functions.vectors import is_valid_vector, similarity
from recordloom.indexes.vectors import VectorIndex
from recordloom.operators.execution import materialize, union_all
from recordloom.operators.filtering import query_string_filter
from recordloom.operators.joins import join_dimension
from recordloom.operators.neighbours import (
    RECALL,
    SCORE_DECIMALS,
    approximate_neighbours,
    find_nearest,
    rank_matches,
)
from recordloom.operators.ranking import first_per_key
from recordloom.sources.tables import read_table

DIMENSIONS = 64


def read_valid_vectors(spark: SparkSession, source: str, dimensions: int) -> DataFrame:
    """Read the `id`, `vector` and `label` of embeddings that are valid for similarity scoring."""
    embeddings = read_table(spark, source, "embeddings")
    valid_embeddings = embeddings.filter(is_valid_vector("embedding", dimensions))
    return valid_embeddings.selectExpr("vec_id AS id", "embedding AS vector", "label")


def compute_label_centroids(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Compute each label's centroid as a query with the label as `id`, dropping zero vectors."""
    return (
        vectors.filter("label IS NOT NULL")
        .select("label", posexplode("vector").alias("axis", "element"))
        .groupBy("label", "axis")
        .agg(avg("element").alias("mean"))
        .groupBy(col("label").cast("bigint").alias("id"))
        .agg(collect_ordered_list("mean", "axis").alias("vector"))
        .filter(is_valid_vector("vector", dimensions))
    )


def score_document_similarity(
    documents: DataFrame,
    vectors: DataFrame,
    vector: Sequence[float] | None,
    like_label: int,
    dimensions: int,
) -> DataFrame:
    """Score each embedded document against `vector`, which defaults to the `like_label` centroid."""
    if vector is None:
        centroid = compute_label_centroids(
            vectors.filter(col("label") == like_label), dimensions
        )
        query_vector = centroid.select("vector").scalar()
    elif len(vector) == dimensions:
        query_vector = lit([float(element) for element in vector])
    else:
        raise ValueError(f"the vector must have {dimensions} elements")
    return (
        vectors.withColumns({"doc_id": col("id"), "wanted": query_vector})
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", similarity("wanted", "vector").alias("score"))
        .dropna()
    )


@job
def document_vector_search(
    spark: SparkSession,
    source: str,
    *,
    vector: Sequence[float] | None = None,
    like_label: int = 0,
    where: str = "lang=de&lang=fr",
    limit: int = 10,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the documents nearest to a vector, among those matching a filter such as `lang=de`.

    The filter is applied before ranking, so it never drops hits from the top-k. `vector` defaults
    to the centroid of the embeddings labelled `like_label`.
    """
    documents = read_table(spark, source, "documents")
    filtered_docs = documents.filter(query_string_filter(where, documents.schema))
    vectors = read_valid_vectors(spark, source, dimensions)
    scores = score_document_similarity(
        filtered_docs, vectors, vector, like_label, dimensions
    )
    return scores.orderBy(F.round("score", SCORE_DECIMALS).desc(), "doc_id").limit(
        limit
    )


@job
def vector_search_exact(
    spark: SparkSession, source: str, *, limit: int = 5, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Find each label centroid's nearest vectors, overall (`all`) and in its label (`filtered`)."""
    vectors = read_valid_vectors(spark, source, dimensions)
    queries = materialize(compute_label_centroids(vectors, dimensions))
    centroids = queries.selectExpr("int(id) AS label", "vector AS wanted")
    same_label = join_dimension(
        vectors, centroids, "label", spread_by="id", how="inner"
    ).select(
        col("label").cast("bigint").alias("id"),
        col("id").alias("neighbour_id"),
        similarity("wanted", "vector").alias("score"),
    )
    scopes = {
        "all": find_nearest(queries, vectors, limit),
        "filtered": rank_matches(same_label, limit),
    }
    return union_all(
        hits.withColumn("search_scope", lit(scope)) for scope, hits in scopes.items()
    ).selectExpr(
        "int(id) AS search_label",
        "search_scope",
        "hit_nbr",
        "neighbour_id AS vec_id",
        "score",
    )


@job
def vector_search_approx(
    spark: SparkSession,
    source: str,
    *,
    limit: int = 5,
    recall: float = RECALL,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Find the approximate nearest neighbours of every stored vector without comparing all pairs."""
    vectors = read_valid_vectors(spark, source, dimensions).drop("label")
    neighbours = approximate_neighbours(vectors, limit, recall)
    return neighbours.selectExpr("id AS vec_id", "hit_nbr", "neighbour_id", "score")


@job
def vector_index_build(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Sync a stored vector index with the embeddings and return each vector's cell assignment.

    Run this after embeddings are inserted, updated or deleted. Only the changes are written.
    """
    index = VectorIndex(spark, output)
    index.refresh(read_valid_vectors(spark, source, dimensions))
    return index.entries().selectExpr("id AS vec_id", "cell")


@job
def vector_index_search(
    spark: SparkSession,
    source: str,
    *,
    index: str | None = None,
    requests: str | DataFrame = "benchmark",
    vector: Sequence[float] | None = None,
    limit: int = 5,
    budget: int | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Find the approximate nearest neighbours for each request using a partial index scan.

    The `index` is built from all embeddings if it is missing. A request has an `item_id` and a
    `vector`. If the table has no `vector` column, the stored vector with that ID is the query and
    self-matches are excluded. A single `vector` overrides the table. `budget` is the number of
    candidates a request may score, and defaults to the number needed for 97% recall.
    """
    vector_index = VectorIndex(spark, index)
    if not vector_index.exists():
        vector_index.build(read_valid_vectors(spark, source, dimensions))
    if vector is not None:
        query_vector = lit([float(element) for element in vector])
        requests = (
            spark.range(1, numPartitions=1)
            .toDF("item_id")
            .withColumn("vector", query_vector)
        )
    elif isinstance(requests, str):
        requests = read_table(spark, source, requests)
    keyed_requests = requests.withColumn("id", col("item_id").cast("bigint")).dropna(
        subset="id"
    )

    if "vector" in requests.columns:
        queries = first_per_key(
            keyed_requests.filter(is_valid_vector("vector", dimensions)), "id", "vector"
        )
        hits = vector_index.search(queries, limit, budget)
    else:
        queries = read_valid_vectors(spark, source, dimensions).join(
            keyed_requests, "id", "left_semi"
        )
        neighbours = vector_index.search(queries, limit + 1, budget).filter(
            "id != neighbour_id"
        )
        hits = rank_matches(neighbours, limit)
    return hits.selectExpr(
        "id AS item_id", "hit_nbr", "neighbour_id AS vec_id", "score"
    )
