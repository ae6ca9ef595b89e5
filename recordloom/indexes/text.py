"""A persistent, incremental full-text index that ranks by BM25 without reading the source text.

Each load's documents are hashed into blocks of bounded size. The `postings` table has one row per
term and block: the documents that contain the term, and an upper bound on its score contribution.
Frequent terms therefore stay distributed, and a load never modifies existing rows. Files are sorted
by term so that queries can skip the pages of other terms. `loads` holds the totals for each load.

Deleted documents are recorded as tombstones in `removed` and filtered from the posting lists at
query time. The upper bounds remain valid, and all counts reflect only the remaining documents.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    arrays_zip,
    avg,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    size,
    struct,
)

from recordloom.functions.arrays import collect_sorted_set
from recordloom.functions.text import words
from recordloom.indexes.text_blocks import (
    SEARCH_RESULTS_SCHEMA,
    POSTING_LISTS_SCHEMA,
    RankingConfig,
    search_blocks,
    inverted,
)
from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    required_partitions,
    with_column_evaluated_once,
)
from recordloom.operators.joins import join_dimension
from recordloom.operators.ranking import first_per_key, top_per_key
from recordloom.operators.relevance import (
    SCORE_DECIMALS,
    term_frequency_weight,
    inverse_document_frequency,
)
from recordloom.operators.tiles import Tiling, compare_in_tiles
from recordloom.sources.store import TableLayout, Store

BLOCK_DOCUMENTS = 1_024
BLOCK_BYTES = 4 << 20
# Each candidate row here is an entire block.
TILING = Tiling(candidate_rows=16)

_BLOCKS_PER_TASK = 32
_MAX_FILTER_WORDS = 256
# Every document is also indexed under this sentinel term, so its postings list the whole corpus.
_ALL_DOCUMENTS_TERM = ""
_BLOCK_KEYS = ("load", "block")
_POSTING_COLUMNS = ("doc_id", "occurrences", "doc_words")
_STATS_EXPRS = (
    "min(doc_id) AS low",
    "max(doc_id) AS high",
    "count_if(doc_words > 0) AS documents",
    "sum(doc_words) AS words",
)
_COMPRESSED_LAYOUT = TableLayout(options={"compression": "zstd"})


class SearchResult(NamedTuple):
    """Search hits, with the scored and total counts of query-document pairs."""

    hits: DataFrame
    pairs_scored: int
    pairs: int


class TextIndex:
    """A full-text index stored at `path`. Without a path, it lasts until the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._store = Store(spark, path)

    def exists(self) -> bool:
        """Return whether a load has been committed."""
        return self._store.has("postings")

    def add(
        self, documents_df: DataFrame, block_documents: int = BLOCK_DOCUMENTS
    ) -> None:
        """Index the `(doc_id, text)` rows with new ids, in one commit.

        New documents are detected by id alone, so no text is read from files that contain only
        earlier documents. Null ids and texts without words add no entries. Duplicate ids are
        resolved by keeping the text that sorts first.
        """
        doc_id = col("doc_id")
        id_stats = (F.count("*"), F.min("doc_id"), F.max("doc_id"))
        new_df = input_df = documents_df.select(doc_id.cast("bigint"), "text").dropna(
            subset="doc_id"
        )
        count, min_id, max_id = input_df.agg(*id_stats).first()
        overlaps = (col("low") <= max_id) & (col("high") >= min_id)
        if self.exists() and not self._store.read("loads").filter(overlaps).isEmpty():
            existing_df = self.documents().filter(doc_id.between(min_id, max_id))
            new_df = input_df.join(
                materialize(existing_df.select(doc_id)), "doc_id", "left_anti"
            )
            count, min_id, max_id = new_df.agg(*id_stats).first()
            new_df, input_df = (
                df.filter(doc_id.between(min_id, max_id)) for df in (new_df, input_df)
            )
        if self.exists() and not count:
            return

        estimated_bytes = count * (
            input_df.agg(avg(octet_length("text"))).first()[0] or 0
        )
        num_blocks = max(
            required_partitions(count, block_documents),
            required_partitions(estimated_bytes, BLOCK_BYTES),
        )
        postings_df = _build_posting_lists(new_df, num_blocks).withColumn(
            "load", lit(self._store.version)
        )
        with self._store.transaction():
            added_df = _documents(
                self._store.append("postings", postings_df, _COMPRESSED_LAYOUT)
            )
            self._store.append("loads", added_df.selectExpr(*_STATS_EXPRS))

    def remove(self, documents_df: DataFrame) -> None:
        """Soft-delete documents by `doc_id`, in one commit.

        Deleted documents no longer affect hits or scores, and can be added again. Null and unknown
        ids are ignored. Posting lists are not rewritten, so the documents' terms remain on disk.
        """
        if not self.exists():
            return
        ids_df = documents_df.select(col("doc_id").cast("bigint")).distinct()
        matched_df = self.documents().join(ids_df, "doc_id", "left_semi")
        deleted_df, count = materialize_with_metrics(matched_df, "count(*)")
        if count:
            negated_totals = {name: -col(name) for name in ("documents", "words")}
            with self._store.transaction():
                self._store.append("removed", deleted_df.select(*_BLOCK_KEYS, "doc_id"))
                self._store.append(
                    "loads",
                    deleted_df.selectExpr(*_STATS_EXPRS).withColumns(negated_totals),
                )

    def replace(
        self, documents_df: DataFrame, block_documents: int = BLOCK_DOCUMENTS
    ) -> None:
        """Upsert documents: like `add`, but replace any existing document with the same id."""
        with self._store.transaction():
            self.remove(documents_df)
            self.add(documents_df, block_documents)

    def documents(self) -> DataFrame:
        """Return the `doc_id`, `doc_words`, `load` and `block` of each indexed document."""
        return _documents(
            self._remaining(
                self._store.read("postings").filter(_is_all_documents_list())
            )
        )

    def entries(self) -> DataFrame:
        """Return one row per `word` and `doc_id`, with its counts and `score` contribution."""
        corpus_size, mean_length = self._statistics()
        postings_df = self._remaining(
            self._store.read("postings").filter(~_is_all_documents_list())
        )
        joined_df = join_dimension(
            postings_df,
            _document_frequencies(postings_df),
            "word",
            spread_by=_BLOCK_KEYS,
        )
        weight = term_frequency_weight(
            col("occurrences"), col("doc_words"), mean_length
        )
        score = inverse_document_frequency(col("doc_count"), corpus_size) * weight
        return joined_df.select("word", _explode_postings(), "doc_count").withColumn(
            "score", score
        )

    def search(
        self,
        queries_df: DataFrame,
        limit: int,
        *,
        weight: float = 1.0,
        decimals: int = SCORE_DECIMALS,
        tiling: Tiling = TILING,
    ) -> SearchResult:
        """Return the exact top `limit` documents for each `(prompt_id, text)` query.

        Hits are `prompt_id, doc_id, score, hit_nbr`, ranked by weighted score rounded to `decimals`
        and then by id. Only the posting lists of the query terms are read. Scoring runs block by
        block, and each task emits at most `limit` documents per query.
        """
        if weight <= 0:
            raise ValueError("weight must be positive")
        corpus_size, mean_length = self._statistics()
        query_id = col("prompt_id").cast("bigint").alias("id")
        tokens_df = queries_df.select(
            query_id, array_distinct(words("text")).alias("words")
        ).dropna()
        tokens_df, query_count, term_count = materialize_with_metrics(
            tokens_df, "count(*)", "sum(size(words))"
        )
        terms_df = tokens_df.select("id", explode("words").alias("word"))
        postings_df = self._remaining(
            self._lists_of(terms_df.select("word"), term_count or 0)
        )

        term_weight = (
            weight * inverse_document_frequency(col("doc_count"), corpus_size)
        ).alias("worth")
        weighted_queries_df = (
            join_dimension(
                terms_df,
                _document_frequencies(postings_df),
                "word",
                spread_by="id",
                how="inner",
            )
            .groupBy("id")
            .agg(collect_sorted_set(struct("word", term_weight)).alias("terms"))
        )
        max_tf = col("most_occurrences")
        max_tf_weight = term_frequency_weight(
            max_tf, max_tf * col("least_spacing"), mean_length
        ).alias("peak")
        blocks_df = postings_df.groupBy(concat_ws(".", *_BLOCK_KEYS).alias("id")).agg(
            collect_list(struct("word", max_tf_weight, *_POSTING_COLUMNS)).alias(
                "lists"
            )
        )

        config = RankingConfig(limit, decimals, mean_length)
        results_df = compare_in_tiles(
            weighted_queries_df.withColumn("group", lit(0)),
            blocks_df.withColumn("group", lit(0)),
            lambda queries, blocks: search_blocks(queries, blocks, config),
            SEARCH_RESULTS_SCHEMA,
            tiling,
        )
        results_df, pairs_scored = materialize_with_metrics(
            results_df, "coalesce(sum(scored), 0)"
        )
        hits_df = results_df.selectExpr(
            "id AS prompt_id", "inline(arrays_zip(doc_id, score))"
        )
        order = [F.round("score", decimals).desc(), "doc_id"]
        top_hits_df = top_per_key(hits_df, "prompt_id", order, limit, "hit_nbr")
        return SearchResult(top_hits_df, pairs_scored, query_count * corpus_size)

    def _statistics(self) -> tuple[int, float]:
        """Return the count and mean length of documents with at least one word, across all loads."""
        count, total_words = (
            self._store.read("loads").agg(F.sum("documents"), F.sum("words")).first()
        )
        return count, total_words / count if count else 1.0

    def _lists_of(self, terms_df: DataFrame, term_count: int) -> DataFrame:
        """Read the posting lists of the given terms, using predicate pushdown if there are few."""
        postings_df = self._store.read("postings")
        if term_count <= _MAX_FILTER_WORDS:
            return postings_df.filter(
                col("word").isin([row.word for row in terms_df.collect()])
            )
        return join_dimension(
            postings_df,
            terms_df.distinct(),
            "word",
            spread_by=_BLOCK_KEYS,
            how="left_semi",
        )

    def _remaining(self, postings_df: DataFrame) -> DataFrame:
        """Filter out deleted documents. Tombstones are grouped per block to bound array sizes."""
        if not self._store.has("removed"):
            return postings_df
        by_block = self._store.read("removed").groupBy(*_BLOCK_KEYS)
        tombstones_df = by_block.agg(collect_list("doc_id").alias("gone"))
        active_postings = F.filter(
            arrays_zip(*_POSTING_COLUMNS),
            lambda posting: isnull("gone") | ~array_contains("gone", posting["doc_id"]),
        )
        filtered_columns = {name: col("left")[name] for name in _POSTING_COLUMNS}
        return (
            with_column_evaluated_once(
                postings_df.join(tombstones_df, list(_BLOCK_KEYS), "left"),
                "left",
                active_postings,
            )
            .withColumns(filtered_columns | {"holders": size("left").cast("bigint")})
            .filter("holders > 0")
            .drop("gone", "left")
        )


def _build_posting_lists(documents_df: DataFrame, num_blocks: int) -> DataFrame:
    """Shuffle documents by block, then build each block's posting lists within a single task."""
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_blocks, parallelism), required_partitions(num_blocks, _BLOCKS_PER_TASK)
    )
    bucketed_df = documents_df.withColumn(
        "block", pmod(F.hash("doc_id"), lit(num_blocks))
    )
    deduplicated_df = first_per_key(
        bucketed_df.repartitionById(num_partitions, "block"),
        ["block", "doc_id"],
        "text",
    )
    return (
        with_column_evaluated_once(deduplicated_df, "words", words("text"))
        .select("block", "doc_id", "words", size("words").alias("doc_words"))
        .withColumn("words", array_append("words", _ALL_DOCUMENTS_TERM))
        .groupBy("block")
        .applyInArrow(inverted, POSTING_LISTS_SCHEMA)
        .sortWithinPartitions("word")
    )


def _is_all_documents_list() -> Column:
    """Return a predicate matching the sentinel posting list of all documents in a block."""
    return col("word") == _ALL_DOCUMENTS_TERM


def _documents(postings_df: DataFrame) -> DataFrame:
    return (
        postings_df.filter(_is_all_documents_list())
        .select(*_BLOCK_KEYS, _explode_postings())
        .drop("occurrences")
    )


def _document_frequencies(postings_df: DataFrame) -> DataFrame:
    return postings_df.groupBy("word").agg(F.sum("holders").alias("doc_count"))


def _explode_postings() -> Column:
    return inline(arrays_zip(*_POSTING_COLUMNS))
