"""Tests for message, full-text and vector search on small synthetic datasets."""

import math

import pytest

from recordloom.functions.search import CompoundQuery, has_phrase
from recordloom.plans.messages import searches
from recordloom.plans.messages.retention import comm_retention
from recordloom.plans.messages.upkeep import comm_non_medicaid_view, read_view
from recordloom.plans.search.fulltext import hybrid_search, text_search_ranked
from recordloom.plans.search.sentences import (
    sentence_search_collapse,
    sentence_vector_search,
)
from recordloom.plans.search.vectors import document_vector_search, vector_search_exact
from recordloom.sources.store import Store
from tests.comparison import assert_same_rows
from tests.tables import (
    collect_dicts,
    make_landing_file_rows,
    make_rows,
    collect_sorted_tuples,
    when,
)

SPRING_TIMESTAMP = when("2025-04-01")
SIMILARITY_AT_45_DEGREES = (1 + math.sqrt(0.5)) / 2


def messages(columns: str, *rows: tuple, **defaults) -> list[dict]:
    rows_with_ids = [(message_id, *row) for message_id, row in enumerate(rows, start=1)]
    return make_rows(
        f"message_id {columns}",
        *rows_with_ids,
        **({"activity_at": SPRING_TIMESTAMP} | defaults),
    )


def pushed_filters(df) -> str:
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.metadata().apply("PushedFilters")


@pytest.fixture
def library(source):
    texts = [
        (1, "Oak, elm.", "en"),
        (2, "oak elm", "de"),
        (3, "Ash ash", "de"),
        (4, "...", "de"),
    ]
    vectors = [
        (1, [1, 0], 0),
        (2, [2, 0], 0),
        (3, [1, 1], 1),
        (4, [0, 0], 1),
        (5, [1, 0], None),
    ]
    return source(
        documents=make_rows("doc_id text lang", *texts),
        embeddings=make_rows("vec_id embedding label", *vectors),
        benchmark=make_rows("item_id text", (1, "OAK oak ash"), (2, "yew")),
    )


def test_compound_clauses_score_whole_words(spark, source):
    rows = messages(
        "content_topic campaign_name activity_at cmnctn_identifier",
        ("CAFÉ notice", "Follow-up", when("2024-11-25")),
        ("cafe refills", "follow it up"),
        ("refill", None, when("2025-06-01")),
        ("refill", None, SPRING_TIMESTAMP, "xcomt1"),
        channel="Email",
        cmnctn_identifier="a COMT17",
    )
    source_dir = source(comm_messages=rows)
    assert collect_sorted_tuples(
        searches.comm_compound_search(spark, source_dir), "message_id", "score"
    ) == [
        (1, 5),
        (2, 2),
    ]
    custom_query = CompoundQuery(should=[has_phrase("campaign_name", "it up")])
    assert collect_sorted_tuples(
        searches.comm_compound_search(spark, source_dir, search=custom_query),
        "message_id",
    ) == [(2,)]


def test_wildcard_search_returns_matching_field_names(spark, source):
    rows = messages("channel activity", ("Notice!", "a refill"), ("notices", None))
    result_df = searches.comm_wildcard_search(spark, source(comm_messages=rows))
    assert collect_sorted_tuples(result_df) == [(1, 2, ["channel", "activity"])]


def test_constituent_search_paginates_and_pushes_down_recipient_filter(spark, source):
    texts = [("a", "reminder: screening")] * 3 + [
        ("a", "screening", "reminder"),
        ("b", "screening reminder"),
    ]
    rows = messages(
        "constituent_identifier content_topic activity", *texts, channel="SMS"
    )
    source_dir = source(comm_messages=rows)

    def fetch_page(page_number: int):
        options = {
            "searches": "Screening reminder",
            "recipients": "a",
            "limit": 2,
            "page": page_number,
        }
        return searches.comm_constituent_search(spark, source_dir, **options)

    pages = [
        collect_sorted_tuples(fetch_page(n), "hit_nbr", "message_id", "total_hits")
        for n in (1, 2)
    ]
    assert pages == [[(1, 3, 3), (2, 2, 3)], [(3, 1, 3)]]
    assert "EqualTo(constituent_identifier,a)" in pushed_filters(fetch_page(1))


def test_key_lookup_pushes_down_filter_and_paginates_across_ties(spark, source):
    timestamps = [
        SPRING_TIMESTAMP,
        None,
        SPRING_TIMESTAMP,
        when("2025-05-01"),
        SPRING_TIMESTAMP,
        None,
        None,
    ]
    rows = messages(
        "constituent_identifier activity_at", *zip("ababbab", timestamps), ("c",)
    )
    topic_files = make_landing_file_rows(
        "comm_topic", {"f": '{"constituent_identifier":"c"}\n' * 2}
    )
    source_dir = source(comm_messages=rows, landing_files=topic_files)
    assert collect_sorted_tuples(
        searches.comm_key_lookup(spark, source_dir), "message_id"
    ) == [(8,)]

    pages = []
    cursor = None
    options = {"keys": ["a", "b"], "page_size": 3}
    while page := collect_dicts(
        page_df := searches.comm_key_lookup(spark, source_dir, after=cursor, **options)
    ):
        pages.append([row["message_id"] for row in page])
        cursor = [page[-1][name] for name in searches.RECENCY_ORDER]
    assert pages == [[4, 5, 3], [1, 7, 6], [2]]
    assert "In(constituent_identifier, [a,b])" in pushed_filters(page_df)


def test_creates_views_for_any_number_of_message_types(spark, source, output):
    doc_types = ["", "a/b", "007", *[f"type{n}" for n in range(98)]]
    rows = messages(
        "doc_type", *zip(doc_types), ("007",), is_medicaid="N", taxonomy_identifier="t"
    )
    view_df = comm_non_medicaid_view(spark, source(comm_messages=rows), output=output)
    assert collect_sorted_tuples(view_df, "doc_type") == sorted(zip(doc_types))
    assert collect_sorted_tuples(
        read_view(Store(spark, output), "007"), "message_id"
    ) == [(102,)]


def test_subsequent_retention_run_ingests_new_messages(spark, source, output):
    rows = messages(
        "archive_date",
        *[(when("2025-01-01"),), (when("2025-01-02"),)] * 2,
        doc_type="t",
    )
    comm_retention(spark, source(comm_messages=rows[:2]), output=output)
    report_df = comm_retention(spark, source(comm_messages=rows[2:]), output=output)
    assert collect_sorted_tuples(report_df) == [
        ("t", "2025-01", 1, 2, when("2025-01-02"))
    ]
    assert collect_sorted_tuples(
        Store(spark, output).read("messages"), "message_id"
    ) == [(2,), (4,)]


def test_ranked_text_search_deduplicates_query_terms_and_breaks_ties_by_id(
    spark, library
):
    oak_score = math.log(1.6) / 2.2
    ash_score = math.log(1 + 2.5 / 1.5) * 2 / 3.2
    expected = [(1, 1, 3, ash_score), (1, 2, 1, oak_score), (1, 3, 2, oak_score)]
    assert_same_rows(
        collect_sorted_tuples(text_search_ranked(spark, library)), expected
    )


def test_exact_vector_search_with_and_without_label_filter(spark, library):
    result_df = vector_search_exact(spark, library, limit=2, dimensions=2).filter(
        "search_label = 1"
    )
    expected = [
        (1, "all", 1, 3, 1.0),
        (1, "all", 2, 1, SIMILARITY_AT_45_DEGREES),
        (1, "filtered", 1, 3, 1.0),
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_hybrid_search_returns_document_once_per_branch(spark, library):
    def collect_hits(**options):
        result_df = hybrid_search(
            spark, library, query="elm", limit=1, dimensions=2, **options
        )
        return collect_sorted_tuples(result_df, "hit_nbr", "branch", "doc_id")

    assert collect_hits() == [(1, "vectorSearch", 1), (2, "textSearch", 1)]
    assert collect_hits(vector=[0, 1], where="lang=de") == [
        (1, "vectorSearch", 3),
        (2, "textSearch", 2),
    ]


def test_vector_search_applies_filters_before_top_k(spark, library):
    documents_df = document_vector_search(
        spark, library, vector=[1, 0], where="lang=de", dimensions=2
    )
    assert_same_rows(
        collect_sorted_tuples(documents_df), [(2, 1.0), (3, SIMILARITY_AT_45_DEGREES)]
    )
    sentences_df = sentence_vector_search(
        spark, library, prompt="ash", where="lang=en", min_length=1
    )
    assert collect_sorted_tuples(sentences_df, "sentence") == [("Oak, elm.",)]


def test_sentence_search_collapses_duplicates_and_drops_short_sentences(spark, source):
    valid_sentence = "Erble, erble and thanea!!"
    short_sentence = "Erble, erble and thanea!"
    texts = [
        (2, f"{valid_sentence}\n{valid_sentence} {short_sentence}", "b"),
        (1, valid_sentence.replace(" ", "\t "), None),
    ]
    rows = make_rows(
        "doc_id text source", *texts, (3, "A long sentence with erbles only.")
    )
    assert collect_sorted_tuples(
        sentence_search_collapse(spark, source(documents=rows))
    ) == [
        (valid_sentence, 2, 3, 1, None),
    ]
