"""Tests comparing the text index with brute-force BM25 scoring on synthetic documents."""

import random
from pathlib import Path

import pytest

from recordloom.indexes.text import TILING, TextIndex
from recordloom.operators.tiles import Tiling
from recordloom.plans.search.fulltext import text_index_build, text_search_ranked
from recordloom.sources.store import Store
from tests.brute_force import rank_top_k, bm25
from tests.comparison import assert_same_rows
from tests.tables import (
    create_dataframe,
    make_rows,
    spoilt,
    collect_sorted_tuples,
    append_to_table,
)

DOCUMENTS = "doc_id bigint, text string"
PROMPTS = "prompt_id bigint, text string"
rng = random.Random(5)


def generate_text(length: int) -> str:
    vocabulary = [f"w{n}" for n in range(600)]
    return " ".join(
        rng.choices(vocabulary, [1 / (n + 1) for n in range(600)], k=length)
    )


# Later documents are longer, so the average length changes after the initial score bounds are stored.
TEXTS = [generate_text(rng.randrange(1, 20 + n)) for n in range(200)]
TEXTS += [TEXTS[0]] * 100 + ["lonely", "", None]
QUERIES = [generate_text(n) for n in range(1, 50)] + [
    TEXTS[0],
    "w0 w1",
    "lonely",
    "absent",
    "",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    index_dir = str(tmp_path_factory.mktemp("index"))
    documents = list(enumerate(TEXTS))
    for batch in (documents[:60], documents[40:]):
        TextIndex(spark, index_dir).add(
            create_dataframe(spark, batch, DOCUMENTS), block_documents=16
        )
    return index_dir


@pytest.mark.parametrize(
    ("session", "tiling", "limit"),
    [("spark", TILING, 5), ("unbroadcast", Tiling(0, 20, 6), 20)],
)
def test_pruned_ranking_matches_brute_force(request, folder, session, tiling, limit):
    spark = request.getfixturevalue(session)
    expected = [
        (query_id, *hit)
        for query_id, query in enumerate(QUERIES)
        for hit in rank_top_k(bm25(TEXTS, query), limit, decimals=6)
    ]
    queries_df = create_dataframe(
        spark, [*enumerate(QUERIES), (None, "w0"), (-1, None)], PROMPTS
    )
    result = TextIndex(spark, folder).search(queries_df, limit, tiling=tiling)
    assert_same_rows(collect_sorted_tuples(result.hits), expected)


def test_common_terms_add_no_candidates(spark):
    texts = [f"the w{n % 40} end" for n in range(2_000)]
    index = TextIndex(spark)
    index.add(create_dataframe(spark, list(enumerate(texts)), DOCUMENTS))
    result = index.search(create_dataframe(spark, [(1, "the w7 end")], PROMPTS), 3)
    assert collect_sorted_tuples(result.hits, "doc_id") == [(7,), (47,), (87,)]
    assert (result.pairs_scored, result.pairs) == (50, 2_000)


def test_adding_existing_doc_ids_is_a_noop(spark, folder):
    files_before = sorted(Path(folder).rglob("*"))
    TextIndex(spark, folder).add(
        create_dataframe(spark, [(3, "another text"), (7, TEXTS[7])], DOCUMENTS)
    )
    assert sorted(Path(folder).rglob("*")) == files_before


def test_handles_accents_duplicate_ids_and_nulls(spark):
    rows = [
        (1, "Café, café; cafe"),
        (1, "later"),
        (2, "CAFE 7"),
        (3, "?!"),
        (4, None),
        (None, "x"),
    ]
    index = TextIndex(spark)
    index.add(create_dataframe(spark, rows, DOCUMENTS))
    assert collect_sorted_tuples(index.entries().drop("score")) == [
        ("7", 2, 1, 2, 1),
        ("cafe", 1, 1, 3, 2),
        ("cafe", 2, 1, 2, 2),
        ("café", 1, 2, 3, 1),
    ]


def test_empty_index_returns_no_hits(spark):
    index = TextIndex(spark)
    index.add(create_dataframe(spark, [], DOCUMENTS))
    assert index.entries().count() == 0
    assert (
        index.search(create_dataframe(spark, [(1, "word")], PROMPTS), 5).hits.count()
        == 0
    )


def test_persisted_index_appends_and_searches_without_reading_source(
    spark, source, tmp_path
):
    index_dir = str(tmp_path / "index")
    log_dir = str(tmp_path / "log")
    source_dir = source(
        documents=make_rows("doc_id text", (0, "red fish"), (1, "blue sky"))
    )
    text_index_build(spark, source_dir, output=index_dir, loads=1)
    with spoilt(Path(source_dir).glob("documents.parquet/*")):
        TextIndex(spark, index_dir).add(
            create_dataframe(spark, [(2, "red red sky")], DOCUMENTS)
        )
        hits = text_search_ranked(
            spark, source_dir, index=index_dir, prompt="Red!", output=log_dir
        )
    expected = rank_top_k(bm25(["red fish", "blue sky", "red red sky"], "red"), 5)
    assert_same_rows(
        collect_sorted_tuples(hits, "doc_id", "score", "hit_nbr"), expected
    )
    assert collect_sorted_tuples(Store(spark, log_dir).read("search_log")) == [(2, 3)]


def test_scores_reflect_document_removal_and_replacement(unbroadcast):
    index, texts = TextIndex(unbroadcast), list(TEXTS)
    index.add(
        create_dataframe(unbroadcast, list(enumerate(texts)), DOCUMENTS),
        block_documents=16,
    )
    removed_ids = [*range(0, len(texts), 3), 301]
    index.remove(
        create_dataframe(
            unbroadcast,
            [(doc_id,) for doc_id in [*removed_ids, 0, None, -1]],
            "doc_id bigint",
        )
    )
    replacements = {0: "lonely again", 1: "w0 w1 w1", 2: None}
    index.replace(create_dataframe(unbroadcast, list(replacements.items()), DOCUMENTS))
    for doc_id, text in (dict.fromkeys(removed_ids) | replacements).items():
        texts[doc_id] = text

    expected = [
        (query_id, *hit)
        for query_id, query in enumerate(QUERIES)
        for hit in rank_top_k(bm25(texts, query), 5, decimals=6)
    ]
    result = index.search(
        create_dataframe(unbroadcast, list(enumerate(QUERIES)), PROMPTS), 5
    )
    assert_same_rows(collect_sorted_tuples(result.hits), expected)


def test_pruned_index_matches_full_rebuild(spark, source, output, tmp_path):
    rows = make_rows(
        "doc_id text", (0, "red fish"), (1, "blue sky"), (2, "red sky sky")
    )
    text_index_build(spark, source(documents=rows), output=output, loads=1)
    append_to_table(tmp_path / "later", "documents", rows[1:])
    pruned_df, rebuilt_df = (
        text_index_build(
            spark, str(tmp_path / "later"), output=path, loads=1, prune=True
        )
        for path in (output, None)
    )
    assert_same_rows(
        collect_sorted_tuples(pruned_df), collect_sorted_tuples(rebuilt_df)
    )
