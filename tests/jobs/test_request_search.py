"""Compare batch search results with a brute-force reference. All documents are synthetic."""

import random
import re

import numpy as np
import pytest

from recordloom.operators.filtered_neighbours import nearest_where
from recordloom.operators.tiles import TILING, Tiling
from recordloom.plans.search.requests import BY_TEXT, BY_VECTOR, hybrid_batch_search
from tests.brute_force import rank_top_k, bm25, scaled_cosine_similarity
from tests.comparison import assert_same_rows
from tests.tables import (
    create_dataframe,
    get_physical_plan,
    make_rows,
    collect_sorted_tuples,
)

rng = random.Random(3)
VECTORS = np.random.default_rng(3).normal(size=(120, 4)).astype(np.float32).tolist()
VECTORS[80:] = [VECTORS[0]] * 40
TEXTS = [" ".join(rng.choices("abcdefgh", k=rng.randrange(9))) for _ in VECTORS]
FIELDS = [
    (
        rng.choice(["de", "en", "en", None]),
        rng.choice(["a b", "c&d", ""]),
        n % 50 or None,
    )
    for n in range(len(VECTORS))
]
# Maps each filter string to an equivalent predicate on a document's language, source and length.
FILTERS = {
    None: lambda lang, source, n_chars: True,
    "": lambda lang, source, n_chars: True,
    "lang=de": lambda lang, source, n_chars: lang == "de",
    "lang=de&lang=en&lang=de": lambda lang, source, n_chars: lang is not None,
    "source=c%26d&lang=en": lambda lang, source, n_chars: (lang, source)
    == ("en", "c&d"),
    "source=a+b&source=": lambda lang, source, n_chars: source != "c&d",
    "lang=xx": lambda lang, source, n_chars: False,
    "n_chars=07": lambda lang, source, n_chars: n_chars == 7,
    "n_chars=seven": lambda lang, source, n_chars: False,
    "n_chars<many": lambda lang, source, n_chars: False,
    "n_chars<=2": lambda lang, source, n_chars: n_chars in (1, 2),
    "n_chars>47&n_chars>5": lambda lang, source, n_chars: n_chars in (48, 49),
    "lang=en&n_chars>=9&n_chars<30": lambda lang, _, n_chars: lang == "en"
    and n_chars in range(9, 30),
}
SEARCH_SCHEMA = "id bigint, vector array<double>, filter string"


def expected_filtered_neighbours(
    vector: list[float], query: str | None, weight: float
) -> list[tuple]:
    candidate_ids = [n for n, fields in enumerate(FIELDS) if FILTERS[query](*fields)]
    return rank_top_k(
        {
            n: weight * scaled_cosine_similarity(vector, VECTORS[n])
            for n in candidate_ids
        },
        5,
    )


def vectors_with_metadata(spark):
    fields_ddl = "fields struct<lang: string, source: string, n_chars: int>"
    rows = [(n, *row) for n, row in enumerate(zip(VECTORS, FIELDS))]
    return create_dataframe(
        spark, rows, f"id bigint, vector array<float>, {fields_ddl}"
    )


@pytest.fixture
def folder(source) -> str:
    documents = [
        (n, text, *fields) for n, (text, fields) in enumerate(zip(TEXTS, FIELDS))
    ]
    return source(
        documents=make_rows("doc_id text lang source n_chars", *documents),
        embeddings=make_rows(
            "vec_id embedding", *enumerate(VECTORS), (999, VECTORS[1])
        ),
    )


@pytest.mark.parametrize(
    ("session", "tiling"), [("spark", TILING), ("unbroadcast", Tiling(0, 3, 25))]
)
def test_filters_are_applied_before_top_k_selection(request, session, tiling):
    spark = request.getfixturevalue(session)
    searches = [(n, VECTORS[n], query) for n, query in enumerate(2 * list(FILTERS))]
    result_df = nearest_where(
        create_dataframe(spark, searches, SEARCH_SCHEMA),
        vectors_with_metadata(spark),
        5,
        tiling=tiling,
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(result_df)
    )
    expected = [
        (n, *hit)
        for n, *search_args in searches
        for hit in expected_filtered_neighbours(*search_args, 1)
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


@pytest.mark.parametrize("query", ["colour=red", "lang<de", "lang"])
def test_invalid_filter_raises_descriptive_error(spark, query):
    with pytest.raises(ValueError, match=f"cannot test '{query[:4]}"):
        nearest_where(
            create_dataframe(spark, [(1, VECTORS[0], query)], SEARCH_SCHEMA),
            vectors_with_metadata(spark),
            5,
        )


def test_text_and_vector_hits_are_ranked_together(spark, folder):
    requests = [
        (1, "a b c", VECTORS[0], "lang=de"),
        (2, "h", None, "lang=de"),
        (3, "", VECTORS[3], "n_chars<=2"),
        (4, "a b c d e f g h", VECTORS[4], None),
        (5, "unknown", [0.0] * 4, None),
    ]
    expected = []
    for item_id, prompt, vector, query in requests:
        text_scores = {n: 0.01 * score for n, score in bm25(TEXTS, prompt).items()}
        hits = [(BY_TEXT, n, score) for n, score, _ in rank_top_k(text_scores, 5)]
        if vector and any(vector):
            hits += [
                (BY_VECTOR, n, score)
                for n, score, _ in expected_filtered_neighbours(vector, query, 0.9 / 40)
            ]
        hits.sort(key=lambda hit: (-round(hit[2], 9), hit[1], hit[0]))
        expected += [(item_id, *hit, rank) for rank, hit in enumerate(hits, start=1)]

    ignored_requests = [requests[0], (None, "a", VECTORS[0], None)]
    schema = "item_id int, prompt string, vector array<float>, filter string"
    requests_df = create_dataframe(spark, requests + ignored_requests, schema)
    result_df = hybrid_batch_search(spark, folder, requests=requests_df, dimensions=4)
    assert result_df.schema.simpleString() == (
        "struct<item_id:bigint,branch:string,doc_id:bigint,score:double,hit_nbr:int>"
    )
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_vector_only_search_prunes_text_column(spark, folder):
    requests_df = create_dataframe(
        spark, [(7, VECTORS[1], "lang=de")], SEARCH_SCHEMA
    ).withColumnRenamed("id", "item_id")
    options = {"branches": BY_VECTOR, "dimensions": 4, "vector_weight": 1}
    result_df = hybrid_batch_search(spark, folder, requests=requests_df, **options)
    assert "ReadSchema: struct<doc_id:bigint,lang:string>" in get_physical_plan(
        result_df
    )
    expected = expected_filtered_neighbours(VECTORS[1], "lang=de", 1)
    assert_same_rows(
        collect_sorted_tuples(result_df, "doc_id", "score", "hit_nbr"), expected
    )


def test_empty_request_table_returns_no_hits(spark, folder):
    requests_df = create_dataframe(spark, [], "item_id bigint")
    assert (
        hybrid_batch_search(spark, folder, requests=requests_df, dimensions=4).count()
        == 0
    )
