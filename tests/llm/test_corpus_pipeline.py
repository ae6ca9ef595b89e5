import pytest

import corpus_pipeline
from recordloom.operators.execution import materialize
from tests.llm.corpus import documents, generate_corrupted_text, generate_prose
from tests.tables import collect_dicts, append_to_table

# Synthetic email address for testing.
EMAIL_ADDRESS = "some.one@mail.example.com"
LATIN_TO_CYRILLIC = str.maketrans("abcdefghiklnorstuwy", "абцдефгхиклнорстувы")
CLEAN_DOCUMENTS = [
    (n, generate_prose(n, 120, lang), lang) for n, lang in enumerate(["en", "de"] * 25)
]
DIRTY_DOCUMENTS = [
    (100, None, None, None),
    (101, generate_prose(101, 20)),
    (102, generate_corrupted_text(1)),
    (103, generate_prose(103).lower().translate(LATIN_TO_CYRILLIC), "ru"),
    (104, CLEAN_DOCUMENTS[0][1].replace(" ", "  ")),
    (105, f"{generate_prose(105)} {EMAIL_ADDRESS}"),
    (106, generate_prose(106, 120, "de"), None, None),
    (107, generate_prose(107, 20_000)),
    (None, generate_prose(108)),
    (109, ""),
    CLEAN_DOCUMENTS[1],
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the pipeline's input rows followed by the output rows of each stage."""
    source_dir = tmp_path_factory.mktemp("corpus")
    append_to_table(
        source_dir,
        "documents",
        [dict(zip(["doc_id", "text", "lang"], row)) for row in CLEAN_DOCUMENTS],
    )
    docs_df = documents(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS)
    tables = [collect_dicts(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(source_dir)))
        tables.append(collect_dicts(docs_df))
    return tables


def test_each_filter_drops_only_expected_documents(outputs):
    ids_by_stage = [[row["doc_id"] for row in table] for table in outputs[:-1]]
    dropped = [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped == [{100, 101, 102, 109}, {103}, {104}, set()]
    assert [doc_ids.count(1) for doc_ids in ids_by_stage] == [2, 2, 2, 1, 1]


def test_only_language_and_pii_are_modified(outputs):
    before = {row["doc_id"]: row for row in outputs[0]}
    assert all(list(table[0]) == list(before[0]) for table in outputs[:-1])
    changed = {
        row["doc_id"]: row for row in outputs[-2] if row != before[row["doc_id"]]
    }
    assert changed.keys() == {105, 106} and changed[106] == before[106] | {"lang": "de"}
    assert EMAIL_ADDRESS not in changed[105]["text"]
    assert changed[105]["n_chars"] == len(changed[105]["text"])


def test_all_retained_documents_are_packed(outputs):
    token_counts = {segment["doc_id"]: segment["doc_tokens"] for segment in outputs[-1]}
    assert token_counts.keys() == {row["doc_id"] for row in outputs[-2]}
    assert sum(len(segment["ids"]) for segment in outputs[-1]) == 4 * sum(
        token_counts.values()
    )


def test_empty_corpus_returns_no_rows(spark, source):
    assert corpus_pipeline.run(spark, source(documents=[])).count() == 0
