import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recordloom.llm.language import identify_languages, extract_page_signals
from recordloom.llm.language_model import TextModel, train_text_model
from recordloom.llm.queries import corpus_languages
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.tables import (
    collect_dicts,
    create_dataframe,
    read_sample_rows,
    collect_sorted_tuples,
)

EVIDENCE_SCHEMA = "doc_id long, text string, site string, markup string"
# Appended to the training texts of every language, so it carries no language signal.
LANGUAGE_NEUTRAL_TEXT = "jyvjy"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_prose(n, 99, lang)} {LANGUAGE_NEUTRAL_TEXT}", lang)
        for lang in SYLLABLES
        for n in range(40)
    ]
    rows += [
        (1, None, "de"),
        (2, "12", "xx"),
        (3, generate_prose(1), None),
        (4, generate_prose(2), "EN-gb"),
    ]
    return train_text_model(documents(spark, rows))


@pytest.fixture(scope="module")
def found(unbroadcast, model):
    crawl_rows = [
        (generate_prose(n), f"site{n % 9}.example.com", "en") for n in range(90)
    ]
    crawl_rows += [
        (generate_prose(n, 99, "fr"), "www.journal.com", "fr-FR") for n in range(30)
    ]
    crawl_rows += [
        (generate_prose(n, 99, "de"), "ausland.journal.com", "de") for n in range(12)
    ]
    cases = {
        "nothing": (LANGUAGE_NEUTRAL_TEXT, None, None),
        "markup": (LANGUAGE_NEUTRAL_TEXT, None, "DE_at"),
        "suffix": (LANGUAGE_NEUTRAL_TEXT, "unseen.de", None),
        "domain": (LANGUAGE_NEUTRAL_TEXT, "new.journal.com", None),
        "host": (LANGUAGE_NEUTRAL_TEXT, "Ausland.journal.com", None),
        "contradicted": (generate_prose(500, 99, "de"), "www.journal.com", "fr"),
        "long": (generate_prose(1, 500) + generate_prose(2, 90_000, "fr"), None, None),
        "foreign": (
            "Это текст на совсем другом языке. " * 5,
            "site1.example.com",
            None,
        ),
        "letterless": ("12 + 34", "www.journal.com", "fr"),
        "null": (None, "www.journal.com", None),
    }
    rows = [
        *enumerate(cases.values()),
        *[(None, row) for row in crawl_rows + crawl_rows[:2]],
    ]
    signals_df = with_conflicting_columns(
        create_dataframe(unbroadcast, [(n, *row) for n, row in rows], EVIDENCE_SCHEMA)
    )
    result = collect_dicts(
        identify_languages(
            signals_df.coalesce(2), model, host="site", declared="markup"
        )
    )
    assert len(result) == len(rows)
    return {
        list(cases)[row["doc_id"]]: row for row in result if row["doc_id"] is not None
    }


def test_training_ignores_texts_without_label_or_letters(model):
    assert model.languages == ("und", "de", "en", "fr")


def test_max_languages_caps_model_size(spark):
    rows = [(n, generate_prose(n, 500, lang), lang) for n, lang in enumerate(SYLLABLES)]
    noisy_rows = [(None, "same", f"x{letter}") for letter in "zyxwv"]
    capped_model = train_text_model(
        documents(spark, rows + noisy_rows), max_languages=4
    )
    assert capped_model.languages == ("und", "de", "en", "fr", "xv")
    assert (
        capped_model.log_ratios[:4]
        == train_text_model(documents(spark, rows)).log_ratios
    ).all()


@pytest.mark.parametrize(
    ("case", "language"),
    [
        ("nothing", "en"),
        ("markup", "de"),
        ("suffix", "de"),
        ("domain", "fr"),
        ("host", "de"),
    ],
)
def test_each_signal_determines_language_of_neutral_text(found, case, language):
    assert found[case]["language"] == language


def test_unambiguous_text_overrides_markup_and_host(found):
    assert (found["contradicted"]["language"], found["contradicted"]["kept"]) == (
        "de",
        True,
    )
    assert (found["long"]["text_language"], found["long"]["kept"]) == ("fr", True)


def test_rejects_low_confidence_unknown_language_and_letterless_texts(found):
    cases = [found[case] for case in ("nothing", "foreign", "letterless", "null")]
    assert [row["language"] for row in cases] == ["en", "und", "fr", "fr"]
    assert not any(row["kept"] for row in cases)


def test_posteriors_match_row_by_row_bayes_reference(spark, model):
    rows = [
        ("the", "a.site.de", "en"),
        ("ung", "a.site.de", "de"),
        ("ll", "b.site.de", "de"),
        ("er", "other.de", None),
        ("que", "blog.com", "fr"),
        (LANGUAGE_NEUTRAL_TEXT, "a.site.de", "fr"),
        (LANGUAGE_NEUTRAL_TEXT, "new.com", None),
    ]

    def normalize(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum(0)

    def sum_text_probs(predicate) -> np.ndarray:
        return sum(
            (text_probs[n] for n, row in enumerate(rows) if predicate(n, *row[1:])),
            np.zeros(4),
        )

    text_probs = normalize(
        np.exp(model.log_likelihoods(pa.array([row[0] for row in rows]))).T
    ).T
    confusion_matrix = np.array(
        [sum_text_probs(lambda n, host, tag: tag == code) for code in model.languages]
    )
    markup_likelihoods = dict(
        zip(
            model.languages, normalize(confusion_matrix + 10 * (0.8 * np.eye(4) + 0.05))
        )
    )
    expected = []
    for doc_id, (_, site, markup) in enumerate(rows):
        prior, host_labels = normalize(1 + text_probs.sum(0)), site.split(".")
        if host_labels[-1] == "de":
            prior = 0.3 * prior + 0.7 * (np.array(model.languages) == "de")
        for level in (slice(-1, None), slice(-2, None), slice(None)):
            peer_counts = sum_text_probs(
                lambda n, host, _: n != doc_id
                and host.split(".")[level] == host_labels[level]
            )
            prior = normalize(peer_counts + 10 * prior)
        posterior = normalize(
            text_probs[doc_id] * prior * markup_likelihoods.get(markup, 1)
        )
        expected.append(
            (doc_id, model.languages[posterior.argmax()], float(posterior.max()))
        )

    signals_df = create_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], EVIDENCE_SCHEMA
    )
    result_df = identify_languages(signals_df, model, host="site", declared="markup")
    assert_same_rows(
        collect_sorted_tuples(result_df, "doc_id", "language", "confidence"), expected
    )


def test_ties_resolve_to_undetermined_then_first_language_code(spark, model):
    tied_model = TextModel(("und", "aa", "bb"), model.log_ratios[[0, 2, 2]])
    result_df = identify_languages(
        documents(spark, [generate_prose(1), "123"]), tied_model
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text_language", "kept") == [
        (0, "aa", False),
        (1, "und", False),
    ]


def test_keeps_only_requested_languages(spark, model):
    docs_df = documents(spark, [generate_prose(1), generate_prose(2, 99, "de")])
    result_df = identify_languages(docs_df, model, wanted=["de"])
    assert collect_sorted_tuples(result_df, "language", "kept") == [
        ("de", True),
        ("en", False),
    ]


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model, host="source").count() == 0
    result_df = identify_languages(
        documents(spark, ["a"]), train_text_model(documents(spark, []))
    )
    assert collect_sorted_tuples(result_df, "language", "kept") == [("und", False)]


def test_extracts_page_signals_from_html_and_url(spark):
    pages = [
        (
            "HTTP://me@A.Example.DE.:80/x",
            '<HTML class=a lang="de-AT"><script>"</p>"</script>Tag&amp;',
        ),
        (
            "//b.test?c",
            "<meta content='fr' http-equiv='Content-Language'><!-- <p>no -->Oui<style>x",
        ),
        ("nonsense", "a < b"),
        (None, None),
    ]
    signals = collect_dicts(
        extract_page_signals(create_dataframe(spark, pages, "url string, html string"))
    )
    assert [
        (r["host"], r["declared"], r["text"] and r["text"].strip()) for r in signals
    ] == [
        ("a.example.de", "de-AT", "Tag"),
        ("b.test", "fr", "Oui"),
        ("", None, "a < b"),
        (None, None, None),
    ]


def test_identifies_language_of_held_out_documents(spark, data_dir):
    path = str(data_dir / "sf0.01" / "documents.parquet")
    docs_df = spark.read.parquet(path)
    model = train_text_model(docs_df.filter("doc_id % 3 = 0"))
    predictions_df = identify_languages(
        docs_df.filter("doc_id % 3 > 0"), model, host="source"
    )
    ground_truth = {
        row["doc_id"]: row["lang"] for row in pq.read_table(path).to_pylist()
    }
    is_correct = [
        ground_truth[row["doc_id"]] == row["language"] and row["kept"]
        for row in collect_dicts(predictions_df)
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_assigns_language_to_all_pages_and_documents(spark, tiny):
    rows = collect_dicts(corpus_languages(spark, tiny))
    pages = [row for row in rows if row["page_id"] is not None]
    assert (
        len(pages)
        == len(read_sample_rows("pages"))
        == len(rows) - len(read_sample_rows("documents"))
    )
    assert sum(row["language"] == row["declared"] for row in pages) >= 0.95 * len(pages)
