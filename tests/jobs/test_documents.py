"""Tests for note, HTML page, PDF and sentence processing jobs. All test data is synthetic."""

import random

import numpy as np

from recordloom.functions.embedding import hashed_embedding
from recordloom.plans.documents.notes import (
    SECTION_SEPARATOR,
    customer_notes_sections,
    file_inventory,
    notes_secret_masking,
)
from recordloom.plans.documents.paragraphs import (
    page_paragraph_sentences,
    plan_document_ingest,
)
from recordloom.plans.search.sentences import (
    sentence_vector_backfill,
    sentence_vector_search,
)
from recordloom.sources.store import Store
from tests.tables import (
    collect_dicts,
    apply_column_function,
    make_landing_file_rows,
    collect_sorted_tuples,
    when,
)


def test_extracts_paragraphs_from_malformed_html(spark, source):
    html = """<!-- <p>no <script> --><script>var s = "<!-- </p><p>no";</SCRIPT ><pre>no</pre>
        <P class="a>b" id='c'>One<b>two</b>.\tThree! x < y<style>p{}</style>
        &amp;lt; &#x1F600;&nbsp;
        <p> <br> </p>outside<p>Cut<a title="</p>">off? Yes"""
    pages = [
        {"page_id": 1, "html": html},
        {"page_id": 2},
        {"page_id": 3, "html": "<param>x"},
    ]
    assert collect_sorted_tuples(
        page_paragraph_sentences(spark, source(pages=pages))
    ) == [
        (
            1,
            1,
            "Onetwo. Three! x < y &lt; 😀\xa0",
            ["Onetwo.", "Three!", "x < y &lt; 😀\xa0"],
        ),
        (1, 2, "Cutoff? Yes", ["Cutoff?", "Yes"]),
    ]


def test_ingest_selects_parser_by_file_extension(spark, tmp_path, output):
    # Stub PDF parser; the fake PDF files below use its simplified format.
    def read_pdf(content: bytes) -> str:
        return content.removeprefix(b"%PDF").decode()

    files = {
        "a.PDF": "%PDFCafé.\nWord  gap\n \nOK!".encode(),
        "b.htm": b"<p>Page one. Page two.",
        "broken.pdf": b"%PDF\xff",
        "sheet.xlsx": b"<p>x</p>",
    }
    (tmp_path / "plans").mkdir()
    for name, content in files.items():
        (tmp_path / "plans" / name).write_bytes(content)
    result_df = plan_document_ingest(
        spark, str(tmp_path / "plans"), output=output, read_pdf=read_pdf
    )
    assert collect_sorted_tuples(
        result_df, "file_path", "paragraph_nbr", "sentences"
    ) == [
        ("a.PDF", 1, ["Café.", "Word gap"]),
        ("a.PDF", 2, ["OK!"]),
        ("b.htm", 1, ["Page one.", "Page two."]),
    ]
    assert collect_sorted_tuples(Store(spark, output).read("rejected_files")) == [
        ("broken.pdf", "unreadable"),
        ("sheet.xlsx", "unsupported_type"),
    ]

    plan_document_ingest(spark, str(tmp_path / "plans"), output=output)
    rejected_df = Store(spark, output).read("rejected_files")
    assert collect_sorted_tuples(rejected_df, "rejected") == [("unsupported_type",)] * 3


def test_notes_are_split_into_sections_and_grouped_by_customer(spark, source, output):
    lines = [
        " ",
        SECTION_SEPARATOR,
        "# a 1/2/24 ",
        "# b 2/30/24",
        "# c",
        "# d 3/3/24",
        "body",
        f"x{SECTION_SEPARATOR}-",
        "",
        "# e",
        SECTION_SEPARATOR,
    ]
    files = make_landing_file_rows("notes", {"customers/Oak/n.md": "\r\n".join(lines)})
    files += make_landing_file_rows(
        "other", {"customers/Oak/.state": "", "customers/Elm/deep/scan.pdf": None}
    )
    sections_df = customer_notes_sections(
        spark, source(landing_files=files), output=output
    )
    assert collect_sorted_tuples(
        sections_df, "section_nbr", "subject", "note_date", "body"
    ) == [
        (
            1,
            "# a 1/2/24 | # b 2/30/24 | # c",
            when("2024-01-02 11:59"),
            "# d 3/3/24\nbody",
        ),
        (2, "Generic Meeting", None, "# e"),
        (3, "Generic Meeting", None, ""),
    ]
    customers = collect_dicts(
        Store(spark, output).read("customers").sort("customer_name")
    )
    summary = [
        (row["customer_name"], len(row["notes"]), row["files"]) for row in customers
    ]
    assert summary == [("Elm", 0, ["scan.pdf"]), ("Oak", 3, ["n.md"])]


def test_file_inventory_scans_directory_recursively(spark, tmp_path):
    (tmp_path / "tree" / "a b" / "_c").mkdir(parents=True)
    files = {"top": "é", "a b/_c/_x.txt": "x" * 1500, "a b/empty": "", ".hidden": "x"}
    for path, text in files.items():
        (tmp_path / "tree" / path).write_text(text, "utf-8")
    inventory_df = file_inventory(spark, f"files:{tmp_path}/tree")
    assert collect_sorted_tuples(
        inventory_df, "folder", "file_name", "depth", "size_kb"
    ) == [
        ("", "top", 0, 0.002),
        ("a b", "empty", 1, 0.0),
        ("a b/_c", "_x.txt", 2, 1.5),
    ]


def test_secret_masking_uses_longest_literal_match(spark, source):
    # These are not real credentials.
    secrets = ["a.b", "a.b+c $\\E", ""]
    input_dir = source(
        landing_files=make_landing_file_rows(
            "other", {"f": "xa.b+c $\\Ey axb A.B a.b\r\n", "g": None}
        )
    )
    assert collect_sorted_tuples(
        notes_secret_masking(spark, input_dir, secrets=secrets)
    ) == [
        ("f", "x*******y axb A.B *******\r\n", 2),
        ("g", None, 0),
    ]


def test_backfill_encodes_only_new_sentences(spark, source, output):
    def run_backfill(doc_id, text):
        input_dir = source(
            documents=[{"doc_id": doc_id, "text": text}, {"doc_id": -doc_id}]
        )
        return {
            row["sentence"]: row
            for row in collect_dicts(
                sentence_vector_backfill(spark, input_dir, output=output)
            )
        }

    first_run = run_backfill(2, "One thing. ?! One thing.")
    second_run = run_backfill(1, "Thing, one! One thing.")
    assert (
        second_run.keys() == {"One thing.", "?!", "Thing, one!"}
        and first_run.items() <= second_run.items()
    )
    assert (
        second_run["Thing, one!"]["embedding"] == second_run["One thing."]["embedding"]
    )
    assert np.allclose(
        [np.linalg.norm(row["embedding"]) for row in second_run.values()], 1
    )


def test_vector_search_finds_sentences_with_high_word_overlap(spark, source, output):
    rng = random.Random(11)
    sentences = [[f"word{rng.randrange(3000)}" for _ in range(10)] for _ in range(400)]
    documents = [
        {"doc_id": n, "text": f"{' '.join(s)}. {s[0]}."}
        for n, s in enumerate(sentences)
    ]
    prompts = [" ".join([*sentence[:7], "unseen"]) for sentence in sentences[:50]]
    input_dir = source(documents=documents)
    hits = collect_dicts(
        sentence_vector_search(spark, input_dir, output=output, prompt=prompts[0])
    )

    stored_df = (
        Store(spark, output).read("sentence_vectors").filter("length(sentence) >= 25")
    )
    vectors = np.array(
        [
            vector
            for _, vector in collect_sorted_tuples(
                stored_df, "first_doc_id", "embedding"
            )
        ]
    )
    similarities = (
        np.array(apply_column_function(spark, hashed_embedding, prompts)) @ vectors.T
    )
    assert [hit["first_doc_id"] for hit in hits] == list(
        np.argsort(-similarities[0])[:5]
    )
    assert np.mean(similarities.argmax(axis=1) == np.arange(50)) > 0.95
