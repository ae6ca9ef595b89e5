import math
import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from recordloom.llm.chain_field import marginals, negative_log_likelihood
from recordloom.llm.line_features import extract_line_features, with_neighbour_features
from recordloom.llm.quality_classifier import score_documents, train_line_model
from recordloom.llm.queries import document_quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_corrupted_text,
    generate_prose,
)
from tests.tables import (
    collect_dicts,
    create_dataframe,
    read_sample_rows,
    collect_sorted_tuples,
)

LABEL_SCHEMA = "doc_id long, quality int"
OFFSETS = np.array([0, 1, 1, 7, 10])


def chain_score(labels, emission_scores, transition_weight) -> float:
    return np.dot(labels, emission_scores) + transition_weight * np.sum(
        np.diff(labels) == 0
    )


def reference_features(text: str) -> list[list[float]]:
    """Compute reference features for each non-blank line in pure Python."""
    rows, seen_lines, seen_bigrams = [], set(), set()
    for line in filter(
        None, (line.strip(" \t\r\x0b\x0c") for line in text.split("\n"))
    ):
        words, repeated_bigrams = line.encode().split(), 0
        for bigram in zip([None, *words], words):
            repeated_bigrams += bigram in seen_bigrams
            seen_bigrams.add(bigram)
        char_classes = [
            "[A-Z]",
            "[0-9]",
            "[.,;:]",
            "[!?]",
            r"[#$%&*+/<=>@\[\\\]^_`{}~]",
            r"[|\t]",
        ]
        consecutive_repeats = sum(
            prev_word == word for prev_word, word in zip(words, words[1:])
        )
        counts = (
            sum(len(word) <= 3 for word in words),
            consecutive_repeats,
            repeated_bigrams,
        )
        rows.append(
            [
                math.log(len(line)),
                *(
                    math.sqrt(len(re.findall(pattern, line)) / len(line))
                    for pattern in char_classes
                ),
                "A" <= line[0] <= "Z",
                line[-1] in '.?"',
                line in seen_lines,
                math.log(len(line) / len(words)),
                *(count / len(words) for count in counts),
            ]
        )
        seen_lines.add(line)
    return rows


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_prose(n) for n in range(60)] + [
        f"{generate_prose(n, 9)}\n{generate_corrupted_text(n)}" for n in range(60, 90)
    ]
    labels = [(n, int(n < 60)) for n in range(90)] + [
        (None, 1),
        (3, None),
        (4, 1),
        (999, 0),
    ]
    return train_line_model(
        documents(spark, texts), create_dataframe(spark, labels, LABEL_SCHEMA)
    )


def test_marginals_and_loss_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    design_matrix = rng.normal(size=(10, 3))
    parameters = rng.normal(size=4)
    labels = rng.integers(2, size=10)
    emission_scores = design_matrix @ parameters[:-1]
    expected_marginals, expected_loss = [], 0.0
    for chain in map(slice, OFFSETS, OFFSETS[1:]):
        label_sequences = np.array(list(product([0, 1], repeat=len(labels[chain]))))
        weights = np.exp(
            [
                chain_score(sequence, emission_scores[chain], parameters[-1])
                for sequence in label_sequences
            ]
        )
        expected_marginals += list(weights @ label_sequences / weights.sum())
        expected_loss += np.log(weights.sum()) - chain_score(
            labels[chain], emission_scores[chain], parameters[-1]
        )
    assert marginals(emission_scores, parameters[-1], OFFSETS) == pytest.approx(
        expected_marginals
    )

    loss, gradient = negative_log_likelihood(parameters, design_matrix, labels, OFFSETS)
    perturbed_losses = [
        negative_log_likelihood(p, design_matrix, labels, OFFSETS)[0]
        for p in parameters + 1e-6 * np.eye(4)
    ]
    assert loss == pytest.approx(expected_loss)
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_neighbour_features_do_not_cross_document_boundaries():
    design_matrix = with_neighbour_features(
        np.array([[1.0], [2.0], [3.0]]), np.array([0, 2, 3])
    )
    assert design_matrix.tolist() == [
        [1, 0, 2, 0, 1, 1],
        [2, 1, 0, 1, 0, 1],
        [3, 0, 0, 0, 0, 1],
    ]


def test_lines_are_labelled_and_weighted_by_length(spark, model):
    def to_single_line(text: str) -> str:
        return text.replace("\n", " ")

    lines = [
        to_single_line(generate_prose(200, 50)),
        to_single_line(generate_prose(201, 40)),
        "",
        to_single_line(generate_corrupted_text(202, 30)),
        to_single_line(generate_corrupted_text(205, 30)),
    ]
    [scored_doc] = collect_dicts(
        score_documents(documents(spark, ["\n".join(lines)]), model)
    )
    assert scored_doc["good_lines"] == [True, True, None, False, False]
    line_scores = [score or 0 for score in scored_doc["line_scores"]]
    assert scored_doc["score"] == pytest.approx(
        np.average(line_scores, weights=list(map(len, lines)))
    )


def test_edge_case_rows_get_valid_scores(spark, model):
    long_texts = [
        generate_prose(7, 60_000),
        generate_prose(8, 300) + "\n" + generate_corrupted_text(7, 30_000),
        "x\n" * 50_000,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, generate_prose(9)),
        (None, generate_prose(9)),
    ]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_documents(documents(spark, rows), model), "doc_id", "score"
        )
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[2:5] == [0, 0, 0]
    assert scores[-3] > 0.5 > scores[-2]
    assert score_documents(documents(spark, []), model).count() == 0


def test_lines_get_neutral_score_without_usable_training_data(spark):
    docs_df = documents(spark, [generate_prose(1), None])
    untrained_model = train_line_model(
        docs_df, create_dataframe(spark, [(0, 1), (1, 0)], LABEL_SCHEMA), max_lines=1
    )
    assert collect_sorted_tuples(
        score_documents(docs_df, untrained_model), "doc_id", "score"
    ) == [(0, 0.5), (1, 0.0)]
    assert (
        train_line_model(
            documents(spark, []), create_dataframe(spark, [], LABEL_SCHEMA)
        ).weights
        is None
    )


def test_predicts_held_out_labels_without_leakage(spark, tiny, source):
    labels = read_sample_rows("labels")
    held_out = {
        r["doc_id"]: r["quality"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1
    }
    scores = {
        row["doc_id"]: row
        for row in collect_dicts(document_quality_scores(spark, tiny))
    }
    assert all(
        scores[row["doc_id"]]["held_out"] == (row["doc_id"] in held_out)
        for row in labels
    )
    assert (
        np.mean(
            [
                scores[doc_id]["predicted"] == quality
                for doc_id, quality in held_out.items()
            ]
        )
        >= 0.9
    )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in labels
    ]
    docs_without_metadata = [
        row | {"lang": None, "source": None} for row in read_sample_rows("documents")
    ]
    for row in collect_dicts(
        document_quality_scores(
            spark, source(documents=docs_without_metadata, labels=flipped_labels)
        )
    ):
        assert row["score"] == pytest.approx(scores[row["doc_id"]]["score"])


def test_line_features_match_reference_implementation():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_prose(1),
        generate_corrupted_text(0),
        generate_corrupted_text(1),
        "a a b\na a b\n\nb a a!",
    ] * 2
    expected = [row for text in texts for row in reference_features(text)]
    assert extract_line_features(pa.array(texts)).features == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_document_score_matches_brute_force_enumeration(spark, model):
    lines = [
        generate_prose(1, 9),
        generate_corrupted_text(0, 6),
        "ok",
        generate_prose(2, 7).upper(),
    ]
    lines = [line.replace("\n", " ") for line in lines]
    scaled_features = (
        np.array(reference_features("\n".join(lines))) - model.centre
    ) / model.scale
    emission_scores = (
        with_neighbour_features(scaled_features, np.array([0, 4])) @ model.weights
    )
    label_sequences = np.array(list(product([0, 1], repeat=4)))
    weights = np.exp(
        [
            chain_score(labels, emission_scores, model.cohesion)
            for labels in label_sequences
        ]
    )
    expected = np.average(
        weights @ label_sequences / weights.sum(), weights=list(map(len, lines))
    )
    scored_df = score_documents(documents(spark, ["\n\n".join(lines)]), model)
    assert collect_sorted_tuples(scored_df, "score") == [
        (pytest.approx(expected, abs=1e-4),)
    ]
