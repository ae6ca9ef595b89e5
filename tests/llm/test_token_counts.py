import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from recordloom.llm import vocabularies
from recordloom.llm.queries import document_token_counts
from recordloom.llm.token_counts import count_tokens
from recordloom.llm.vocabularies import broadcast_encoder, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    generate_fuzz_texts,
)
from tests.tables import read_sample_rows, collect_sorted_tuples

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    non_null_texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(non_null_texts)
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text, add_special_tokens=False).ids for text in non_null_texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 40_000),
        "z" * 50_000,
        generate_prose(2),
        generate_prose(2),
    ]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1])]
    counts_df = count_tokens(
        documents(spark, rows), vocabulary_path(name), batch_bytes=100
    )
    expected = reference_token_ids(vocabulary_path(name), [text for _, text in rows])
    assert collect_sorted_tuples(counts_df) == [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, expected)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_splitting_and_cache_eviction_preserve_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(vocabularies, "_WORDS_PER_STEP", 700)
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 200_000)
    texts = generate_fuzz_texts(3_000)
    encoder = broadcast_encoder(spark, vocabulary_path(name))()
    words, offsets = encoder.split(pa.array(texts))
    ids = encoder.ids(words)
    assert len(words) > 2 * len(texts)
    actual = [
        ids[start:stop].flatten().to_pylist()
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == reference_token_ids(vocabulary_path(name), texts)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_splits_long_texts_without_spaces_at_punctuation(spark, name):
    rng = random.Random(0)
    parts = [*"语言模型数据。，、「」'sé́1９-_/🙂", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=size)) for size in (30_000, 500, 3)]
    encoder = broadcast_encoder(spark, vocabulary_path(name))()
    words, offsets = encoder.split(pa.array(texts))
    assert max(map(len, words.to_pylist())) <= 1_024 or name.endswith(".model")
    ids = encoder.ids(words)
    actual = [
        ids[start:stop].flatten().to_pylist()
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == reference_token_ids(vocabulary_path(name), texts)


def test_tokenizer_without_safe_split_points_encodes_full_untruncated_texts(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZERS[0]))
    tokenizer.normalizer = normalizers.Prepend("Text: ")
    expected = len(tokenizer.encode(generate_prose(3)))
    tokenizer.enable_truncation(10)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    counts_df = count_tokens(
        documents(spark, [generate_prose(3)]), str(tmp_path / "prefixing.json")
    )
    assert collect_sorted_tuples(counts_df, "n_tokens") == [(expected,)]


def test_null_ids_empty_tables_and_unknown_formats(spark):
    path = vocabulary_path(TOKENIZERS[0])
    assert collect_sorted_tuples(
        count_tokens(documents(spark, [(None, None)]), path)
    ) == [(None, 0, 0)]
    assert count_tokens(documents(spark, []), path).count() == 0
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "vocabulary.txt")


def test_flags_documents_over_token_limit(spark, tiny):
    rows = sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"])
    expected_ids = reference_token_ids(
        vocabulary_path(TOKENIZERS[0]), [row["text"] for row in rows]
    )
    assert collect_sorted_tuples(
        document_token_counts(spark, tiny), "doc_id", "n_tokens", "over_limit"
    ) == [
        (row["doc_id"], len(ids), len(ids) > 1024)
        for row, ids in zip(rows, expected_ids)
    ]
