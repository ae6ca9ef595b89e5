import base64
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from recordloom.llm.byte_pairs import SPLIT_PATTERN, TreeCodec, decode_ids, encode_texts
from recordloom.llm.queries import byte_pair_round_trip
from recordloom.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    generate_fuzz_texts,
)
from tests.tables import create_dataframe, read_sample_rows, collect_sorted_tuples

RANK_FILE_NAME = "byte_bpe_50k.tiktoken"
REPETITIVE_TEXTS = [
    "b" + "a" * 3001,
    "\n" * 1001 + "x",
    " " * 700,
    "=" * 1500,
    "語" * 500,
    "0" * 999,
    "'l" * 300,
]


def read_rank_file(name: str = RANK_FILE_NAME) -> bytes:
    return Path(vocabulary_path(name)).read_bytes()


@cache
def library(name: str = RANK_FILE_NAME) -> tiktoken.Encoding:
    lines = map(bytes.split, read_rank_file(name).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [RANK_FILE_NAME, "byte_bpe_multi_50k.tiktoken"])
@pytest.mark.parametrize("leaf_size", [1, 7, 64])
def test_token_ids_match_tiktoken_regardless_of_leaf_size(name, leaf_size):
    codec = TreeCodec(read_rank_file(name), leaf_size)
    unspaced_text = generate_prose(4, 200).replace(" ", "").replace(".", "")
    for text in [
        *generate_fuzz_texts(300, leaf_size),
        *REPETITIVE_TEXTS,
        unspaced_text,
    ]:
        token_ids = codec.encode(text)
        assert token_ids == library(name).encode_ordinary(text)
        assert codec.decode(np.array(token_ids)) == text.encode()


def test_codec_join_satisfies_monoid_laws():
    codec = TreeCodec(read_rank_file())
    encoded = [codec.encode(text) for text in generate_fuzz_texts(300)]
    for a, b, c in zip(encoded, encoded[1:], encoded[2:]):
        assert codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c))
        assert codec.join(a, []) == a == codec.join([], a)


def test_edge_case_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(5, 60_000)]
    rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    path = vocabulary_path(RANK_FILE_NAME)
    assert collect_sorted_tuples(
        decode_ids(encode_texts(documents(spark, rows), path), path)
    ) == [
        (doc_id, library().encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert decode_ids(encode_texts(documents(spark, []), path), path).count() == 0


def test_encodes_million_character_word():
    [aaaa_token_id] = library().encode_ordinary("aaaa")
    prefix_ids = library().encode_ordinary("b" + "a" * 40)
    assert sorted(TreeCodec(read_rank_file()).encode("b" + "a" * 1_000_040)) == sorted(
        prefix_ids + [aaaa_token_id] * 250_000
    )


def test_invalid_token_ids_decode_to_null(spark):
    rows = [(0, [64]), (1, None), (2, [64, None]), (3, [-1]), (4, [10**6]), (5, [])]
    decoded_df = decode_ids(
        create_dataframe(spark, rows, "n int, ids array<int>"),
        vocabulary_path(RANK_FILE_NAME),
    )
    assert [
        value for _, value in collect_sorted_tuples(decoded_df, "n", "decoded")
    ] == [b"a", *[None] * 4, b""]


def test_sample_document_digests_match_reference(spark, tiny):
    expected = []
    for row in read_sample_rows("documents"):
        token_ids = library().encode_ordinary(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_tuples(byte_pair_round_trip(spark, tiny)) == sorted(expected)
