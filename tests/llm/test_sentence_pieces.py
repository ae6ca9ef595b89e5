import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from recordloom.llm import piece_model, sentence_pieces
from recordloom.llm.piece_model import SentencePieceModel
from recordloom.llm.queries import sentence_piece_round_trip
from recordloom.llm.sentence_pieces import decode_pieces, encode_pieces
from recordloom.llm.settings import PIECE_MODEL
from recordloom.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    generate_fuzz_texts,
    with_conflicting_columns,
)
from tests.tables import (
    create_dataframe,
    get_physical_plan,
    read_sample_rows,
    collect_sorted_tuples,
)

SPECIAL_TOKEN_TEXTS = [
    " ",
    "  ",
    " " * 70 + "x",
    "a▁b",
    "▁",
    "▁ a ▁",
    "<s> </s><unk><0x41>",
    "�",
]


@pytest.fixture(scope="module")
def path() -> str:
    return vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_token_ids_and_decoded_texts_match_sentencepiece(unbroadcast, path, library):
    texts = [*EDGE_CASE_TEXTS, *SPECIAL_TOKEN_TEXTS, *generate_fuzz_texts(1_500)]
    texts += [
        generate_prose(1, 40_000),
        "z" * 30_000,
        "漢字，仮名。" * 20_000,
        generate_prose(2),
        generate_prose(2),
    ]
    rows = [(None, "no id"), *enumerate(texts), (len(texts) - 1, texts[-1])]
    docs_df = documents(unbroadcast, rows).repartition(3)
    encoded_df = encode_pieces(
        docs_df, path, round_trip=True, block_bytes=20_000, partitions_per_table=2
    )
    expected_ids = library.encode([text or "" for _, text in rows])
    assert collect_sorted_tuples(encoded_df) == [
        (doc_id, ids, library.decode(ids))
        for (doc_id, _), ids in zip(rows, expected_ids)
    ]


def test_deduplicates_words_across_blocks_before_segmenting(path):
    model = SentencePieceModel(Path(path).read_bytes())
    segmented_words = []
    blocks = [["the cat saw the dog", "the  end"], ["a dog saw the cat"]]
    batches = [pa.record_batch({"carried": texts, "text": texts}) for texts in blocks]
    shard_messages = [
        sentence_pieces._build_shard_messages(model, batch, "block", "table")
        for batch in batches
    ]
    model.segment = lambda words: segmented_words.extend(words) or [[0]] * len(words)
    list(sentence_pieces._encode_shard(model, iter(shard_messages)))
    assert sorted(segmented_words) == [
        b"  end",
        b" a",
        b" cat",
        b" dog",
        b" saw",
        b" the",
    ]


def test_reuses_exchange_to_scan_and_split_texts_once(unbroadcast, path):
    encoded_df = encode_pieces(
        documents(unbroadcast, [generate_prose(1), generate_prose(2)]), path
    )
    encoded_df.collect()
    assert "ReusedExchange" in get_physical_plan(encoded_df)


def test_splitting_long_words_preserves_token_ids(monkeypatch, path, library):
    monkeypatch.setattr(piece_model, "_CALL_CHARACTERS", 3)
    texts = [
        text
        for text in [
            *generate_fuzz_texts(2_000, seed=1),
            generate_prose(3).replace(" ", ""),
        ]
        if text
    ]
    actual = SentencePieceModel(Path(path).read_bytes()).segment(
        [f" {text}".encode() for text in texts]
    )
    assert actual == library.encode(texts)


def test_supports_model_with_piece_spanning_multiple_words(spark, path, tmp_path):
    piece = "▁of▁the".encode()
    proto_entry = b"\x0a%c%s\x15%s" % (len(piece), piece, struct.pack("<f", -1.0))
    extended_path = tmp_path / "extended.model"
    extended_path.write_bytes(
        Path(path).read_bytes() + b"\x0a%c%s" % (len(proto_entry), proto_entry)
    )
    expected = SentencePieceProcessor(model_file=str(extended_path)).encode(
        "one of the few"
    )
    assert 32_000 in expected
    docs_df = documents(spark, ["one of the few"])
    encoded_df = encode_pieces(docs_df, str(extended_path), carry=["a.b", "ids"])
    assert collect_sorted_tuples(encoded_df.toDF("carried", "ids")) == [
        ("extra", expected)
    ]


def test_decoding_arbitrary_token_ids_matches_sentencepiece(spark, path, library):
    rng = random.Random(0)
    space_ids = [library.piece_to_id(piece) for piece in ("▁", "▁▁", "▁a", "<0x20>")]
    id_pools = [
        range(3),
        range(3, 259),
        range(32_000),
        space_ids,
        space_ids,
        library.encode("🙂é"),
    ]
    id_sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randrange(1, 6))]
        for _ in range(4_000)
    ]
    rows = [
        *enumerate(id_sequences),
        (4_000, None),
        (4_001, []),
        *[(4_002, [None, space_ids[2]])] * 2,
    ]
    input_df = with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, own array<int>")
    )
    decoded_df = decode_pieces(input_df.withColumn("ids", input_df["own"]), path)
    assert [text for _, text in collect_sorted_tuples(decoded_df)] == [
        *library.decode(id_sequences),
        "",
        "",
        "a",
        "a",
    ]

    with pytest.raises(Exception, match="ids must be from 0 to 31999"):
        collect_sorted_tuples(
            decode_pieces(
                create_dataframe(spark, [(1, [32_000])], "doc_id long, ids array<int>"),
                path,
            )
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_round_trip_handles_empty_table_and_null_or_empty_texts(spark, path, texts):
    encoded_df = encode_pieces(documents(spark, texts), path)
    assert collect_sorted_tuples(decode_pieces(encoded_df, path)) == [
        (n, "") for n in range(len(texts))
    ]


def test_round_trip_query_digests_match_sentencepiece(spark, tiny, library):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    token_ids_by_doc = {
        row["doc_id"]: library.encode(row["text"] or "")
        for row in read_sample_rows("documents")
    }
    assert collect_sorted_tuples(sentence_piece_round_trip(spark, tiny)) == [
        (
            doc_id,
            len(ids),
            compute_digest(",".join(map(str, ids))),
            compute_digest(library.decode(ids)),
        )
        for doc_id, ids in sorted(token_ids_by_doc.items())
    ]
