"""SentencePiece encoding using a sharded lookup table of the corpus's distinct words.

No piece spans a word-start marker, so a word's token ids do not depend on its context. Exploding
the corpus to one row per word would shuffle several times its size, so words are shuffled as
compressed lists instead:

1. Texts are batched into blocks. Each block hash-partitions its distinct words into one list per
   shard, and replaces each word occurrence with a reference into those lists.
2. The lists are grouped by shard, and each distinct word is tokenized once. Even a very frequent
   word is sent to its shard only once per block.
3. The token ids are joined back to the block and put in text order using its references.
"""

from collections.abc import Iterator
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, col, xxhash64
from pyspark.sql.types import ArrayType, DataType, StructType

from recordloom.functions.arrays import collect_ordered_list
from recordloom.llm.batches import (
    rebatch_by_bytes,
    limit_arrow_batch_size,
    to_list_array,
    lengths_to_offsets,
)
from recordloom.llm.carrying import (
    DOC_ID,
    PassthroughColumns,
    pack_passthrough,
    unpack_passthrough,
    text_or_empty,
)
from recordloom.llm.piece_model import SentencePieceModel
from recordloom.llm.vocabularies import broadcast_file

BLOCK_BYTES = 16 << 20
PARTITIONS_PER_TABLE = 1_024

_SHARDS = 256
# Sentinels: 0xFF never occurs in UTF-8, and -1 is never a token id.
_WORD_END, _IDS_END = b"\xff", -1
_WORDS_PER_BATCH = 1 << 18
_MESSAGE_SCHEMA = (
    "address string, block string, shard int, content binary, offsets binary"
)


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    carry: PassthroughColumns = DOC_ID,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
    partitions_per_table: int = PARTITIONS_PER_TABLE,
) -> DataFrame:
    """Encode each full `text` as token `ids`, matching the sentencepiece library exactly.

    No BOS or EOS id is added. With `round_trip`, `decoded` holds the ids decoded back to text. Each
    group of `partitions_per_table` input partitions gets its own word table, so that a shard fits
    in one task regardless of corpus size.

    Null and empty texts produce no ids. A very long text gets its own block, and a very long word
    is split at boundaries that no piece spans. Each input row produces one output row, including
    duplicates and rows with null ids, and empty input gives empty output. Nothing is ranked, so no
    tie-breaking applies. Columns that are not passed through are ignored regardless of name.
    """
    get_model = broadcast_file(docs.sparkSession, model_path, SentencePieceModel)
    limit_arrow_batch_size(docs.sparkSession)
    # Sort so that a retried task splits its partition into the same blocks.
    texts = pack_passthrough(docs, carry, text_or_empty()).sortWithinPartitions(
        xxhash64("text"), "text"
    )
    passthrough_field = texts.schema["carried"]

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        table_id = partition_id // partitions_per_table
        for block_index, batch in enumerate(
            rebatch_by_bytes(batches, "text", block_bytes)
        ):
            yield _build_shard_messages(
                get_model(),
                batch,
                f"block {partition_id} {block_index}",
                f"table {table_id}",
            )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _encode_shard(get_model(), batches)

    def reassemble_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for blocks in (batch.filter(batch["shard"].is_null()) for batch in batches):
            for i in range(len(blocks)):
                for result in _reassemble_token_ids(blocks[i : i + 1]):
                    if round_trip:
                        result = result.append_column(
                            "decoded", get_model().decode(result["ids"])
                        )
                    yield result

    # Both consumers read all rows and columns of this shuffle, so Spark reuses the exchange.
    schema = DataType.fromDDL(_MESSAGE_SCHEMA).add(
        "carried", ArrayType(passthrough_field.dataType)
    )
    messages = texts.mapInArrow(build_messages, schema).repartition("address")
    ids_by_block = (
        messages.groupBy("address")
        .applyInArrow(encode_shard, "block string, shard int, ids binary")
        .groupBy(col("block").alias("address"))
        .agg(collect_ordered_list("ids", "shard").alias("shards"))
    )
    result_schema = DataType.fromDDL("ids array<int>" + ", decoded string" * round_trip)
    joined = messages.join(ids_by_block, "address", "left")
    return unpack_passthrough(
        joined.mapInArrow(
            reassemble_blocks, StructType([passthrough_field, *result_schema])
        ),
        *result_schema.names,
    )


def decode_pieces(
    df: DataFrame, model_path: str, *, carry: PassthroughColumns = DOC_ID
) -> DataFrame:
    """Decode each row's `ids` into `decoded`, matching the sentencepiece library exactly.

    Null and empty arrays decode to an empty string, null ids are skipped, and an out-of-vocabulary
    id raises an error. Each input row produces one output row, including long and duplicate rows,
    and empty input gives empty output. Columns that are not passed through are ignored regardless
    of name.
    """
    get_model = broadcast_file(df.sparkSession, model_path, SentencePieceModel)
    limit_arrow_batch_size(df.sparkSession)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return get_model().decode(ids)

    return unpack_passthrough(
        pack_passthrough(df, carry, decode_ids(array_compact("ids")).alias("decoded")),
        "decoded",
    )


def _build_shard_messages(
    model: SentencePieceModel, batch: pa.RecordBatch, block_name: str, table_name: str
) -> pa.RecordBatch:
    """Build one word-list message per shard, plus a references message keyed by the block itself.

    A reference encodes a word as `position * _SHARDS + shard`. Frequent words appear early in
    their lists, so most references are small and compress well.
    """
    words, offsets = model.marked_words(batch["text"])
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    shards = np.array(
        [xxhash.xxh32_intdigest(word) % _SHARDS for word in distinct_words], np.int32
    )
    order = np.argsort(shards, kind="stable")
    shard_offsets = lengths_to_offsets(np.bincount(shards, minlength=_SHARDS))
    word_lists = [
        _WORD_END.join([*distinct_words[order[start:end]], b""])
        for start, end in pairwise(shard_offsets)
    ]

    positions = np.empty(len(order), np.int32)
    positions[order] = np.arange(len(order)) - shard_offsets[shards[order]]
    references = (positions * _SHARDS + shards)[dict_encoded.indices.to_numpy()]
    # Include a content hash in the join key so a block never gets ids computed for other words.
    block_key = f"{block_name} {xxhash.xxh3_64_hexdigest(b''.join(word_lists))}"
    return pa.record_batch(
        {
            "address": [
                *(f"{table_name} {shard}" for shard in range(_SHARDS)),
                block_key,
            ],
            "block": [block_key] * (_SHARDS + 1),
            "shard": pa.array([*range(_SHARDS), None], pa.int32()),
            "content": [*map(zstandard.compress, word_lists), _compress(references)],
            "offsets": [*[None] * _SHARDS, _compress(offsets)],
            "carried": pa.ListArray.from_arrays(
                [0] * (_SHARDS + 1) + [len(batch)], batch["carried"]
            ),
        }
    )


def _encode_shard(
    model: SentencePieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each word list as token ids, caching the result for each distinct word."""
    cache: dict[bytes, bytes] = {}
    for messages in (batch.filter(batch["shard"].is_valid()) for batch in batches):
        encoded_lists = []
        for payload in messages["content"].to_pylist():
            words = zstandard.decompress(payload).split(_WORD_END)[:-1]
            uncached_words = [word for word in words if word not in cache]
            for word, ids in zip(uncached_words, model.segment(uncached_words)):
                cache[word] = pack(f"<{len(ids) + 1}i", *ids, _IDS_END)
            encoded_lists.append(
                _compress(np.frombuffer(b"".join(map(cache.get, words)), "<i4"))
            )
        yield messages.select(["block", "shard"]).append_column(
            "ids", pa.array(encoded_lists, pa.binary())
        )


def _reassemble_token_ids(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Resolve a block's word references and yield its texts' token ids in small batches."""
    if not block["shards"][0].is_valid:
        raise RuntimeError(
            "a repeated task read other texts; write them to a table first"
        )
    ids_by_shard = [_decompress(ids) for ids in block["shards"][0].as_py()]
    shard_offsets = lengths_to_offsets(
        [np.count_nonzero(ids == _IDS_END) for ids in ids_by_shard]
    )
    flat_ids = np.concatenate(ids_by_shard)
    lengths = np.diff(np.flatnonzero(flat_ids == _IDS_END), prepend=-1) - 1
    ids_by_word = to_list_array(
        flat_ids[flat_ids != _IDS_END], lengths_to_offsets(lengths)
    )

    references, offsets = (
        _decompress(block[name][0].as_py()) for name in ("content", "offsets")
    )
    passthrough = block["carried"].flatten()
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // _WORDS_PER_BATCH, prepend=-1))
    for start, end in pairwise([*batch_starts, len(passthrough)]):
        positions, shards = np.divmod(
            references[offsets[start] : offsets[end]], _SHARDS
        )
        ordered_ids = ids_by_word.take(shard_offsets[shards] + positions)
        token_offsets = ordered_ids.offsets.to_numpy()[
            offsets[start : end + 1] - offsets[start]
        ]
        ids = pa.ListArray.from_arrays(token_offsets, ordered_ids.values)
        yield pa.record_batch({"carried": passthrough[start:end], "ids": ids})


def _compress(values: np.ndarray) -> bytes:
    """Compress integers >= -1, split into byte planes because the high bytes are mostly zero."""
    shifted = (values + 1).astype("<i4")
    return zstandard.compress(shifted.view(np.uint8).reshape(-1, 4).T.tobytes())


def _decompress(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return byte_planes.T.ravel().view("<i4") - 1
