"""Byte-level BPE as a monoid: the encodings of two texts merge into that of their concatenation.

A merge only needs to re-encode a window around the boundary, because of two properties:

* Within one match of the split pattern, a token sequence is the BPE encoding if and only if every
  adjacent token pair is unchanged when re-encoded in isolation (Berglund and van der Merwe, 2023).
* Splitting a text only moves the pattern's match boundaries within three bytes of the split point.

So once the outer four tokens of a re-encoded window are unchanged, every adjacent pair and every
match boundary in the merged sequence comes from an encoding with sufficient context.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from recordloom.llm.batches import limit_arrow_batch_size, map_texts
from recordloom.llm.carrying import (
    DOC_ID,
    PassthroughColumns,
    pack_passthrough,
    unpack_passthrough,
    text_or_empty,
)
from recordloom.llm.vocabularies import broadcast_file

# The published pre-tokenization regex for byte-level vocabularies. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_SIZE = 1024
_WITNESSES = 4
_FIRST_WIDTH = 2 * _WITNESSES
_SLIDING_WIDTH = 256


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    *,
    carry: PassthroughColumns = DOC_ID,
    leaf_size: int = LEAF_SIZE,
    round_trip: bool = False,
) -> DataFrame:
    """Encode `text` into token `ids` using a `.tiktoken` rank file, without special tokens.

    Texts are recursively split at the midpoint into chunks of at most `leaf_size` characters. The
    IDs do not depend on that size, and very long texts or words take near-linear time. Null and
    empty texts produce no IDs. Duplicate rows are each encoded, and empty input produces empty
    output. No shuffle is needed. Results replace passthrough (`carry`) columns of the same name;
    other columns are ignored.

    `round_trip` adds the same column as `decode_ids`, without sending the IDs to Python again.
    """
    get_codec = broadcast_file(
        docs.sparkSession, ranks_path, lambda ranks: TreeCodec(ranks, leaf_size)
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = [
            np.array(get_codec().encode(text), np.int32) for text in texts.to_pylist()
        ]
        decoded = (
            [pa.array(map(get_codec().decode, ids), pa.binary())] if round_trip else []
        )
        return [pa.array(ids, pa.list_(pa.int32())), *decoded]

    result_schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    encoded_df = map_texts(
        pack_passthrough(docs, carry, text_or_empty()), encode, result_schema
    )
    return unpack_passthrough(encoded_df, *encoded_df.drop("carried").columns)


def decode_ids(
    encoded_df: DataFrame, ranks_path: str, *, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Decode token `ids` into the binary column `decoded`, replacing it if it exists.

    The output is binary because a slice of IDs may end mid-character. It is null if `ids` is null
    or contains a null or out-of-vocabulary ID. An empty list decodes to empty bytes. Rows are
    decoded independently, regardless of length or duplicates, and empty input produces empty output.
    """
    spark = encoded_df.sparkSession
    get_codec = broadcast_file(
        spark, ranks_path, lambda ranks: TreeCodec(ranks, leaf_size)
    )

    def decode_row(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return get_codec().decode(ids.values.to_numpy())
        except (KeyError, OverflowError):
            return None

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(decode_row, batch), pa.binary())

    limit_arrow_batch_size(spark)
    return encoded_df.withColumn("decoded", decode("ids"))


class TreeCodec:
    """Encodes and decodes a single text by tree reduction, using a `.tiktoken` rank file."""

    def __init__(self, rank_file: bytes, leaf_size: int = LEAF_SIZE):
        lines = map(bytes.split, rank_file.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._leaves = tiktoken.Encoding(
            "leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._inside_character = {
            n for token, n in ranks.items() if b"\x80" <= token < b"\xc0"
        }
        self._leaf_size = leaf_size

    def encode(self, text: str) -> list[int]:
        """Encode a text by recursively encoding each half and merging the token IDs."""
        if len(text) <= self._leaf_size:
            return self._leaves.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token IDs by recursively decoding each half and concatenating the bytes."""
        if len(ids) <= self._leaf_size:
            return self._leaves.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Merge the encodings of two adjacent texts. Merging is associative, with identity `[]`.

        The re-encoding window doubles until both ends are stable. If a change keeps propagating
        to the right, as in a long run of one letter, the window slides to follow it.
        """
        merged = list(left)
        consumed = 0
        width = _FIRST_WIDTH
        while consumed < len(right):
            start = self._character_edge(merged, len(merged) - width, -1)
            end = self._character_edge(right, consumed + width, 1)
            old_ids = merged[start:] + right[consumed:end]
            new_ids = self._leaves.encode_ordinary(
                self._leaves.decode_bytes(old_ids).decode()
            )
            if start and new_ids[:_WITNESSES] != old_ids[:_WITNESSES]:
                width *= 2
                continue
            merged[start:], consumed = new_ids, end
            if new_ids[-_WITNESSES:] == old_ids[-_WITNESSES:]:
                break
            width = min(2 * width, _SLIDING_WIDTH)
        return merged + right[consumed:]

    def _character_edge(self, ids: list[int], index: int, step: int) -> int:
        """Scan from `index` by `step` to the nearest token boundary that is not mid-character."""
        index = min(max(index, 0), len(ids))
        while 0 < index < len(ids) and ids[index] in self._inside_character:
            index += step
        return index
