"""Order-preserving packing of documents into training sequences that end at natural boundaries."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from recordloom.llm.batches import (
    rebatch_by_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    utf8_bytes,
)
from recordloom.llm.carrying import text_or_empty
from recordloom.llm.vocabularies import WordEncoder, broadcast_encoder
from recordloom.operators.execution import materialize_with_metrics, required_partitions

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
# Cap the shard count to bound the size of the boundary list. Past the cap, shards grow instead.
_MAX_SHARDS = 1 << 16
_SAMPLES_PER_SHARD = 16
_SHARD_BITS = 40


@dataclass(frozen=True)
class SplitPenalties:
    """Costs of splitting within a document, in padding tokens. Splits between documents cost 0."""

    between_sentences: int = 8
    inside_sentence: int = 96
    # A sentence may be split only if its token count exceeds this value or the sequence length.
    long_sentence: int = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 2048,
    penalties: SplitPenalties = SplitPenalties(),
    run_bytes: int = 1 << 22,
    shard_bytes: int = 1 << 24,
) -> DataFrame:
    """Pack the documents, each followed by `end_id`, into sequences of at most `window` tokens.

    Returns one row per document chunk: `doc_id`, the chunk's `start` and `length` within the
    document's `doc_tokens`, its `sequence_id` and `offset` in that sequence, and its token `ids` as
    little-endian unsigned 32-bit integers. Ordering the chunks by sequence and offset reconstructs
    all documents in `doc_id` order. Sequence ids are increasing but not consecutive.

    The texts are shuffled once, range-partitioned by id into shards of about `shard_bytes`. Each
    shard is streamed in batches of `run_bytes`, and each batch is split to minimise padding plus
    `penalties`. The result is independent of the input partitioning.

    A null or empty text encodes to just `end_id`, and a long text spans multiple sequences. Null
    ids sort first. Rows with duplicate ids are all packed, ordered by a hash of their text. Ties
    between splits go to the later position. Columns other than `doc_id` and `text` are ignored,
    regardless of name. Empty input produces no chunks.
    """
    if window < 1:
        raise ValueError("a sequence must hold at least one token")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for batch in rebatch_by_bytes(batches, "text", run_bytes):
            ids, doc_offsets, sentence_offsets = _token_stream(
                get_encoder(), batch["text"], end_id
            )
            splits = find_optimal_splits(
                *find_split_candidates(
                    doc_offsets, sentence_offsets, window, penalties
                ),
                window,
            )
            first_sequence_id = (batch["shard"][0].as_py() << _SHARD_BITS) + n_sequences
            yield _build_chunk_batch(
                batch["doc_id"], ids, doc_offsets, splits, first_sequence_id
            )
            n_sequences += len(splits) - 1

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return _partition_into_sorted_shards(texts, shard_bytes).mapInArrow(
        pack_shard, PIECE_SCHEMA
    )


def find_split_candidates(
    doc_offsets: np.ndarray,
    sentence_offsets: np.ndarray,
    window: int,
    penalties: SplitPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token positions where a split is allowed, starting at 0, and their penalties."""
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_offsets]))
    lengths = np.diff(boundaries)
    too_long = lengths > min(window, penalties.long_sentence)
    mid_sentence_penalty = np.where(too_long, penalties.inside_sentence, -1).astype(
        np.int32
    )
    penalty = np.append(np.repeat(mid_sentence_penalty, lengths), np.int32(0))
    penalty[sentence_offsets] = penalties.between_sentences
    penalty[doc_offsets] = 0
    positions = np.flatnonzero(penalty >= 0)
    return positions, penalty[positions]


def find_optimal_splits(
    positions: np.ndarray, penalty: np.ndarray, window: int
) -> np.ndarray:
    """Return the minimum-cost splits from the first position to the last, at most `window` apart.

    Ending a sequence at j after a split at i costs `cost[i] + window - (j - i) + penalty[j]`. Only
    `cost[i] + i` depends on i, so a monotonic queue of those sums keeps the best i at the front,
    and the dynamic program runs in linear time.
    """
    backpointers = [0]
    queue = deque([(0, 0)])
    for position, split_penalty in zip(positions[1:].tolist(), penalty[1:].tolist()):
        while queue[0][1] < position - window:
            queue.popleft()
        best_cost, prev_split = queue[0]
        backpointers.append(prev_split)
        total_cost = best_cost + window + split_penalty
        while queue and queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position))
    splits = [int(positions[-1])]
    while splits[-1]:
        splits.append(backpointers[positions.searchsorted(splits[-1])])
    return np.array(splits[::-1])


def _partition_into_sorted_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Create one sorted partition per `shard`, salting skewed ids that span several shards."""
    key = coalesce("doc_id", lit(-(1 << 63))).alias("key")
    boundaries = _compute_shard_boundaries(texts.select(key, "text"), shard_bytes)

    @arrow_udf("int")
    def assign_shard(keys: pa.Array, salts: pa.Array) -> pa.Array:
        first, last = (
            np.searchsorted(boundaries, keys.to_numpy(), side)
            for side in ("left", "right")
        )
        return pa.array(
            first + salts.to_numpy() % np.maximum(last - first, 1), pa.int32()
        )

    sharded = texts.withColumn("lot", xxhash64("text")).withColumn(
        "shard", assign_shard(key, "lot")
    )
    return sharded.repartitionById(len(boundaries) + 1, "shard").sortWithinPartitions(
        "doc_id", "lot"
    )


def _compute_shard_boundaries(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    """Compute the shards' upper bounds from a deterministic key sample weighted by byte size.

    Spark's range partitioner balances row counts instead of bytes, and resamples on every run.
    """
    weights = texts.groupBy("key").agg(F.sum(octet_length("text") + 1).alias("bytes"))
    weights, total_bytes = materialize_with_metrics(weights, "coalesce(sum(bytes), 0)")
    n_shards = min(required_partitions(total_bytes, shard_bytes), _MAX_SHARDS)
    if n_shards == 1:
        return np.array([], np.int64)
    step = required_partitions(total_bytes, n_shards * _SAMPLES_PER_SHARD)
    n_samples = expr(f"CAST((bytes + pmod(xxhash64(key), {step})) DIV {step} AS INT)")
    sample = np.sort(
        weights.select(explode(array_repeat("key", n_samples))).toArrow()[0]
    )
    return np.array(
        [part[-1] for part in np.array_split(sample, n_shards)[:-1] if len(part)], int
    )


def _token_stream(
    encoder: WordEncoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's token ids and the token offsets of its document and sentence boundaries."""
    words, word_offsets = encoder.split(texts)
    encoded = encoder.ids(words)
    token_offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())
    ids = np.insert(
        encoded.flatten().to_numpy(), token_offsets[word_offsets[1:]], end_id
    )
    doc_offsets = token_offsets[word_offsets] + np.arange(len(word_offsets))

    data, byte_offsets = utf8_bytes(words)
    starts = byte_offsets[1:-1]
    sentence_starts = 1 + np.flatnonzero(
        np.isin(data[starts - 1], list(b".!?")) | (data[starts] == 0x0A)
    )
    n_end_tokens = np.searchsorted(word_offsets[1:], sentence_starts, "right")
    return ids, doc_offsets, token_offsets[sentence_starts] + n_end_tokens


def _build_chunk_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    chunk_offsets = np.union1d(doc_offsets, splits)
    starts = chunk_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    buffers = [None, pa.py_buffer(4 * chunk_offsets), pa.py_buffer(ids.astype("<u4"))]
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(chunk_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - splits[sequence_indices],
        "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)
