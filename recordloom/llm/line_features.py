"""Language-independent, line-level feature extraction for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordloom.llm.batches import lengths_to_offsets, segment_sums, utf8_bytes

# ASCII character classes. The fraction of a line in each class is a feature.
_CHARACTER_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{}~",
    b"|\t",
)
_KIND_OF_BYTE = np.array(
    [
        sum(n * (b in chars) for n, chars in enumerate(_CHARACTER_KINDS, 1))
        for b in range(256)
    ],
    "u1",
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LineBatch:
    """Line features for a batch of texts. Only `visible` and `all_offsets` include blank lines."""

    features: np.ndarray
    characters: np.ndarray
    offsets: np.ndarray
    visible: np.ndarray
    all_offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineBatch:
    """Split texts on newlines and compute a feature vector for each non-blank line."""
    split = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(split.flatten())
    non_blank = pc.binary_length(trimmed).to_numpy() > 0
    all_offsets = lengths_to_offsets(split.value_lengths().to_numpy())
    lines = trimmed.filter(non_blank)
    doc_indices = split.value_parent_indices().to_numpy()[non_blank]
    char_counts = pc.utf8_length(lines).to_numpy()

    data, byte_offsets = utf8_bytes(lines)
    char_classes = _KIND_OF_BYTE[data]
    class_positions = [
        np.flatnonzero(char_classes == n) for n, _ in enumerate(_CHARACTER_KINDS, 1)
    ]
    class_ratios = [
        np.diff(np.searchsorted(pos, byte_offsets)) / char_counts
        for pos in class_positions
    ]
    features = [
        np.log(char_counts),
        *np.sqrt(class_ratios),
        char_classes[byte_offsets[:-1]] == 1,
        np.isin(data[byte_offsets[1:] - 1], list(b'.?"')),
        _is_duplicate_row(doc_indices, lines.dictionary_encode().indices.to_numpy()),
        *_word_features(lines, doc_indices, char_counts),
    ]
    offsets = lengths_to_offsets(segment_sums(non_blank, all_offsets))
    return LineBatch(
        np.stack(features, 1, dtype="f4"), char_counts, offsets, non_blank, all_offsets
    )


def with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, their presence flags, and a bias term."""
    is_boundary = np.zeros(len(features) + 1, bool)
    is_boundary[offsets] = True
    has_prev = ~is_boundary[:-1, None]
    has_next = ~is_boundary[1:, None]
    lag = np.roll(features, 1, 0) * has_prev
    lead = np.roll(features, -1, 0) * has_next
    return np.hstack([features, lag, lead, has_prev, has_next, np.ones_like(has_prev)])


def _word_features(
    lines: pa.Array, doc_indices: np.ndarray, char_counts: np.ndarray
) -> list:
    """Compute log mean word length and the short-word, repeated-word and repeated-bigram ratios."""
    split = pc.ascii_split_whitespace(lines)
    words = split.flatten()
    counts = split.value_lengths().to_numpy()
    offsets = lengths_to_offsets(counts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    prev_word_ids = np.roll(word_ids, 1)
    prev_word_ids[offsets[:-1]] = -1
    flags = [
        pc.binary_length(words).to_numpy() <= 3,
        word_ids == prev_word_ids,
        _is_duplicate_row(np.repeat(doc_indices, counts), prev_word_ids, word_ids),
    ]
    return [
        np.log(char_counts / counts),
        *(segment_sums(flag, offsets) / counts for flag in flags),
    ]


def _is_duplicate_row(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that duplicate an earlier row across the integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return is_duplicate
