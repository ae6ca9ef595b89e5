"""Loading of pretrained tokenizer files and word-level batch encoding of texts."""

import os
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from recordloom.llm.batches import to_list_array, lengths_to_offsets, utf8_bytes

Loaded = TypeVar("Loaded")
BatchEncoder = Callable[[list[str]], list[list[int]]]

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_WORDS_PER_STEP = 1 << 21
_WORDS_PER_CALL = 1 << 8
_BYTES_PER_CALL = 1 << 16
_LONG_WORD_BYTES = 1 << 10
_REMEMBERED_BYTES = 48 << 20

# Non-ASCII whitespace. The last two bytes of a character are enough to rule these out.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SPACE_BYTE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:]) for code in _MULTIBYTE_SPACES
]
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Tokenizers whose tokens span words, or that mark the start of a text, encode this differently
# after it is split.
_PROBE_TEXT = (
    "One of the 12 345 cases, isn't it?\n\nIn the end.\nYes!  (é) e.g. x.com 's\n x"
)
_UNSPACED_PROBE_TEXT = "日本語、中文。a/b-c's_1:2（é）"
# Candidate sets of delimiter bytes to split before, from largest to smallest.
_DELIMITER_CANDIDATES = (b" \t\r\n.,", b" \t\r\n", b" ", b"")
# These words have a safe boundary at both ends, so many can be joined with a separator and encoded
# as one text.
_PLAIN_WORD = r"^ [\pL\pN\pP]{1,64}$"
_WORD_SEPARATOR = " ~"
_OTHER, _ALPHANUMERIC, _PUNCTUATION = range(3)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_file(
    spark: SparkSession, path: str, load: Callable[[bytes], Loaded]
) -> Callable[[], Loaded]:
    """Broadcast a tokenizer file and return a function that lazily loads it once per worker.

    The broadcast size equals the file size, regardless of the size of the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_load() -> Loaded:
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = load(cache["content"])
        return cache["loaded"]

    return get_or_load


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "WordEncoder"]:
    """Broadcast a `tokenizers` (.json) or `sentencepiece` (.model) file as a lazy encoder."""
    loaders = {".json": _load_tokenizers_encoder, ".model": _load_sentencepiece_encoder}
    if Path(path).suffix not in loaders:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return broadcast_file(spark, path, loaders[Path(path).suffix])


class WordEncoder:
    """Splits texts at boundaries no token can span, and batch-encodes each distinct word once.

    A safe boundary is before whitespace that follows a visible character, or before a full stop or
    comma that follows an ASCII letter. Segments that are still long, as in scripts without spaces,
    are also split before any punctuation that follows a letter or digit. At load time, a probe text
    determines which of these rules are safe for the tokenizer and its `special` tokens; if none
    are, texts are encoded unsplit. The token ids of recent words are kept in a size-bounded cache.
    """

    def __init__(
        self, encode_batch: BatchEncoder, adds_space: bool, special: Sequence[str] = ()
    ):
        self._encode_batch = encode_batch
        self._adds_space = adds_space
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._classes = np.array(
            [_character_class(code) for code in range(1 << 16)], np.uint8
        )
        probe_text = " ".join(
            [_PROBE_TEXT, *special, _UNSPACED_PROBE_TEXT, _PROBE_TEXT]
        )
        expected_ids, self._divider_ids = encode_batch([probe_text, _WORD_SEPARATOR])

        def split_preserves_ids(long_word_bytes: float) -> bool:
            self._long_word_bytes = long_word_bytes
            words, _ = self.split(pa.array([probe_text]))
            return self._encode_new(words).flatten().to_pylist() == expected_ids

        for delimiters in _DELIMITER_CANDIDATES:
            self._may_cut = np.isin(np.arange(256), list(delimiters))
            if split_preserves_ids(np.inf):
                break
        self._long_word_bytes = _LONG_WORD_BYTES if split_preserves_ids(0) else np.inf

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, with their leading whitespace, and each text's offset into them."""
        if self._adds_space:
            texts = pc.replace_substring_regex(
                texts, r"(?s)^(.)", r" \1", max_replacements=1
            )
        data, text_offsets = utf8_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[text_offsets] = True
        candidates = np.flatnonzero(data[2:-1] < ord("0")) + 2
        prev_byte = data[candidates - 1]
        byte = data[candidates]
        suffix = data[candidates - 2].astype(np.uint16) << 8 | prev_byte
        after_visible = (prev_byte > 0x20) & ~np.isin(suffix, _SPACE_BYTE_SUFFIXES)
        is_safe = self._may_cut[byte] & np.where(
            byte > 0x20, _IS_LETTER[prev_byte], after_visible
        )
        if self._adds_space:
            is_safe &= (data[candidates + 1] > 0x20) & ~is_start[candidates + 1]
        is_start[candidates[is_safe]] = True
        word_offsets = np.flatnonzero(is_start)
        if (
            long_indices := np.flatnonzero(
                np.diff(word_offsets) > self._long_word_bytes
            )
        ).size:
            for start, stop in zip(
                word_offsets[long_indices], word_offsets[long_indices + 1]
            ):
                is_start[start + self._punctuation_cuts(data[start:stop])] = True
            word_offsets = np.flatnonzero(is_start)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
        return words, np.searchsorted(word_offsets, text_offsets)

    def lengths(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word."""
        chunks = [
            ids.value_lengths().take(indices)
            for ids, indices in self._distinct_ids(words)
        ]
        return pa.chunked_array(chunks, pa.int32()).to_numpy()

    def ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        chunks = [ids.take(indices) for ids, indices in self._distinct_ids(words)]
        return pa.chunked_array(chunks, self._known_ids.type).combine_chunks()

    def _punctuation_cuts(self, word: np.ndarray) -> np.ndarray:
        """Return the byte offsets in a word where punctuation follows a letter or digit."""
        code_points = np.frombuffer(word.tobytes().decode().encode("utf-32-le"), "<u4")
        classes = self._classes.take(code_points, mode="clip")
        char_offsets = np.flatnonzero(word & 0xC0 != 0x80)[1:]
        return char_offsets[
            (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _PUNCTUATION)
        ]

    def _distinct_ids(self, words: pa.Array) -> Iterator[tuple[pa.ListArray, pa.Array]]:
        """Yield, per chunk, the token ids of its distinct words and each word's index into them."""
        for start in range(0, len(words), _WORDS_PER_STEP):
            dict_encoded = words.slice(start, _WORDS_PER_STEP).dictionary_encode()
            distinct = dict_encoded.dictionary
            matches = (
                pc.index_in(self._known, value_set=distinct).fill_null(-1).to_numpy()
            )
            cache_indices = np.full(len(distinct), -1)
            cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
            uncached = distinct.filter(cache_indices < 0)
            cache_indices[cache_indices < 0] = len(self._known) + np.arange(
                len(uncached)
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._encode_new(uncached)]
            )
            self._known = pa.concat_arrays([self._known, uncached])
            ids = self._known_ids.take(cache_indices)
            if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
                self._known, self._known_ids = distinct, ids
            yield ids, dict_encoded.indices

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        if not (
            is_plain.any() and self._may_cut[ord(" ")] and len(self._divider_ids) == 1
        ):
            return self._encode_each(words)
        encoded = self._encode_joined(words.filter(is_plain)), self._encode_each(
            words.filter(~is_plain)
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode words joined by a separator to avoid the library's per-text overhead.

        Falls back to encoding them individually if any word's tokens include the separator id.
        """
        chunks = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            texts = words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            [ids] = self._encode_batch([_WORD_SEPARATOR.join(texts) + _WORD_SEPARATOR])
            chunks.append(np.array(ids, np.int32))
        ids = np.concatenate(chunks)
        sep_indices = np.flatnonzero(ids == self._divider_ids[0])
        if len(sep_indices) != len(words):
            return self._encode_each(words)
        return to_list_array(
            np.delete(ids, sep_indices),
            lengths_to_offsets(np.diff(sep_indices, prepend=-1) - 1),
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        weights = (
            pc.binary_length(words).to_numpy() + _BYTES_PER_CALL // _WORDS_PER_CALL
        )
        batch_starts = np.flatnonzero(
            np.diff(weights.cumsum() // _BYTES_PER_CALL, prepend=-1)
        )
        chunks = []
        for start, stop in pairwise([*batch_starts, len(words)]):
            encoded = self._encode_batch(
                words[start:stop].to_numpy(zero_copy_only=False).tolist()
            )
            ids = np.fromiter(chain.from_iterable(encoded), np.int32)
            chunks.append(
                to_list_array(ids, lengths_to_offsets(list(map(len, encoded))))
            )
        return pa.chunked_array(chunks, self._known_ids.type).combine_chunks()


def _character_class(code: int) -> int:
    """Classify a code point as alphanumeric, punctuation or other.

    Libraries use different Unicode versions, so Unicode 3.2 and the current version must agree.
    """
    categories = {
        ucd.category(chr(code))[0] for ucd in (unicodedata, unicodedata.ucd_3_2_0)
    }
    return (
        _ALPHANUMERIC
        if categories <= set("LN")
        else _PUNCTUATION if categories == {"P"} else _OTHER
    )


def _load_tokenizers_encoder(content: bytes) -> WordEncoder:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return WordEncoder(encode_batch, adds_space=False, special=special_tokens)


def _load_sentencepiece_encoder(content: bytes) -> WordEncoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    # SentencePiece prepends a space to every text, so strip the word's own leading space.
    def encode_batch(texts: list[str]) -> list[list[int]]:
        return processor.encode(
            [text.removeprefix(" ") for text in texts], num_threads=1
        )

    return WordEncoder(encode_batch, adds_space=True)
