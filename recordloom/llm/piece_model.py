"""Executor-side SentencePiece wrapper for pre-tokenizing, encoding and decoding text."""

from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from recordloom.llm.batches import lengths_to_offsets, segment_sums, utf8_bytes

SPACE_MARKER = "▁"

# Later fields in the model protobuf override earlier ones. These bytes encode a normaliser spec
# with an empty character map that neither adds a leading space marker nor removes whitespace.
_IDENTITY_NORMALISER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# SentencePiece needs about 100 bytes of memory per input character in a single call.
_CALL_CHARACTERS = 4_096


class SentencePieceModel:
    """A loaded `.model` file. Words use a plain space instead of the space marker to save bytes."""

    def __init__(self, content: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=content)
        self._segmenter = SentencePieceProcessor(
            model_proto=content + _IDENTITY_NORMALISER_SPEC
        )
        self.size = processor.get_piece_size()
        ids = range(self.size)
        pieces = [processor.id_to_piece(n).replace(SPACE_MARKER, " ") for n in ids]
        is_byte = [processor.is_byte(n) for n in ids]
        self._is_special = np.array(
            [processor.is_control(n) or processor.is_unknown(n) for n in ids]
        )

        text_pieces = [
            piece
            for n, piece in enumerate(pieces)
            if not (is_byte[n] or self._is_special[n])
        ]
        self._characters = {piece for piece in text_pieces if len(piece) == 1}
        self._neighbours = {
            piece[i : i + 2] for piece in text_pieces for i in range(len(piece) - 1)
        }
        self._has_bytes = any(is_byte)
        self._words_stand_alone = not any(
            a != " " and b == " " for a, b in self._neighbours
        )

        piece_bytes = [
            bytes([int(piece[1:-1], 16)]) if is_byte_piece else piece.encode()
            for piece, is_byte_piece in zip(pieces, is_byte)
        ]
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise the texts and split them into words before each run of space markers.

        Returns the words and each text's offset into them. Texts are left unsplit if any piece in
        the vocabulary has a space marker after a non-space character.
        """
        normalised = [
            self._library.normalize(text).replace(SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, text_offsets = utf8_bytes(pa.array(normalised, pa.large_string()))
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._words_stand_alone:
            is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return words, np.searchsorted(word_offsets, text_offsets)

    def segment(self, words: list[bytes]) -> list[list[int]]:
        """Encode each normalised word to token ids."""
        short_words = [word if len(word) <= _CALL_CHARACTERS else b"" for word in words]
        encoded = self._segmenter.encode(
            [word.decode() for word in short_words], num_threads=1
        )
        return [
            ids or self._segment_long(word.decode())
            for word, ids in zip(words, encoded)
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, matching SentencePiece's output.

        The fast path looks up the pieces and concatenates them. Special tokens and invalid UTF-8
        have their own decoding rules, so lists that contain them fall back to SentencePiece.
        """
        flat_ids = ids.flatten().to_numpy()
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < self.size:
            raise ValueError(f"ids must be from 0 to {self.size - 1}")
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        pieces = pa.LargeListArray.from_arrays(offsets, self._spellings.take(flat_ids))
        joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()
        special_counts = segment_sums(self._is_special[flat_ids], offsets)
        texts = [
            self._finish(flat_ids[start:stop], None if n_special else raw_bytes)
            for start, stop, n_special, raw_bytes in zip(
                offsets, offsets[1:], special_counts, joined
            )
        ]
        return pa.array(texts, pa.string())

    def _finish(self, ids: np.ndarray, raw_bytes: bytes | None) -> str:
        """Decode one text, using SentencePiece for leading whitespace and as a fallback."""
        if not len(ids):
            return ""
        if raw_bytes is not None:
            with suppress(UnicodeDecodeError):
                text = raw_bytes.decode()
                stripped = text.lstrip(" ")
                prefix = self._library.decode(
                    ids[: len(text) - len(stripped) + 1].tolist()
                )
                return " " * (len(prefix) - len(prefix.lstrip(" "))) + stripped
        return self._library.decode(ids.tolist())

    def _segment_long(self, word: str) -> list[int]:
        """Encode a long word in chunks, splitting only where no piece can span the boundary."""
        ids, start = [], 0
        while start < len(word):
            stop = start + _CALL_CHARACTERS
            while stop < len(word) and not self._falls_apart(word[stop - 1 : stop + 1]):
                stop += 1
            ids += self._segmenter.encode(word[start:stop])
            start = stop
        return ids

    def _falls_apart(self, pair: str) -> bool:
        # Without byte fallback, consecutive unknown characters merge into a single token.
        return pair not in self._neighbours and (
            self._has_bytes or pair[0] in self._characters
        )
