"""Find split points in ARC and WARC files and read the byte ranges between them.

Neither format has sync markers, and a payload may itself contain an archive. Split points are
therefore found in two steps. First, a line or gzip member that parses as a header is chosen as a
candidate. It is then verified: parsing from the previous split point must reach a record that
starts exactly at the candidate.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import BinaryIO

import pyarrow as pa

# Parses a stream into records. The list holds metadata declared by earlier records that applies to
# later ones, such as an ARC version block. The parser appends to it.
Parser = Callable[[BinaryIO, list], Iterator[dict]]

_MEMBER_START = re.compile(rb"\x1f\x8b\x08")
_LINE_START = re.compile(rb"(?<=\n)[A-Za-z]")
_BUFFER_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 16
_HEADER_BYTES = 1 << 13


class ArchiveFile:
    """Reader for an open archive file, plain or gzipped.

    Split points (cuts) are positions in the stored file. Offsets refer to the uncompressed data.
    """

    def __init__(self, source: pa.NativeFile, parser: Parser):
        self._source = source
        self._parse = parser
        self.size = source.size()
        self._is_compressed = source.read_at(2, 0) == b"\x1f\x8b"

    def records(self, start: int, stop: int, offset: int) -> Iterator[dict]:
        """Read the records between two verified split points, with `start` at the given `offset`."""
        return self._parsed(
            self._inflated(start, stop), self._declared_before(start), offset
        )

    def guess_cut(self, start: int, stop: int) -> int | None:
        """Return the first candidate split point in `[start, stop)`, or None if there is none."""
        if start == 0 < stop:
            return 0
        marker = _MEMBER_START if self._is_compressed else _LINE_START
        for window_start in range(start, stop, _BUFFER_BYTES):
            width = min(_BUFFER_BYTES, stop - window_start)
            window = self._source.read_at(1 + width + _HEADER_BYTES, window_start - 1)
            for pos in (match.start() for match in marker.finditer(window, 1)):
                if pos <= width and self._begins_record(
                    window[pos : pos + _HEADER_BYTES]
                ):
                    return window_start - 1 + pos
        return None

    def prove_cut(self, start: int, split_point: int) -> int | None:
        """Verify `split_point` and return the uncompressed length from `start`, or None if invalid.

        A split only receives the metadata declared by the file's first record, so any other
        declaration before the split point also invalidates it.
        """
        length, declared = None, self._declared_before(start)

        def read_across_split() -> Iterator[bytes]:
            nonlocal length
            bytes_read = 0
            for chunk in self._inflated(start, split_point):
                bytes_read += len(chunk)
                yield chunk
            length = bytes_read
            yield from self._inflated(split_point, self.size)

        for record in self._parsed(read_across_split(), declared, 0):
            if length is not None and record.get("offset", -1) >= length:
                is_aligned = record["offset"] == length and "payload" in record
                return length if is_aligned and declared == self._opening else None
        return None

    @cached_property
    def _opening(self) -> list:
        declared = []
        next(self._parsed(self._inflated(0, self.size), declared, 0), None)
        return declared

    def _declared_before(self, split_point: int) -> list:
        return list(self._opening) if split_point else []

    def _begins_record(self, data: bytes) -> bool:
        if self._is_compressed:
            try:
                data = zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(
                    data, _HEADER_BYTES
                )
            except zlib.error:
                return False
        record = next(self._parse(io.BytesIO(data), list(self._opening)), {})
        return "payload" in record and record["offset"] == 0

    def _inflated(self, start: int, stop: int) -> Iterator[bytes]:
        raw = io.BufferedReader(
            self._source.get_stream(start, stop - start), _BUFFER_BYTES
        )
        stream = gzip.GzipFile(fileobj=raw, mode="rb") if self._is_compressed else raw
        while chunk := stream.read1(_CHUNK_BYTES):
            yield chunk

    def _parsed(
        self, chunks: Iterator[bytes], declared: list, offset: int
    ) -> Iterator[dict]:
        stream = io.BufferedReader(_ChunkStream(chunks, offset), _CHUNK_BYTES)
        try:
            yield from self._parse(stream, declared)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"problem": "broken compression"}


class _ChunkStream(io.RawIOBase):
    """Readable stream over an iterator of byte chunks, with `tell()` starting at `position`."""

    def __init__(self, chunks: Iterator[bytes], position: int):
        self._chunks = chunks
        self._position = position
        self._rest = b""

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or next(self._chunks, b"")
        size = min(len(chunk), len(buffer))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        self._position += size
        return size
