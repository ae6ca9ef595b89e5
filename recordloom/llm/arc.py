"""Convert crawls in the legacy ARC format (versions 1 and 2) to WARC records."""

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    overlay,
    regexp_replace,
    rpad,
    sha1,
    substring,
    translate,
    when,
)

from recordloom.llm.archive_files import decode_header_line, parse_files, read_block

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types.
_URL = r"(?P<url>[A-Za-z][\w+.-]*:.*?)"
_COMMON_FIELDS = _URL + r" (?P<ip_address>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_V2_FIELDS = (
    r"(?P<result_code>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_LENGTH = r"(?P<length>\d{1,18})"
_HEADER_PATTERNS = {
    1: re.compile(f"{_COMMON_FIELDS} {_LENGTH}", re.ASCII),
    2: re.compile(f"{_COMMON_FIELDS} {_V2_FIELDS} {_LENGTH}", re.ASCII),
}
_RECORD_SCHEMA = (
    "arc_version int, url string, ip_address string, date string, content_type string, "
    "result_code string, checksum string, location string, file_offset long, file_date string"
)
_VERSION_BLOCK = "filedesc:"


def read_arc(files: DataFrame) -> DataFrame:
    """Parse the `content` of plain or gzipped ARC files into one row per record.

    A version block sets the header format of subsequent records, which inherit its offset and date
    as `file_offset` and `file_date`. Records of any size are delimited by their declared lengths,
    so payload content is never mistaken for a header.

    Nothing is dropped silently: a record cut off by the end of its file has `problem` set to
    "truncated", and each run of unparseable lines produces one "malformed header" row, after which
    parsing resumes. Null files, empty files and empty input produce no rows. Duplicate files are
    each parsed, and columns not produced by `read_archive_files` are ignored.
    """
    return parse_files(files, _parse_arc_records, _RECORD_SCHEMA)


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Convert ARC records to WARC records with the schema that `write_warc` expects.

    Record IDs are name-based UUIDs of the file path and offset, so they are stable across reruns.
    A version block becomes a `warcinfo` record that subsequent records reference. HTTP and DNS
    responses become `response` records, and everything else becomes `resource`. `payload_digest`
    is a hex-encoded SHA-1.

    A record with an invalid date falls back to its version block's date, so its content is not
    lost. Rows with no header or no usable date have a null `record_id`. All of these cases are
    reported in `problem`. Duplicate rows produce identical records, other columns are ignored, and
    empty input produces empty output.
    """
    url = col("url")
    is_http = length("http_headers") > 0
    date = coalesce(_to_warc_date("date"), _to_warc_date("file_date"))
    has_date = date.isNotNull()
    has_invalid_date = _to_warc_date("date").isNull() & url.isNotNull()
    has_warcinfo = (col("offset") > col("file_offset")) & _to_warc_date(
        "file_date"
    ).isNotNull()
    record_type = (
        when(url.startswith(_VERSION_BLOCK), "warcinfo")
        .when(is_http | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    content_type = (
        when(is_http, "application/http; msgtype=response")
        .when(col("content_type").contains("/"), col("content_type"))
        .otherwise("application/octet-stream")
    )
    return arc_records.select(
        when(has_date, _record_id("offset")).alias("record_id"),
        when(has_warcinfo, _record_id("file_offset")).alias("warcinfo_id"),
        when(has_date, record_type).alias("record_type"),
        date.alias("date"),
        when(record_type != "warcinfo", regexp_replace(url, " ", "%20")).alias(
            "target_uri"
        ),
        expr("if(ip_address IN ('-', '0.0.0.0'), NULL, ip_address) AS ip_address"),
        content_type.alias("content_type"),
        sha1("payload").alias("payload_digest"),
        when(col("problem") == "truncated", "unspecified").alias("truncated"),
        "http_headers",
        "payload",
        coalesce(when(has_invalid_date, "impossible date"), "problem").alias("problem"),
    )


def _parse_arc_records(stream: BinaryIO, declared: list) -> Iterator[dict]:
    version, file_metadata = declared[-1] if declared else (None, {})
    offset, resyncing = stream.tell(), False
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        text = decode_header_line(line)
        is_version_block = text.startswith(_VERSION_BLOCK)
        layouts = (2, 1) if is_version_block or version is None else (version,)
        matches = ((v, _HEADER_PATTERNS[v].fullmatch(text)) for v in layouts)
        layout, header = next(
            (candidate for candidate in matches if candidate[1]), (None, None)
        )
        if header:
            block = read_block(
                stream, int(header["length"]), text[:4].lower() == "http"
            )
            offset += int(header["length"])
            if is_version_block:
                version = layout = {b"1 ": 1, b"2 ": 2}.get(
                    block["payload"][:2], layout
                )
                file_metadata = {"file_offset": start, "file_date": header["date"]}
                declared.append((version, file_metadata))
            yield {
                "offset": start,
                "arc_version": layout,
                **file_metadata,
                **header.groupdict(),
                **block,
            }
            resyncing = False
        elif text and not resyncing:
            yield {"offset": start, "problem": "malformed header"}
            resyncing = True


def _to_warc_date(date_col: str) -> Column:
    """Format ARC dates as ISO 8601 with second precision. Invalid dates become null."""
    pattern = r"(....)(..)(..)(..)(..)(..)"
    iso_date = regexp_replace(rpad(date_col, 14, "0"), pattern, "$1-$2-$3T$4:$5:$6")
    return when(
        iso_date.try_cast("timestamp_ntz").isNotNull(), concat(iso_date, lit("Z"))
    )


def _record_id(offset_col: str) -> Column:
    """Build a version 5 UUID in the URL namespace (RFC 4122) from `path` and `offset_col`."""
    name = concat_ws("#", "path", offset_col)
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_hex = overlay(overlay(digest, lit("5"), 13), variant, 17)
    pattern = "(.{8})(.{4})(.{4})(.{4})(.{12}).*"
    return regexp_replace(uuid_hex, pattern, "<urn:uuid:$1-$2-$3-$4-$5>")
