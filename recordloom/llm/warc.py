"""Reading, writing and payload deduplication for WARC 1.1 archives."""

import base64
import gzip
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnull,
    length,
    lit,
    lpad,
    max_by,
    regexp_replace,
    struct,
    substring,
    translate,
    when,
)

from recordloom.llm.archive_files import decode_header_line, parse_files, read_block
from recordloom.llm.batches import limit_arrow_batch_size
from recordloom.llm.carrying import (
    PassthroughColumns,
    join_results,
    pack_passthrough,
    unpack_passthrough,
)
from recordloom.operators.execution import materialize
from recordloom.operators.joins import join_dimension
from recordloom.sources.filesystem import Folder

# Maps each record column to its WARC header field.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COLUMNS = (*FIELDS, "http_headers", "payload", "problem")
_DIGESTS = ("payload_digest", "block_digest")
_CONCURRENT_RENAMES = 16
_BASE32_SHA1 = re.compile("sha1:([A-Z2-7]{32})")


def mark_revisits(
    records: DataFrame, *, min_bytes: int = 1000, preference: Column | None = None
) -> DataFrame:
    """Deduplicate response payloads of at least `min_bytes` by converting duplicates to revisits.

    The response with the highest `preference` (the date by default) is kept as the original, with
    ties broken by the highest id. A revisit keeps its HTTP headers and payload digest, drops the
    payload, and references the original. Truncated records are unchanged. Originals are selected by
    partial aggregation over digests, and hot digests are salted in the join. `records` is read
    twice.

    Records with a null type, id, payload or digest are unchanged. Duplicate rows share an id, so
    either all or none of them become revisits. Only WARC record columns are returned, and empty
    input produces empty output.
    """
    is_full_response = (col("record_type") == "response") & isnull("truncated")
    dedup_key = when(
        is_full_response & (length("payload") >= min_bytes), col("payload_digest")
    )
    rank = col("date") if preference is None else preference
    original = struct(rank.alias("rank"), "record_id", "target_uri", "date").alias(
        "original"
    )
    # Ineligible records use their id as the join key, which matches nothing and avoids skew.
    join_key = coalesce(dedup_key, "record_id").alias("shared")

    index = materialize(records.select(join_key, original))
    aggregates = F.max("original").alias("original"), count("*").alias("copies")
    groups = index.groupBy("shared").agg(*aggregates)
    originals = groups.filter("copies > 1").drop("copies")
    keyed = records.select(
        *[name for name in records.columns if name in _COLUMNS], join_key
    )
    joined = join_results(
        keyed, originals, "shared", spread_by="record_id", sample_from=index
    )

    is_revisit = col("original.record_id") != col("record_id")
    updates = {
        "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
        "payload": when(is_revisit, b"").otherwise(col("payload")),
        "profile": when(is_revisit, REVISIT_PROFILE),
        "refers_to": when(is_revisit, col("original.record_id")),
        "refers_to_uri": when(is_revisit, col("original.target_uri")),
        "refers_to_date": when(is_revisit, col("original.date")),
    }
    return joined.withColumns(updates).drop("shared", "original")


def write_warc(
    records: DataFrame,
    folder: str,
    *,
    compression_level: int = 1,
    records_per_file: int = 50_000,
) -> None:
    """Write each partition to a new folder as `.warc.gz` files, with one gzip member per record.

    Rows without a `record_id` are skipped, as are null fields and columns that map to no WARC
    field. Duplicate rows are preserved, and empty input produces an empty archive. Files are
    committed by Spark's own writer, so any file system is supported and task retries leave no
    duplicates.
    """

    @arrow_udf("binary")
    def compress_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            members = [
                _gzip_unterminated_member(record, compression_level)
                for record in batch.to_pylist()
            ]
            yield pa.array(members, pa.binary())

    limit_arrow_batch_size(records.sparkSession)
    members = _serialise_records(records).select(
        compress_records("record").cast("string")
    )
    writer = members.write.option("maxRecordsPerFile", records_per_file)
    writer.text(folder, compression="none", lineSep="\0")
    output_folder = Folder(records.sparkSession, folder)
    part_files = output_folder.names("part-*.txt")
    with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                output_folder.rename,
                part_files,
                [n.removesuffix("txt") + "warc.gz" for n in part_files],
            )
        )


def read_warc(files: DataFrame) -> DataFrame:
    """Parse the `content` of plain or gzipped WARC files into one row per record, with its FIELDS.

    SHA-1 digests are returned in hexadecimal. `problem` reports truncated blocks, digest mismatches
    and malformed sections. Null and empty files produce no rows, duplicate files are each parsed,
    and columns not produced by `read_archive_files` are ignored.
    """
    records = parse_files(
        files, _parse_warc_records, ", ".join(f"{name} string" for name in FIELDS)
    )
    expected = col("block_digest")
    is_corrupt = (length(expected) == 40) & (
        expected != F.sha1(concat("http_headers", "payload"))
    )
    return records.withColumn(
        "problem", coalesce("problem", when(is_corrupt, "wrong digest"))
    )


def resolve_revisits(
    records: DataFrame, *, carry: PassthroughColumns = ("record_id",)
) -> DataFrame:
    """Return each record's type and its resolved `payload_bytes` and `payload_digest`.

    Both are computed from the stored bytes rather than read from headers. A revisit takes them from
    the record it references, whose passthrough columns are returned as `original`; all three are
    null if that record is missing from `records`. Payloads are read once and never shuffled, and
    frequently revisited records are salted in the join.

    Null payloads are treated as empty. Duplicate rows are preserved and cause no join fan-out.
    Output columns overwrite passthrough columns of the same name, and empty input produces empty
    output.
    """
    payload = coalesce("payload", lit(b""))
    content = struct(
        length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
    )
    index = materialize(
        pack_passthrough(
            records,
            carry,
            "record_type",
            "record_id",
            "refers_to",
            content.alias("content"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = index.filter(~is_revisit)
    targets = originals.groupBy(col("record_id").alias("refers_to")).agg(
        max_by(struct("content", col("carried").alias("original")), "content").alias(
            "target"
        )
    )
    revisits = join_dimension(
        index.filter(is_revisit), targets, "refers_to", spread_by="record_id"
    )
    resolved = revisits.select("carried", "record_type", "target.*").unionByName(
        originals.select("carried", "record_type", "content"), allowMissingColumns=True
    )
    return unpack_passthrough(resolved, "record_type", "content.*", "original")


def _serialise_records(records: DataFrame) -> DataFrame:
    block = concat(*[coalesce(part, lit(b"")) for part in ("http_headers", "payload")])
    header_columns = [name for name in FIELDS if name in records.columns]
    blocks = records.filter("record_id IS NOT NULL").select(
        *header_columns, block.alias("block")
    )
    blocks = blocks.withColumn("block_digest", F.sha1("block"))

    lines = [lit("WARC/1.1")]
    for name in blocks.drop("block").columns:
        single_line = regexp_replace(name, "[\r\n]", " ")
        value = _format_sha1_digest(col(name)) if name in _DIGESTS else single_line
        lines.append(concat(lit(f"{FIELDS[name]}: "), value))
    lines.append(concat(lit("Content-Length: "), length("block").cast("string")))
    header = concat_ws("\r\n", *lines).cast("binary")
    blank_line = lit(b"\r\n\r\n")
    return blocks.select(
        concat(header, blank_line, "block", blank_line).alias("record")
    )


def _format_sha1_digest(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 to the conventional `sha1:`-prefixed Base32 form (RFC 4648)."""
    groups = [
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in range(1, 41, 10)
    ]
    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return concat(lit("sha1:"), translate(concat(*groups), *alphabets))


def _gzip_unterminated_member(record: bytes, level: int) -> bytes:
    """Gzip a record, omitting the final zero byte, which the text writer adds as a line separator.

    That byte is the most significant byte of the record's length. If it is non-zero, an empty
    member is appended so that the output still ends in zero.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_warc_records(stream: BinaryIO, _: list) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline():
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        fields = _parse_header_fields(stream) if line.startswith(b"WARC/") else {}
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            record = {name: fields.get(field.lower()) for name, field in FIELDS.items()}
            digests = {
                name: _digest_to_hex(record[name]) for name in _DIGESTS if record[name]
            }
            is_http = fields.get("content-type", "").startswith("application/http")
            block = read_block(stream, int(fields["content-length"]), is_http)
            yield {"offset": offset, **record, **digests, **block}
            is_resyncing = False
        elif not is_resyncing:
            yield {"offset": offset, "problem": "malformed header"}
            is_resyncing = True


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := decode_header_line(stream.readline()):
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _digest_to_hex(digest: str) -> str:
    base32_match = _BASE32_SHA1.fullmatch(digest)
    return (
        base64.b32decode(base32_match[1]).hex()
        if base32_match
        else digest.removeprefix("sha1:")
    )
