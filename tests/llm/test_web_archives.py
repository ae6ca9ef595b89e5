"""Tests for ARC and WARC processing. All crawl data, including corrupt records, is synthetic."""

import base64
import gzip
import random
import uuid
import zlib
from hashlib import sha1

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id, substring_index

from recordloom.llm.arc import read_arc, to_warc_records
from recordloom.llm.archive_files import read_archive_files
from recordloom.llm.warc import mark_revisits, read_warc, resolve_revisits, write_warc
from tests.llm.corpus import with_conflicting_columns
from tests.tables import collect_dicts, create_dataframe, collect_sorted_tuples

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HEADER_LIKE_PAYLOAD = (
    b"\xff\x00\nhttp://fake.test/ 1.1.1.1 19990101000000 text/html 3\nWARC/1.1\r\n\r\n"
)


def record(fields: str, block: bytes) -> bytes:
    return f"{fields} {len(block)}\n".encode("latin-1") + block + b"\n"


def page(name: str, payload: bytes, date: str = "19961104142103") -> bytes:
    return record(f"http://a.test/{name} 192.0.2.1 {date} text/html", HTTP + payload)


ARC_V1_HEADER = record(
    "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
    b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n",
)
ARC_V2_HEADER = record(
    "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
    b"2 0 Test\n",
)


def files(spark, *contents: bytes | None):
    rows = [(f"{n}.arc", content) for n, content in enumerate(contents)]
    return with_conflicting_columns(
        create_dataframe(spark, rows, "path string, content binary").coalesce(2)
    )


def test_splits_arc_v1_and_v2_records_by_declared_length(spark):
    record_with_spaces = record(
        "http://a.test/caf\xe9 au lait - 199611041421 text/html; charset=x", b""
    )
    redirect_record = record(
        "http://b.test/ 192.0.2.2 19970101000000 no-type 302 abc /new 99 two.arc", HTTP
    )
    raw_records = [
        ARC_V1_HEADER,
        page("x", HEADER_LIKE_PAYLOAD),
        record_with_spaces,
        ARC_V2_HEADER,
        redirect_record,
    ]
    uncompressed = b"".join(raw_records)
    compressed = b"".join(map(gzip.compress, raw_records))
    columns = "offset arc_version url content_type result_code location payload problem".split()
    actual = collect_sorted_tuples(
        read_arc(files(spark, uncompressed, compressed)), *columns
    )
    assert actual[::2] == actual[1::2]
    assert [row[0] for row in actual[::2]] == [
        uncompressed.index(raw_record) for raw_record in raw_records
    ]
    assert [row[1:] for row in actual[::2] if row[2].startswith("http")] == [
        (1, "http://a.test/x", "text/html", None, None, HEADER_LIKE_PAYLOAD, None),
        (
            1,
            "http://a.test/café au lait",
            "text/html; charset=x",
            None,
            None,
            b"",
            None,
        ),
        (2, "http://b.test/", "no-type", "302", "/new", b"", None),
    ]


def test_reports_corrupt_records_without_affecting_adjacent_records(spark):
    corrupt_arc = (
        ARC_V1_HEADER
        + b"noise\nmore\n"
        + page("a", b"1", "19961332000000")
        + page("b", b"22")
    )
    truncated_gzip = (
        gzip.compress(page("d", b"4")) + gzip.compress(page("e", b"5"))[:20]
    )
    arc_df = read_arc(
        files(spark, corrupt_arc + page("c", b"333")[:-2], truncated_gzip, None, b"")
    )
    result_df = to_warc_records(arc_df).selectExpr(
        "target_uri", "record_type", "truncated", "problem"
    )
    assert collect_sorted_tuples(result_df) == [
        (None, None, None, "broken compression"),
        (None, None, None, "malformed header"),
        (None, "warcinfo", None, None),
        ("http://a.test/a", "response", None, "impossible date"),
        ("http://a.test/b", "response", None, None),
        ("http://a.test/c", "response", "unspecified", "truncated"),
        ("http://a.test/d", "response", None, None),
    ]


def test_records_reference_their_warcinfo_and_fall_back_to_its_date(spark, tmp_path):
    invalid_date_record = page("a", b"1", "19961332000000")
    v2_record = record(
        "http://b.test/ - 19970101000000 text/html 200 - - 99 two.arc", HTTP + b"2"
    )
    records_df = to_warc_records(
        read_arc(
            files(
                spark,
                ARC_V1_HEADER + invalid_date_record + ARC_V2_HEADER + v2_record,
                invalid_date_record,
            )
        )
    )
    assert collect_sorted_tuples(records_df.filter("record_id IS NULL"), "problem") == [
        ("impossible date",)
    ]

    write_warc(records_df, str(tmp_path / "out"))
    warc_df = read_warc(read_archive_files(spark, str(tmp_path / "out")))
    v1_warcinfo, v1_response, v2_warcinfo, v2_response = collect_dicts(
        warc_df.orderBy("offset")
    )
    assert (v1_response["date"], v1_response["payload"]) == (
        "1996-09-23T14:21:03Z",
        b"1",
    )
    assert (v1_response["warcinfo_id"], v2_response["warcinfo_id"]) == (
        v1_warcinfo["record_id"],
        v2_warcinfo["record_id"],
    )
    assert v1_warcinfo["warcinfo_id"] is v2_warcinfo["warcinfo_id"] is None


def test_resolves_revisits_to_stored_payloads_with_nulls_and_duplicates(unbroadcast):
    rows = [("a", "response", None, b"abc")] * 2 + [("b", "revisit", "a", b"")] * 40
    rows += [
        ("c", "revisit", "gone", b""),
        ("d", "revisit", None, None),
        (None, None, None, None),
    ]
    schema = "record_id string, record_type string, refers_to string, payload binary"
    records_df = with_conflicting_columns(
        create_dataframe(unbroadcast, rows, schema).coalesce(2)
    )
    digest = sha1(b"abc").hexdigest()
    assert collect_sorted_tuples(resolve_revisits(records_df)) == [
        (None, None, 0, sha1().hexdigest(), None),
        *[("a", "response", 3, digest, None)] * 2,
        *[("b", "revisit", 3, digest, {"record_id": "a"})] * 40,
        ("c", "revisit", None, None, None),
        ("d", "revisit", None, None, None),
    ]
    assert resolve_revisits(create_dataframe(unbroadcast, [], schema)).count() == 0


def test_converted_record_matches_expected_warc_bytes(spark, tmp_path):
    def format_digest(data: bytes) -> str:
        return "sha1:" + base64.b32encode(sha1(data).digest()).decode()

    # This timestamp falls in a DST gap in the session time zone, which must not affect conversion.
    arc_bytes = page("a b", b"hello", "20250309023000") + record(
        "ftp://a.test/f - 19961104 no-type", b"f"
    )
    write_warc(
        to_warc_records(read_arc(files(spark, arc_bytes))), str(tmp_path / "out")
    )
    [warc_file] = [
        file for file in tmp_path.glob("out/*.warc.gz") if file.stat().st_size
    ]
    decompressor = zlib.decompressobj(31)
    assert decompressor.decompress(warc_file.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, '0.arc#0').urn}>",
        "WARC-Date: 2025-03-09T02:30:00Z",
        "WARC-Target-URI: http://a.test/a%20b",
        "WARC-IP-Address: 192.0.2.1",
        f"WARC-Payload-Digest: {format_digest(b'hello')}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Block-Digest: {format_digest(HTTP + b'hello')}",
        f"Content-Length: {len(HTTP) + 5}",
        "",
        *(HTTP + b"hello\r\n\r\n").decode().split("\r\n"),
    ]
    assert gzip.decompress(decompressor.unused_data).startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
    )


def test_round_trip_deduplicates_large_payloads_and_preserves_all_records(
    unbroadcast, tmp_path
):
    payloads = {"a": b"x" * 1000, "b": b"x" * 1000, "c": b"x" * 1000, "d": b"y" * 999}
    payloads |= {
        "e": b"y" * 999,
        "f": b"",
        "g": HEADER_LIKE_PAYLOAD,
        "h": b"z" * (17 << 20),
    }
    pages = [
        page(name, body, f"{1990 + (name == 'b')}0101")
        for name, body in payloads.items()
    ]
    for n, content in enumerate(
        [ARC_V1_HEADER + b"".join(pages[:2]), ARC_V1_HEADER + b"".join(pages[2:])]
    ):
        (tmp_path / f"{n}.arc.gz").write_bytes(gzip.compress(content, 1))
    records_df = to_warc_records(
        read_arc(read_archive_files(unbroadcast, str(tmp_path), "*.arc.gz"))
    )
    write_warc(
        mark_revisits(with_conflicting_columns(records_df)), str(tmp_path / "out")
    )

    warc_rows = collect_dicts(
        read_warc(read_archive_files(unbroadcast, str(tmp_path / "out")))
    )
    assert (
        len({row["record_id"] for row in warc_rows}) == len(warc_rows) == len(pages) + 2
    )
    rows_by_name = {
        row["target_uri"][-1]: row for row in warc_rows if row["target_uri"]
    }
    for name, row in rows_by_name.items():
        expected = ("response", payloads[name], None)
        if name in "ac":
            expected = ("revisit", b"", rows_by_name["b"]["record_id"])
        assert (row["record_type"], row["payload"], row["refers_to"]) == expected
        assert row["payload_digest"] == sha1(payloads[name]).hexdigest()
        assert (row["http_headers"], row["problem"]) == (HTTP, None)


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (b"WARC/1.0\r\ncontent-length: 2\r\n\r\nab\r\n\r\n", None),
        (b"WARC/1.0\r\nContent-Length: 9\r\n\r\nab", "truncated"),
        (b"WARC/1.0\r\nContent-Length: x\r\n\r\nab", "malformed header"),
        (
            b"WARC/1.0\nWARC-Block-Digest: sha1:%s\nContent-Length: 0\n\n"
            % (b"A" * 32),
            "wrong digest",
        ),
    ],
)
def test_read_warc_reports_corrupt_records(spark, content, problem):
    assert collect_sorted_tuples(read_warc(files(spark, content)), "problem") == [
        (problem,)
    ]


def test_streaming_large_files_matches_whole_file_reads(spark, tmp_path):
    crawl_dir, output_dir = tmp_path / "odd %20 #name", tmp_path / "out"
    crawl_dir.mkdir()
    raw_records = [
        ARC_V1_HEADER,
        *(page(str(n), HEADER_LIKE_PAYLOAD * n) for n in range(40)),
    ]
    (crawl_dir / "plain.arc").write_bytes(b"".join(raw_records))
    (crawl_dir / "cut é.arc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records))[:-30]
    )
    (crawl_dir / "small.arc").write_bytes(ARC_V1_HEADER)
    files_df = read_archive_files(spark, str(crawl_dir), whole_bytes=len(ARC_V1_HEADER))
    assert collect_sorted_tuples(files_df, "streamed", "content") == [
        (False, ARC_V1_HEADER),
        (True, None),
        (True, None),
    ]
    assert collect_sorted_tuples(read_arc(files_df)) == collect_sorted_tuples(
        read_arc(read_archive_files(spark, str(crawl_dir)))
    )

    write_warc(
        to_warc_records(read_arc(files_df)), str(output_dir), records_per_file=10
    )
    warc_df = read_warc(
        read_archive_files(spark, str(output_dir), "*.warc.gz", whole_bytes=0)
    )
    record_counts = [
        count
        for _, count in collect_sorted_tuples(
            warc_df.filter("problem IS NULL").groupBy("path").count()
        )
    ]
    assert (max(record_counts), sum(record_counts)) == (10, 2 * len(raw_records))


def count_tasks_by_file(records_df) -> dict[str, int]:
    partition_ids_df = records_df.select(
        substring_index("path", "/", -1), spark_partition_id()
    )
    return dict(
        collect_sorted_tuples(
            partition_ids_df.toDF("file", "task")
            .groupBy("file")
            .agg(count_distinct("task"))
        )
    )


def test_split_reads_use_multiple_tasks_and_match_whole_file_reads(spark, tmp_path):
    crawl_dir = tmp_path / "crawl"
    output_dir = str(tmp_path / "out")
    rng = random.Random(0)
    crawl_dir.mkdir()
    raw_records = [
        ARC_V1_HEADER,
        *(page(str(n), rng.randbytes(n * 7 % 300)) for n in range(60)),
    ]
    raw_records[20:20] = [page("long", rng.randbytes(9_000)), b"noise\n"]
    (crawl_dir / "plain.arc").write_bytes(b"".join(raw_records))
    (crawl_dir / "members.arc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records))
    )
    whole_read_df = read_arc(read_archive_files(spark, str(crawl_dir)))
    large_files_df = read_archive_files(
        spark, str(crawl_dir), whole_bytes=0, range_bytes=4_000
    )
    split_read_df = read_arc(large_files_df)
    assert collect_sorted_tuples(split_read_df) == collect_sorted_tuples(whole_read_df)
    assert min(count_tasks_by_file(split_read_df).values()) >= 4
    assert read_arc(large_files_df.union(large_files_df)).count() == 4 * len(
        raw_records
    )

    write_warc(to_warc_records(whole_read_df).coalesce(1), output_dir)
    split_read_df = read_warc(
        read_archive_files(spark, output_dir, whole_bytes=0, range_bytes=16_000)
    )
    assert collect_sorted_tuples(split_read_df) == collect_sorted_tuples(
        read_warc(read_archive_files(spark, output_dir))
    )
    assert min(count_tasks_by_file(split_read_df).values()) >= 4


def test_split_reads_match_whole_file_reads_despite_false_boundaries_and_corruption(
    spark, tmp_path
):
    rng = random.Random(1)
    pages = [page(str(n), rng.randbytes(100)) for n in range(20)]
    gzip_members = b"".join(map(gzip.compress, [ARC_V1_HEADER, *pages]))
    uncompressed = b"".join([ARC_V1_HEADER, *pages])
    v2_record = record(
        "http://b.test/ - 19970101000000 text/html 200 - - 99 two.arc", HTTP
    )
    contents = {
        "nested.arc": uncompressed + page("inner", b"".join(pages)) + b"".join(pages),
        "nested.arc.gz": gzip_members
        + gzip.compress(page("inner", gzip_members), 0)
        + gzip_members,
        "joined.arc": uncompressed + ARC_V2_HEADER + v2_record * 60,
        "damaged.arc.gz": gzip_members[:4_000]
        + bytes(9)
        + gzip_members[4_009:]
        + gzip_members,
        "solid.arc.gz": gzip.compress(uncompressed * 2, 0),
        "blocks.arc.gz": b"".join(
            gzip.compress(uncompressed[offset:][:50]) for offset in range(0, 5_000, 50)
        ),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    split_read_df = read_arc(
        read_archive_files(spark, str(tmp_path), whole_bytes=0, range_bytes=3_000)
    )
    assert collect_sorted_tuples(split_read_df) == collect_sorted_tuples(
        read_arc(read_archive_files(spark, str(tmp_path)))
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(
        mark_revisits(to_warc_records(read_arc(files(spark)))), str(tmp_path / "out")
    )
    assert read_warc(read_archive_files(spark, str(tmp_path / "out"))).count() == 0
