from types import SimpleNamespace

import pytest

from recordloom.session import CHECKPOINT_SETTING, create_scratch_folder
from recordloom.sources.landing import (
    read_landing_csv,
    read_landing_files,
    read_landing_lines,
)
from recordloom.sources.store import Store
from recordloom.sources.tables import build_range_predicates, read_table, stream_table
from recordloom.sources.templates import read_template, schema_from_paths
from recordloom.sources.topics import kafka_options
from tests.tables import make_landing_file_rows, read_sample_rows, collect_sorted_tuples


def test_reads_multiline_csv_records(spark, source):
    text = '\r\na,b\r\n"x, ""y""\nz",\r\n\r\n 1 ,""\n5" nail,c\\\nshort'
    source_dir = source(
        landing_files=make_landing_file_rows("k", {"f": text, "g": None, "h": ""})
    )
    assert collect_sorted_tuples(
        read_landing_csv(spark, source_dir, "k", ["a", "b"]), "line_nbr", "a", "b"
    ) == [
        (2, 'x, "y"\nz', None),
        (3, " 1 ", None),
        (4, '5" nail', "c\\"),
        (5, "short", None),
    ]


def test_reads_large_csv_in_splits_and_replaces_invalid_utf8(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    block = b'"x\r\n\n""y""\nz,","\n"\r\n5" nail,caf\xe9\n\n'
    (tmp_path / "feeds" / "k").mkdir(parents=True)
    (tmp_path / "feeds" / "k" / "f").write_bytes(b"a,b\n" + block * 200)
    records = collect_sorted_tuples(
        read_landing_csv(session, f"files:{tmp_path}", "k", ["a", "b"]),
        "line_nbr",
        "a",
        "b",
    )
    expected = [('x\r\n\n"y"\nz,', "\n"), ('5" nail', "caf\ufffd")] * 200
    assert records == [
        (line_number, *record) for line_number, record in enumerate(expected, start=2)
    ]


def test_reads_directory_as_landing_table(spark, tmp_path):
    root = tmp_path / "lan ding+é"
    contents = {
        "feeds/sku_rank/1.csv": b"a\r\n\nb",
        "customers/Café 100%/x_notes.md": "é".encode(),
        "customers/Café 100%/scan+1.pdf": b"\xff\xfe",
        "customers/Oak/notes.md": b"n",
        "archives/2020/c.xml": b"<a/>",
    }
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    assert collect_sorted_tuples(
        read_landing_files(spark, f"files:{root}"),
        "file_path",
        "file_kind",
        "file_text",
    ) == [
        ("archives/2020/c.xml", "archive", "<a/>"),
        ("customers/Café 100%/scan+1.pdf", "other", None),
        ("customers/Café 100%/x_notes.md", "notes", "é"),
        ("customers/Oak/notes.md", "notes", "n"),
        ("feeds/sku_rank/1.csv", "sku_rank", "a\r\n\nb"),
    ]
    lines_df = read_landing_lines(spark, f"files:{root}", "sku_rank")
    assert collect_sorted_tuples(lines_df, "line_nbr", "line") == [(1, "a"), (2, "b")]


def test_reads_large_file_in_splits_and_numbers_lines_in_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "feeds" / "policy").mkdir(parents=True)
    (tmp_path / "feeds" / "policy" / "f").write_text(
        "\n\n".join(map(str, range(1, 3000)))
    )
    lines_df = read_landing_lines(session, f"files:{tmp_path}", "policy")
    assert collect_sorted_tuples(lines_df, "line_nbr", "line") == [
        (n, str(n)) for n in range(1, 3000)
    ]


def test_chained_source_reads_store_and_falls_back_to_next_source(spark, tiny, output):
    Store(spark, output).replace("claims", spark.range(2))
    chained_source = f"store:{output}|{tiny}"
    assert read_table(spark, chained_source, "claims").count() == 2
    assert read_table(spark, chained_source, "members").count() == len(
        read_sample_rows("members")
    )


def test_catalog_tables_support_batch_and_streaming_reads(spark):
    spark.range(3).selectExpr("id", "'x' AS other").write.saveAsTable("default.counted")
    assert read_table(spark, "catalog:default", "counted").count() == 3
    stream_df = stream_table(spark, "catalog:default", "counted", "id bigint")
    assert stream_df.isStreaming and stream_df.columns == ["id"]


def test_schema_from_paths_nests_fields_and_skips_control_lines():
    properties = [
        ("p.id", "String"),
        ("p.CONTROL", "x"),
        ("other.id", "string"),
        ("p.parts(6).limits().value", "Double"),
        ("p.parts(6).open", "boolean"),
        ("p.owner.born", "date"),
        ("p.tags()", "text"),
    ]
    assert schema_from_paths(properties, "p").simpleString() == (
        "struct<id:string,parts:array<struct<limits:array<struct<value:double>>,open:boolean>>,"
        "owner:struct<born:date>,tags:array<string>>"
    )
    with pytest.raises(ValueError, match="unknown type"):
        schema_from_paths([("p.id", "blob")], "p")


def test_duplicate_template_path_keeps_first_position_and_last_type(spark, source):
    template_files = {
        "a.csv": "property,type\np.size,string\nq.other,blob\n,text\np.name,text",
        "b.csv": "property,type\np.open,boolean\n"
        + "p.size,blob\n" * 50
        + "p.size,double",
    }
    schema = read_template(
        spark,
        source(landing_files=make_landing_file_rows("template", template_files)),
        "p",
    )
    assert schema.simpleString() == "struct<size:double,name:string,open:boolean>"


def test_parses_kafka_url_into_connector_options():
    assert kafka_options("kafka://a.example:9092,b.example:9092/sent", "subscribe") == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "sent",
    }


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_folder(spark)
    second_dir = create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


@pytest.mark.parametrize("column", ["id", "birth_date", "modified_at"])
def test_range_predicates_match_each_row_exactly_once(spark, tiny, column):
    members_df = read_table(spark, tiny, "members")
    values = sorted(
        row[column] for row in read_sample_rows("members") if row[column] is not None
    )
    df = members_df.select(column).union(members_df.selectExpr("NULL").limit(1))
    predicates = build_range_predicates(column, values[1], values[-2], 4)
    match_count_expr = " + ".join(f"if({predicate}, 1, 0)" for predicate in predicates)
    assert len(predicates) == 4 and collect_sorted_tuples(
        df.selectExpr(f"{match_count_expr} AS met").distinct()
    ) == [(1,)]
