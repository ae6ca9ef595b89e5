import json
from functools import reduce

import pytest

from recordloom.plans.archives.codes import xml_code_resolution
from recordloom.plans.archives.nested import xml_nested_documents
from recordloom.plans.archives.records import xml_archive_import, xml_archive_values
from recordloom.sources.store import Store
from tests.tables import (
    collect_dicts,
    make_landing_file_rows,
    collect_sorted_tuples,
    when,
)

# Synthetic test records; the second is intentionally malformed.
ARCHIVE_TAG_PREFIX = '<ar:archive xmlns:ar="urn:ar" xmlns:cc="urn:cc"'
FULL_XML = f"""{ARCHIVE_TAG_PREFIX} schema-version="08">
<cc:Claim public-id="c:1" cc:owner="o1" closed="TRUE" at="2020-01-01T23:30:00.5-01:00" n="-1">
 t0 <Note by="t0">a &amp; b</Note>tail<cc:Note> o1 </cc:Note><Note state="t9"/>
</cc:Claim>
<ar:referenced-entity id="o1" display-name="Earlier"/>
<ar:referenced-entity id="o1" type="a.b.User" display-name="Ren" public-id="u:1"><X k="t0"/>
</ar:referenced-entity>
<ar:typekey id="t0" code="open"/><ar:referenced-entity id="t9"/>
</ar:archive>"""
MALFORMED_XML = f"{ARCHIVE_TAG_PREFIX}><Note>this & that</Note></ar:archive>"
MINIMAL_XML = f'{ARCHIVE_TAG_PREFIX} schema-version="{"9" * 20}"><Other/></ar:archive>'
DUMP = f"<?xml version='1.0'?>\n{FULL_XML}{MALFORMED_XML}\n{MINIMAL_XML}', 15, '2008-06-15', NULL);\n{ARCHIVE_TAG_PREFIX}><Claim"


@pytest.fixture
def archives(source):
    return source(
        landing_files=make_landing_file_rows(
            "archive", {"a": DUMP, "empty": "", "unreadable": None}
        )
    )


def test_import_from_directory_quarantines_malformed_records(spark, tmp_path, output):
    (tmp_path / "landing" / "archives").mkdir(parents=True)
    (tmp_path / "landing" / "archives" / "a.xml").write_text(DUMP + MINIMAL_XML)
    imported_df = xml_archive_import(spark, f"files:{tmp_path}/landing", output=output)
    assert collect_sorted_tuples(imported_df.drop("file_path")) == [
        (1, True, "c:1", 10, FULL_XML),
        (2, False, None, None, MALFORMED_XML),
        (3, True, None, 2, MINIMAL_XML),
    ]
    assert collect_sorted_tuples(Store(spark, output).read("quarantine")) == [
        ("archives/a.xml", 2, MALFORMED_XML)
    ]


def test_extracts_values_with_paths_and_types(spark, archives):
    values_df = xml_archive_values(spark, archives).filter(
        "node_path = '' OR node_path LIKE 'Claim%'"
    )
    assert collect_sorted_tuples(values_df.drop("file_path")) == [
        (1, "", "schema_version", "08", "integer", None),
        (1, "Claim[1]", "_text", "t0", "string", None),
        (
            1,
            "Claim[1]",
            "at",
            "2020-01-01T23:30:00.5-01:00",
            "timestamp",
            when("2020-01-02 00:30:00.5"),
        ),
        (1, "Claim[1]", "closed", "TRUE", "boolean", None),
        (1, "Claim[1]", "n", "-1", "string", None),
        (1, "Claim[1]", "owner", "o1", "string", None),
        (1, "Claim[1]", "public_id", "c:1", "string", None),
        (1, "Claim[1]/Note[1]", "_text", "a & b", "string", None),
        (1, "Claim[1]/Note[1]", "by", "t0", "string", None),
        (1, "Claim[1]/Note[2]", "_text", "o1", "string", None),
        (1, "Claim[1]/Note[3]", "state", "t9", "string", None),
        (3, "", "schema_version", "9" * 20, "integer", None),
    ]


def test_ignores_values_after_sql_trailer(spark, source):
    input_dir = source(
        landing_files=make_landing_file_rows(
            "archive", {"a": f"{MINIMAL_XML}', 15, '2008-06-15');{FULL_XML}"}
        )
    )
    assert collect_sorted_tuples(
        xml_archive_values(spark, input_dir), "record_nbr", "node_path"
    ) == [(1, "")]


def test_codes_are_counted_and_resolved(spark, archives):
    assert collect_sorted_tuples(
        xml_code_resolution(spark, archives).drop("file_path", "record_nbr")
    ) == [
        ("o1", 2, True, "Ren|o1", "o1", "User"),
        ("t0", 1, True, "t0", "open", None),
        ("t9", 1, False, "t9", "t9", None),
    ]


SIMPLE = {"original_code": "o1", "type": "User", "display_name": "Ren"}
OPEN_KEY = {"original_code": "t0", "code": "open"}
REPLACEMENTS = {
    "display_name": ("Ren|o1", "t0"),
    "code": ("o1", "open"),
    "simple": (SIMPLE, OPEN_KEY),
    "full": (
        SIMPLE | {"type": "a.b.User", "public_id": "u:1", "ns": "urn:ar"},
        OPEN_KEY | {"ns": "urn:ar"},
    ),
}


@pytest.mark.parametrize("strategy", REPLACEMENTS)
def test_codes_are_replaced_outside_their_definitions(
    spark, archives, output, strategy
):
    xml_code_resolution(spark, archives, output=output, strategy=strategy)
    original, resolved = (
        collect_dicts(Store(spark, output).read(name).filter("record_nbr = 1"))[0]
        for name in ("original_records", "resolved_records")
    )
    _, claim, first_note, second_note, *rest = resolved["elements"]
    actual = [
        claim["attributes"][1]["value"],
        second_note["text"],
        first_note["attributes"][0]["value"],
    ]
    entity, typekey = REPLACEMENTS[strategy]
    assert [json.loads(v) if v.startswith("{") else v for v in actual] == [
        entity,
        entity,
        typekey,
    ]
    assert claim["text"] == "t0" and rest == original["elements"][4:]
    assert (resolved["entity_count"], resolved["typekey_count"]) == (3, 1)
    assert (original["version"], resolved["version"]) == ("1.0", "1.0r")


def test_document_schema_is_inferred_from_all_records(spark, archives, output):
    nested_df = xml_nested_documents(spark, archives, output=output)
    full_doc, minimal_doc = (
        json.loads(text)
        for _, text in collect_sorted_tuples(nested_df, "record_nbr", "document")
    )
    assert full_doc["Claim"] == {
        "_ns": "urn:cc",
        "_text": "t0",
        "at": "2020-01-02 00:30:00.5",
        "closed": True,
        "n": "-1",
        "owner": "o1",
        "public_id": "c:1",
        "Note": [
            {"_ns": None, "_text": "a & b", "by": "t0"},
            {"_ns": "urn:cc", "_text": "o1"},
            {"_ns": None, "state": "t9"},
        ],
    }
    assert [entity["id"] for entity in full_doc["referenced-entity"]] == [
        "o1",
        "o1",
        "t9",
    ]
    assert full_doc["schema_version"] == 8
    assert minimal_doc == {
        "_ns": "urn:ar",
        "schema_version": "9" * 20,
        "Other": {"_ns": None},
    }
    store = Store(spark, output)
    assert dict(store.read("archive_documents").dtypes)["document"] == "variant"
    repeated_tags_df = store.read("archive_shape").filter("repeats")
    assert collect_sorted_tuples(repeated_tags_df, "tags") == [
        ("Claim/Note",),
        ("referenced-entity",),
    ]
    root_df = store.read("archive_shape").filter("tags = ''")
    assert collect_sorted_tuples(root_df, "types.schema_version") == [
        (["integer", "string"],)
    ]


def test_documents_can_be_read_with_a_schema(spark, archives):
    schema = "struct<Claim: struct<at: timestamp_ntz, Note: array<struct<by: string>>>>"
    claims_df = xml_nested_documents(spark, archives, schema=schema).select(
        "document.Claim.*"
    )
    assert collect_sorted_tuples(claims_df.select("at", "Note.by")) == [
        (None, None),
        (when("2020-01-02 00:30:00.5"), ["t0", None, None]),
    ]


def test_documents_support_deep_nesting_many_fields_and_long_arrays(spark, source):
    deep = '<a a="01">' * 200 + "</a>" * 200
    wide = "".join(f'<tag{n} n="{n}"/>' for n in range(10_001))
    long = "".join(f'<b n="{n}"/><c/>' for n in range(12))
    text = "".join(
        f"{ARCHIVE_TAG_PREFIX}>{body}</ar:archive>"
        for body in (deep, wide, long, '<b n="0"/>')
    )
    nested_df = xml_nested_documents(
        spark, source(landing_files=make_landing_file_rows("archive", {"f": text}))
    )
    deep, wide, long, short = (
        json.loads(text) for *_, text, _ in collect_sorted_tuples(nested_df)
    )
    assert reduce(dict.get, "a" * 199, deep) == {
        "_ns": None,
        "a_": 1,
        "a": {"_ns": None, "a": 1},
    }
    assert len(wide) == 10_002 and wide["tag10000"]["n"] == 10_000
    assert [b["n"] for b in long["b"]] == list(range(12)) and short["b"] == long["b"][
        :1
    ]


def test_record_too_deep_for_variant_falls_back_to_json(spark, source, output):
    deep_xml = f"{ARCHIVE_TAG_PREFIX}>{'<a>' * 1_100}core{'</a>' * 1_100}</ar:archive>"
    input_dir = source(
        landing_files=make_landing_file_rows("archive", {"f": deep_xml + MINIMAL_XML})
    )
    actual = collect_sorted_tuples(
        xml_nested_documents(spark, input_dir, output=output)
    )
    expected_json = (
        '{"_ns":"urn:ar"' + ',"a":{"_ns":null' * 1_100 + ',"_text":"core"' + "}" * 1_101
    )
    assert actual[0] == ("f", 1, expected_json, True) and actual[1][3] is False
    stored_df = Store(spark, output).read("archive_documents")
    assert collect_sorted_tuples(stored_df, "record_nbr", "oversized_json") == [
        (1, expected_json),
        (2, None),
    ]


def test_invalid_utf8_in_large_file_quarantines_only_affected_record(
    spark, tmp_path, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    records = [
        f'{ARCHIVE_TAG_PREFIX}><Claim public-id="é{n}"/></ar:archive>'
        for n in range(1, 201)
    ]
    encoded_records = [
        text.encode("latin-1" if n == 77 else "utf-8")
        for n, text in enumerate(records, 1)
    ]
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain" / "a.xml").write_bytes(b"\xff\n".join(encoded_records))
    (tmp_path / "plain" / "b.xml").write_text(f"{MINIMAL_XML}{ARCHIVE_TAG_PREFIX}/>")
    imported_df = xml_archive_import(session, f"files:{tmp_path}/plain", output=output)
    assert collect_sorted_tuples(
        imported_df, "file_path", "record_nbr", "claim_public_id"
    ) == [
        *[("a.xml", n, None if n == 77 else f"é{n}") for n in range(1, 201)],
        ("b.xml", 1, None),
    ]
    corrupt_record = records[76].replace("é", "\ufffd")
    assert collect_sorted_tuples(Store(spark, output).read("quarantine")) == [
        ("a.xml", 77, corrupt_record)
    ]
