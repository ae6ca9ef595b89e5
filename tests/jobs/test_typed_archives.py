"""Tests for typed records from Spark's XML parser, cross-checked against `xml_archive_values`."""

import re
from datetime import datetime

from pyspark.sql.types import DataType

from recordloom.plans.archives.records import (
    read_raw_records,
    xml_archive_import,
    xml_archive_values,
)
from recordloom.plans.archives.typed import typed_records, xml_typed_records
from recordloom.sources.store import Store
from tests.tables import (
    collect_dicts,
    make_landing_file_rows,
    get_physical_plan,
    collect_sorted_tuples,
    when,
)


def archive(*bodies: str) -> list[dict]:
    """Build a landing file with one synthetic XML record per body."""
    records = (f'<ar:archive xmlns:ar="urn:ar">{body}</ar:archive>' for body in bodies)
    return make_landing_file_rows("archive", {"f": "".join(records)})


def flatten_element(node: dict | str, path: tuple = ()) -> dict:
    """Flatten a typed element to `{(path, field): value}`. Assumes leaf tags are capitalised."""
    values = {}
    for name, value in ({"_text": node} if isinstance(node, str) else node).items():
        if isinstance(value, list | dict) or (name[0].isupper() and value):
            for n, child in enumerate(
                value if isinstance(value, list) else [value], start=1
            ):
                values |= flatten_element(child, (*path, f"{name}[{n}]"))
        elif value is not None:
            values["/".join(path), name] = value
    return values


def test_parsers_agree_on_sample_values_and_malformed_records(spark, data_dir, output):
    source_dir = str(data_dir / "sf0.01")
    typed_values = {
        (row["file_path"], row["record_nbr"], *key): value
        for row in collect_dicts(xml_typed_records(spark, source_dir, output=output))
        for key, value in flatten_element(row["record"]).items()
    }
    reference_values = {
        row[:4]: row[4:]
        for row in collect_sorted_tuples(xml_archive_values(spark, source_dir))
    }
    assert typed_values.keys() == reference_values.keys()
    for key, (text, value_type, timestamp) in reference_values.items():
        expected_by_type = {
            "boolean": text.lower() == "true",
            "timestamp": timestamp,
            "string": text,
        }
        assert typed_values[key] in (
            text,
            int(text) if value_type == "integer" else expected_by_type[value_type],
        )
    assert (
        {bool, int, str}
        <= set(map(type, typed_values.values()))
        <= {bool, int, str, datetime}
    )

    malformed = collect_sorted_tuples(
        xml_archive_import(spark, source_dir).where("NOT is_valid"), "source_xml"
    )
    assert (
        collect_sorted_tuples(Store(spark, output).read("quarantine"), "source_xml")
        == malformed
        != []
    )


def test_infers_type_only_when_all_values_conform(spark, source):
    bodies = [
        '<C at="2020-01-01T23:30:00-01:00" is-open="TRUE" n="08" mixed="1"><N>1</N></C>',
        '<C is-open="false" mixed="-1"><N>2</N><N>3</N></C>',
        '<C n="malformed & left out"/>',
    ]
    typed_df = xml_typed_records(spark, source(landing_files=archive(*bodies)))
    assert collect_dicts(typed_df.orderBy("record_nbr").select("record.C.*")) == [
        {
            "at": when("2020-01-02 00:30"),
            "is_open": True,
            "mixed": "1",
            "n_": 8,
            "N": ["1"],
        },
        {"at": None, "is_open": False, "mixed": "-1", "n_": None, "N": ["2", "3"]},
    ]


def test_explicit_schema_quarantines_mismatches_and_avoids_python_udfs(
    spark, source, output
):
    bodies = [
        '<R rate="-1.5" other="x"/><R/>',
        '<R rate="1"/><R rate="high"/>',
        "<R>",
        "<Other/>",
    ]
    source_dir = source(landing_files=archive(*bodies))
    schema = "R array<struct<`@rate`: double>>"
    typed_df = xml_typed_records(spark, source_dir, output=output, schema=schema)
    assert collect_sorted_tuples(typed_df, "record_nbr", "record.R.rate") == [
        (1, [-1.5, None]),
        (4, None),
    ]
    errors = collect_sorted_tuples(
        Store(spark, output).read("quarantine"), "record_nbr", "fault"
    )
    assert errors == [(2, "misfit"), (3, "malformed")]
    parsed_df = typed_records(
        read_raw_records(spark, source_dir), DataType.fromDDL(schema)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(parsed_df))


def test_empty_archive_returns_no_rows(spark, source):
    assert xml_typed_records(spark, source(landing_files=archive())).count() == 0
