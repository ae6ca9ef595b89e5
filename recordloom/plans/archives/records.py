"""Split archive files into XML records and extract their field values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    explode,
    expr,
    get,
    inline,
    instr,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    size,
    split,
    substr,
    try_validate_utf8,
    when,
)

from recordloom.catalog import job
from recordloom.functions import parsing, xml
from recordloom.operators.execution import (
    materialize,
    repartition_small_input,
    union_all,
    with_column_evaluated_once,
)
from recordloom.operators.ordering import with_running_sums
from recordloom.sources.landing import (
    FOLDER_SOURCE_PREFIX,
    CHUNK_ORDER,
    read_folder_chunks,
    read_landing_files,
)
from recordloom.sources.store import Store

RECORD_KEY = ("file_path", "record_nbr")
IMPORT_VERSION = "1.0"

RECORD_START = "<ar:archive"
RECORD_END = "</ar:archive>"
RECORD_PATTERN = f"(?s){RECORD_START}.*?{RECORD_END}"
# Matches the boundary between the XML column and the remaining values of a SQL dump row.
SQL_TAIL_PATTERN = r"'\s*,\s*\d+\s*,\s*'[^']*'"


def read_raw_records(
    spark: SparkSession, source: str, shear: bool = False
) -> DataFrame:
    """Read one row per archive record, with its `record_nbr` and unvalidated `xml`.

    If `shear` is set, truncate each file at the first match of `SQL_TAIL_PATTERN`.
    """
    if source.startswith(FOLDER_SOURCE_PREFIX):
        return _extract_numbered_records(
            read_folder_chunks(spark, source, ["archive"], RECORD_END), shear
        )
    file_text = (
        split("file_text", SQL_TAIL_PATTERN, 2)[0] if shear else col("file_text")
    )
    exploded_xml = posexplode(
        regexp_extract_all(file_text, lit(RECORD_PATTERN), 0)
    ).alias("index", "xml")
    records = read_landing_files(spark, source, "archive").select(
        "file_path", exploded_xml
    )
    return repartition_small_input(
        records.selectExpr("file_path", "index + 1 AS record_nbr", "xml")
    )


def archive_records(spark: SparkSession, source: str, shear: bool = False) -> DataFrame:
    """Parse the output of `read_raw_records` into `elements`, keeping the text as `source_xml`.

    `elements` is null if the record is malformed or not valid UTF-8.
    """
    records = read_raw_records(spark, source, shear)
    parsed = with_column_evaluated_once(
        records, "elements", xml.parse_elements(try_validate_utf8("xml"))
    )
    return parsed.select(
        *RECORD_KEY, make_valid_utf8("xml").alias("source_xml"), "elements"
    )


def read_valid_records(
    spark: SparkSession, source: str, shear: bool = False
) -> DataFrame:
    """Return only the well-formed records from `archive_records`."""
    return archive_records(spark, source, shear).filter("elements IS NOT NULL")


def _extract_numbered_records(chunks: DataFrame, shear: bool) -> DataFrame:
    """Number the records in files split on the closing tag. The last chunk may be unterminated."""
    raw_bytes = col("value").cast("binary")
    # Decode as Latin-1 so character offsets equal byte offsets, even for invalid UTF-8.
    start_pos = instr(decode(raw_bytes, "ISO-8859-1"), RECORD_START)
    running_sums = {
        "record_nbr": (start_pos > 0).cast("int"),
        "bytes_read": length(raw_bytes) + len(RECORD_END),
        "tails": (lit(shear) & col("value").rlike(SQL_TAIL_PATTERN)).cast("int"),
    }
    record_xml = concat(substr(raw_bytes, start_pos).cast("string"), lit(RECORD_END))
    return (
        with_running_sums(chunks, "file_path", CHUNK_ORDER, up_to=running_sums)
        .filter((start_pos > 0) & expr("tails = 0 AND bytes_read <= file_size"))
        .select("file_path", col("record_nbr").cast("int"), record_xml.alias("xml"))
    )


@job
def xml_archive_import(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Parse dump files into `archive_records` and write malformed records to `quarantine`."""
    records = materialize(archive_records(spark, source, shear=True))
    claim = get(F.filter("elements", lambda element: element["name"] == "Claim"), 0)
    summary_cols = {
        "claim_public_id": xml.get_attribute(claim, "public-id"),
        "element_count": size("elements"),
        "version": lit(IMPORT_VERSION),
    }
    written = Store(spark, output).replace_all(
        {
            "archive_records": records.filter("elements IS NOT NULL").withColumns(
                summary_cols
            ),
            "quarantine": records.filter("elements IS NULL").drop("elements"),
        }
    )
    is_valid = isnotnull("element_count").alias("is_valid")
    return union_all(written.values()).select(
        *RECORD_KEY, is_valid, "claim_public_id", "element_count", "source_xml"
    )


@job
def xml_archive_values(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per attribute or text value, with its node path and inferred type.

    As in `xml_archive_import`, each file is truncated where its trailing SQL values begin.
    """
    timestamp = when(col("name") != xml.TEXT_FIELD, parsing.iso_instant("value"))
    return (
        read_valid_records(spark, source, shear=True)
        .select(*RECORD_KEY, explode("elements").alias("element"))
        .select(
            *RECORD_KEY, "element.path", inline(xml.get_element_fields(col("element")))
        )
        .select(
            *RECORD_KEY,
            col("path").alias("node_path"),
            col("name").alias("field_name"),
            col("value").alias("text_value"),
            xml.value_type("name", "value").alias("value_type"),
            timestamp.alias("time_value"),
        )
    )
