"""Customer folder processing: file inventory, meeting note parsing and secret masking."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    char_length,
    col,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from recordloom.catalog import job
from recordloom.functions.arrays import collect_ordered_list
from recordloom.functions.columns import coalesce_zero
from recordloom.functions.text import any_literal_pattern, slashed_date, strip
from recordloom.functions.times import interval
from recordloom.operators.execution import (
    repartition_small_input,
    union_all,
    with_column_evaluated_once,
)
from recordloom.operators.nesting import with_page_numbers
from recordloom.sources.landing import FOLDER_SOURCE_PREFIX, read_landing_files
from recordloom.sources.listing import walk_folder
from recordloom.sources.store import Store

SECTION_SEPARATOR = "#" + "-" * 33
DEFAULT_SUBJECT = "Generic Meeting"
MEETING_TIME = timedelta(hours=11, minutes=59)
MASK = "*" * 7
# Placeholders, not real credentials.
EXAMPLE_SECRETS = ("not-a-real-pass", "dummy.key+01")

_SEPARATOR_LINE = rf"(?dm)^.*{SECTION_SEPARATOR}.*\n?"
_HEADER_LINES = r"(?d)\A(?:# .*\n?){0,3}"


def customer_name() -> Column:
    """Extract the customer name from a `file_path` under `customers/NAME/`."""
    return get(split("file_path", "/"), 1).alias("customer_name")


def visible_files(files: DataFrame) -> DataFrame:
    """Add a `file_name` column and filter out dotfiles."""
    files_with_name = files.withColumn(
        "file_name", substring_index("file_path", "/", -1)
    )
    return files_with_name.filter(~col("file_name").startswith("."))


def split_note_sections(files: DataFrame) -> DataFrame:
    """Split notes into sections on separator lines.

    The subject and date are parsed from up to three `# ` header lines after each separator.
    """
    section_texts = split(replace("file_text", lit("\r\n"), lit("\n")), _SEPARATOR_LINE)
    sections = files.select(
        "file_path", posexplode(section_texts).alias("section_nbr", "text")
    )
    header = when(col("section_nbr") > 0, regexp_extract("text", _HEADER_LINES, 0))
    header_lines = array_remove(split("header", "\n"), "")
    subject = array_join(transform(header_lines, lambda line: strip(line)), " | ")
    dates = array_compact(transform(header_lines, lambda line: slashed_date(line)))
    last_header_date = try_element_at(dates, lit(-1)).cast("timestamp_ntz")
    return (
        with_column_evaluated_once(
            repartition_small_input(sections), "header", header.otherwise("")
        )
        .select(
            "file_path",
            "section_nbr",
            customer_name(),
            when(col("header") == "", DEFAULT_SUBJECT)
            .otherwise(subject)
            .alias("subject"),
            (last_header_date + interval(MEETING_TIME)).alias("note_date"),
            strip(substr("text", char_length("header") + 1)).alias("body"),
        )
        .filter("section_nbr > 0 OR body != ''")
    )


def build_customer_documents(
    sections: DataFrame, files: DataFrame, page_size: int
) -> DataFrame:
    """Build a document of `notes` and `files` per customer, paginated by `page_size` entries."""
    note = struct("file_path", "section_nbr", "subject", "note_date", "body")
    entries = union_all(
        [
            sections.select(
                "customer_name", "file_path", "section_nbr", note.alias("note")
            ),
            visible_files(files).select(customer_name(), "file_path", "file_name"),
        ]
    )
    return (
        with_page_numbers(
            entries, "customer_name", ["file_path", "section_nbr"], page_size
        )
        .groupBy("customer_name", "page_nbr")
        .agg(
            array_compact(collect_ordered_list("note", "page_row")).alias("notes"),
            array_compact(collect_ordered_list("file_name", "page_row")).alias("files"),
        )
    )


@job
def customer_notes_sections(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    page_size: int = 10_000,
) -> DataFrame:
    """Split notes files into dated `meetings`, and group them by customer in `customers`."""
    store = Store(spark, output)
    with store.transaction():
        sections = store.replace(
            "meetings", split_note_sections(read_landing_files(spark, source, "notes"))
        )
        files = read_landing_files(spark, source, "notes", "other")
        store.replace("customers", build_customer_documents(sections, files, page_size))
    return sections


@job
def file_inventory(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write a directory tree's `inventory`: file name, path, depth, size and modification time."""
    if source.startswith(FOLDER_SOURCE_PREFIX):
        files = walk_folder(spark, source.removeprefix(FOLDER_SOURCE_PREFIX))
    else:
        files = read_landing_files(spark, source).withColumn(
            "size_bytes", octet_length("file_text")
        )
    segments = split("file_path", "/")
    depth = size(segments) - 1
    inventory = visible_files(files).select(
        "file_path",
        "file_name",
        array_join(F.slice(segments, 1, depth), "/").alias("folder"),
        segments.alias("path_segments"),
        depth.alias("depth"),
        (col("size_bytes") / 1000).alias("size_kb"),
        "modified_at",
    )
    return Store(spark, output).replace("inventory", inventory)


@job
def notes_secret_masking(
    spark: SparkSession, source: str, *, secrets: Sequence[str] = EXAMPLE_SECRETS
) -> DataFrame:
    """Mask known secrets in customer files before they are shared."""
    pattern = lit(any_literal_pattern(secrets))
    return read_landing_files(spark, source, "notes", "other").select(
        "file_path",
        regexp_replace("file_text", pattern, MASK).alias("masked_text"),
        coalesce_zero(regexp_count("file_text", pattern)).alias("masked_count"),
    )
