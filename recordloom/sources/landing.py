"""Readers and record parsers for text files in the landing zone.

Files are rows of `file_path, file_kind, modified_at, file_text`, whether they come from the
`landing_files` table or a folder. *File order* is by path, then by position in the file. Feed
paths start with a timestamp, so the last record in file order is the latest.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    try_validate_utf8,
    unix_micros,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from recordloom.functions.arrays import collect_ordered_list
from recordloom.functions.json import parse_object
from recordloom.functions.times import from_epoch_micros
from recordloom.operators.execution import (
    materialize,
    repartition_small_input,
    with_column_evaluated_once,
)
from recordloom.operators.ordering import (
    number_rows,
    with_preceding_max,
    with_running_sums,
)
from recordloom.operators.ranking import last_per_key
from recordloom.session import configure_session
from recordloom.sources.filesystem import Folder, escape_glob
from recordloom.sources.tables import read_table

FILE_ORDER = ("file_path", "line_nbr")
FOLDER_SOURCE_PREFIX = "files:"
CHUNK_ORDER = ("split_start", "piece_id")

# Path patterns that determine `file_kind` in a landing folder. Files under `feeds/KIND/` get that
# kind, and unmatched files default to `other`.
KIND_BY_PATH = {
    "archive": r"(?i)\A(?!customers/).*\.xml\z",
    "template": r"\Atemplates/[^/]*\.csv\z",
    "notes": r"\Acustomers/[^/]+/(.*/)?(?!\.)[^/]*notes[^/]*\.(md|txt)\z",
}

# CSV options that round-trip every value except empty strings.
LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
# Matches a line ending in an unclosed quoted field, when parsed from outside or just after one.
_OPEN_QUOTE = r'(?:\A|,)"(?:[^"]++|"")*+\z'
_CSV_RECORD = rf"({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r?\n|\z)"

FieldLayout = Mapping[str, Callable[[Column], Column]]


def read_landing_files(spark: SparkSession, source: str, *kinds: str) -> DataFrame:
    """Read landing files of the given kinds, or all files if no kinds are given.

    `source` is a table source containing `landing_files`, or `files:FOLDER` for a folder tree.
    """
    if source.startswith(FOLDER_SOURCE_PREFIX):
        files = read_folder(spark, source.removeprefix(FOLDER_SOURCE_PREFIX))
    else:
        files = read_table(spark, source, "landing_files")
    return files.filter(col("file_kind").isin(*kinds)) if kinds else files


def read_landing_lines(spark: SparkSession, source: str, *kinds: str) -> DataFrame:
    """Read non-empty lines as `file_path`, `file_kind`, `line_nbr` (1-based) and `line`.

    Folder sources are read in splits, so their files can be of any size.
    """
    if not source.startswith(FOLDER_SOURCE_PREFIX):
        return _explode_numbered_lines(
            read_landing_files(spark, source, *kinds), split("file_text", r"\r?\n")
        )
    lines = read_folder_chunks(spark, source, kinds).filter("value != ''")
    numbered = number_rows(lines, "file_path", CHUNK_ORDER, "n")
    return numbered.selectExpr(
        "file_path", "file_kind", "int(n) AS line_nbr", "value AS line"
    )


def read_landing_csv(
    spark: SparkSession, source: str, kind: str, fields: Sequence[str]
) -> DataFrame:
    """Read CSV files with a header into the string columns `fields`; empty values become null.

    Quoted fields may contain commas, doubled quotes and line breaks. Folder sources are read in
    splits, and invalid UTF-8 bytes are replaced with U+FFFD without affecting other data.
    """
    raw_records = regexp_extract_all("file_text", lit(_CSV_RECORD), 1)
    if source.startswith(FOLDER_SOURCE_PREFIX):
        line_groups = _group_multiline_records(
            read_folder_chunks(spark, source, [kind], "\n")
        )
        indexed_records = posexplode(array_remove(raw_records, "")).alias(
            "index", "line"
        )
        exploded = materialize(line_groups.select("file_path", "run", indexed_records))
        numbered = number_rows(exploded, "file_path", ["run", "index"], "n")
        records = numbered.selectExpr("file_path", "int(n) AS line_nbr", "line")
    else:
        records = _explode_numbered_lines(
            read_landing_files(spark, source, kind), raw_records
        )
    schema = ", ".join(f"`{name}` string" for name in fields)
    parsed = from_csv("line", schema, {"escape": '"'})
    return with_column_evaluated_once(
        records.filter("line_nbr > 1"), "record", parsed
    ).select(*FILE_ORDER, "record.*")


def read_folder_chunks(
    spark: SparkSession, source: str, kinds: Sequence[str], separator: str | None = None
) -> DataFrame:
    """Read a folder's files in splits, as chunks delimited by line endings or `separator`.

    Each chunk has its `value` (which may be invalid UTF-8), its position in the `CHUNK_ORDER`
    columns, and its file's path, kind and size.
    """
    options = {"lineSep": separator} if separator else {}
    # The ID increases monotonically within a split, but is only stable once materialized.
    return materialize(
        _scan_folder(
            spark, source.removeprefix(FOLDER_SOURCE_PREFIX), "text", **options
        )
        .filter(col("file_kind").isin(*kinds))
        .withColumn("piece_id", monotonically_increasing_id())
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into the standard file columns plus binary `content`.

    Files are opened only if their text or content is used, and filters on path or kind skip files
    without opening them. `file_text` is null unless a file is valid UTF-8. As with all Spark file
    sources, empty files and names starting with `.` or `_` are not listed.
    """
    return _scan_folder(spark, folder, "binaryFile").select(
        "file_path",
        "file_kind",
        from_epoch_micros(unix_micros("modificationTime")).alias("modified_at"),
        try_validate_utf8(col("content").cast("string")).alias("file_text"),
        "content",
    )


def parse_json_records(lines: DataFrame, schema: str | StructType) -> DataFrame:
    """Parse lines as JSON objects with the given schema, dropping malformed records."""
    parsed = with_column_evaluated_once(lines, "record", parse_object("line", schema))
    return parsed.filter("record IS NOT NULL").select(*FILE_ORDER, "record.*")


def parse_delimited_records(
    lines: DataFrame, layouts: Mapping[str, FieldLayout]
) -> DataFrame:
    """Parse headerless comma-separated lines, adding one typed struct column per file kind.

    A layout maps field names, in order, to parsers that return null for invalid values. The struct
    is null unless the file kind and field count match and every field is valid.
    """
    records = with_column_evaluated_once(lines, "pieces", split("line", ","))
    for kind, layout in layouts.items():
        values = [
            parse(get("pieces", index)).alias(name)
            for index, (name, parse) in enumerate(layout.items())
        ]
        matches_layout = (col("file_kind") == kind) & (size("pieces") == len(layout))
        all_fields_valid = expr(
            " AND ".join(f"`{kind}`.`{name}` IS NOT NULL" for name in layout)
        )
        records = with_column_evaluated_once(
            records, kind, when(matches_layout, struct(*values))
        )
        records = records.withColumn(kind, when(all_fields_valid, col(kind)))
    return records.drop("pieces")


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the last record in file order for each non-null key."""
    return last_per_key(records.filter(col(key).isNotNull()), key, FILE_ORDER).drop(
        *FILE_ORDER
    )


def _scan_folder(
    spark: SparkSession, folder: str, file_format: str, **options: str
) -> DataFrame:
    """Scan recursively, adding relative `file_path`, `file_kind`, `file_size` and `split_start`."""
    root = Folder(spark, folder).qualified_path().rstrip("/")
    absolute_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(absolute_path, lit(len(root) + 2))
    file_kind = coalesce(
        nullif(regexp_extract(relative_path, r"\Afeeds/([^/]+)/", 1), lit("")),
        *[
            when(relative_path.rlike(pattern), kind)
            for kind, pattern in KIND_BY_PATH.items()
        ],
        lit("other"),
    )
    reader = (
        configure_session(spark)
        .read.format(file_format)
        .option("recursiveFileLookup", "true")
    )
    return reader.load(escape_glob(folder), **options).withColumns(
        {
            "file_path": relative_path,
            "file_kind": file_kind,
            "file_size": col("_metadata.file_size"),
            "split_start": col("_metadata.file_block_start"),
        }
    )


def _group_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate each `run` of CSV lines that a quoted field may span into `file_text`.

    The last preceding line with an unescaped quote determines whether a field may still be open.
    """
    text = make_valid_utf8("value")
    has_unescaped_quote = replace(text, lit('""')).contains('"')
    quote_state = when(
        has_unescaped_quote,
        struct(*CHUNK_ORDER, text.rlike(_OPEN_QUOTE).alias("is_open")),
    )
    lines_with_state = materialize(
        with_preceding_max(lines, "file_path", CHUNK_ORDER, quote_state, "before")
    )
    run_start_flag = expr("if(before.is_open, 0, 1)")
    lines_with_run = with_running_sums(
        lines_with_state, "file_path", CHUNK_ORDER, up_to={"run": run_start_flag}
    )
    run_text = array_join(
        collect_ordered_list(concat(text, lit("\n")), CHUNK_ORDER), ""
    )
    return lines_with_run.groupBy("file_path", "run").agg(run_text.alias("file_text"))


def _explode_numbered_lines(files: DataFrame, line_array: Column) -> DataFrame:
    indexed_lines = posexplode(array_remove(line_array, "")).alias("index", "line")
    lines = files.select("file_path", "file_kind", indexed_lines)
    return repartition_small_input(
        lines.selectExpr("file_path", "file_kind", "index + 1 AS line_nbr", "line")
    )
