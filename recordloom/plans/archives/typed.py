"""Parse archive records into typed structs with Spark's native XML parser (no Python workers).

Spark infers only the structure and reads every value as a string, because its type inference rules
differ from the archive's. Types are then inferred and applied with the shared parsing functions.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    exists,
    flatten,
    from_xml,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    struct,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from recordloom.catalog import job
from recordloom.functions import parsing, xml
from recordloom.functions.arrays import coalesce_empty
from recordloom.functions.columns import any_of
from recordloom.operators.execution import materialize, with_column_evaluated_once
from recordloom.plans.archives.records import RECORD_KEY, read_raw_records
from recordloom.sources.store import Store

ATTRIBUTE_PREFIX = "@"
MALFORMED, MISFIT = "malformed", "misfit"

_CORRUPT_RECORD_COLUMN = "#corrupt"
_NAMESPACE_DECLARATION = r"""\sxmlns(?::[\w.-]+)?\s*=\s*(?:"[^"<>]*"|'[^'<>]*')"""
_OPTIONS = {
    "attributePrefix": ATTRIBUTE_PREFIX,
    "valueTag": xml.TEXT_FIELD,
    "ignoreNamespace": "true",
    "inferSchema": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# String parser for each type that can be inferred for an attribute.
_PARSERS: dict[DataType, Callable[[Column], Column]] = {
    BooleanType(): lambda text: parsing.full_match_or_null(text, "(?i)true|false").cast(
        "boolean"
    ),
    LongType(): lambda text: parsing.digits(text).try_cast("bigint"),
    TimestampNTZType(): parsing.iso_instant,
}


def infer_schema(records: DataFrame) -> StructType:
    """Infer a schema from all well-formed `xml` values.

    An attribute gets a non-string type only if all its values parse as that type. Tags that repeat
    in any record become arrays, and tags that only ever contain text become strings.
    """
    raw_schema = _infer_raw_schema(
        records.filter(_is_well_formed(_parse_as_strings(StructType())))
    )
    parsed = with_column_evaluated_once(
        records, "texts", _parse_as_strings(raw_schema)
    ).filter(_is_well_formed(col("texts")))

    def check_candidate_types(values: Column, name: str) -> Column:
        """Return a flag per parser: true if the field is an attribute with values that all parse."""
        has_attribute_values = bool_or(size(values) > 0) & lit(
            name.startswith(ATTRIBUTE_PREFIX)
        )
        return array(
            *[
                has_attribute_values & ~bool_or(_has_unparseable_values(values, parser))
                for parser in _PARSERS.values()
            ]
        )

    leaves = _leaves(array("texts"), raw_schema)
    match_flags = iter(
        parsed.agg(
            array(*[check_candidate_types(*leaf[:2]) for leaf in leaves])
        ).first()[0]
    )

    def infer_next_leaf_type() -> DataType:
        matching_types = (
            data_type
            for data_type, is_match in zip(_PARSERS, next(match_flags))
            if is_match
        )
        return next(matching_types, StringType())

    return _replace_leaf_types(raw_schema, infer_next_leaf_type)


def typed_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse `xml` into a `record` struct, flagging malformed XML or type mismatches in `fault`."""
    parsed = with_column_evaluated_once(records, "texts", _parse_as_strings(schema))
    raw_struct = col("texts")
    has_type_mismatch = any_of(
        _has_unparseable_values(values, _get_parser(data_type))
        for values, _, data_type in _leaves(array(raw_struct), schema)
        if data_type != StringType()
    )
    failure_reason = when(~_is_well_formed(raw_struct), MALFORMED).when(
        has_type_mismatch, MISFIT
    )
    return parsed.withColumns(
        {"fault": failure_reason, "record": _cast_to_type(raw_struct, schema)}
    ).drop("texts")


@job
def xml_typed_records(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    schema: str | None = None
) -> DataFrame:
    """Load archive records into `typed_records`, a table with a typed column for every field.

    `schema` is inferred from all records unless provided as a DDL string, such as
    "Claim struct<`@public-id`: string, Note: array<struct<_text: string>>>". Attribute names have
    an `@` prefix in the schema; the output drops the prefix and replaces `-` with `_`. Fields not
    in the schema are omitted. Records that are malformed or have a type mismatch are written to
    `quarantine`, with the reason in `fault`.
    """
    raw_records = read_raw_records(spark, source, shear=True)
    records = raw_records.withColumns(
        {"source_xml": make_valid_utf8("xml"), "xml": try_validate_utf8("xml")}
    )
    record_schema = DataType.fromDDL(schema) if schema else infer_schema(records)
    typed = typed_records(records, record_schema)
    is_valid = isnull("fault")
    invalid_xml = when(~is_valid, col("source_xml")).alias("source_xml")
    validated = materialize(typed.select(*RECORD_KEY, "record", "fault", invalid_xml))
    tables = {
        "typed_records": validated.filter(is_valid).select(*RECORD_KEY, "record"),
        "quarantine": validated.filter(~is_valid).select(
            *RECORD_KEY, "fault", "source_xml"
        ),
    }
    return Store(spark, output).replace_all(tables)["typed_records"]


def _infer_raw_schema(records: DataFrame) -> StructType:
    """Infer the XML structure, with every leaf typed as a string.

    Calls the JVM reader directly because PySpark's reader would route the XML through Python.
    """
    spark = records.sparkSession
    without_xmlns = records.select(regexp_replace("xml", _NAMESPACE_DECLARATION, ""))
    xml_dataset = getattr(without_xmlns._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    raw_schema = DataFrame(
        spark.read.options(**_OPTIONS)._jreader.xml(xml_dataset), spark
    ).schema
    # Parquet cannot store a struct without fields.
    return raw_schema or StructType().add(xml.TEXT_FIELD, "string")


def _parse_as_strings(schema: StructType) -> Column:
    return from_xml(
        "xml",
        _replace_leaf_types(schema, StringType).add(_CORRUPT_RECORD_COLUMN, "string"),
        _OPTIONS,
    )


def _is_well_formed(raw_struct: Column) -> Column:
    return isnotnull("xml") & raw_struct[_CORRUPT_RECORD_COLUMN].isNull()


def _get_parser(data_type: DataType) -> Callable[[Column], Column]:
    if data_type in (BooleanType(), TimestampNTZType()):
        return _PARSERS[data_type]
    return lambda text: text.try_cast(data_type)


def _has_unparseable_values(
    values: Column, parser: Callable[[Column], Column]
) -> Column:
    return exists(values, lambda text: parser(text).isNull())


def _replace_leaf_types(
    data_type: DataType, type_factory: Callable[[], DataType]
) -> DataType:
    """Replace each leaf type with `type_factory()`, in the same traversal order as `_leaves`."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _replace_leaf_types(f.dataType, type_factory))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_leaf_types(data_type.elementType, type_factory))
    return type_factory()


def _leaves(values: Column, data_type: DataType, name: str = "") -> Iterator[tuple]:
    """Yield (array of non-null strings, name, type) for each leaf field in the `values` array."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaves(values[field.name], field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _leaves(flatten(array_compact(values)), data_type.elementType, name)
    else:
        yield coalesce_empty(array_compact(values)), name, data_type


def _cast_to_type(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            column, lambda element: _cast_to_type(element, data_type.elementType)
        )
    if not isinstance(data_type, StructType):
        return _get_parser(data_type)(column)
    used_names = {name.lower() for name in data_type.names}

    def normalize_field_name(name: str) -> str:
        """Convert attribute names to column names, appending underscores to avoid collisions."""
        if name.startswith(ATTRIBUTE_PREFIX):
            name = name.removeprefix(ATTRIBUTE_PREFIX).replace("-", "_")
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
        return name

    fields = [
        _cast_to_type(column[f.name], f.dataType).alias(normalize_field_name(f.name))
        for f in data_type
    ]
    return when(column.isNotNull(), struct(*fields))
