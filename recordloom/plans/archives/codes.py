"""Resolve reference codes in archive records: `o12` for an entity, `t3` for a type key.

Each record defines its own codes, so they are resolved within the row, without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    lit,
    map_entries,
    map_from_entries,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from recordloom.catalog import job
from recordloom.functions import parsing
from recordloom.functions.arrays import count_below, deduplicate_by_field
from recordloom.functions.columns import evaluate_once
from recordloom.functions.xml import get_attribute
from recordloom.operators.execution import with_column_evaluated_once
from recordloom.plans.archives.records import (
    IMPORT_VERSION,
    RECORD_KEY,
    read_valid_records,
)
from recordloom.sources.store import Store

# Maps each code prefix to the XML element that defines those codes.
DEFINING_ELEMENTS = {"o": "referenced-entity", "t": "typekey"}
STRATEGIES = ("full", "simple", "display_name", "code")

_CODE_PATTERN = "[ot][0-9]+"
_INSIDE_DEFINITION = rf"(?:\A|/)(?:{'|'.join(DEFINING_ELEMENTS.values())})\["


def with_definitions(records: DataFrame) -> DataFrame:
    """Add a `definitions` map from each code to its last definition in the record."""

    def to_map_entry(element: Column) -> Column:
        definition = struct(
            get_attribute(element, "type").alias("type"),
            get_attribute(element, "display-name").alias("display_name"),
            when(element["name"] == "typekey", get_attribute(element, "code")).alias(
                "code"
            ),
            get_attribute(element, "public-id").alias("public_id"),
            element["namespace"].alias("ns"),
        )
        prefix = when(element["name"] == DEFINING_ELEMENTS["o"], "o").otherwise("t")
        code = evaluate_once(
            get_attribute(element, "id"),
            lambda element_id: when(element_id.startswith(prefix), element_id),
        )
        return struct(code.alias("key"), definition.alias("value"))

    definition_elements = F.filter(
        "elements", lambda e: e["name"].isin(*DEFINING_ELEMENTS.values())
    )
    entries = F.filter(
        transform(definition_elements, to_map_entry),
        lambda entry: entry["key"].isNotNull(),
    )
    return with_column_evaluated_once(
        records, "definitions", map_from_entries(deduplicate_by_field(entries, "key"))
    )


def replace_codes(records: DataFrame, strategy: str) -> DataFrame:
    """Replace the defined codes in `elements`, except within the definitions themselves.

    `display_name` and `code` substitute plain text; `simple` and `full` substitute a JSON object.
    Map lookups are linear scans, so the codes are sorted once per record for binary search.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")

    def resolve_value(value: Column) -> Column:
        def resolve_from_entry(entry: Column) -> Column:
            return _resolve_code(
                value, when(entry["key"] == value, entry["value"]), strategy
            )

        entry = get("entries", count_below(col("codes"), value))
        is_code = parsing.full_match_or_null(value, _CODE_PATTERN).isNotNull()
        return when(is_code, evaluate_once(entry, resolve_from_entry)).otherwise(value)

    def resolve_element(element: Column) -> Column:
        attributes = transform(
            element["attributes"],
            lambda attr: attr.withField("value", resolve_value(attr["value"])),
        )
        text = coalesce(resolve_value(_leaf_text(element)), element["text"])
        resolved_element = element.withField("attributes", attributes).withField(
            "text", text
        )
        return when(_is_outside_definition(element), resolved_element).otherwise(
            element
        )

    indexed_df = with_column_evaluated_once(
        records, "entries", sort_array(map_entries("definitions"))
    )
    indexed_df = with_column_evaluated_once(
        indexed_df, "codes", transform("entries", lambda entry: entry["key"])
    )
    resolved_df = indexed_df.withColumn(
        "elements", transform("elements", resolve_element)
    )
    return resolved_df.select(records.columns)


def count_code_references(records: DataFrame) -> DataFrame:
    """Count the references to each `ref_code` per record, and join the code's definition."""
    element = col("element")
    code = col("ref_code")
    definition = col("definition")
    values = array_append(element["attributes"]["value"], _leaf_text(element))
    counts_df = (
        records.select(*RECORD_KEY, explode("elements").alias("element"))
        .filter(_is_outside_definition(element))
        .select(*RECORD_KEY, explode(values).alias("ref_code"))
        .filter(parsing.full_match_or_null(code, _CODE_PATTERN).isNotNull())
        .groupBy(*RECORD_KEY, "ref_code")
        .agg(count("*").cast("int").alias("uses"))
    )
    # Spark greatly underestimates the size of exploded rows, so force a sort-merge join.
    definitions_df = records.select(
        *RECORD_KEY, explode("definitions").alias("ref_code", "definition")
    )
    return counts_df.join(
        definitions_df.hint("merge"), [*RECORD_KEY, "ref_code"], "left"
    ).select(
        *RECORD_KEY,
        "ref_code",
        "uses",
        definition.isNotNull().alias("is_defined"),
        _resolve_code(code, definition, "display_name").alias("display_value"),
        _resolve_code(code, definition, "code").alias("code_value"),
        _short_type(definition).alias("short_type"),
    )


@job
def xml_code_resolution(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    strategy: str = "display_name",
) -> DataFrame:
    """Write `original_records` and `resolved_records`, and return each record's code references."""
    count_cols = {
        count_col: size(
            F.filter("elements.name", lambda name: name == DEFINING_ELEMENTS[prefix])
        )
        for prefix, count_col in (("o", "entity_count"), ("t", "typekey_count"))
    }
    records = with_definitions(read_valid_records(spark, source).drop("source_xml"))
    store = Store(spark, output)
    with store.transaction():
        original_df = records.withColumns(
            {**count_cols, "version": lit(IMPORT_VERSION)}
        )
        original_df = store.replace("original_records", original_df)
        metadata_cols = {
            "version": concat("version", lit("r")),
            "strategy": lit(strategy),
        }
        resolved_df = (
            replace_codes(original_df, strategy)
            .withColumns(metadata_cols)
            .drop("definitions")
        )
        store.replace("resolved_records", resolved_df)
    return count_code_references(original_df)


def _is_outside_definition(element: Column) -> Column:
    return ~element["path"].rlike(_INSIDE_DEFINITION)


def _leaf_text(element: Column) -> Column:
    return when(size(element["children"]) == 0, element["text"])


def _short_type(definition: Column) -> Column:
    return substring_index(definition["type"], ".", -1)


def _resolve_code(code: Column, definition: Column, strategy: str) -> Column:
    return when(definition.isNull(), code).otherwise(
        _format_definition(code, definition, strategy)
    )


def _format_definition(code: Column, definition: Column, strategy: str) -> Column:
    if strategy == "code":
        return coalesce(definition["code"], code)
    if strategy == "display_name":
        name = coalesce(definition["display_name"], code)
        return concat_ws("|", name, when(code.startswith("o"), code))
    if strategy == "simple":
        simple_definition = definition.dropFields("public_id", "ns")
        definition = simple_definition.withField("type", _short_type(definition))
    return to_json(definition.withField("original_code", code))
