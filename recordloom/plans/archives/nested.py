"""Convert archive records to nested, typed documents, using a schema inferred from all records.

The schema is a table and the documents are variants, so there can be any number of tags and fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from recordloom.catalog import job
from recordloom.functions import parsing, xml
from recordloom.functions.arrays import collect_sorted_set
from recordloom.operators.execution import materialize, with_column_evaluated_once
from recordloom.operators.joins import join_dimension
from recordloom.plans.archives.records import RECORD_KEY, read_valid_records
from recordloom.sources.store import Store

# Marks where an array continues with another element. It cannot appear unescaped in JSON.
_CONTINUATION_MARKER = "\x01"


def annotate_elements(records: DataFrame) -> DataFrame:
    """Annotate each element with its `fields` and with `tags`, its path without position indexes.

    A field whose name collides with a child element gets a trailing underscore.
    """

    def annotate_element(element: Column) -> Column:
        def disambiguate_field(field: Column) -> Column:
            has_collision = exists(
                element["children"],
                lambda index: get_element_name(index) == field["name"],
            )
            return field.withField(
                "name", concat_ws("", field["name"], when(has_collision, "_"))
            )

        return struct(
            *[element[name].alias(name) for name in ("path", "name", "namespace")],
            regexp_replace(element["path"], r"\[\d+\]", "").alias("tags"),
            transform(xml.get_element_fields(element), disambiguate_field).alias(
                "fields"
            ),
        )

    def get_element_name(index: Column) -> Column:
        return get("elements", index)["name"]

    return records.select(
        *RECORD_KEY, transform("elements", annotate_element).alias("elements")
    )


def infer_shape(records: DataFrame) -> DataFrame:
    """Infer, per `tags` path, whether the element `repeats` and a map of each field's `types`."""
    repeats = ((col("path") != "") & ~col("path").endswith("[1]")).alias("repeats")
    field_types = collect_sorted_set(
        _infer_field_type(col("name"), col("value"))
    ).alias("type")
    types = expr(
        "map_from_entries(collect_list(nvl2(name, struct(name, type), NULL))) AS types"
    )
    return (
        records.select(inline("elements"))
        .select("tags", repeats, inline_outer("fields"))
        .groupBy("tags", "name")
        .agg(F.max("repeats").alias("repeats"), field_types)
        .groupBy("tags")
        .agg(F.max("repeats").alias("repeats"), types)
    )


def nest_records(records: DataFrame, schema_df: DataFrame) -> DataFrame:
    """Build each record's nested document within its row, as the string column `json`.

    Records with the same tags share an `outline` hash; only distinct ones are joined to the schema.
    """
    tags = sort_array(array_distinct("elements.tags"))
    hashed_df = records.withColumn("outline", sha2(to_json(tags), 256))
    paths_df = hashed_df.select("outline", explode(tags).alias("tags")).distinct()
    repeated_paths_df = join_dimension(
        paths_df,
        schema_df.filter("repeats"),
        "tags",
        spread_by="outline",
        how="left_semi",
    )
    array_paths_df = materialize(
        repeated_paths_df.groupBy("outline").agg(collect_list("tags").alias("arrays"))
    )

    fragments = sort_array(flatten(transform("elements", _build_json_fragments)))
    json_text = replace(
        array_join(fragments["text"], ""), lit(f"]{_CONTINUATION_MARKER}"), lit(",")
    )
    joined_df = join_dimension(
        hashed_df, array_paths_df, "outline", spread_by=RECORD_KEY
    )
    return joined_df.select(*RECORD_KEY, json_text.alias("json"))


@job
def xml_nested_documents(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Write `archive_documents` with tags as objects, repeated tags as arrays and typed attributes.

    Each document is stored as a variant, with timestamps in UTC, and returned as JSON text. Given a
    `schema` such as `struct<Claim: struct<at: timestamp_ntz>>`, it is stored and returned as that
    struct. Types are inferred per value, so an anomalous record does not affect the others' types.
    The inferred schema is written to `archive_shape`.

    A record that is too deeply nested or too large for a variant is flagged `oversized`, and its
    full JSON text is stored in `oversized_json` instead.
    """
    records = materialize(annotate_elements(read_valid_records(spark, source)))
    store = Store(spark, output)
    with store.transaction():
        documents = nest_records(
            records, store.replace("archive_shape", infer_shape(records))
        )
        typed_df = with_column_evaluated_once(
            documents, "parsed", try_parse_json("json")
        ).select(
            *RECORD_KEY,
            col("parsed").try_cast(schema or "variant").alias("document"),
            isnull("parsed").alias("oversized"),
            when(isnull("parsed"), col("json")).alias("oversized_json"),
        )
        stored_df = store.replace("archive_documents", typed_df)
    if schema:
        return stored_df
    json_text = coalesce(to_json("document"), "oversized_json")
    return stored_df.withColumn("document", json_text).drop("oversized_json")


def _build_json_fragments(element: Column) -> Column:
    """Return the opening and closing JSON fragments of an element.

    When sorted by `place`, they enclose its descendants, and same-name siblings are adjacent.
    """
    is_array = array_contains("arrays", element["tags"])
    path = element["path"]
    key_prefix = concat_ws(
        "", lit(","), _quote_json_string(element["name"]), lit(":"), when(is_array, "[")
    )
    opening = concat_ws(
        "",
        when(path.endswith("[1]"), key_prefix).when(is_array, _CONTINUATION_MARKER),
        lit(f'{{"{xml.NAMESPACE_FIELD}":'),
        _quote_json_string(element["namespace"]),
        transform(element["fields"], _member),
    )
    closing = when(is_array, "}]").otherwise("}")
    # Zero-pad positions to ten digits so paths sort lexicographically; "0" sorts right after "/".
    zero_prefixed_path = replace(path, lit("["), lit("[" + "0" * 9))
    padded_path = regexp_replace(zero_prefixed_path, r"\[\d*(\d{10})", "[$1")
    sort_key = concat_ws("/", lit(""), when(path != "", padded_path))
    return array(
        *[
            struct(concat(sort_key, lit(suffix)).alias("place"), text.alias("text"))
            for suffix, text in (("/", opening), ("0", closing))
        ]
    )


def _quote_json_string(text: Column) -> Column:
    return regexp_replace(to_json(array(text)), r"\A\[|\]\z", "")


def _infer_field_type(name: Column, value: Column) -> Column:
    field_type = xml.value_type(name, value)
    return when(
        (field_type == "integer") & value.try_cast("bigint").isNull(), "string"
    ).otherwise(field_type)


def _member(field: Column) -> Column:
    field_type = _infer_field_type(field["name"], field["value"])
    value = field["value"]
    json_value = (
        when(field_type == "boolean", lower(value))
        .when(field_type == "integer", value.try_cast("bigint").cast("string"))
        .when(
            field_type == "timestamp",
            _quote_json_string(parsing.iso_instant(value).cast("string")),
        )
        .otherwise(_quote_json_string(value))
    )
    return concat(lit(","), _quote_json_string(field["name"]), lit(":"), json_value)
