"""Strict JSON decoding.

`from_json` alone accepts text after the closing brace and turns 12 into `"12"`. Here a text counts
only if all of it is one well-formed object, a field of the wrong type is null without harming its
neighbours, and of a repeated name the last value counts.

Most device payloads are *plain*: flat, compact and free of escapes. One pattern proves that, and
such a text is then cut up by string functions, which is much faster than parsing it. Any other
text takes the general way to the same result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    btrim,
    char_length,
    concat,
    expr,
    from_json,
    get,
    instr,
    left,
    length,
    lit,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    schema_of_variant,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    VariantType,
)

from recordloom.functions import parsing
from recordloom.functions.arrays import deduplicate_by_field
from recordloom.functions.columns import ColumnOrName, evaluate_once, column, holds

# A pattern cuts up objects of this depth or less. Deeper ones are cut by counting brackets.
_MAX_PATTERN_DEPTH = 8

# The names that `schema_of_variant` gives the JSON values acceptable for each declared type.
_ACCEPTED_VARIANT_TYPES = {
    StringType: "STRING",
    BooleanType: "BOOLEAN",
    IntegerType: "BIGINT",
    LongType: "BIGINT",
    DoubleType: "BIGINT|DECIMAL|DOUBLE",
    VariantType: "(?!VOID)",
}
_STRING_PARSERS = {DateType: parsing.date, TimestampNTZType: parsing.iso_instant}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_PLAIN_STRING = r'"[^"\\,:\x00-\x1f]*+"'
_PLAIN_MEMBER = f"{_PLAIN_STRING}:(?:{_NUMBER}|{_PLAIN_STRING}|true|false|null)"
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+\}}\z"
_LOSSLESS_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}


def parse_object(text: ColumnOrName, schema: str | StructType) -> Column:
    """Decode an object with a declared schema; null if the text is not a well-formed object.

    The schema may use structs, arrays, string, boolean, int, bigint and double, and date and
    timestamp_ntz for ISO strings. A field declared as variant takes any value but JSON null.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    outline = _variant_leaf_schema(schema)

    def decode(parsed: Column) -> Column:
        fields = when(
            _is_fully_parsed(parsed, text), try_variant_get(parsed, "$[0]", outline)
        )
        return evaluate_once(fields, lambda raw: _cast_variant(raw, schema))

    return evaluate_once(_parse_with_marker(text), decode)


def to_lossless_json(value: ColumnOrName) -> Column:
    """A struct or array as JSON text that keeps null fields and microseconds."""
    return to_json(value, _LOSSLESS_OPTIONS)


def from_lossless_json(text: ColumnOrName, schema: str | DataType) -> Column:
    """The value that `to_exact_json` wrote. Any other text is an error."""
    return from_json(text, schema, _LOSSLESS_OPTIONS)


def is_object(text: ColumnOrName) -> Column:
    """Whether the text is one well-formed JSON object; never null."""
    return _is_fully_parsed(_parse_with_marker(text), text) & column(text).rlike(
        r"\A\s*\{"
    )


def get_numeric_member(text: ColumnOrName, name: str) -> Column:
    """The top-level field `name` as a double, if it holds an unquoted number."""
    after_name = substring_index(text, f'"{name}":', -1)
    written = regexp_extract_all(after_name, lit(rf"\A{_NUMBER}"), 0)
    parsed = parse_object(text, StructType().add(name, DoubleType()))[name]
    return when(_is_plain_object(text), get(written, 0).cast("double")).otherwise(
        parsed
    )


def object_members(text: ColumnOrName) -> Column:
    """The top-level members of an object whose names are not known in advance.

    Gives an array, or null if the text is not a well-formed object. Read its elements with
    `member_name` and `member_fields`: each is a name and a value as they were written, with a line
    break between them.
    """

    def unrepeated(written: Column) -> Column:
        members = transform(
            written, lambda m: regexp_replace(m, rf"\A({_STRING})\s*:\s*", "$1\n")
        )
        named = transform(
            members, lambda m: struct(member_name(m).alias("name"), m.alias("text"))
        )
        return deduplicate_by_field(named, "name")["text"]

    nested = _nested_pattern(_MAX_PATTERN_DEPTH - 1)
    member = rf"\G\s*[{{,]\s*({_STRING}\s*:\s*(?:{_STRING}|[\w.+-]++|{nested}))"
    shallow = column(text).rlike(rf"\A\s*{_nested_pattern(_MAX_PATTERN_DEPTH)}")
    inside = substr(text, lit(2), char_length(text) - 2)
    plain = split(replace(inside, lit(":"), lit("\n")), ",")
    matched = regexp_extract_all(text, lit(member), 1)
    general = unrepeated(
        when(shallow, matched).otherwise(_split_members_by_depth(text))
    )
    names = split(regexp_replace(inside, ":[^,]*+", ""), ",")
    is_simple = _is_plain_object(text) & (size(array_distinct(names)) == size(plain))
    return when(is_simple, plain).when(is_object(text), general)


def member_name(member: ColumnOrName) -> Column:
    """The name of one of the `object_members`."""
    return _unquote(substring_index(member, "\n", 1))


def member_fields(member: ColumnOrName) -> dict[str, Column]:
    """The `field_name`, `field_type` and `field_value` of one of the `object_members`.

    The type is array, boolean, null, number, object or string. The value is a string's content, or
    anything else exactly as written (`1.50` stays `1.50`), and null for JSON null.
    """
    start = instr(member, "\n") + 1
    written = substr(member, start)
    first = substr(member, start, lit(1))
    field_type = (
        when(first == '"', "string")
        .when(first <= "9", "number")
        .when(first == "n", "null")
        .when(first == "[", "array")
        .when(first == "{", "object")
        .otherwise("boolean")
    )
    value = when(first == '"', _unquote(written)).when(first != "n", written)
    return {
        "field_name": member_name(member),
        "field_type": field_type,
        "field_value": value,
    }


def member_values(text: ColumnOrName) -> Column:
    """An object written anew, with the `field_value` of each member as a JSON string or null.

    Null if the text is not a well-formed object. A name may still be repeated, and the last counts.
    """

    def pair(member: Column) -> Column:
        fields = member_fields(member)
        return struct(
            fields["field_name"].alias("name"), fields["field_value"].alias("value")
        )

    quoted = regexp_replace(text, ':(?!"|null)([^,}]++)', ':"$1"')
    general = to_lossless_json(map_from_entries(transform(object_members(text), pair)))
    return when(_is_plain_object(text), quoted).otherwise(general)


def with_member(text: ColumnOrName, name: str, value: ColumnOrName) -> Column:
    """Add to a struct that `to_exact_json` wrote a member whose `value` is JSON text already."""
    return concat(lit(f'{{"{name}":'), value, lit(","), substr(text, lit(2)))


def _is_plain_object(text: ColumnOrName) -> Column:
    return column(text).rlike(_PLAIN_OBJECT)


def _unquote(string: Column) -> Column:
    unescaped = try_parse_json(string).cast("string")
    return when(string.contains("\\"), unescaped).otherwise(replace(string, lit('"')))


def _nested_pattern(depth: int) -> str:
    """Matches a well-formed array or object that is at most `depth` levels deep."""
    inner = _nested_pattern(depth - 1) if depth > 1 else "(?!)"
    return rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|{inner})*+[\]}}]'


def _split_members_by_depth(text: ColumnOrName) -> Column:
    """The members of a well-formed, non-empty object of any depth, as they were written."""

    def step(state: Column, piece: Column) -> Column:
        last = right(piece, lit(1))
        place = state["place"] + 1
        change = when(last == ",", 0).when(last.isin("[", "{"), 1).otherwise(-1)
        is_border = (state["depth"] == 0) | ((state["depth"] == 1) & (change <= 0))
        ends = when(is_border, array_append(state["ends"], place)).otherwise(
            state["ends"]
        )
        depth = state["depth"] + change
        return struct(depth.alias("depth"), place.alias("place"), ends.alias("ends"))

    def cut(pieces: Column) -> Column:
        def between(before: Column, end: Column) -> Column:
            written = array_join(F.slice(pieces, before + 1, end - before), "")
            return btrim(left(written, length(written) - 1), lit(" \t\r\n"))

        def members(state: Column) -> Column:
            ends = state["ends"]
            count = size(state["ends"]) - 1
            return zip_with(F.slice(ends, 1, count), F.slice(ends, 2, count), between)

        start = expr(
            "struct(0 AS depth, 0 AS place, CAST(array() AS array<int>) AS ends)"
        )
        return aggregate(pieces, start, step, members)

    # Every piece ends with a bracket or a comma that stands outside all strings.
    piece = rf'\G(?:[^"\[\]{{}},]++|{_STRING})*+[\[\]{{}},]'
    return evaluate_once(regexp_extract_all(text, lit(piece), 0), cut)


def _parse_with_marker(text: ColumnOrName) -> Column:
    """Parse the text as the first element of an array whose second is the text's own digest.

    No text can hold its digest, so that stays second only if the text was exactly one value.
    """
    return try_parse_json(concat(lit("["), text, lit(',"'), sha2(text, 256), lit('"]')))


def _is_fully_parsed(parsed: Column, text: ColumnOrName) -> Column:
    return holds(try_variant_get(parsed, "$[1]", "string") == sha2(text, 256))


def _variant_leaf_schema(data_type: DataType) -> str:
    """The declared nesting with every leaf left as a variant."""
    if isinstance(data_type, StructType):
        fields = (
            f"`{f.name.replace('`', '``')}`:{_variant_leaf_schema(f.dataType)}"
            for f in data_type
        )
        return f"struct<{','.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_variant_leaf_schema(data_type.elementType)}>"
    return "variant"


def _cast_variant(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_variant(raw[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return when(raw.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            raw, lambda element: _cast_variant(element, data_type.elementType)
        )
    if type(data_type) in _STRING_PARSERS:
        return evaluate_once(
            _cast_variant(raw, StringType()), _STRING_PARSERS[type(data_type)]
        )
    if type(data_type) not in _ACCEPTED_VARIANT_TYPES:
        raise ValueError(
            f"JSON has no {data_type.simpleString()} values; decode a string instead"
        )
    accepted = schema_of_variant(raw).rlike(
        rf"\A(?:{_ACCEPTED_VARIANT_TYPES[type(data_type)]})"
    )
    return when(accepted, raw.try_cast(data_type))
