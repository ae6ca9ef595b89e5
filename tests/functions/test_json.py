import json
import random
from datetime import date
from hashlib import sha256

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_size, isnotnull, struct, transform

from recordloom.functions.json import (
    is_object,
    member_fields,
    member_values,
    get_numeric_member,
    object_members,
    parse_object,
)
from tests.tables import apply_column_function, when

# Synthetic inputs that are deliberately not valid JSON objects.
NOT_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"text"',
    '[{"a":1}]',
    '{"a":1',
    '{"a":1} x',
    '{"a":1}}',
    '{"a":1}]',
    '{"a":1},{"a":2}',
    '{"a":1},{"end_of_text":0}',
    '{"a":1},"%s"]' % sha256(b'{"a":1}').hexdigest(),
    '{"a":1}{"a":2}',
    '{"a":1,}',
    "{'a':1}",
    '{"a":01}',
    '{"a":NaN}',
    '{"a":"line\nbreak"}',
    '{"a":[1,}',
    '{"a":tru}',
]
TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    type(None): "null",
}
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)


def described(text):
    def as_struct(member):
        return struct(
            *[value.alias(name) for name, value in member_fields(member).items()]
        )

    return transform(object_members(text), as_struct)


def test_accepts_only_a_single_valid_json_object(spark):
    def check_validity(text):
        parsed = [object_members(text), parse_object(text, "a int")]
        return array(is_object(text), *map(isnotnull, parsed))

    assert apply_column_function(spark, check_validity, NOT_OBJECTS) == [
        [False] * 3
    ] * len(NOT_OBJECTS)
    assert (
        apply_column_function(spark, check_validity, ["{}", ' {"a" : 1}\r\n'])
        == [[True] * 3] * 2
    )


def test_members_preserve_formatting_and_keep_last_duplicate_key(spark):
    text = r'{"a":1,"b.c":1.50,"B":1e3,"s":"é\"","q":"7","n":null,"o":{"x": ["]"]},"a":false}'
    (members,) = apply_column_function(spark, described, [text])
    assert [tuple(member.values()) for member in members] == [
        ("b.c", "number", "1.50"),
        ("B", "number", "1e3"),
        ("s", "string", 'é"'),
        ("q", "string", "7"),
        ("n", "null", None),
        ("o", "object", '{"x": ["]"]}'),
        ("a", "boolean", "false"),
    ]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.dictionaries(st.text(), VALUES, max_size=5), min_size=30), st.booleans()
)
def test_members_match_stdlib_json(spark, objects, ascii_only):
    def serialize(value):
        return json.dumps(value, ensure_ascii=ascii_only)

    actual = apply_column_function(spark, described, list(map(serialize, objects)))
    assert [[tuple(member.values()) for member in members] for members in actual] == [
        [
            (
                name,
                TYPE_NAMES[type(v)],
                v if v is None or isinstance(v, str) else serialize(v),
            )
            for name, v in fields.items()
        ]
        for fields in objects
    ]


def test_parsing_ignores_whitespace_around_colons(spark):
    keys = ['"a"', '"a"', '"b"', '"\\u0061"', '""', '"a,"', '"}"', "a"]
    values = ["", *'1 -0.50 1e3 01 1. null true "}" "a" ":" "," [1]'.split()]
    rng = random.Random(0)
    objects = [
        [(rng.choice(keys), rng.choice(values)) for _ in range(rng.randrange(4))]
        for _ in range(2000)
    ]

    def parse_with_separator(separator):
        texts = [
            "{" + ",".join(map(separator.join, members)) + "}" for members in objects
        ]
        return apply_column_function(
            spark,
            lambda text: struct(described(text), get_numeric_member(text, "a")),
            texts,
        )

    assert parse_with_separator(":") == parse_with_separator(" : ")


def test_member_values_match_object_members(spark):
    keys = ['"a"', '"a"', '"b"', '"\\u0061"', '""', '"}"', '"$1"', '"é"']
    values = '1 -0.50 1E+3 01 null true false "null" "}" "$1" "" ":1" "," "\\"" [1] {"a":1}'.split()
    rng = random.Random(0)
    objects = [
        [f"{rng.choice(keys)}:{rng.choice(values)}" for _ in range(rng.randrange(4))]
        for _ in range(2000)
    ]
    texts = NOT_OBJECTS + ["{" + ",".join(members) + "}" for members in objects]
    assert [
        text and json.loads(text)
        for text in apply_column_function(spark, member_values, texts)
    ] == [
        (
            None
            if members is None
            else {member["field_name"]: member["field_value"] for member in members}
        )
        for members in apply_column_function(spark, described, texts)
    ]


def test_member_values_rewrites_simple_json_without_splitting_members(spark):
    actual = apply_column_function(
        spark, member_values, ['{"a":1.50,"b":null,"a":true}']
    )
    assert actual == ['{"a":"1.50","b":null,"a":"true"}']


def test_parses_long_values(spark):
    long_text = json.dumps({"a": 'x"\\' * 100_000, "b": list(range(50_000))})
    assert apply_column_function(
        spark, lambda text: array_size(object_members(text)), [long_text]
    ) == [2]


def test_preserves_deeply_nested_values_and_sibling_members(spark):
    values = [
        '[ {"k":' * depth + '[1.50, "],\\""]' + "} ]" * depth
        for depth in (1, 3, 4, 16, 100, 400)
    ]
    texts = [f' {{ "t": 1, "x" : {value} ,\n"s":"a,}}", "t":5 }} ' for value in values]
    actual = apply_column_function(
        spark, described, [*texts, texts[-1].replace("} ]", "]}", 1)]
    )
    assert actual.pop() is None
    assert [[tuple(member.values()) for member in members] for members in actual] == [
        [("x", "array", value), ("s", "string", "a,}"), ("t", "number", "5")]
        for value in values
    ]


def test_get_numeric_member_accepts_only_unquoted_numbers(spark):
    texts = [
        '{"t":-1.5}',
        '{"t":2}',
        '{"t":"2"}',
        '{"t":true}',
        '{"T":1}',
        '{"t":1,"t":2e1}',
    ]
    actual = apply_column_function(
        spark, lambda text: get_numeric_member(text, "t"), [*texts, '{"x":{"t":1}}']
    )
    assert actual == [-1.5, 2.0, None, None, None, 20.0, None]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    schema = (
        "s string, n bigint, d date, t timestamp_ntz, items array<struct<ok: boolean>>"
    )
    texts = [
        '{"s":"x","n":3,"d":"2024-02-29","t":"2025-03-09T02:30:00Z","items":[{"ok":true}]}',
        '{"s":12,"n":"3","d":"2025-02-29","t":5,"items":[7,{"ok":"true"},null,{"ok":false}]}',
        '{"s":{"a":1},"n":1.0,"items":{"ok":true}}',
    ]
    parsed = apply_column_function(
        spark, lambda text: parse_object(text, schema), texts
    )
    assert [list(row.values()) for row in parsed] == [
        ["x", 3, date(2024, 2, 29), when("2025-03-09 02:30"), [{"ok": True}]],
        [None, None, None, None, [None, {"ok": None}, None, {"ok": False}]],
        [None] * 5,
    ]


def test_rejects_unsupported_schema_types(spark):
    with pytest.raises(ValueError, match="binary"):
        parse_object("text", "a binary")
