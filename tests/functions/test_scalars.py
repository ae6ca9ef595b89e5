from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, struct

from recordloom.functions import geo, parsing, search, text, times, vectors
from recordloom.functions.columns import sanitize_column_names, floor_div
from tests.tables import (
    apply_column_function,
    create_dataframe,
    collect_sorted_tuples,
    when,
)

# This timestamp falls in a DST gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = when("2025-03-09 02:30:00.000001")

TEXT_CASES = {
    "integer": (
        parsing.integer,
        {"-7": -7, " 7": None, "7\n": None, "7.0": None, "3000000000": None},
    ),
    "number": (
        parsing.number,
        {"1.5": 1.5, ".5": 0.5, "2e2": 200.0, "NaN": None, "1d": None, "": None},
    ),
    "key": (
        parsing.key_number,
        {"007": 7, "9" * 18: 10**18 - 1, "1" * 19: None, "٣": None},
    ),
    "date": (
        parsing.date,
        {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2025-1-1": None},
    ),
    "timestamp": (
        parsing.timestamp,
        {"2025-03-09 02:30:00": when("2025-03-09 02:30"), "2025-03-09 24:00:00": None},
    ),
    "instant": (
        parsing.iso_instant,
        {
            "2020-08-28T22:16:31.418-05:00": when("2020-08-29 03:16:31.418"),
            "2020-08-28T05:16:31+0530": when("2020-08-27 23:46:31"),
            "2020-08-28T05:16:31Z": when("2020-08-28 05:16:31"),
            "2020-02-30T05:16:31": None,
            "2020-08-28": None,
        },
    ),
    "words": (
        text.words,
        {" Café_au-lait, 2X ": ["café", "au", "lait", "2x"], "?!": [], None: []},
    ),
    "strip": (text.strip, {"\n\t a \n b \r\n": "a \n b", " ": ""}),
    "squeeze": (text.squeeze_spaces, {" a\tb \n c\xa0d ": "a b c\xa0d"}),
    "sentences": (text.sentences, {"A. B? c.d! e": ["A.", "B?", "c.d!", "e"], "": []}),
    "slashed": (
        text.slashed_date,
        {
            "on 2/29/24 or 1/1/25": date(2024, 2, 29),
            "14/31/24 1/1/25": None,
            "1/1/99999": None,
            "x": None,
        },
    ),
    "version": (text.next_version, {"1.0": "1.1", "1.9": "1.10"}),
    "collection": (
        text.collection_name,
        {"db.system.views": "system.views", "plain": "plain"},
    ),
    "any word": (
        lambda field: search.has_any_word(field, "SMS café"),
        {" sms/Text": True, "CAFÉ": True, "cafe": False, "smsx": False, None: False},
    ),
    "all words": (
        lambda field: search.has_all_words(field, "b a"),
        {"A, b": True, "a": False},
    ),
    "empty query": (
        lambda field: search.has_all_words(field, ""),
        {"a": True, None: True},
    ),
    "phrase": (
        lambda field: search.has_phrase(field, "follow up"),
        {"Follow-up": True, "up follow": False, "follow upward": False},
    ),
    "prefix": (
        lambda field: search.has_word_prefix(field, "P02"),
        {"x^p021": True, "cp02": False},
    ),
    "pattern": (
        lambda field: search.has_word_matching(field, "ab.*d"),
        {"x ABcd": True, "ab d": False, "abde": False},
    ),
}


@pytest.mark.parametrize("case", TEXT_CASES)
def test_string_functions(spark, case):
    function, expected = TEXT_CASES[case]
    assert (
        dict(zip(expected, apply_column_function(spark, function, list(expected))))
        == expected
    )


def test_time_functions_ignore_session_time_zone(spark):
    def apply_time_functions(timestamp):
        return struct(
            times.from_epoch_micros(times.epoch_micros(timestamp)),
            times.floor_time(timestamp, timedelta(hours=1)),
            times.format_time(timestamp),
        )

    values = [
        DST_GAP_TIMESTAMP,
        when("1969-12-31 23:59:59.5"),
        when("9999-12-31 23:59:59.999999"),
    ]
    assert [
        tuple(row.values())
        for row in apply_column_function(
            spark, apply_time_functions, values, "timestamp_ntz"
        )
    ] == [
        (t, t.replace(minute=0, second=0, microsecond=0), f"{t:%Y-%m-%d %H:%M:%S}")
        for t in values
    ]
    assert apply_column_function(
        spark, times.from_epoch_micros, [2**63 - 1], "bigint"
    ) == [None]


def test_time_differences_count_boundaries_crossed(spark):
    start = times.at("2024-12-31 23:59:59.9")
    end = times.at("2025-01-01 00:00:00.1")
    diff_functions = (times.seconds_crossed, times.days_crossed, times.years_crossed)
    assert spark.range(1).select(
        *[diff(start, end) for diff in diff_functions]
    ).first() == (1, 1, 1)


def test_floor_division_is_exact(spark):
    values = [-1, 0, 999, 2**62 + 1]
    actual = apply_column_function(
        spark, lambda col_name: floor_div(col(col_name), 1000), values, "bigint"
    )
    assert actual == [value // 1000 for value in values]


def test_distance_crosses_antimeridian_and_is_null_for_invalid_points(spark):
    def distance_from_reference(coordinates):
        return geo.distance_m(
            geo.point(lit(179.5), lit(0.0)), geo.point_from_pair(coordinates)
        )

    coordinate_pairs = [
        [-179.5, 0.0],
        [0.0, 91.0],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [float("nan"), 0.0],
        None,
    ]
    actual = apply_column_function(
        spark, distance_from_reference, coordinate_pairs, "array<double>"
    )
    assert actual == [pytest.approx(111_318.845), *[None] * 6]


def test_is_valid_vector_rejects_zero_and_malformed_vectors(spark):
    values = [
        [1.0, 0.0],
        [0.0, 0.0],
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    actual = apply_column_function(
        spark,
        lambda col_name: vectors.is_valid_vector(col_name, 2),
        values,
        "array<float>",
    )
    assert actual == [True, *[False] * 5]


def test_query_with_only_should_clauses_requires_a_match(spark):
    df = create_dataframe(spark, [("a b",), ("a",), ("c",), (None,)], "text string")
    has_a, has_b = (search.has_any_word("text", word) for word in "ab")

    def collect_scores(query):
        return collect_sorted_tuples(
            df.filter(query.matches()).select("text", query.score().alias("n"))
        )

    assert collect_scores(search.CompoundQuery(should=[has_a, has_b])) == [
        ("a", 1),
        ("a b", 2),
    ]
    assert collect_scores(search.CompoundQuery(filter=[has_a], should=[has_b])) == [
        ("a", 0),
        ("a b", 1),
    ]


def test_sanitized_column_names_are_unique():
    assert sanitize_column_names(["a-b", "A_b", "a.b", ""]) == [
        "a_b",
        "A_b_",
        "a_b__",
        "_",
    ]
