"""Text statistics computed with built-in array functions, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

_SPACE = r"\x20\x09-\x0D"
_TRIGRAM_FIELDS = ("first", "second", "third")

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


def with_text_statistics(rows: DataFrame) -> DataFrame:
    """Replace the `text` column, which must not contain nulls, with the STATISTICS columns.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_symbols`
    counts the characters `#*$%&|<>`. `n_lines` counts non-blank lines, and `n_dup_lines` counts
    those that duplicate an earlier line. `n_repeat_words` counts the words covered by a trigram
    that occurs more than once.
    """
    words = array_remove(split("text", f"[{_SPACE}]+"), "")
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    tokenized = (
        rows.withColumns({"words": words, "lines": lines})
        .withColumn("windows", _sorted_trigrams(col("words")))
        .withColumn("repeats", _repeated_trigram_starts(col("windows")))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_characters("#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeats")),
        "n_lines": size("lines"),
        "n_capitals": _count_characters(r"\p{Lu}"),
    }
    other_columns = rows.drop("text").columns
    return tokenized.select(
        *other_columns, *[counts[name].cast("long").alias(name) for name in STATISTICS]
    )


def _count_characters(char_class: str) -> Column:
    return length(regexp_replace("text", f"[^{char_class}]+", ""))


def _sorted_trigrams(words: Column) -> Column:
    """Return trigrams with start positions, sorted so duplicates are adjacent, or null if none."""
    count = size(words) - len(_TRIGRAM_FIELDS) + 1
    slices = [
        F.slice(words, n, count).alias(name)
        for n, name in enumerate(_TRIGRAM_FIELDS, start=1)
    ]
    starts = sequence(lit(1), count).alias("start")
    return when(count > 0, sort_array(arrays_zip(*slices, starts)))


def _repeated_trigram_starts(trigrams: Column) -> Column:
    def matches_at(trigram: Column, i: Column) -> Column:
        first, second, third = (
            trigram[field].eqNullSafe(get(trigrams, i)[field])
            for field in _TRIGRAM_FIELDS
        )
        return third & second & first

    repeated = F.filter(
        trigrams,
        lambda trigram, i: matches_at(trigram, i - 1) | matches_at(trigram, i + 1),
    )
    return sort_array(repeated["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at the sorted `starts`, counting overlaps once."""
    width = lit(len(_TRIGRAM_FIELDS))
    increments = transform(
        starts, lambda start, i: least(width, start - get(starts, i - 1))
    )
    return coalesce(aggregate(increments, lit(0), lambda acc, x: acc + x), lit(0))
