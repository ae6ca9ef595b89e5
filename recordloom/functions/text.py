"""Tokenization, normalization and extraction helpers for free text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    format_string,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    trim,
    when,
)

from recordloom.functions.columns import ColumnOrName

_SLASHED_DATE = "([0-9]+)/([0-9]+)/([0-9]+)"


def words(text: ColumnOrName) -> Column:
    """Tokenize into lowercase runs of Unicode letters and digits. Null yields an empty array."""
    return array_remove(split(space_delimited_words(text), " "), "")


def space_delimited_words(text: ColumnOrName) -> Column:
    """Return the `words` tokens as one string, with a single space before and after each."""
    padded = concat_ws(" ", lit(""), text, lit(""))
    return lower(regexp_replace(padded, r"[^\p{L}\p{N}]+", " "))


def tokenize_query(query: str) -> list[str]:
    """Tokenize a search query using the same rules as `words`."""
    return [word.lower() for word in re.findall(r"[^\W_]+", query)]


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` removes only spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def squeeze_spaces(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\s(?:\s++|(?<! ))", " "))


def sentences(text: ColumnOrName) -> Column:
    """Split whitespace-normalized text into sentences at each space after `.`, `!` or `?`."""
    return array_remove(split(text, r" (?<=[.!?] )"), "")


def any_literal_pattern(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literal strings, preferring the longest."""
    longest_first = sorted(set(literals) - {""}, key=lambda text: (-len(text), text))
    return "|".join(map(re.escape, longest_first)) or "(?!)"


def slashed_date(text: ColumnOrName) -> Column:
    """Extract the first month/day/year date, or null if invalid. Years below 100 map to 20xx."""
    month, day, year = (
        regexp_extract(text, _SLASHED_DATE, group).try_cast("int")
        for group in (1, 2, 3)
    )
    full_year = when(year < 100, year + 2000).when(year <= 9999, year)
    return format_string("%04d-%02d-%02d", full_year, month, day).try_cast("date")


def next_version(version: ColumnOrName) -> Column:
    """Increment the minor version: `1.9` becomes `1.10`."""
    minor = substring_index(version, ".", -1).try_cast("bigint") + 1
    return concat(substring_index(version, ".", 1), lit("."), minor.cast("string"))


def collection_name(namespace: ColumnOrName) -> Column:
    """Extract the collection name from a `database.collection` namespace.

    Returns everything after the first dot, or the whole string if it has no dot.
    """
    return substr(namespace, instr(namespace, ".") + 1)
