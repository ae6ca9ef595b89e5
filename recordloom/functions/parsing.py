"""Strict parsers for string columns.

Spark's casts trim whitespace, accept `NaN` and `1d` as numbers, and parse `2025` as a date. Such
values are invalid in a feed, so each function validates the format and returns null on a mismatch.
"""

from pyspark.sql import Column
from pyspark.sql.functions import make_dt_interval, regexp_extract, when

from recordloom.functions.columns import ColumnOrName, column, coalesce_zero

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ISO_TIME = (
    rf"\A({_DATE}T{_TIME}(?:\.[0-9]+)?)(?:Z|([+-])([01][0-9]|2[0-3]):?([0-5][0-9]))?\z"
)


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    text = column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def digits(text: ColumnOrName) -> Column:
    """Return the text if it contains only the digits 0-9, preserving leading zeros."""
    return full_match_or_null(text, "[0-9]+")


def key_number(text: ColumnOrName) -> Column:
    """Parse a numeric key of 1 to 18 digits, which always fits in a `bigint`."""
    return full_match_or_null(text, "[0-9]{1,18}").try_cast("bigint")


def integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a signed integer, returning null if it overflows `data_type`."""
    return full_match_or_null(text, "[+-]?[0-9]+").try_cast(data_type)


def number(text: ColumnOrName) -> Column:
    """Parse a decimal number as a double."""
    return full_match_or_null(text, _NUMBER).try_cast("double")


def date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return full_match_or_null(text, _DATE).try_cast("date")


def timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in `yyyy-MM-dd HH:mm:ss` format."""
    return full_match_or_null(text, f"{_DATE} {_TIME}").try_cast("timestamp_ntz")


def iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC.

    Fractional seconds and the offset are optional. UTC is assumed if there is no offset.
    """
    local_time, sign, hours, minutes = (
        regexp_extract(text, _ISO_TIME, group) for group in (1, 2, 3, 4)
    )
    offset_minutes = coalesce_zero(hours.try_cast("int") * 60 + minutes.try_cast("int"))
    signed_offset = when(sign == "-", -offset_minutes).otherwise(offset_minutes)
    return local_time.try_cast("timestamp_ntz") - make_dt_interval(mins=signed_offset)
