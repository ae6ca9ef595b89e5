"""Arithmetic on `timestamp_ntz` values, treated as UTC regardless of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    expr,
    lit,
    substring_index,
    when,
    year,
)

from recordloom.functions.columns import ColumnOrName, column, floor_div, floor_to

TimestampLike = datetime | str

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def at(timestamp: TimestampLike) -> Column:
    """Create a timestamp literal from a naive `datetime` or ISO string."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // _MICROSECOND


def interval(duration: timedelta) -> Column:
    """Create an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL {to_micros(duration)} MICROSECONDS")


def in_range(
    timestamp: ColumnOrName, start: TimestampLike, end: TimestampLike
) -> Column:
    """Check `start < timestamp <= end`. The range is half-open so adjacent ranges never overlap."""
    timestamp = column(timestamp)
    return (timestamp > at(start)) & (timestamp <= at(end))


def strictly_between(timestamp: ColumnOrName, start: Column, end: Column) -> Column:
    """Check `start < timestamp < end`."""
    timestamp = column(timestamp)
    return (timestamp > start) & (timestamp < end)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", column(timestamp) - at(_EPOCH), interval(_MICROSECOND))


def from_epoch_micros(count: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp, returning null outside the years 1 to 9999."""
    count = column(count)
    is_valid = count.between(
        to_micros(datetime.min - _EPOCH), to_micros(datetime.max - _EPOCH)
    )
    return when(is_valid, at(_EPOCH) + interval(_MICROSECOND) * count)


def floor_time(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    return from_epoch_micros(floor_to(epoch_micros(timestamp), to_micros(bucket_size)))


def seconds_crossed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, after flooring both to whole seconds."""
    return floor_div(epoch_micros(end), 1_000_000) - floor_div(
        epoch_micros(start), 1_000_000
    )


def days_crossed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(column(end).cast("date"), column(start).cast("date"))


def years_crossed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar years from `start` to `end`, ignoring the month and day."""
    return year(end) - year(start)


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return substring_index(column(timestamp).cast("string"), ".", 1)
