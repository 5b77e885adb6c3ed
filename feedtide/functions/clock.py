"""Time arithmetic that does not depend on the session time zone.

Several built-ins, including ``date_format`` and ``date_trunc``, convert a TIMESTAMP_NTZ through
the session time zone, which shifts it at daylight saving transitions. Operators therefore work on
whole epoch seconds and epoch hours, and convert back at the end.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    substring,
    substring_index,
    timestamp_add,
    unix_date,
    when,
)

HOUR_SECONDS = 3600
DAY_HOURS = 24
DAY_SECONDS = DAY_HOURS * HOUR_SECONDS

# Epoch seconds at the start of the years 1 and 10000: the range of four-digit years.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"


def hour_of(time: Column | str) -> Column:
    """Extract the hour (0-23) from an ``HH:mm:ss`` string."""
    return substring(time, 1, 2).cast("int")


def epoch_hour(day: Column | str, hour: Column) -> Column:
    """Convert a date and an hour of day to hours since the epoch."""
    return unix_date(day) * DAY_HOURS + hour


def datetime_to_epoch_hour(dt: datetime) -> int:
    """Return the epoch hour containing the naive UTC datetime ``dt``."""
    return (dt.date() - date(1970, 1, 1)).days * DAY_HOURS + dt.hour


def epoch_day(hour: Column) -> Column:
    """Convert an epoch hour to whole days since the epoch."""
    return floor(hour / DAY_HOURS).cast("int")


def epoch_hour_to_date(hour: Column) -> Column:
    """Convert an epoch hour to a date."""
    return date_from_unix_date(epoch_day(hour))


def hour_of_day(hour: Column) -> Column:
    """Convert an epoch hour to the hour of day (0-23)."""
    return pmod(hour, lit(DAY_HOURS)).cast("int")


def hour_bit(hour: Column) -> Column:
    """Return a bit flag for the hour of day, for aggregating into a daily mask with ``bit_or``."""
    return call_function("shiftleft", lit(1), hour_of_day(hour))


def second_of_day(time: Column | str) -> Column:
    """Convert an ``HH:mm:ss`` string to seconds since midnight."""
    minute, second = (substring(time, start, 2).cast("int") for start in (4, 7))
    return hour_of(time) * HOUR_SECONDS + minute * 60 + second


def epoch_second(day: Column | str, time: Column | str) -> Column:
    """Convert a date and an ``HH:mm:ss`` string to epoch seconds."""
    return unix_date(day).cast("long") * DAY_SECONDS + second_of_day(time)


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole epoch seconds."""
    return (timestamp - expr(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert whole epoch seconds to a TIMESTAMP_NTZ."""
    return timestamp_add("SECOND", seconds, expr(_EPOCH))


def hour_start(hour: Column) -> Column:
    """Return the start of an epoch hour as a TIMESTAMP_NTZ."""
    return from_epoch_seconds(hour.cast("long") * HOUR_SECONDS)


def floor_epoch_seconds(seconds: Column) -> Column:
    """Round fractional epoch seconds down; return null outside the years 1 to 9999."""
    return when(
        (seconds >= _MIN_EPOCH_SECONDS) & (seconds < _MAX_EPOCH_SECONDS_EXCLUSIVE),
        floor(seconds),
    )


def date_time_text(seconds: Column) -> Column:
    """Format fractional epoch seconds as ``yyyy-MM-dd HH:mm:ss``; return null if out of range."""
    return from_epoch_seconds(floor_epoch_seconds(seconds)).cast("string")


def parse_date_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a TIMESTAMP_NTZ; return null for other input."""
    return when(text.rlike(_DATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def time_text(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as ``HH:mm:ss``."""
    return substring(substring_index(timestamp.cast("string"), " ", -1), 1, 8)
