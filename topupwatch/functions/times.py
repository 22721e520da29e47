"""Timestamp arithmetic in UTC.

Spark's date and time functions depend on the session time zone. These helpers use epoch
microseconds instead, so results are the same in any session.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    to_date,
    unix_micros,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

DAY_FORMAT = "yyyyMMdd"


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to an integer number of microseconds."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return duration_to_micros(timestamp - datetime.fromtimestamp(0, UTC))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + duration_to_micros(duration))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(duration_to_micros(interval)))
    )


def ceil_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` up to a multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros + pmod(-epoch_micros, lit(duration_to_micros(interval)))
    )


def time_bucket_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index, from the epoch, of the ``interval``-sized bucket holding ``timestamp``."""
    return call_function(
        "div",
        unix_micros(floor_timestamp(timestamp, interval)),
        lit(duration_to_micros(interval)),
    )


def format_utc_day(timestamp: Column | str) -> Column:
    """Format the UTC date of a timestamp as yyyyMMdd."""
    return format_day(
        date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))
    )


def format_day(date: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(date.cast("string"), lit("-"))


def parse_day(day: Column | str) -> Column:
    """Parse a valid yyyyMMdd string as a date."""
    return to_date(day, DAY_FORMAT)


def pad_two_digits(number: Column) -> Column:
    """Format an hour or minute as a zero-padded two-digit string."""
    return lpad(number.cast("int").cast("string"), 2, "0")
