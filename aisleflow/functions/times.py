"""Timestamp and date helpers that are independent of the session and system time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timezone,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SECONDS_PER_DAY = 86_400

# An ISO-8601 timestamp: a date, T or a space, a time of day, and an optional UTC offset.
LOCAL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
UTC_NAMES = ("UTC", "Etc/UTC", "GMT")


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC unless it has an offset. Any other input becomes null.

    A plain cast would accept ``2025`` or ``09:40`` as a timestamp, and would apply the session time zone.
    """
    # A per-row time zone lookup doubles the cost. In a UTC session the optimizer prunes that branch.
    needs_zone = ~current_timezone().isin(*UTC_NAMES) & text.rlike(
        rf"{LOCAL_TIME_PATTERN}\z"
    )
    normalized = when(needs_zone, concat(text, lit("Z"))).when(
        text.rlike(rf"{LOCAL_TIME_PATTERN}{UTC_OFFSET_PATTERN}?\z"), text
    )
    return normalized.try_cast("timestamp")


def pad_iso_timestamp(text: Column) -> Column:
    """Pad an ISO date with midnight and a minute-precision timestamp with seconds. Other strings are unchanged."""
    with_time = regexp_replace(text, r"\A(\d{4}-\d\d-\d\d)\z", "$1T00:00")
    return regexp_replace(
        with_time,
        rf"\A(\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d)({UTC_OFFSET_PATTERN}?)\z",
        "$1:00$2",
    )


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(utc_day_number(timestamp))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """The date on the wall calendar in a zone such as ``America/New_York``, daylight saving observed."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded toward negative infinity."""
    micros = micros_between(start, end)
    micros_per_second = lit(MICROS_PER_SECOND)
    return call_function(
        "div", micros - pmod(micros, micros_per_second), micros_per_second
    )
