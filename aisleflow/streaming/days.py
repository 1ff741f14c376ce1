"""Compute the UTC days affected by a batch, so that jobs can prune the partitions they read."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    explode,
    sequence,
    timestamp_micros,
    unix_micros,
)

from aisleflow.functions.times import utc_day_number

ZERO_DURATION = timedelta(0)
ONE_DAY = timedelta(days=1)


def shift_timestamp(timestamp_col: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would be affected by DST in the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp_col) + offset // timedelta(microseconds=1)
    )


def explode_epoch_days(start: Column | str, end: Column | str) -> Column:
    """Generate one row per UTC epoch day from ``start`` to ``end``, inclusive."""
    return explode(sequence(utc_day_number(start), utc_day_number(end)))


def collect_days_in_window(
    df: DataFrame,
    timestamp_col: str,
    before: timedelta = ZERO_DURATION,
    after: timedelta = ZERO_DURATION,
) -> list[int]:
    """Collect the days in the window around each timestamp. The date range bounds the size of the result."""
    return collect_distinct_days(
        df.select(
            explode_epoch_days(
                shift_timestamp(timestamp_col, -before),
                shift_timestamp(timestamp_col, after),
            ).alias("day")
        )
    )


def expand_days(
    days: Iterable[int],
    before: timedelta = ZERO_DURATION,
    after: timedelta = ZERO_DURATION,
) -> list[int]:
    """Expand ``days`` by the ``before`` and ``after`` durations, rounded up to whole days."""
    offsets = range(-ceil(before / ONE_DAY), ceil(after / ONE_DAY) + 1)
    return sorted({day + offset for day in days for offset in offsets})


def collect_distinct_days(df: DataFrame) -> list[int]:
    """Collect the distinct values of the ``day`` column into a sorted list."""
    return sorted(df.agg(collect_set("day")).first()[0])
