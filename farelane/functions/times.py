"""Time arithmetic on epoch microseconds. Durations are `timedelta`s throughout the library."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
QUARTER_HOUR = timedelta(minutes=15)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for `window` and `withWatermark`."""
    return f"{to_micros(duration)} microseconds"


def floor_time(
    timestamp: str | Column, duration: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Round `timestamp` down to a multiple of `duration`, aligned to the epoch plus `offset`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros - to_micros(offset), to_micros(duration))
    )


def millis_between(start: str | Column, end: str | Column) -> Column:
    """Return `end` minus `start` in milliseconds; negative if `end` is before `start`."""
    return F.unix_millis(end) - F.unix_millis(start)
