"""Durations, epoch-aligned buckets and window bounds, all in exact integer microseconds."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "us": 1, "microsecond": 1, "microseconds": 1,
    "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
    "m": 60_000_000, "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
    "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
    "d": 86_400_000_000, "day": 86_400_000_000, "days": 86_400_000_000,
}


def duration_us(value: str | int | _dt.timedelta) -> int:
    """Microseconds of ``'5 min'``, ``'1 hour'``, ``'10s'``, a ``timedelta`` or an int (us)."""
    if isinstance(value, _dt.timedelta):
        return (value.days * 86_400 + value.seconds) * 1_000_000 + value.microseconds
    if isinstance(value, int):
        return value
    match = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]+)\s*", value)
    if not match or match.group(2).lower() not in _UNITS_US:
        raise ValueError(f"unknown duration {value!r}")
    return int(match.group(1)) * _UNITS_US[match.group(2).lower()]


def micros(col: Column | str) -> Column:
    """Epoch microseconds of a timestamp column, as a long."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def from_micros(col: Column) -> Column:
    return F.timestamp_micros(col)


def floor_us(us: Column, width_us: int) -> Column:
    """Largest multiple of ``width_us`` at or below ``us`` (epoch aligned, exact for negatives)."""
    return us - F.pmod(us, F.lit(width_us))


def bucket_start(ts: Column | str, width: str | int) -> Column:
    """Start of the epoch-aligned tumbling interval of ``width`` holding ``ts``."""
    return from_micros(floor_us(micros(ts), duration_us(width)))


def plus(ts: Column | str, delta: str | int) -> Column:
    """``ts`` shifted by a duration, exactly."""
    return from_micros(micros(ts) + F.lit(duration_us(delta)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of ``ts`` in UTC, whatever the session time zone."""
    us = micros(ts)
    day_us = F.pmod(us, F.lit(86_400_000_000))
    secs = F.floor(day_us / F.lit(1_000_000)).cast("int")
    clock = F.format_string("%02d:%02d:%02d", F.floor(secs / 3600).cast("int"),
                            F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
                            F.pmod(secs, F.lit(60)))
    return F.concat_ws(" ", utc_date(ts).cast("string"), clock)
