"""Time bucketing by epoch arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_ts(ts: Column | str, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(86400 * MICROS)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS))


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp; callers run in a UTC session."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
