"""UTC calendar columns computed from epoch arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86_400)).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """A timestamp cut down to a multiple of ``seconds`` since the epoch (UTC hours, minutes, windows)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / F.lit(seconds)) * F.lit(seconds))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return (F.unix_seconds(_c(later)) - F.unix_seconds(_c(earlier))).cast("bigint")
