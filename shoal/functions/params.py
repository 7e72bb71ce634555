"""Literal helpers for job parameters (instants, dates, intervals)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = dt.datetime | dt.date | str


def to_datetime(value: TimeLike) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


def ntz(value: TimeLike) -> Column:
    """A naive (``timestamp_ntz``) literal, independent of the session time zone."""
    t = to_datetime(value)
    return F.expr(f"TIMESTAMP_NTZ'{t.isoformat(sep=' ')}'")


def day_start(value: TimeLike) -> dt.datetime:
    t = to_datetime(value)
    return dt.datetime(t.year, t.month, t.day)


def day_end(value: TimeLike) -> dt.datetime:
    """Last microsecond of the day: a date used as an upper bound covers the whole day."""
    return day_start(value) + dt.timedelta(days=1) - dt.timedelta(microseconds=1)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a naive timestamp.

    Built from calendar fields so that no session time zone (and no daylight
    saving shift) is involved, unlike casting to an instant.
    """
    days = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("bigint")
    secs = F.extract(F.lit("SECOND"), ts)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (secs * F.lit(1_000_000)).cast("bigint")
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with fractions (microsecond precision),
    independent of the session time zone."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(1e6)
