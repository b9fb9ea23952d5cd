"""Calendar features of event timestamps (no time zone involved)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000.0


def as_timestamp(value: str | dt.date | dt.datetime) -> Column:
    """A literal naive timestamp from text, a date or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def as_date(value: str | dt.date | dt.datetime) -> Column:
    """A literal date; a datetime keeps only its date."""
    return as_timestamp(value).cast("date")


def day_name(ts: Column) -> Column:
    """English weekday name, e.g. ``Saturday``."""
    return F.date_format(ts, "EEEE")


def day_of_week(ts: Column) -> Column:
    """Weekday number with Monday 0 and Sunday 6."""
    return F.weekday(ts)


def is_weekend(ts: Column) -> Column:
    """1 on Saturday or Sunday, else 0; 0 for a null timestamp."""
    return F.when(F.weekday(ts) >= 5, F.lit(1)).otherwise(F.lit(0))


def calendar_days_until(ts: Column, as_of: Column) -> Column:
    """Calendar-date difference ``date(ts) - date(as_of)``; negative for the past."""
    return F.datediff(F.to_date(ts), F.to_date(as_of))


def elapsed_days_floor(ts: Column, as_of: Column) -> Column:
    """Whole days elapsed from ``as_of`` to ``ts``, floored, fractions included.

    An event one hour before ``as_of`` gives -1, not 0 as a truncating day difference would.
    """
    micros = F.timestamp_diff("MICROSECOND", as_of, ts)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
