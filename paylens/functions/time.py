"""Calendar parts of instants, computed in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def delay_micros(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def delay_hours(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours, as a double."""
    return delay_micros(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))
