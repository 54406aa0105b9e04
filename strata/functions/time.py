"""Calendar expressions in UTC, independent of the session time zone.

Spark's `to_date(ts)` uses the session time zone; these helpers work on the
microseconds since the epoch instead, so a job gives the same dates on any
cluster configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_day_start(ts: str | Column) -> Column:
    """Midnight UTC of the timestamp's day, as a timestamp."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    return F.timestamp_micros(micros.cast("bigint"))


def utc_midnight(d: str | Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    micros = F.unix_date(_col(d)).cast("bigint") * F.lit(MICROS_PER_DAY)
    return F.timestamp_micros(micros)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """`later - earlier` in hours, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / F.lit(float(MICROS_PER_HOUR))


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """`later - earlier` in microseconds, as a bigint."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
