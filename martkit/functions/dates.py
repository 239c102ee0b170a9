"""Calendar expressions shared by loads, reports and audits.

Dates travel through the warehouse as integer ``yyyyMMdd`` keys. Every helper
here is a plain Column expression, so it stays inside whole-stage code
generation and never raises under ANSI mode: an impossible key such as
20230229 yields NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END_DATE = "9999-12-31"

MICROS_PER_DAY = 86_400_000_000


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def date_from_key(key: Column | str) -> Column:
    """Date named by an integer ``yyyyMMdd`` key, or NULL if it is not a real day."""
    k = F.col(key) if isinstance(key, str) else key
    y = F.floor(k / 10000)
    m = F.floor(k / 100) % 100
    d = k % 100
    valid = (
        k.isNotNull()
        & y.between(1, 9999)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= _days_in_month(y, m))
    )
    return F.when(valid, F.make_date(y.cast("int"), m.cast("int"), d.cast("int")))


def key_is_real_day(key: Column | str) -> Column:
    """True when the ``yyyyMMdd`` key names a real calendar day."""
    return date_from_key(key).isNotNull()


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date column."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_year(key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.floor(k / 10000).cast("int")


def key_month(key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return (F.floor(k / 100) % 100).cast("int")


def padded_month_name(month: Column | str) -> Column:
    """English month name blank-padded to nine characters, e.g. ``'May      '``."""
    m = F.col(month) if isinstance(month, str) else month
    return F.rpad(F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMMM"), 9, " ")


def padded_day_name(d: Column | str) -> Column:
    """English weekday name blank-padded to nine characters."""
    c = F.col(d) if isinstance(d, str) else d
    return F.rpad(F.date_format(c, "EEEE"), 9, " ")


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday, independent of locale settings."""
    c = F.col(d) if isinstance(d, str) else d
    return F.dayofweek(c).isin(1, 7)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def whole_days_between(start_date: Column | str, ts: Column | str) -> Column:
    """Whole days from ``start_date`` at 00:00 UTC to timestamp ``ts``, rounded down."""
    s = F.col(start_date) if isinstance(start_date, str) else start_date
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t) - F.unix_date(s).cast("long") * MICROS_PER_DAY
    return F.floor(micros / MICROS_PER_DAY).cast("int")


def month_start(d: Column | str) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.make_date(F.year(c), F.month(c), F.lit(1))
