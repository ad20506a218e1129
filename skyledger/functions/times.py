"""UTC calendar arithmetic.

All calculations use Unix epoch offsets, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import floor_div

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the number of whole ``bucket_micros`` intervals from the epoch to ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), bucket_micros)


def time_bucket_start(timestamp: Column | str, bucket_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its ``bucket_micros`` interval."""
    return F.timestamp_micros(time_bucket(timestamp, bucket_micros) * bucket_micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC calendar year."""
    return F.year(utc_day(timestamp))


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_micros(F.unix_date(day) * DAY)


def month_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC month."""
    return day_start(F.trunc(utc_day(timestamp), "month"))


def utc_midnight(day: dt.date) -> dt.datetime:
    """Return midnight UTC on ``day`` as a datetime, for use as a literal."""
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def collect_timestamp(df: DataFrame, agg_expr: Column) -> dt.datetime | None:
    """Collect a timestamp aggregate as a UTC datetime. Collecting it directly would use the driver's local time."""
    micros = df.agg(F.unix_micros(agg_expr)).first()[0]
    return (
        None
        if micros is None
        else utc_midnight(dt.date(1970, 1, 1)) + dt.timedelta(microseconds=micros)
    )


def within_days(column: str, start: dt.date, end: dt.date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range, in a form that supports predicate pushdown."""
    return (F.col(column) >= utc_midnight(start)) & (
        F.col(column) < utc_midnight(end + dt.timedelta(days=1))
    )


def parse_clock(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-ddTHH:mm`` as a UTC timestamp, returning null for any other input."""
    is_well_formed = text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z")
    return F.when(is_well_formed, F.concat(text, F.lit(":00Z")).try_cast("timestamp"))
