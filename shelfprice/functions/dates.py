"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ymd(c: Column) -> Column:
    """A `yyyyMMdd` string as a DATE; null when it is not a valid date."""
    return F.try_to_date(c, "yyyyMMdd")


def version_date(version: Column) -> Column:
    """The date a version names: its first eight characters read as `yyyyMMdd`."""
    return parse_ymd(F.substring(version, 1, 8))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def iso_weekday(d: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(d) + 1


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("int")


def day_label(d: Column) -> Column:
    """(ISO weekday + 1) mod 7: Saturday 0, Sunday 1, ..., Friday 6."""
    return F.pmod(iso_weekday(d) + 1, F.lit(7)).cast("int")


def ymd_text(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd")
