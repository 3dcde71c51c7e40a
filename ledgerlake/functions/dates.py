"""Date and timestamp helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date; null stays null."""
    return F.trunc(day, "month")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, exact to the microsecond, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def hours_between(start: Column, end: Column) -> Column:
    """end - start in hours, from exact microseconds, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def timestamp_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = round(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: dt.date | str) -> Column:
    """A date literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")
