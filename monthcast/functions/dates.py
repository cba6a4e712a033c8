"""Date parsing, weekdays and time-zone independent day arithmetic."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


# Shape of a valid text day: four-digit year, two-digit month and day, nothing around them.
ISO_DAY_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def parse_iso_day(col: Column) -> Column:
    """A ``yyyy-MM-dd`` text day (four-digit year, two-digit month and day, real date) or null.

    The shape is checked first; the cast then rejects days that do not exist. Casting is
    cheaper per row than a pattern-based parser."""
    return F.when(col.rlike(ISO_DAY_PATTERN), col.try_cast("date"))


def parse_calendar_day(col: Column) -> Column:
    """A month/day/year text day, with or without leading zeros, surrounding spaces trimmed."""
    return F.try_to_date(F.trim(col), "M/d/yyyy")


def weekday(col: Column) -> Column:
    """Monday = 0 to Sunday = 6."""
    return F.weekday(col)


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_since_utc_midnight(day: Column, ts: Column) -> Column:
    """Hours from ``day`` 00:00 UTC to the instant ``ts``."""
    start = F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
    return (F.unix_micros(ts) - start) / F.lit(float(MICROS_PER_HOUR))


def utc_instant(day: dt.date, hour: int = 0) -> dt.datetime:
    """``day`` at ``hour``:00 UTC as an aware datetime, usable as a Spark literal."""
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def first_run_day_seeing(ts: Column, hour: int) -> Column:
    """First day ``r`` whose run at ``hour``:00 UTC sees a row loaded at ``ts`` (strictly before)."""
    shifted = F.unix_micros(ts) - F.lit(hour * MICROS_PER_HOUR)
    return F.date_add(F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int")), 1)


def last_day_of_month(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def source_day(day: Column, anchor: Column) -> Column:
    """The day in ``[anchor-6, anchor]`` with the weekday of ``day`` (for ``day > anchor``)."""
    weeks_back = F.floor((F.datediff(day, anchor) + F.lit(6)) / F.lit(7)).cast("int")
    return F.date_sub(day, weeks_back * F.lit(7))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """An aware datetime; naive values and ISO text are read as UTC."""
    if isinstance(value, dt.datetime):
        ts = value
    elif isinstance(value, dt.date):
        ts = dt.datetime(value.year, value.month, value.day)
    else:
        ts = dt.datetime.fromisoformat(str(value))
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
