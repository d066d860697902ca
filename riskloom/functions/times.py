"""Timestamp parsing and calendar features in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"

_CLOCK_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO-style timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    with_zone = F.when(text.rlike(rf"{_CLOCK_TIME}\z"), F.concat(text, F.lit("Z")))
    return with_zone.when(text.rlike(rf"{_CLOCK_TIME}{_ZONE}\z"), text).try_cast(
        "timestamp"
    )


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return micros_between(start, end) / MICROS_PER_HOUR


def utc_hour(timestamp: Column) -> Column:
    return (F.pmod(F.unix_micros(timestamp), MICROS_PER_DAY) / MICROS_PER_HOUR).cast(
        "int"
    )


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def weekday_name(date: Column) -> Column:
    return F.get(F.split(F.lit(WEEKDAYS), " "), F.weekday(date))


def month_label(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring_index(date.cast("string"), "-", 2)


def active_days(start: Column, end: Column) -> Column:
    """Count UTC calendar days between two timestamps, with a minimum of 1. Return null if either is null."""
    days = F.datediff(utc_day(end), utc_day(start))
    return F.when(days < 1, 1).otherwise(days)
