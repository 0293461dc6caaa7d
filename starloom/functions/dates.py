"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, MICROS_PER_HOUR))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def year_month(date: Column | str) -> Column:
    """Format a date as a sortable year-month string, such as '2017-03'."""
    return F.date_format(date, "yyyy-MM")


def week_start(date: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def sunday_week_of_year(date: Column | str) -> Column:
    """Return the Sunday-based week number. Days before the year's first Sunday are in week 0."""
    return F.floor((F.dayofyear(date) + 7 - F.dayofweek(date)) / 7)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar days from `start` to `end`; negative if `end` is earlier."""
    return F.datediff(end, start).cast("bigint")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates, ignoring the day of the month."""
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return months.cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds between two timestamps."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed whole seconds, truncated toward zero."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_SECOND))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed whole hours, truncated toward zero."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_HOUR))
