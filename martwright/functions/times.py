"""Date and `timestamp_ntz` helpers. All results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def timestamp_literal(value: date | str) -> Column:
    """Build a `timestamp_ntz` literal from a date, naive datetime or ISO string."""
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: date | str) -> Column:
    """Build a date literal from a date or ISO string. Unlike `lit`, this handles any year, including sentinel dates."""
    return F.lit(str(value)).cast("date")


def is_in_period(date_col: str, start: date, end: date) -> Column:
    """Check whether `date_col` is between `start` (inclusive) and `end` (exclusive)."""
    return (F.col(date_col) >= date_literal(start)) & (
        F.col(date_col) < date_literal(end)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("decimal(20,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def start_of_hour(ts: Column) -> Column:
    """Truncate `ts` to the hour. Unlike `date_trunc`, this is unaffected by daylight saving time."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def ceil_to_day(ts: Column) -> Column:
    """Round `ts` up to a date. A timestamp at exactly midnight keeps its own date."""
    day = ts.cast("date")
    return F.when(day.cast("timestamp_ntz") == ts, day).otherwise(F.date_add(day, 1))


def parse_month(text: Column) -> Column:
    """Parse a strict yyyy-MM string as the first day of that month. Return null for any other input."""
    return F.when(text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}\z"), text.try_cast("date"))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries from `start` to `end`, negative if `end` is in an earlier month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def date_sequence(start_date: Column, num_days: Column | int) -> Column:
    """Return an array of `num_days` consecutive dates beginning at `start_date`."""
    return F.sequence(start_date, F.date_add(start_date, num_days - 1))
