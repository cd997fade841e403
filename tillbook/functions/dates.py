"""Calendar arithmetic. Ages and tenures count calendar boundaries crossed, not elapsed time."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName


def years_crossed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the year boundaries between two dates: 31 December to 1 January counts as one."""
    return F.year(end) - F.year(start)


def months_crossed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates, ignoring the day of the month."""
    return 12 * years_crossed(start, end) + F.month(end) - F.month(start)


def truncate_to_month(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month start dates from `start` to `end`, inclusive."""
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def timestamp_ntz_to_micros(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, regardless of the session time zone."""
    elapsed = F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit used by `timestamp_ntz_to_micros`."""
    return duration // timedelta(microseconds=1)
