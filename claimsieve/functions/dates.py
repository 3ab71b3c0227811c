"""Date parsing and arithmetic for claim files, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    month,
    to_date,
    trunc,
    unix_date,
    when,
    year,
)

NO_DATE = "0"
_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def parse_date(text: Column) -> Column:
    """Parse exactly eight ASCII digits as a ``YYYYMMDD`` date; return null if invalid."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def is_invalid_date(text: Column) -> Column:
    """Check whether a value other than null or ``NO_DATE`` fails to parse. Never returns null."""
    return text.isNotNull() & (text != NO_DATE) & parse_date(text).isNull()


def full_years_between(start: Column, end: Column) -> Column:
    """Return the number of full years from ``start`` to ``end``, truncated toward zero.

    In a non-leap year the anniversary of 29 February falls on 1 March.
    """
    return ((_to_yyyymmdd(end) - _to_yyyymmdd(start)) / 10_000).cast("int")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours between two ``timestamp_ntz`` columns."""
    seconds = (col(end) - col(start)).cast("decimal(20,6)")
    return seconds.cast("double") / 3600


def _to_yyyymmdd(date: Column) -> Column:
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def epoch_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to the number of days since 1970-01-01."""
    return unix_date(to_date(timestamp))
