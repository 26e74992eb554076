"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_end(month_index: Column | str) -> Column:
    """Return the last day of the month for a ``month_number`` value."""
    return F.last_day(F.add_months(F.lit(EPOCH), month_index))


def time_slot(micros: Column, width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``micros``."""
    return ((micros - F.pmod(micros, F.lit(width_micros))) / width_micros).cast(
        "bigint"
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        time_slot(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the last day of the timestamp's calendar month in UTC."""
    return F.last_day(utc_day(timestamp))


def last_micros_before(day: date) -> int:
    """Return the last epoch microsecond before ``day`` starts in UTC."""
    return (day - EPOCH).days * MICROS_PER_DAY - 1
