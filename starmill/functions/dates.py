"""Date parsing, validation and arithmetic. All functions are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    get,
    last_day,
    lit,
    make_date,
    trunc,
    when,
)

# Lower bound for valid birthdates and upper bound for valid order, ship and due dates.
EARLIEST_BIRTHDATE = date(1924, 1, 1)
LATEST_SALES_DATE = date(2050, 1, 1)

# Range of eight-digit integers, the length that yyyyMMdd requires.
INT_DATE_RANGE = (10_000_000, 99_999_999)

MONTH_LENGTHS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def parse_int_date(number: Column) -> Column:
    """Parse a yyyyMMdd integer, returning null unless it has eight digits and is a valid date.

    Extracting the parts arithmetically is several times faster than parsing a string.
    """
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    is_in_month = (day >= 1) & (day <= get(expr(f"array{MONTH_LENGTHS}"), month - 1))
    is_leap_day = (number % 10_000 == 229) & (
        dayofmonth(last_day(make_date(year, lit(2), lit(1)))) == 29
    )
    return when(
        number.between(*INT_DATE_RANGE) & (is_in_month | is_leap_day),
        make_date(year, month, day),
    )


def to_int_date(date_col: Column) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def date_literal(value: date) -> Column:
    """Return a date literal."""
    return lit(value.isoformat()).cast("date")


def time_literal(value: datetime) -> Column:
    """Return a timestamp_ntz literal, cast from a string because a Python datetime shifts with the host time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def null_future_date(date_col: Column, today: date) -> Column:
    """Replace dates after `today` with null."""
    return when(date_col <= date_literal(today), date_col)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def years_crossed(start: Column | str, end: Column | str) -> Column:
    """Count the calendar year boundaries between two dates. For example, 31 December to 1 January is 1."""
    return F.year(end) - F.year(start)


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Count the calendar month boundaries between two dates."""
    return years_crossed(start, end) * 12 + F.month(end) - F.month(start)
