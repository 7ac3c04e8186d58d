"""Date arithmetic. Functions that return strings build Spark SQL expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, current_date, lit, month, year

from loanloom.functions.expressions import ColumnOrName

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def date_parts(column: ColumnOrName) -> tuple[Column, Column]:
    """Return the year and month of a date."""
    return year(column), month(column)


def months_before(as_of: date | None, months: int) -> Column:
    """Subtract `months` calendar months from `as_of` (today if None), clamping to the end of shorter months."""
    return add_months(current_date() if as_of is None else lit(as_of), -months)


def month_number(date_expr: str) -> str:
    """Return a date's zero-based month index from January of year 1, for month differences and ranges."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 13)"


def month_start(month_index: str) -> str:
    """Return the first day of the month for a `month_number` index."""
    return f"add_months(DATE '0001-01-01', {month_index})"


def completed_years(birth_date: str, as_of: str) -> str:
    """Return the age in whole years on `as_of`. The age increments once the birth month and day are reached."""
    before_birthday = f"month({as_of}) * 100 + day({as_of}) < month({birth_date}) * 100 + day({birth_date})"
    return f"(year({as_of}) - year({birth_date}) - CAST({before_birthday} AS INT))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(CAST(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY} AS INT))"
