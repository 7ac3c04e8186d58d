"""Decimal arithmetic with explicit handling of null and zero."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from loanloom.functions.expressions import ColumnOrName, as_column


def sum_or_zero(*columns: ColumnOrName) -> Column:
    """Return the sum of the columns, or 0 if any of them is null."""
    return coalesce(reduce(operator.add, map(as_column, columns)), lit(0))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or null if the divisor is zero."""
    return try_divide(dividend, divisor)


def round_decimal(column: ColumnOrName, scale: int) -> Column:
    """Round to `scale` decimal places, with ties rounded away from zero (HALF_UP)."""
    return F.round(column, scale)
