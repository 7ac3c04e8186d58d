"""Helpers for writing measures as Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `name="SQL expression"` arguments."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def cast_money(amount: str) -> str:
    """Cast `amount` to the decimal type used for all reported monetary totals."""
    return f"CAST({amount} AS DECIMAL(22, 2))"


def total(amount: str, where: str | None = None) -> str:
    """Sum `amount` over the rows matching `where` and cast to the money type. An empty sum is 0."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return cast_money(f"coalesce(sum({amount}){filter_clause}, 0)")


def safe_divide(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
