"""Delinquency and default definitions. Functions that return strings build Spark SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from loanloom.functions.expressions import ColumnOrName, as_column, total

# Delinquency buckets, and the days-past-due lower bound of each bucket after the first.
BUCKETS = ("par_0", "par_30", "par_60", "par_90")
BUCKET_EDGES = (1, 30, 60)

DEFAULT_DAYS = 60

IS_LATE = f"days_late >= {BUCKET_EDGES[0]}"
IN_DEFAULT = f"days_late >= {DEFAULT_DAYS}"


def default_status(days: ColumnOrName, threshold: int = DEFAULT_DAYS) -> Column:
    """Return 1 if at least `threshold` days past due, otherwise 0. Null is treated as not in default."""
    return when(as_column(days) >= threshold, 1).otherwise(0)


def bucket_conditions(
    days: str = "days_late", edges: Sequence[int] = BUCKET_EDGES
) -> dict[str, str]:
    """Map each delinquency bucket to its SQL predicate on `days`. Null matches no bucket."""
    first, second, third = edges
    conditions = (
        f"{days} < {first}",
        f"{days} >= {first} AND {days} < {second}",
        f"{days} >= {second} AND {days} < {third}",
        f"{days} >= {third}",
    )
    return dict(zip(BUCKETS, conditions))


def bucket_name(days: str = "days_late") -> str:
    """Return the delinquency bucket name for `days`, or 'unknown' if it is null."""
    cases = " ".join(
        f"WHEN {condition} THEN '{bucket}'"
        for bucket, condition in bucket_conditions(days).items()
    )
    return f"CASE {cases} ELSE 'unknown' END"


def at_risk_measures(balance: str) -> dict[str, str]:
    """Build portfolio-at-risk aggregates: loan count, total balance and balances 1+, 30+ and 60+ days past due."""
    past_due_totals = {
        f"late_{days}": total(balance, where=f"days_late >= {days}")
        for days in BUCKET_EDGES
    }
    return {"loans": f"count({balance})", "balance": total(balance), **past_due_totals}
