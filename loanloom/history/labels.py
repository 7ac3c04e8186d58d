"""Default labels with a fixed observation window for every loan.

The mart's label reflects current default status, so older loans have had longer to default and cured loans no longer
count as defaulted. Fixed-horizon labels make default rates comparable across datasets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from loanloom.functions.dates import month_number, month_start
from loanloom.functions.expressions import aliased_columns
from loanloom.functions.risk import IN_DEFAULT

LABEL_HORIZONS = (6, 12)


def fixed_horizon_labels(
    positions: DataFrame, horizons: Sequence[int] = LABEL_HORIZONS
) -> DataFrame:
    """Label each loan per horizon with `build_horizon_labels`, using its earliest disbursement month as the cohort."""
    loan_cohorts = positions.groupBy("loan_id").agg(
        *aliased_columns(cohort=month_number("min(disbursement_date)"))
    )
    label_columns = {f"default_within_{months}": months for months in horizons}
    labels = build_horizon_labels(loan_cohorts, positions, label_columns)
    return labels.select(
        "loan_id", *aliased_columns(cohort_month=month_start("cohort")), *label_columns
    )


def build_horizon_labels(
    loan_cohorts: DataFrame, positions: DataFrame, horizons: Mapping[str, int]
) -> DataFrame:
    """Build one default label per horizon for each `loan_id` that has positions.

    The observation window is the `cohort` month plus the horizon in months. The label is 1 if the loan was in default
    in any extract in the window. Otherwise it is 0 if the loan was repaid in the window or `days_late` is known in the
    final month. It is null in all other cases, and whenever the window extends beyond the extracts at either end.
    """
    extract_month = month_number("extract_date")
    first_month, last_month = positions.selectExpr(
        f"min({extract_month})", f"max({extract_month})"
    ).first()

    def build_label_expr(months: int) -> str:
        in_window = f"age BETWEEN 0 AND {months}"
        survived = f"{in_window} AND outstanding_balance <= 0 OR age = {months} AND days_late IS NOT NULL"
        return f"CASE WHEN bool_or({in_window} AND {IN_DEFAULT}) THEN 1 WHEN bool_or({survived}) THEN 0 END"

    label_columns = (
        when(
            col("cohort").between(lit(first_month), lit(last_month) - months),
            expr(build_label_expr(months)),
        ).alias(name)
        for name, months in horizons.items()
    )
    positions_with_age = positions.join(loan_cohorts, "loan_id").select(
        "*", *aliased_columns(age=f"{extract_month} - cohort")
    )
    return positions_with_age.groupBy("loan_id", "cohort").agg(*label_columns)
