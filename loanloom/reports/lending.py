"""Lending volume and portfolio size over time."""

from datetime import date

from pyspark.sql import DataFrame

from loanloom.functions.dates import month_number
from loanloom.functions.expressions import cast_money, aliased_columns, total
from loanloom.operators.calendar import accumulate_deltas
from loanloom.operators.lineage import checkpoint
from loanloom.plans.mart import MONTH_RANK, month_rank

BOOK_START = date(2022, 1, 1)


def monthly_cohorts(mart: DataFrame) -> DataFrame:
    """Return volume and default rate by product and disbursement month, with running and trailing 12-month totals."""
    cohorts = checkpoint(
        mart.where("disbursement_date IS NOT NULL")
        .groupBy(
            "loan_product",
            *aliased_columns(cohort_month="trunc(disbursement_date, 'month')"),
        )
        .agg(
            *aliased_columns(
                loans="count(*)",
                disbursed=total("disbursed_amt"),
                default_rate="sum(default_status) / count(*)",
            )
        )
    )
    month_window = f"PARTITION BY loan_product ORDER BY {month_number('cohort_month')}"
    totals = aliased_columns(
        cumulative_disbursed=cast_money(f"sum(disbursed) OVER ({month_window})"),
        trailing_12_disbursed=cast_money(
            f"sum(disbursed) OVER ({month_window} RANGE 11 PRECEDING)"
        ),
    )
    ranked = month_rank(cohorts, "cohort_month").withColumnRenamed(
        MONTH_RANK, "month_rank"
    )
    return ranked.select(
        "loan_product",
        "cohort_month",
        "month_rank",
        "loans",
        "disbursed",
        "default_rate",
        *totals,
    )


def active_borrowers_daily(
    facts: DataFrame, run_date: date, start: date = BOOK_START
) -> DataFrame:
    """Return the active loan count, amount and distinct borrowers per branch and day, from `start` to the run date.

    A loan is active from disbursement through the day before maturity. It contributes one delta at each end instead
    of being exploded into daily rows. A borrower is counted at a branch for as long as they have at least one active
    loan there.
    """
    num_days = (run_date - start).days + 1
    per_borrower = (
        facts.where("disbursement_date < maturity_date")
        .select(
            "branch_id",
            "customer_id",
            *aliased_columns(
                lent="coalesce(loan_amount, 0)",
                enters=f"greatest(datediff(disbursement_date, DATE '{start}'), 0)",
                leaves=f"least(datediff(maturity_date, DATE '{start}'), {num_days})",
            ),
        )
        .where("enters < leaves")
        .selectExpr(
            "branch_id",
            "customer_id",
            "lent",
            "stack(2, enters, 1, leaves, -1) AS (day, direction)",
        )
        .groupBy("branch_id", "customer_id", "day")
        .agg(*aliased_columns(loans="sum(direction)", amount="sum(direction * lent)"))
    )
    # After aggregation even the largest borrower has at most one row per day, which bounds the window partition size.
    active_loan_count = (
        "sum(loans) OVER (PARTITION BY branch_id, customer_id ORDER BY day)"
    )
    deltas = per_borrower.selectExpr("*", f"{active_loan_count} AS held").selectExpr(
        "*",
        "IF(customer_id != '', int(held > 0) - int(held - loans > 0), 0) AS borrowers",
    )
    return (
        accumulate_deltas(deltas, "branch_id", "day", ["loans", "amount", "borrowers"])
        .where("loans > 0")
        .selectExpr(
            f"DATE '{start}' + day AS book_date",
            "branch_id",
            "loans",
            f"{cast_money('amount')} AS amount",
            "borrowers",
        )
    )
