"""Cash flow and payoff projections for open loans."""

from datetime import date

from pyspark.sql import DataFrame

from loanloom.functions.annuity import amortize
from loanloom.functions.dates import month_number, month_start
from loanloom.functions.expressions import cast_money, aliased_columns, total
from loanloom.functions.risk import IS_LATE

HORIZON_MONTHS = 360


def scheduled_cash_flows(facts: DataFrame, run_date: date) -> DataFrame:
    """Return the installments due per product and month after the run date, with the amount due on delinquent loans.

    Each open loan owes one installment a month through its maturity month. Loans are aggregated by that month, and a
    reverse cumulative sum gives the amount due in each month, which avoids exploding every loan into monthly rows.
    """
    first_month = month_number(f"DATE '{run_date}' + 1")
    maturity_desc_window = "OVER (PARTITION BY loan_product ORDER BY matures DESC)"
    measures = {
        "installments": "count(*)",
        "scheduled": total("installment_amount"),
        "at_risk": total("installment_amount", where=IS_LATE),
    }
    return (
        facts.where(
            f"outstanding_balance > 0 AND installment_amount > 0 AND maturity_date > DATE '{run_date}'"
        )
        .groupBy(
            "loan_product", *aliased_columns(matures=month_number("maturity_date"))
        )
        .agg(*aliased_columns(**measures, balance=total("outstanding_balance")))
        .selectExpr(
            "loan_product",
            "matures",
            "balance",
            f"coalesce(lead(matures) {maturity_desc_window} + 1, {first_month}) AS since",
            *(f"sum({name}) {maturity_desc_window} AS {name}" for name in measures),
        )
        .selectExpr("*", "explode(sequence(since, matures)) AS due")
        .select(
            "loan_product",
            *aliased_columns(
                due_month=month_start("due"),
                installments="installments",
                scheduled=cast_money("scheduled"),
                at_risk=cast_money("at_risk"),
                maturing_balance=cast_money("IF(due = matures, balance, 0)"),
            ),
        )
    )


def payoff_projection(facts: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Project whether each open loan is repaid within `horizon` months, with months to payoff and total interest."""
    return (
        facts.where(
            "outstanding_balance > 0 AND installment_amount > 0 AND interest_rate >= 0"
        )
        .withColumn(
            "payoff",
            amortize(
                "outstanding_balance", "installment_amount", "interest_rate", horizon
            ),
        )
        .select(
            "loan_id",
            "outstanding_balance",
            *aliased_columns(
                repaid="payoff IS NOT NULL",
                months_to_payoff="payoff.months",
                total_interest=cast_money("payoff.interest_cents * 0.01"),
                last_payment="CAST(payoff.last_payment_cents * 0.01 AS DECIMAL(12, 2))",
            ),
        )
    )
