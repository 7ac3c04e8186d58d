"""Delinquency derived from actual repayments, independently of the days past due reported by the lender."""

from pyspark.sql import DataFrame

from loanloom.functions.dates import month_number
from loanloom.functions.expressions import aliased_columns
from loanloom.operators.relational import filter_valid_key
from loanloom.plans.cleaning import src_loans


def installment_settlement(extracts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the settlement date, unpaid amount and days late for each installment due by its loan's latest extract.

    Repayments are allocated to the oldest installments first (FIFO). They are pre-aggregated by day, which bounds the
    rows per loan. Each daily total then settles a range of installments, so no installment matches multiple payments.
    """
    daily_repayments = (
        payments.where("entry_type = 'repayment'")
        .groupBy("loan_id", "paid_on")
        .agg(*aliased_columns(cash="sum(amount)"))
    )
    schedules = _loan_schedules(extracts)
    join_condition = (schedules.loan_id == daily_repayments.loan_id) & (
        daily_repayments.paid_on <= schedules.cutoff
    )
    loan_window = "OVER (PARTITION BY loan_id ORDER BY paid_on)"
    window_columns = aliased_columns(
        paid=f"coalesce(sum(cash) {loan_window}, 0)",
        is_last=f"lead(paid_on) {loan_window} IS NULL",
    )
    # The row for the last payment date also generates the installments that remain unsettled.
    first_installment = "(paid - coalesce(cash, 0)) DIV installment_amount + 1"
    last_installment = (
        "IF(is_last, installments, least(paid DIV installment_amount, installments))"
    )
    shortfall = "installment_no * installment_amount - paid"
    return (
        schedules.join(daily_repayments, join_condition, "left")
        .drop(daily_repayments.loan_id)
        .select("*", *window_columns)
        .where(f"{first_installment} <= {last_installment}")
        .selectExpr(
            "*",
            f"explode(sequence(int({first_installment}), int({last_installment}))) AS installment_no",
        )
        .select(
            "*",
            *aliased_columns(
                due_date="add_months(disbursement_date, installment_no)",
                settled_on=f"IF({shortfall} <= 0, paid_on, NULL)",
                unpaid=f"CAST(least(greatest({shortfall}, 0), installment_amount) AS DECIMAL(12, 2))",
            ),
        )
        .select(
            *(
                "loan_id",
                "installment_no",
                "due_date",
                "installment_amount",
                "settled_on",
                "unpaid",
            ),
            *aliased_columns(
                days_late="greatest(datediff(coalesce(settled_on, cutoff), due_date), 0)"
            ),
        )
    )


def _loan_schedules(extracts: DataFrame) -> DataFrame:
    """Return each loan's terms (per-column maximum across extracts) and the `installments` due by its latest extract."""
    term_aggs = {
        name: f"max({name})"
        for name in ("disbursement_date", "maturity_date", "installment_amount")
    }
    term_months, age_months = (
        f"({month_number(column)} - {month_number('disbursement_date')})"
        for column in ("maturity_date", "cutoff")
    )
    return (
        filter_valid_key(src_loans(extracts, keep=["extract_date"]), "loan_id")
        .groupBy("loan_id")
        .agg(*aliased_columns(**term_aggs, cutoff="max(extract_date)"))
        .where(
            "disbursement_date IS NOT NULL AND maturity_date IS NOT NULL AND installment_amount > 0"
        )
        .select(
            "*",
            *aliased_columns(
                installments=f"least({term_months}, {age_months} - int(add_months(disbursement_date, {age_months}) > cutoff))"
            ),
        )
    )
