"""Reconciliation of month-end balances against the payment ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loanloom.functions.expressions import cast_money, aliased_columns, total
from loanloom.operators.calendar import number_periods
from loanloom.operators.lineage import checkpoint
from loanloom.operators.relational import union_by_name
from loanloom.operators.sizing import repartition_for_parallelism, tasks_for

_REASON_SQL = """CASE
    WHEN opening IS NULL AND closing IS NULL THEN 'no_balances'
    WHEN opening IS NULL THEN 'no_opening'
    WHEN closing IS NULL THEN 'no_closing'
    ELSE 'mismatch'
END"""


def cash_reconciliation(positions: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each loan and period between extracts where the balance change does not match repayments and write-offs.

    A loan disbursed within the period uses its loan amount as the opening balance. Payments on unknown loans are also
    reported. Balances and payments are summed in a single aggregation, so pooled accounts with many entries do not
    cause skew. There are about as many groups as rows, so both inputs are first repartitioned to bound the task size.
    """
    # The number of extract dates and of days between them is bounded by the date range, so these tables stay small.
    extract_dates = checkpoint(
        number_periods(positions, "extract_date").select("extract_date", "next_period")
    )
    periods = extract_dates.where("next_period IS NOT NULL").toDF(
        "previous_extract", "period"
    )
    date_to_period = periods.selectExpr(
        "explode(sequence(date_add(previous_extract, 1), period)) AS paid_on", "period"
    )

    period_bounds_expr = (
        "stack(2, extract_date, false, next_period, true) AS (period, opens)"
    )
    value_columns = ("outstanding_balance", "loan_amount", "disbursement_date")
    # One position per loan and extract means no hot keys. Opening and closing rows are aggregated before the shuffle.
    positions_by_loan = repartition_for_parallelism(
        positions.select("loan_id", "extract_date", *value_columns),
        tasks_for(positions),
        "loan_id",
    )
    balances = positions_by_loan.join(
        broadcast(extract_dates), "extract_date"
    ).selectExpr("loan_id", period_bounds_expr, *value_columns)
    entries = payments.join(broadcast(date_to_period), "paid_on").select(
        "loan_id", "period", "entry_type", "principal"
    )
    repartitioned_entries = repartition_for_parallelism(entries, tasks_for(payments))
    disbursed_in_period = "NOT opens AND disbursement_date > previous_extract AND disbursement_date <= period"
    movement_aggs = aliased_columns(
        opening=f"""IF(bool_or(opens), max(outstanding_balance) FILTER (WHERE opens),
            max(loan_amount) FILTER (WHERE {disbursed_in_period}))""",
        repaid=total("principal", where="entry_type = 'repayment'"),
        written_off=total("principal", where="entry_type = 'write_off'"),
        closing="max(outstanding_balance) FILTER (WHERE NOT opens)",
    )
    discrepancy = cast_money(
        "coalesce(opening, 0) - repaid - written_off - coalesce(closing, 0)"
    )
    return (
        union_by_name([balances, repartitioned_entries])
        .join(broadcast(periods), "period")
        .groupBy(*aliased_columns(extract_date="period"), "loan_id")
        .agg(*movement_aggs)
        .select("*", *aliased_columns(unexplained=discrepancy, reason=_REASON_SQL))
        .where("unexplained != 0")
    )
