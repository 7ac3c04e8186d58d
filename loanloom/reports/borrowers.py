"""Borrower exposure, concentration and repeat borrowing reports."""

from pyspark.sql import DataFrame

from loanloom.functions.expressions import (
    cast_money,
    aliased_columns,
    safe_divide,
    total,
)
from loanloom.functions.risk import IS_LATE, default_status
from loanloom.operators.ordered import OrderedGroups, last_before, sum_before
from loanloom.operators.quantiles import rank_distinct_values

TOP_BORROWERS = 20

_HAS_BALANCE_AND_CUSTOMER = "outstanding_balance > 0 AND customer_id != ''"


def customer_exposure(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the amount disbursed, exposure and maximum days past due per customer, including those without loans."""
    totals = {
        "loans": "count(*)",
        "products": "count(DISTINCT loan_product)",
        "disbursed": total("loan_amount"),
        "exposure": total("greatest(outstanding_balance, 0)"),
    }
    min_max = {
        "worst_days_late": "max(days_late)",
        "first_disbursement": "min(disbursement_date)",
        "last_disbursement": "max(disbursement_date)",
    }
    return (
        customers.select("customer_id")
        .distinct()
        .join(
            facts.groupBy("customer_id").agg(*aliased_columns(**totals, **min_max)),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            *(f"coalesce({name}, 0) AS {name}" for name in totals),
            *min_max,
        )
        .withColumn("in_default", default_status("worst_days_late"))
    )


def top_borrowers_per_branch(
    facts: DataFrame, places: int = TOP_BORROWERS
) -> DataFrame:
    """Return each branch's top `places` borrowers by exposure, with their share of its outstanding balance."""
    open_loans = facts.where(f"{_HAS_BALANCE_AND_CUSTOMER} AND branch_id != ''")
    measures = {
        "loans": "count(*)",
        "exposure": total("outstanding_balance"),
        "late_exposure": total("outstanding_balance", where=IS_LATE),
    }
    # Filtering right after the rank lets Spark keep only each partition's top N rows before shuffling by branch.
    top_borrowers = (
        open_loans.groupBy("branch_id", "customer_id")
        .agg(*aliased_columns(**measures))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY branch_id ORDER BY exposure DESC, customer_id) AS place",
        )
        .where(f"place <= {places}")
    )
    branch_totals = open_loans.groupBy("branch_id").agg(
        *aliased_columns(book="sum(outstanding_balance)")
    )
    share = f"{safe_divide('exposure', 'book')} AS share"
    return top_borrowers.join(branch_totals, "branch_id").selectExpr(
        "branch_id", "place", "customer_id", *measures, share
    )


def exposure_concentration(facts: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, Gini coefficient and top 1% share of borrower exposure for each product."""
    exposures = (
        facts.where(_HAS_BALANCE_AND_CUSTOMER)
        .groupBy("loan_product", "customer_id")
        .agg(*aliased_columns(exposure="sum(outstanding_balance)"))
    )
    balance = "sum(exposure * ties)"
    # Ranks `below + 1` to `below + ties` have the same exposure, so sums over ranks have closed forms.
    in_top_percent = "greatest(least(below + ties - group_rows + (group_rows + 99) DIV 100, ties), 0)"
    measures = aliased_columns(
        borrowers="sum(ties)",
        balance=cast_money(balance),
        hhi=f"sum(pow(exposure, 2) * ties) / pow({balance}, 2)",
        gini=safe_divide(
            "sum(exposure * ties * (2 * below + ties - group_rows))",
            f"{balance} * sum(ties)",
        ),
        top_percent_share=safe_divide(f"sum(exposure * {in_top_percent})", balance),
    )
    return (
        rank_distinct_values(exposures, ["loan_product"], "exposure")
        .groupBy("loan_product")
        .agg(*measures)
    )


def repeat_borrowing(facts: DataFrame) -> DataFrame:
    """Return each loan's borrower history: cycle number, days since the previous loan, prior amount and active loans.

    Duplicate rows of a loan are merged first. Disbursements and maturities then form one event timeline per borrower,
    where the active loan count is a running sum, which avoids a self-join.
    """
    loans = (
        facts.where("disbursement_date IS NOT NULL AND customer_id != ''")
        .groupBy("customer_id", "loan_id")
        .agg(
            *aliased_columns(
                starts="min(disbursement_date)",
                ends="max(maturity_date)",
                amount="max(loan_amount)",
            )
        )
    )
    timeline = loans.selectExpr(
        "customer_id",
        "loan_id",
        "amount",
        "coalesce(ends > starts, false) AS runs",
        "stack(2, starts, true, ends, false) AS (day, paid_out)",
    ).where("paid_out OR runs")
    # Maturities sort before disbursements on the same day.
    history = OrderedGroups.of(
        timeline, ["customer_id"], ["day", "paid_out", "loan_id"]
    ).look(
        earlier_loans=sum_before("int(paid_out)"),
        previous_day=last_before("IF(paid_out, day, NULL)"),
        earlier_amount=sum_before("IF(paid_out, amount, NULL)"),
        running_loans=sum_before("IF(paid_out, int(runs), -1)"),
    )
    columns = aliased_columns(
        disbursement_date="day",
        cycle_no="earlier_loans + 1",
        days_since_previous="datediff(day, previous_day)",
        prior_amount=cast_money("earlier_amount"),
    )
    return (
        history.rows()
        .where("paid_out")
        .select("customer_id", "loan_id", *columns, "running_loans")
    )
