"""Loan pricing reports: rate outliers within peer groups, and implied versus stated interest rates."""

from pyspark.sql import DataFrame

from loanloom.functions.annuity import implied_monthly_factor
from loanloom.functions.dates import month_number
from loanloom.functions.expressions import aliased_columns
from loanloom.operators.joins import join_group_results
from loanloom.operators.lineage import materialize

_PEER_GROUP_COLUMNS = ("loan_product", "disbursement_year")


def pricing_outliers(mart: DataFrame) -> DataFrame:
    """Return loans whose rate is more than 1.5 interquartile ranges outside the quartiles of their product and year.

    Exact quartiles are computed from a histogram whose size is bounded by the rate's five-digit precision.
    """
    columns = (
        "loan_id",
        "dim_branch_id AS branch_id",
        *_PEER_GROUP_COLUMNS,
        "interest_rate",
    )
    loan_rates = materialize(
        mart.where("interest_rate IS NOT NULL").selectExpr(*columns)
    )
    peer_window = f"PARTITION BY {', '.join(_PEER_GROUP_COLUMNS)}"
    quartiles = {
        name: f"min(interest_rate) FILTER (WHERE reached * 4 >= {quartile} * peers)"
        for quartile, name in enumerate(("q1", "median_rate", "q3"), start=1)
    }
    group_quartiles = (
        loan_rates.groupBy(*_PEER_GROUP_COLUMNS, "interest_rate")
        .count()
        .selectExpr(
            "*", f"sum(count) OVER ({peer_window} ORDER BY interest_rate) AS reached"
        )
        .selectExpr("*", f"sum(count) OVER ({peer_window}) AS peers")
        .groupBy(*_PEER_GROUP_COLUMNS)
        .agg(*aliased_columns(**quartiles))
    )
    outlier_side = """CASE
        WHEN interest_rate < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN interest_rate > q3 + 1.5 * (q3 - q1) THEN 'high'
    END"""
    return (
        join_group_results(loan_rates, group_quartiles, _PEER_GROUP_COLUMNS)
        .selectExpr(*loan_rates.columns, *quartiles, f"{outlier_side} AS side")
        .where("side IS NOT NULL")
    )


def implied_interest_rate(facts: DataFrame) -> DataFrame:
    """Return the monthly growth factor implied by each loan's installments, alongside its stated rate.

    The implied annual rate in percent is 1200 * (monthly_factor - 1). Fees included in the installments increase it.
    """
    term = f"{month_number('maturity_date')} - {month_number('disbursement_date')}"
    return (
        facts.selectExpr(
            "loan_id",
            "loan_amount",
            "installment_amount",
            "interest_rate",
            f"{term} AS term_months",
        )
        .where("loan_amount > 0 AND installment_amount > 0 AND term_months >= 1")
        .withColumn(
            "monthly_factor",
            implied_monthly_factor("loan_amount", "installment_amount", "term_months"),
        )
    )
