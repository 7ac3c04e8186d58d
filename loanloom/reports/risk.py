"""Delinquency and default reports by location, product, borrower and manager."""

from pyspark.sql import DataFrame

from loanloom.functions.dates import completed_years
from loanloom.functions.expressions import aliased_columns, safe_divide, total
from loanloom.functions.risk import (
    BUCKET_EDGES,
    IN_DEFAULT,
    IS_LATE,
    at_risk_measures,
    bucket_conditions,
)
from loanloom.operators.joins import dimension_join
from loanloom.plans.mart import BORROWER_ATTRIBUTES

SCORE_BAND_WIDTH = 50
AGE_BAND_WIDTH = 10


def portfolio_at_risk_rollup(mart: DataFrame) -> DataFrame:
    """Roll up outstanding balance and at-risk ratios by portfolio (depth 0), country, region and branch (depth 3)."""
    measures = at_risk_measures("outstanding_bal")
    sums = {name: "sum(loans)" if name == "loans" else total(name) for name in measures}
    ratios = {
        f"ratio_{days}": safe_divide(f"late_{days}", "balance") for days in BUCKET_EDGES
    }
    levels = ("country", "region", "branch_id")
    return (
        _filter_open_loans(mart)
        .groupBy(*levels)
        .agg(*aliased_columns(**measures))
        .rollup(*levels)
        .agg(*aliased_columns(depth="3 - bit_count(grouping_id())", **sums))
        .select("depth", *levels, *measures, *aliased_columns(**ratios))
    )


def delinquency_aging(mart: DataFrame) -> DataFrame:
    """Return balances by branch, product and delinquency bucket, with delinquent loans' balance-weighted days late."""
    conditions = {**bucket_conditions(), "unknown": "days_late IS NULL"}
    balances = {
        f"balance_{bucket}": total("outstanding_bal", where)
        for bucket, where in conditions.items()
    }
    weighted_days_late = _weighted_mean("days_late", "outstanding_bal", where=IS_LATE)
    return (
        _filter_open_loans(mart)
        .groupBy("branch_id", "loan_product")
        .agg(
            *aliased_columns(
                loans="count(*)",
                **balances,
                overdue=total("amount_overdue"),
                weighted_days_late=weighted_days_late,
            )
        )
    )


def default_rate_cube(mart: DataFrame) -> DataFrame:
    """Return default rates and exact borrower counts for every combination of the four borrower attributes.

    `rolled_up` is a bitmask of the aggregated attributes, from 8 for gender to 1 for the income bracket.

    A distinct count over a cube would shuffle every borrower 16 times. A borrower with only one attribute combination
    falls in exactly one cell per grouping set, so those are summed and only the rest need a distinct count.
    """
    attributes = BORROWER_ATTRIBUTES
    sums = {
        "loans": "sum(loans)",
        "defaults": "sum(defaults)",
        "disbursed": total("disbursed"),
    }
    return (
        mart.groupBy("fact_customer_id", *attributes)
        .agg(
            *aliased_columns(
                loans="count(*)",
                defaults="sum(default_status)",
                disbursed=total("disbursed_amt"),
            )
        )
        .selectExpr(
            "*",
            "IF(count(*) OVER (PARTITION BY fact_customer_id) > 1, fact_customer_id, NULL) AS shared_id",
        )
        .groupBy("shared_id", *attributes)
        .agg(*aliased_columns(**sums, singles="count_if(shared_id IS NULL)"))
        .cube(*attributes)
        .agg(
            *aliased_columns(
                **sums,
                borrowers="sum(singles) + count(DISTINCT shared_id)",
                rolled_up="int(grouping_id())",
            )
        )
        .selectExpr(
            "rolled_up",
            *attributes,
            "loans",
            "borrowers",
            "defaults",
            "defaults / loans AS default_rate",
            "disbursed",
        )
    )


def score_age_risk_grid(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the default rate and mean interest rate by credit score band and borrower age band at disbursement."""
    borrowers = customers.select("customer_id", "dob", "credit_score")
    bands = aliased_columns(
        score_band=f"floor(credit_score / {SCORE_BAND_WIDTH}) * {SCORE_BAND_WIDTH}",
        age_band=f"int(floor({completed_years('dob', 'disbursement_date')} / {AGE_BAND_WIDTH}) * {AGE_BAND_WIDTH})",
    )
    measures = aliased_columns(
        loans="count(*)",
        defaults=f"count_if({IN_DEFAULT})",
        default_rate=f"count_if({IN_DEFAULT}) / count(*)",
        mean_interest_rate=safe_divide("sum(interest_rate)", "count(interest_rate)"),
    )
    return (
        dimension_join(facts, borrowers, "customer_id").groupBy(*bands).agg(*measures)
    )


def branch_manager_ranking(mart: DataFrame) -> DataFrame:
    """Rank branches and managers by ascending default rate per disbursement year, including the prior year's rate."""
    measures = aliased_columns(
        loans="count(*)",
        disbursed=total("disbursed_amt"),
        weighted_rate=_weighted_mean(
            "interest_rate", "disbursed_amt", where="disbursed_amt > 0"
        ),
        default_rate="sum(default_status) / count(*)",
    )
    window_columns = aliased_columns(
        risk_rank="rank() OVER (PARTITION BY disbursement_year ORDER BY default_rate)",
        previous_default_rate="""max(default_rate) OVER (
            PARTITION BY branch_id, manager_name ORDER BY disbursement_year
            RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)""",
    )
    return (
        mart.where("disbursement_date IS NOT NULL")
        .withColumnRenamed("dim_branch_id", "branch_id")
        .groupBy("disbursement_year", "branch_id", "manager_name")
        .agg(*measures)
        .select("*", *window_columns)
    )


def _filter_open_loans(mart: DataFrame) -> DataFrame:
    return mart.where("outstanding_bal > 0").withColumnRenamed(
        "dim_branch_id", "branch_id"
    )


def _weighted_mean(value: str, weight: str, where: str) -> str:
    filter_clause = f"FILTER (WHERE {value} IS NOT NULL AND {where})"
    return safe_divide(
        f"sum({value} * {weight}) {filter_clause}", f"sum({weight}) {filter_clause}"
    )
