"""Report entry points. Each function builds one report from the exports in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.book import LoanBook
from loanloom.reports import (
    borrowers,
    cash_flows,
    estimates,
    identities,
    lending,
    pricing,
    risk,
)


def portfolio_at_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up portfolio at risk from branch level to the portfolio total."""
    return risk.portfolio_at_risk_rollup(LoanBook(spark, data_dir).mart)


def delinquency_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outstanding balances by branch, product and delinquency bucket."""
    return risk.delinquency_aging(LoanBook(spark, data_dir).mart)


def default_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates for all combinations of borrower attributes."""
    return risk.default_rate_cube(LoanBook(spark, data_dir).mart)


def score_age_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate and mean interest rate by credit score band and age band."""
    book = LoanBook(spark, data_dir)
    return risk.score_age_risk_grid(book.facts, book.customers)


def branch_manager_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches and managers by default rate within each disbursement year."""
    return risk.branch_manager_ranking(LoanBook(spark, data_dir).mart)


def monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lending volume and defaults by product and disbursement month."""
    return lending.monthly_cohorts(LoanBook(spark, data_dir).mart)


def active_borrowers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of active loans and borrowers for each branch."""
    book = LoanBook(spark, data_dir)
    return lending.active_borrowers_daily(book.facts, book.run_date)


def scheduled_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installments due and balances maturing in each future month."""
    book = LoanBook(spark, data_dir)
    return cash_flows.scheduled_cash_flows(book.facts, book.run_date)


def payoff_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the time to payoff and remaining interest for each open loan."""
    return cash_flows.payoff_projection(LoanBook(spark, data_dir).facts)


def pricing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose pricing is an outlier within their peer group."""
    return pricing.pricing_outliers(LoanBook(spark, data_dir).mart)


def implied_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interest rate implied by each loan's installments."""
    return pricing.implied_interest_rate(LoanBook(spark, data_dir).facts)


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total borrowing, outstanding balance and worst delinquency."""
    book = LoanBook(spark, data_dir)
    return borrowers.customer_exposure(book.facts, book.customers)


def top_borrowers_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 borrowers by exposure for each branch."""
    return borrowers.top_borrowers_per_branch(LoanBook(spark, data_dir).facts)


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the borrower concentration of each product's balance."""
    return borrowers.exposure_concentration(LoanBook(spark, data_dir).facts)


def repeat_borrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's position in its borrower's loan sequence."""
    return borrowers.repeat_borrowing(LoanBook(spark, data_dir).facts)


def duplicate_borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of customer ids that belong to the same person, with their combined exposure."""
    book = LoanBook(spark, data_dir)
    return identities.duplicate_borrower_groups(book.facts, book.customers)


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct borrower counts by branch and year."""
    return estimates.approx_distinct_borrowers(LoanBook(spark, data_dir).mart)


def approx_loan_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate loan size percentiles by product and country."""
    return estimates.approx_loan_size_quantiles(LoanBook(spark, data_dir).mart)


def approx_frequent_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer ids with a disproportionate share of all loans (heavy hitters)."""
    return estimates.approx_frequent_borrowers(LoanBook(spark, data_dir).facts)
