"""Tests for each portfolio report against hand-computed values for a four-loan portfolio."""

from datetime import date
from decimal import Decimal

import pytest

from loanloom.operators.lineage import materialize
from loanloom.plans.mart import analytics
from loanloom.reports import (
    borrowers,
    cash_flows,
    identities,
    lending,
    pricing,
    queries,
    risk,
)
from tests.samples import (
    to_row_counter,
    branch,
    make_branches_df,
    customer,
    make_customers_df,
    make_facts_df,
    loan,
)

RUN_DATE = date(2025, 11, 30)
_COLUMNS = (
    "customer_id",
    "branch_id",
    "disbursement_date",
    "maturity_date",
    "outstanding_balance",
    "days_past_due",
)
_LOANS = {
    "L1": ("C1", "B1", "2024-01-15", "2026-01-15", "100", "0"),
    "L2": ("C1", "B1", "2025-01-10", "2025-12-10", "200", "60"),
    "L3": ("C2", "B1", "2025-01-20", "2025-01-22", "700", "10"),
    "L4": ("C2", "B2", "2025-02-01", "2026-02-01", "0", None),
}


@pytest.fixture(scope="module")
def facts(spark):
    overrides = {"L4": {"interest_rate": "40"}}
    rows = [
        loan(key, **dict(zip(_COLUMNS, values)), **overrides.get(key, {}))
        for key, values in _LOANS.items()
    ]
    return materialize(make_facts_df(spark, rows))


@pytest.fixture(scope="module")
def customers(spark):
    near_duplicate = customer(
        "C2", customer_name="anne lee", gender="male", credit_score="700"
    )
    return materialize(
        make_customers_df(
            spark,
            [customer("C1"), near_duplicate, customer("C3", customer_name="bo chen")],
        )
    )


@pytest.fixture(scope="module")
def mart(spark, facts, customers):
    return materialize(
        analytics(
            facts, customers, make_branches_df(spark, [branch("B1"), branch("B2")])
        )
    )


def test_portfolio_at_risk_and_aging_weight_delinquency_by_outstanding_balance(mart):
    rollup = to_row_counter(
        risk.portfolio_at_risk_rollup(mart),
        "loans",
        "balance",
        "ratio_1",
        "ratio_30",
        "ratio_60",
    )
    assert rollup == {(3, 1000, 0.9, 0.2, 0.2): 4}
    assert to_row_counter(risk.delinquency_aging(mart)) == {
        ("B1", "Mortgage", 3, 100, 700, 0, 200, 0, 0, 19_000 / 900): 1
    }


def test_default_rates_by_attribute_score_and_age(mart, facts, customers):
    cube = to_row_counter(
        risk.default_rate_cube(mart), "gender", "loans", "borrowers", "default_rate"
    )
    assert cube == {
        ("Female", 2, 1, 0.5): 8,
        ("Male", 2, 1, 0): 8,
        (None, 4, 2, 0.25): 8,
    }
    assert set(to_row_counter(risk.score_age_risk_grid(facts, customers))) == {
        (650, 40, 2, 1, 0.5, 12),
        (700, 40, 2, 0, 0, 26),
    }


def test_branch_ranking_is_per_year_and_includes_previous_default_rate(mart):
    columns = (
        "disbursement_year",
        "branch_id",
        "default_rate",
        "risk_rank",
        "previous_default_rate",
    )
    ranking = set(to_row_counter(risk.branch_manager_ranking(mart), *columns))
    assert ranking == {
        (2024, "B1", 0, 1, None),
        (2025, "B1", 0.5, 2, 0),
        (2025, "B2", 0, 1, None),
    }


def test_trailing_12_months_excludes_same_month_of_prior_year(mart):
    cohorts = to_row_counter(
        lending.monthly_cohorts(mart),
        "month_rank",
        "cumulative_disbursed",
        "trailing_12_disbursed",
    )
    assert set(cohorts) == {(1, 1000, 1000), (2, 3000, 2000), (3, 4000, 3000)}


def test_borrower_with_overlapping_loans_is_counted_once_per_day(facts):
    daily_df = lending.active_borrowers_daily(
        facts, run_date=date(2025, 1, 22), start=date(2025, 1, 19)
    )
    assert [row[2:] for row in sorted(daily_df.collect())] == [
        (2, 2000, 1),
        (3, 3000, 2),
        (3, 3000, 2),
        (2, 2000, 1),
    ]


def test_open_loans_have_monthly_installments_until_maturity(facts):
    schedule = set(
        to_row_counter(
            cash_flows.scheduled_cash_flows(facts, RUN_DATE).drop("loan_product")
        )
    )
    assert schedule == {
        (date(2025, 12, 1), 2, 100, 50, 200),
        (date(2026, 1, 1), 1, 50, 0, 100),
    }


def test_payoff_projection_amortizes_balance_with_partial_final_installment(facts):
    payoff = cash_flows.payoff_projection(facts).where("loan_id = 'L1'").first()
    assert payoff[2:] == (True, 3, Decimal("1.53"), Decimal("1.53"))


def test_pricing_outliers_require_sufficient_peer_group_size(mart):
    assert pricing.pricing_outliers(mart).isEmpty()
    single_year_df = mart.drop("disbursement_year").selectExpr(
        "*", "2025 AS disbursement_year"
    )
    assert to_row_counter(
        pricing.pricing_outliers(single_year_df), "loan_id", "q3", "side"
    ) == {("L4", 12, "high"): 1}


def test_present_value_at_implied_rate_equals_loan_amount(spark, small_book):
    rows = queries.implied_interest_rate(spark, small_book).collect()
    assert len(rows) > 1000
    for row in rows:
        discount_factors = (
            row.monthly_factor**-month for month in range(1, row.term_months + 1)
        )
        present_value = float(row.installment_amount) * sum(discount_factors)
        assert present_value == pytest.approx(float(row.loan_amount), rel=1e-6)


def test_customer_exposure_top_borrowers_and_concentration(facts, customers):
    exposures = to_row_counter(
        borrowers.customer_exposure(facts, customers),
        "customer_id",
        "loans",
        "exposure",
        "in_default",
    )
    assert set(exposures) == {("C1", 2, 300, 1), ("C2", 2, 700, 0), ("C3", 0, 0, 0)}
    top_borrowers = set(to_row_counter(borrowers.top_borrowers_per_branch(facts)))
    assert top_borrowers == {
        ("B1", 1, "C2", 1, 700, 700, 0.7),
        ("B1", 2, "C1", 2, 300, 200, 0.3),
    }
    assert borrowers.exposure_concentration(facts).first()[3:] == pytest.approx(
        (0.09 + 0.49, 400 / 2000, 0.7)
    )


def test_repeat_borrowing_sequences_loans_per_borrower(facts):
    cycles = to_row_counter(
        borrowers.repeat_borrowing(facts).drop("customer_id", "disbursement_date")
    )
    first_cycle = {("L1", 1, None, 0, 0), ("L3", 1, None, 0, 0)}
    second_cycle = {("L2", 2, 361, 1000, 1), ("L4", 2, 12, 1000, 0)}
    assert set(cycles) == first_cycle | second_cycle


def test_exposure_is_aggregated_for_borrowers_with_same_dob_and_names_one_edit_apart(
    facts, customers
):
    groups_df = identities.duplicate_borrower_groups(customers=customers, facts=facts)
    assert set(to_row_counter(groups_df)) == {
        ("C1", "C1", 2, 1000),
        ("C2", "C1", 2, 1000),
    }
