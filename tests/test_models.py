"""Tests for the warehouse models against hand-computed values."""

import re
from datetime import date
from decimal import Decimal

import pytest

from loanloom.functions.risk import BUCKETS
from loanloom.operators.relational import MissingColumnsError
from loanloom.plans.book import LoanBook
from loanloom.plans.cleaning import UncastableValueError, src_customer, src_loans
from loanloom.plans.datasets import ml_inference, ml_testing, ml_training
from loanloom.plans.mart import MART_TABLE, MONTH_RANK, analytics, month_rank
from loanloom.reports.borrowers import top_borrowers_per_branch
from loanloom.reports.pricing import implied_interest_rate
from loanloom.reports.risk import portfolio_at_risk_rollup
from tests.samples import (
    to_row_counter,
    branch,
    make_branches_df,
    customer,
    make_customers_df,
    make_facts_df,
    make_df,
    loan,
)


def build_analytics_mart(spark, loans, customers=(customer("C1"),)):
    return analytics(
        make_facts_df(spark, loans),
        make_customers_df(spark, customers),
        make_branches_df(spark, [branch("B1")]),
    )


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_cleaning_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="gender, dob"):
        src_customer(make_df(spark, "raw_customers", []).drop("dob", "gender"))


def test_strict_cleaning_raises_on_any_uncastable_value_but_allows_missing_values(
    spark,
):
    incomplete_loan = loan(
        "L1", loan_amount=" ", maturity_date="n/a", default_flag="true"
    )
    assert (
        src_loans(make_df(spark, "raw_loans", [incomplete_loan]), strict=True).count()
        == 1
    )
    with pytest.raises(UncastableValueError, match="days_past_due = '10000'"):
        src_loans(
            make_df(
                spark, "raw_loans", [incomplete_loan, loan(None, days_past_due="10000")]
            ),
            strict=True,
        )


def test_days_past_due_determines_single_bucket_and_default_status(spark):
    expected = {
        "-3": "par_0",
        "0.99": "par_0",
        "1": "par_30",
        "29.99": "par_30",
        "30": "par_60",
        "59.99": "par_60",
    }
    expected |= {"59.995": "par_90", "60": "par_90", "?": None}
    for row in build_analytics_mart(
        spark, [loan(dpd, days_past_due=dpd, default_flag="1") for dpd in expected]
    ).collect():
        bucket = expected.pop(row.loan_id)
        assert [row[name] for name in BUCKETS] == [
            row.days_late if name == bucket else None for name in BUCKETS
        ]
        assert row.default_status == (bucket == "par_90")
    assert not expected


def test_portfolio_at_risk_ratio_is_zero_or_null(spark):
    balances = {"A": "100", "B": "0", "C": None}
    mart_df = build_analytics_mart(
        spark,
        [
            loan(loan_id, days_past_due="45", outstanding_balance=balance)
            for loan_id, balance in balances.items()
        ],
    )
    assert dict(mart_df.select("loan_id", "portfolio_at_risk_ratio").collect()) == {
        "A": Decimal(0),
        "B": None,
        "C": None,
    }


def test_mart_drops_orphans_fans_out_duplicate_keys_and_ranks_remaining_months(spark):
    loans = [
        loan("L1", customer_id="c1", branch_id="b1", disbursement_date="2024-01-05"),
        loan("L2", customer_id="C9", disbursement_date="2024-02-05"),
        loan("L3", customer_id="C2", disbursement_date="2024-03-05"),
        loan("L4", disbursement_date=None),
        loan("L5", branch_id=None),
    ]
    mart_df = build_analytics_mart(
        spark, loans, [customer("C1"), customer("C2"), customer(" c2")]
    )
    expected = {("L1", 1, "South"): 1, ("L3", 2, "South"): 2, ("L4", 3, "South"): 1}
    assert to_row_counter(mart_df, "loan_id", MONTH_RANK, "region") == expected


def test_ml_datasets_respect_date_boundaries_and_push_down_filters(
    spark, warehouse, capsys
):
    dates = [
        "2021-12-31",
        "2022-01-01",
        "2024-12-31",
        "2025-01-01",
        "2025-05-30",
        "2025-05-31",
        "2025-10-01",
    ]
    dates += ["2025-10-02", "2025-11-01", "2025-11-30", "2025-12-01", "NONE"]
    defaulted_loan = loan(
        "DEFAULTED", disbursement_date="2025-11-15", days_past_due="60"
    )
    loans = [defaulted_loan, *(loan(day, disbursement_date=day) for day in dates)]
    mart_df = warehouse.replace(MART_TABLE, build_analytics_mart(spark, loans))

    def collect_ids(df) -> list[str]:
        return sorted(row.loan_id for row in df.collect())

    assert collect_ids(ml_training(mart_df, as_of=date(2025, 11, 30))) == dates[1:3]
    assert collect_ids(ml_testing(mart_df, as_of=date(2025, 11, 30))) == dates[3:5]
    assert collect_ids(ml_testing(mart_df, as_of=date(2026, 4, 1))) == dates[3:7]
    assert (
        collect_ids(
            ml_training(
                mart_df,
                date(2021, 1, 1),
                date(2030, 1, 1),
                months=1,
                as_of=date(2022, 1, 31),
            )
        )
        == dates[:1]
    )
    assert collect_ids(ml_inference(mart_df)) == dates[8:10]
    assert "GreaterThanOrEqual(disbursement_date,2025-11-01)" in capture_query_plan(
        ml_inference(mart_df), capsys
    )


def test_implied_rate_requires_amount_installment_and_term(spark):
    loans = [
        loan(
            "ONE MONTH",
            disbursement_date="2024-01-31",
            maturity_date="2024-02-01",
            installment_amount="1010",
        ),
        loan(
            "UNDERPAID",
            maturity_date="2024-02-15",
            installment_amount="900",
            interest_rate=None,
        ),
        loan("SAME MONTH", maturity_date="2024-01-31"),
        loan("NO AMOUNT", loan_amount="0"),
        loan("NO INSTALLMENT", installment_amount=None),
        loan("NO DATE", maturity_date=None),
    ]
    factors_df = implied_interest_rate(make_facts_df(spark, loans)).select(
        "loan_id", "monthly_factor"
    )
    assert dict(factors_df.collect()) == pytest.approx(
        {"ONE MONTH": 1.01, "UNDERPAID": 0.9}
    )


def test_mart_plan_has_no_windows_python_udfs_or_cartesian_joins(
    spark, small_book, capsys
):
    plan = capture_query_plan(month_rank(LoanBook(spark, small_book).mart), capsys)
    assert not re.search("Window|Python|Cartesian|NestedLoop", plan)


def test_report_on_lazy_mart_prunes_unused_columns(spark, small_book, capsys):
    plan = capture_query_plan(
        portfolio_at_risk_rollup(LoanBook(spark, small_book).mart), capsys
    )
    assert (
        "ReadSchema: struct<customer_id:string>" in plan and "loan_amount" not in plan
    )


def test_top_borrowers_applies_partial_group_limit_before_branch_shuffle(
    spark, small_book, capsys
):
    assert "row_number(), 20, Partial" in capture_query_plan(
        top_borrowers_per_branch(LoanBook(spark, small_book).facts), capsys
    )
