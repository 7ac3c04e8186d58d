"""Test that sketch-based reports match the exact results within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from loanloom.reports import estimates, queries
from tests.comparison import get_reference_rows


@pytest.fixture(scope="module")
def mart(spark):
    """Return a synthetic mart large enough for the sketch results to be approximate."""
    return spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 70001)) AS fact_customer_id",
        "string(id % 2) AS dim_branch_id",
        "IF(id % 50 = 0, NULL, make_date(2020 + int(id % 7 = 0), 1, 1)) AS disbursement_date",
        "year(disbursement_date) AS disbursement_year",
        "IF(id < 3, 'rare', NULL) AS loan_product",
        "'utopia' AS country",
        "IF(id % 11 = 0, NULL, CAST(pow(id % 9973, 2) / 7 - 100 AS DECIMAL(12, 2))) AS disbursed_amt",
    )


def test_distinct_borrowers_are_within_five_percent(mart):
    ids_by_group = defaultdict(list)
    for row in mart.where("disbursement_date IS NOT NULL").toArrow().to_pylist():
        branch = row["dim_branch_id"]
        year = row["disbursement_year"]
        for group_key in ((0, None, None), (1, branch, None), (2, branch, year)):
            ids_by_group[group_key].append(row["fact_customer_id"])
    for *group_key, loan_count, borrower_count in estimates.approx_distinct_borrowers(
        mart
    ).collect():
        ids = ids_by_group.pop(tuple(group_key))
        assert (loan_count, borrower_count) == (
            len(ids),
            pytest.approx(len(set(ids)), rel=0.05),
        )
    assert not ids_by_group


def test_loan_size_percentiles_are_observed_values_within_rank_error(mart):
    amounts_by_product = defaultdict(list)
    for row in mart.where("disbursed_amt IS NOT NULL").toArrow().to_pylist():
        amounts_by_product[row["loan_product"]].append(row["disbursed_amt"])
    quantiles = estimates.approx_loan_size_quantiles(mart).collect()
    assert len(quantiles) == len(amounts_by_product) * len(estimates.PERCENTILES)
    for row in quantiles:
        amounts = amounts_by_product[row.loan_product]
        assert row.loans == len(amounts) and row.amount in amounts
        assert (
            sum(amount < row.amount for amount in amounts) / row.loans
            <= row.percent / 100 + 0.005
        )
        assert (
            sum(amount <= row.amount for amount in amounts) / row.loans
            >= row.percent / 100 - 0.005
        )


def test_frequent_borrowers_include_heavy_hitters_and_exclude_rare_ids(
    spark, small_book
):
    counts = Counter(
        row["customer_id"]
        for row in get_reference_rows("fact_loans", small_book)
        if row["customer_id"]
    )
    actual = {
        row.customer_id: row
        for row in queries.approx_frequent_borrowers(spark, small_book).collect()
    }
    assert set(actual) >= {
        customer_id
        for customer_id, count in counts.items()
        if count > 0.001 * counts.total()
    }
    for customer_id, row in actual.items():
        assert row.total_loans == counts.total()
        assert (
            abs(row.loans - counts[customer_id])
            <= 0.0005 * counts.total()
            <= counts[customer_id]
        )


def test_distinct_count_and_quantile_estimates_cover_entire_mart(spark, small_book):
    loans = get_reference_rows("analytics_mart", small_book)
    borrower_ids = [
        row["fact_customer_id"] for row in loans if row["disbursement_date"]
    ]
    grand_total = min(
        queries.approx_distinct_borrowers(spark, small_book).collect(),
        key=lambda row: row[0],
    )
    assert grand_total[-2:] == (
        len(borrower_ids),
        pytest.approx(len(set(borrower_ids)), rel=0.05),
    )
    expected_counts = Counter(
        (row["loan_product"], row["country"])
        for row in loans
        if row["disbursed_amt"] is not None
    )
    quantiles = queries.approx_loan_size_quantiles(spark, small_book).collect()
    assert {
        (row.loan_product, row.country): row.loans for row in quantiles
    } == expected_counts
