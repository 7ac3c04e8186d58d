"""Tests for the payment ledger jobs against hand-computed values."""

from datetime import date

import pytest

from loanloom.operators import sizing
from loanloom.payments import ledger, losses, queries
from loanloom.payments.reconciliation import cash_reconciliation
from loanloom.payments.settlement import installment_settlement
from tests.comparison import get_reference_rows
from tests.plans import executed_steps, fixed_partition_counts
from tests.samples import (
    to_row_counter,
    extract,
    make_facts_df,
    make_df,
    loan,
    payment,
    build_positions_df,
)


def build_payments_df(spark, rows):
    return ledger.fact_payments(make_df(spark, "loan_payments", rows))


def test_store_payments_deduplicates_drops_reversed_and_quarantines_invalid_entries(
    spark, warehouse
):
    rows = [
        *[
            payment(
                1,
                " l1",
                "2024-01-05T09:00",
                "10.005",
                entry_type=" RECOVERY ",
                principal="n/a",
            )
        ]
        * 2,
        payment(2, "L1", "2024-01-05", "-10", reverses_id=3),
        payment(3, "L1", "2024-01-05", "10"),
        payment(4, "L1", "2024-01-05", "10", reverses_id=2),
        payment(5, " ", "2024-01-05", "10"),
        payment(6, "L1", "05/01/2024", "10"),
        payment(7, "L1", "2024-01-05", "0"),
        payment(8, "L1", "2024-01-05", "10", entry_type="fee"),
    ]
    facts_df = ledger.store_payments(warehouse, make_df(spark, "loan_payments", rows))
    assert to_row_counter(
        facts_df.selectExpr(
            "payment_id",
            "loan_id",
            "entry_type",
            "paid_on",
            "string(amount)",
            "principal",
        )
    ) == {(1, "L1", "recovery", date(2024, 1, 5), "10.01", None): 1}
    quarantined = dict(
        warehouse.read(ledger.PAYMENT_QUARANTINE_TABLE)
        .select("payment_id", "reason")
        .collect()
    )
    assert quarantined == {
        5: "no_loan_id",
        6: "no_paid_on",
        7: "no_positive_amount",
        8: "unknown_entry_type",
    }


def test_cash_reconciliation_reports_only_unexplained_movements(spark):
    january, february = "2024-01-31", "2024-02-29"
    extracts = [
        extract(loan_id, january, outstanding_balance="500")
        for loan_id in ("FINE", "SHORT", "GONE")
    ] + [
        *(
            extract(loan_id, february, outstanding_balance="400")
            for loan_id in ("FINE", "SHORT", "LATE")
        ),
        extract(
            "NEW", february, outstanding_balance="1000", disbursement_date=february
        ),
    ]
    payments = [
        payment(1, "FINE", february, "70", principal="60"),
        payment(2, "FINE", "2024-02-01", "40", entry_type="write_off"),
        payment(3, "FINE", "2024-02-01", "9", entry_type="recovery"),
        payment(4, "SHORT", january, "70"),
        payment(5, "SHORT", "2024-02-10", "30"),
        payment(6, "UNKNOWN", "2024-02-10", "5"),
    ]
    discrepancies_df = cash_reconciliation(
        build_positions_df(spark, extracts), build_payments_df(spark, payments)
    )
    assert set(
        to_row_counter(discrepancies_df, "loan_id", "unexplained", "reason")
    ) == {
        ("SHORT", 70, "mismatch"),
        ("GONE", 500, "no_closing"),
        ("LATE", -400, "no_opening"),
        ("UNKNOWN", -5, "no_balances"),
    }


def test_cash_reconciliation_scales_partitions_with_input_size(spark, monkeypatch):
    def get_partition_counts(num_loans: int) -> list[int]:
        extracts = [
            extract(f"L{i}", day)
            for i in range(num_loans)
            for day in ("2024-01-31", "2024-02-29")
        ]
        payments = [
            payment(payment_id, "POOL", "2024-02-10", "1")
            for payment_id in range(3 * num_loans)
        ]
        with executed_steps(spark) as steps:
            discrepancies_df = cash_reconciliation(
                build_positions_df(spark, extracts), build_payments_df(spark, payments)
            )
            assert to_row_counter(discrepancies_df, "loan_id", "unexplained") == {
                ("POOL", -3 * num_loans): 1
            }
        return fixed_partition_counts(steps)

    monkeypatch.setattr(sizing, "_TASK_BYTES", 4000)
    small_counts = get_partition_counts(50)
    large_counts = get_partition_counts(250)
    assert len(small_counts) == len(large_counts) == 2 and min(large_counts) > max(
        small_counts
    )


def test_payments_settle_oldest_installments_first(spark):
    extracts_df = make_df(
        spark,
        "loan_extracts",
        [extract("L1", "2024-06-30", disbursement_date="2024-01-31")],
    )
    amounts_by_date = {"2024-01-02": "60", "2024-05-10": "110", "2024-07-01": "999"}
    payments_df = build_payments_df(
        spark,
        [payment(i, "L1", *entry) for i, entry in enumerate(amounts_by_date.items())],
    )
    assert sorted(
        to_row_counter(
            installment_settlement(extracts_df, payments_df),
            "due_date",
            "settled_on",
            "unpaid",
            "days_late",
        )
    ) == [
        (date(2024, 2, 29), date(2024, 1, 2), 0, 0),
        (date(2024, 3, 31), date(2024, 5, 10), 0, 40),
        (date(2024, 4, 30), date(2024, 5, 10), 0, 10),
        (date(2024, 5, 31), None, 30, 30),
        (date(2024, 6, 30), None, 50, 0),
    ]


def test_lgd_counts_recent_defaults_only_in_observed_months(spark):
    def make_extract(loan_id: str, extract_date: str, dpd: str) -> dict:
        return extract(
            loan_id, extract_date, outstanding_balance="100", days_past_due=dpd
        )

    extracts = [
        make_extract("OLD", "2024-01-31", "60"),
        make_extract("CURED", "2024-02-29", "90"),
        make_extract("CURED", "2024-03-31", "0"),
    ]
    extracts.append(make_extract("RECENT", "2024-03-31", "60"))
    amounts_by_date = {
        "2024-01-31": "7",
        "2024-02-01": "20",
        "2024-03-31": "40",
        "2024-04-01": "9",
    }
    payments_df = build_payments_df(
        spark,
        [payment(i, "OLD", *entry) for i, entry in enumerate(amounts_by_date.items())],
    )
    (row,) = losses.loss_given_default(
        build_positions_df(spark, extracts), payments_df
    ).collect()
    assert row[:4] == ("Mortgage", 3, 300, 160) and row.lgd == pytest.approx(
        (1 - 120 / 200) * (1 - 40 / 80)
    )


def test_provisions_use_product_estimates_with_portfolio_fallback(spark, warehouse):
    # Of the two performing mortgages, one defaults and one exits the portfolio. Both car loans default.
    # Only the defaulted mortgage has a recovery.
    jan_rows = [
        extract(loan_id, "2024-01-31", loan_product=loan_id[:-1])
        for loan_id in ("mortgage1", "mortgage2", "car1", "car2")
    ]
    feb_rows = [
        row | {"extract_date": date(2024, 2, 29), "days_past_due": "60"}
        for row in jan_rows
        if row != jan_rows[1]
    ]
    mar_rows = [row | {"extract_date": date(2024, 3, 31)} for row in feb_rows]
    recovery = payment(1, "mortgage1", "2024-03-05", "300")
    history_dfs = build_positions_df(
        spark, jan_rows + feb_rows + mar_rows
    ), build_payments_df(spark, [recovery])
    facts = [
        *[
            loan("OWN", outstanding_balance=balance, days_past_due=None)
            for balance in ("50", "100")
        ],
        loan("NEW PRODUCT", outstanding_balance="100", loan_product=None),
        loan("UNSEEN BUCKET", outstanding_balance="100", days_past_due="30"),
        loan("DEFAULTED", outstanding_balance="100", days_past_due="60"),
        loan("REPAID", outstanding_balance="0"),
    ]
    provisions_df = losses.expected_credit_loss(
        warehouse, make_facts_df(spark, facts), *history_dfs
    )
    assert {
        row.loan_id: (row.stage, row.pd, row.lgd, row.provision)
        for row in provisions_df.collect()
    } == {
        "OWN": pytest.approx((1, 0.5, 0.4, 20)),
        "NEW PRODUCT": pytest.approx((1, 0.75, 0.8, 60)),
        "UNSEEN BUCKET": (2, None, pytest.approx(0.4), None),
        "DEFAULTED": pytest.approx((3, 1, 0.4, 40)),
    }
    stage_totals = to_row_counter(
        warehouse.read(losses.STAGE_TOTALS_TABLE),
        "stage",
        "loans",
        "exposure",
        "loans_without_provision",
    )
    assert set(stage_totals) == {(1, 2, 200, 0), (2, 1, 100, 1), (3, 1, 100, 0)}


def test_each_open_loan_has_one_provision_bounded_by_exposure(spark, small_book):
    provisions = queries.expected_credit_loss(spark, small_book).collect()
    facts = get_reference_rows("fact_loans", small_book)
    open_loan_ids = {
        row["loan_id"] for row in facts if (row["outstanding_balance"] or 0) > 0
    }
    assert sorted(row.loan_id for row in provisions) == sorted(open_loan_ids)
    assert all(0 <= row.provision <= float(row.exposure) for row in provisions)
