from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from loanloom.history import movements, queries
from loanloom.history.customers import (
    loan_updates_customer_as_of,
    merge_into_history,
    initialize_history,
)
from loanloom.history.defaults import (
    default_probability_by_bucket,
    time_to_default,
    vintage_curves,
)
from loanloom.history.labels import fixed_horizon_labels
from loanloom.history.positions import loan_positions, build_positions, store_positions
from loanloom.operators.lineage import materialize
from tests import samples
from tests.comparison import get_reference_rows
from tests.samples import (
    to_row_counter,
    customer,
    make_customers_df,
    extract,
    make_df,
    loan,
    update,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)


def test_reloading_extract_overwrites_only_its_own_rows(spark, warehouse):
    def load_extracts(*rows: tuple[str, date]):
        extracts_df = make_df(
            spark, "loan_extracts", [loan(key, extract_date=day) for key, day in rows]
        )
        return store_positions(warehouse, extracts_df)

    load_extracts(("L1", JANUARY), ("L1", FEBRUARY), ("L2", FEBRUARY), ("L1", MARCH))
    stored_df = load_extracts((" ", JANUARY), ("L3", FEBRUARY))
    assert to_row_counter(loan_positions(stored_df), "loan_id", "extract_no") == {
        ("L3", 1): 1,
        ("L1", 2): 1,
    }


def test_late_arriving_update_splits_scd2_period_and_restores_noop_update(
    spark, warehouse
):
    initialize_history(
        warehouse, make_customers_df(spark, [customer("C1", region="north")])
    )
    noop_update = update(customer("C1", region="NORTH"), 1, changed=9)
    late_update = update(customer("C1", region="east"), 2, 3)
    assert (
        merge_into_history(
            warehouse, make_df(spark, "customer_updates", [noop_update])
        ).count()
        == 1
    )
    for _ in range(2):
        history_df = merge_into_history(
            warehouse, make_df(spark, "customer_updates", [late_update])
        )
        periods_df = history_df.selectExpr(
            "version_no", "region", "hour(valid_from)", "hour(valid_to)", "is_current"
        )
        assert sorted(periods_df.collect()) == [
            (1, "North", None, 3, False),
            (2, "East", 3, 9, False),
            (3, "North", 9, None, True),
        ]
    updates_df = make_df(
        spark,
        "loan_updates",
        [update(loan("L1"), hour, changed=hour) for hour in (2, 3, 10)],
    )
    versions_df = loan_updates_customer_as_of(updates_df, history_df).select(
        "update_id", "version_no"
    )
    assert dict(versions_df.collect()) == {2: 1, 3: 2, 10: 3}


def test_default_probabilities_match_transition_matrix_powers(spark, awkward_book):
    states = ["par_0", "par_30", "par_60", "par_90", "gone"]
    positions = {
        (row["loan_id"], row["extract_no"]): row
        for row in get_reference_rows("loan_positions", awkward_book)
    }
    last_extract_no = max(extract_no for _, extract_no in positions)
    transition_counts = defaultdict(lambda: np.zeros((5, 5)))
    balances = Counter()
    for (loan_id, extract_no), row in positions.items():
        transition = (
            row["bucket"],
            positions.get((loan_id, extract_no + 1), {"bucket": "gone"})["bucket"],
        )
        if extract_no == last_extract_no:
            balances[row["loan_product"], row["bucket"]] += max(
                row["outstanding_balance"] or 0, 0
            )
        elif "unknown" not in transition and transition[0] != "par_90":
            transition_counts[row["loan_product"]][
                tuple(map(states.index, transition))
            ] += 1

    actual = queries.default_probability_by_bucket(spark, awkward_book).collect()
    assert len(actual) == sum(
        np.count_nonzero(counts.sum(axis=1)) for counts in transition_counts.values()
    )
    for row in actual:
        counts, state = transition_counts[row.loan_product], states.index(row.bucket)
        transition_matrix = counts + np.diag(counts.sum(axis=1) == 0)
        transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
        expected_pds = [
            np.linalg.matrix_power(transition_matrix, horizon)[state, 3]
            for horizon in (6, 12, 2**14)
        ]
        assert [row.pd_6, row.pd_12, row.pd_lifetime] == pytest.approx(expected_pds)
        assert (row.moves, row.balance) == (
            counts[state].sum(),
            balances[row.loan_product, row.bucket],
        )
        assert row.expected_default_12 == pytest.approx(
            float(row.balance) * expected_pds[1]
        )


def test_lifetime_pd_is_zero_for_loans_cycling_between_non_default_buckets(spark):
    dpd_by_date = {JANUARY: "0", FEBRUARY: "5", MARCH: "0"}
    extracts = [
        loan("L1", extract_date=day, days_past_due=dpd)
        for day, dpd in dpd_by_date.items()
    ]
    probabilities_df = default_probability_by_bucket(
        build_positions(make_df(spark, "loan_extracts", extracts))
    )
    assert to_row_counter(probabilities_df, "bucket", "pd_lifetime") == {
        ("par_0", 0.0): 1,
        ("par_30", 0.0): 1,
    }


@pytest.fixture(scope="module")
def three_loans(spark):
    """Return positions for three loans disbursed in January.

    One defaults and cures at another branch, one exits the portfolio, and one first appears in February.
    """
    rows = [
        extract("CURED", "2024-01-31", outstanding_balance="500", days_past_due="30"),
        extract("CURED", "2024-02-29", outstanding_balance="500", days_past_due="60"),
        extract("CURED", "2024-03-31", outstanding_balance="300", branch_id="B2"),
        extract("LEAVES", "2024-01-31", outstanding_balance="100", days_past_due="45"),
        extract("JOINS", "2024-02-29", outstanding_balance="70", days_past_due="5"),
        extract(" joins", "2024-03-31", outstanding_balance="7e1", days_past_due="5"),
    ]
    return materialize(samples.build_positions_df(spark, rows))


def test_extract_diff_lists_changed_columns_and_ignores_formatting(three_loans):
    assert set(to_row_counter(movements.extract_diff(three_loans))) == {
        (FEBRUARY, "CURED", "changed", "days_late", 0),
        (FEBRUARY, "LEAVES", "removed", None, -100),
        (FEBRUARY, "JOINS", "added", None, 70),
        (MARCH, "CURED", "changed", "branch_id,days_late,outstanding_balance", -200),
    }


def test_balance_movement_reconciles_opening_to_closing_balance(three_loans):
    assert set(to_row_counter(movements.balance_movement(three_loans))) == {
        (FEBRUARY, "B1", 600, 70, 100, 0, 0, 0, 570),
        (MARCH, "B1", 570, 0, 0, 0, 500, 0, 70),
        (MARCH, "B2", 0, 0, 0, 500, 0, -200, 300),
    }


def test_roll_rates_compute_transition_shares_per_bucket(three_loans):
    assert set(to_row_counter(movements.roll_rates(three_loans))) == {
        (JANUARY, "par_60", "par_90", 1, 500, 0.5),
        (JANUARY, "par_60", "gone", 1, 100, 0.5),
        (FEBRUARY, "par_90", "par_0", 1, 500, 1.0),
        (FEBRUARY, "par_30", "par_30", 1, 70, 1.0),
    }


def test_delinquency_spells_are_classified_as_cured_gone_or_open(three_loans):
    assert set(to_row_counter(movements.delinquency_spells(three_loans))) == {
        ("CURED", 1, JANUARY, FEBRUARY, 2, 60, "cured"),
        ("LEAVES", 1, JANUARY, JANUARY, 1, 45, "gone"),
        ("JOINS", 1, FEBRUARY, MARCH, 2, 5, "open"),
    }


def test_exited_loans_are_retained_in_vintages_and_censored_in_survival_curves(
    three_loans,
):
    vintage = to_row_counter(
        vintage_curves(three_loans), "months_on_book", "loans", "defaulted"
    )
    assert set(vintage) == {(0, 3, 0), (1, 3, 1), (2, 3, 1)}
    survival = to_row_counter(
        time_to_default(three_loans), "age_months", "at_risk", "survival"
    )
    assert set(survival) == {(0, 3, 1), (1, 2, 0.5), (2, 1, 0.5)}


def test_labels_cover_every_loan_and_are_null_for_unobserved_horizons(spark):
    rows = [
        extract(
            "OLD", "2024-01-31", disbursement_date="2020-01-01", days_past_due="90"
        ),
        extract("UNDATED", "2024-01-31", disbursement_date=None),
        extract("FIRST SEEN LATE", "2024-10-31", days_past_due="240"),
        extract("VANISHES", "2024-03-31"),
        extract("REPAID", "2024-03-31", outstanding_balance="0"),
        extract("DEFAULTS LATER", "2024-07-31"),
        extract("DEFAULTS LATER", "2025-01-31", days_past_due="60"),
        extract("YOUNG", "2025-01-31", disbursement_date="2024-07-01"),
    ]
    labels = (
        fixed_horizon_labels(samples.build_positions_df(spark, rows))
        .drop("cohort_month")
        .collect()
    )
    assert {row.loan_id: row[1:] for row in labels} == {
        **dict.fromkeys(["OLD", "UNDATED", "VANISHES"], (None, None)),
        "FIRST SEEN LATE": (None, 1),
        "REPAID": (0, 0),
        "DEFAULTS LATER": (0, 1),
        "YOUNG": (0, None),
    }
