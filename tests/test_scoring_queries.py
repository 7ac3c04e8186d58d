"""End-to-end tests of the modelling jobs against the reference scorecard, using the SQL-defined datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from loanloom.scoring import queries
from tests.comparison import get_reference_table
from tests.test_scoring import ReferenceScorecard, compute_reference_metrics

SMALL_BOOK_QUERIES = (
    queries.default_scorecard_fit,
    queries.default_scorecard_evaluation,
    queries.scorecard_gains,
    queries.default_model_backtest,
    queries.score_new_loans,
    queries.fixed_horizon_scorecard,
    queries.unusual_loans,
)


def load_ml_datasets(data_dir: str) -> list[pd.DataFrame]:
    return [
        get_reference_table(f"ml_{name}", data_dir).to_pandas()
        for name in ("training", "testing", "inference")
    ]


@pytest.fixture(scope="module")
def larger_book(small_book):
    return str(Path(small_book).with_name("sf0.1"))


@pytest.fixture(scope="module")
def result(spark, small_book, larger_book):
    """Yield a function that returns a query's result. Queries run concurrently, as Spark planning time dominates."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toPandas()

    data_dirs = {queries.default_challenger_model: larger_book} | dict.fromkeys(
        SMALL_BOOK_QUERIES, small_book
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            query: pool.submit(run_query, query, data_dir)
            for query, data_dir in data_dirs.items()
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def sets(small_book):
    return dict(zip(("training", "testing", "inference"), load_ml_datasets(small_book)))


@pytest.fixture(scope="module")
def plain(sets):
    return ReferenceScorecard(sets["training"])


def test_scorecard_is_fitted_on_training_set(result, plain):
    odds_ratios = result(queries.default_scorecard_fit).set_index("term").odds_ratio
    assert odds_ratios.to_dict() == pytest.approx(
        np.exp(plain.weights).to_dict(), rel=1e-6
    )


def test_evaluation_and_gains_match_reference_on_train_and_test_sets(
    result, sets, plain
):
    metrics = result(queries.default_scorecard_evaluation).set_index("dataset")
    gains = result(queries.scorecard_gains)
    for name in ("training", "testing"):
        expected = compute_reference_metrics(
            plain.score(sets[name]), sets[name].target_default
        )
        assert metrics.loc[name, list(expected)].to_dict() == pytest.approx(
            expected, abs=1e-5
        )
        deciles = gains[gains.dataset == name]
        assert np.average(deciles.mean_score, weights=deciles.loans) == pytest.approx(
            expected["mean_score"], abs=1e-6
        )


def test_backtest_scores_last_period_with_model_trained_on_older_loans(result, sets):
    last_period = (
        result(queries.default_model_backtest)
        .set_index("period_start")
        .loc[date(2025, 1, 1)]
    )
    train_df = sets["training"][sets["training"].disbursement_date < date(2024, 7, 1)]
    assert (last_period.train_rows, last_period.test_rows) == (
        len(train_df),
        len(sets["testing"]),
    )
    assert last_period.mean_score == pytest.approx(
        ReferenceScorecard(train_df).score(sets["testing"]).mean(), abs=1e-6
    )


def test_score_new_loans_uses_inference_set(result, sets, plain):
    scores = result(queries.score_new_loans)
    assert sorted(scores.loan_id) == sorted(sets["inference"].loan_id)
    assert sorted(scores.default_probability) == pytest.approx(
        sorted(plain.score(sets["inference"])), abs=1e-6
    )


def test_fixed_horizon_scorecard_trains_on_observed_six_month_outcomes(
    result, sets, small_book
):
    positions = get_reference_table("loan_positions", small_book).to_pandas()
    positions["month"] = [day.year * 12 + day.month for day in positions.extract_date]
    positions[["days_late", "outstanding_balance"]] = positions[
        ["days_late", "outstanding_balance"]
    ].astype(float)
    by_loan = dict(list(positions.groupby("loan_id")))
    eligible_months = range(positions.month.min(), positions.month.max() - 5)

    def compute_label(loan_id: str, disbursement_date: date) -> int | None:
        start_month = disbursement_date.year * 12 + disbursement_date.month
        if loan_id not in by_loan or start_month not in eligible_months:
            return None
        window = by_loan[loan_id][
            by_loan[loan_id].month.between(start_month, start_month + 6)
        ]
        is_observed = (window.outstanding_balance <= 0).any() or window.days_late[
            window.month == start_month + 6
        ].notna().any()
        return 1 if (window.days_late >= 60).any() else 0 if is_observed else None

    train_df, test_df = (
        df.assign(
            target_default=[*map(compute_label, df.loan_id, df.disbursement_date)]
        ).dropna(subset="target_default")
        for df in (sets["training"], sets["testing"])
    )
    model = ReferenceScorecard(train_df)
    actual = result(queries.fixed_horizon_scorecard).set_index("term")
    assert actual.odds_ratio.to_dict() == pytest.approx(
        np.exp(model.weights).to_dict(), rel=1e-6
    )
    for term, predicate in {
        "intercept": "loan_id == loan_id",
        "gender=Female": "gender == 'Female'",
    }.items():
        train_subset = train_df.query(predicate)
        test_subset = test_df.query(predicate)
        counts = [
            len(train_subset),
            train_subset.target_default.sum(),
            len(test_subset),
            test_subset.target_default.sum(),
        ]
        assert list(actual.loc[term])[1:] == pytest.approx(
            [*counts, model.score(test_subset).mean()], abs=1e-6
        )


def test_challenger_auc_and_log_loss_are_comparable_to_scorecard(result, larger_book):
    train_df, test_df, _ = load_ml_datasets(larger_book)
    scores = result(queries.default_challenger_model)
    assert (
        sorted(scores.loan_id) == sorted(test_df.loan_id)
        and test_df.target_default.sum() >= 500
    )
    metrics = compute_reference_metrics(scores.score.to_numpy(), scores.target_default)
    baseline = compute_reference_metrics(
        ReferenceScorecard(train_df).score(test_df), test_df.target_default
    )
    assert (
        metrics["auc"] >= baseline["auc"] - 0.03
        and metrics["log_loss"] <= 1.05 * baseline["log_loss"]
    )


def test_each_loan_has_unique_rank_by_descending_anomaly_score(result, small_book):
    ranked = result(queries.unusual_loans).sort_values("unusual_rank")
    assert sorted(ranked.loan_id) == sorted(
        set(get_reference_table("fact_loans", small_book)["loan_id"].to_pylist())
    )
    assert (
        list(ranked.unusual_rank) == list(range(1, len(ranked) + 1))
        and ranked.score.is_monotonic_decreasing
    )
