"""Test the models against NumPy reference implementations and check their accuracy on holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from loanloom.scoring import (
    anomalies,
    challenger,
    evaluation,
    logistic,
    queries,
    scorecard,
    segments,
)
from loanloom.scoring.features import CATEGORICAL_FEATURES
from tests.comparison import get_reference_table
from tests.samples import (
    to_row_counter,
    branch,
    make_branches_df,
    customer,
    make_customers_df,
    make_facts_df,
    loan,
)


class ReferenceScorecard:
    """Single-node reference implementation of the scorecard, using a dense design matrix."""

    def __init__(self, training: pd.DataFrame):
        self.means = self.numbers(training).mean()
        design = self.design(training)
        x = design.to_numpy()
        labels = training.target_default.to_numpy()
        ridge = np.diag(2 * scorecard.L2_PENALTY * (design.columns != "intercept"))
        weights = np.zeros(x.shape[1])
        for _ in range(300):
            probs = 1 / (1 + np.exp(-x @ weights))
            hessian = x.T * (probs * (1 - probs)) @ x / len(x) + ridge
            weights -= 0.25 * np.linalg.solve(
                hessian, x.T @ (probs - labels) / len(x) + ridge @ weights
            )
        self.weights = pd.Series(weights, design.columns)

    @staticmethod
    def numbers(loans: pd.DataFrame) -> pd.DataFrame:
        amount = loans.disbursed_amt.astype(float)
        rate = loans.interest_rate.astype(float)
        return pd.DataFrame(
            {"interest_rate": rate / 10, "log_amount": np.log(amount.where(amount > 0))}
        )

    def design(self, loans: pd.DataFrame) -> pd.DataFrame:
        indicators = pd.get_dummies(
            loans[list(CATEGORICAL_FEATURES)], prefix_sep="=", dtype=float
        )
        return (
            (self.numbers(loans) - self.means)
            .fillna(0)
            .join(indicators)
            .assign(intercept=1.0)
        )

    def contributions(self, loans: pd.DataFrame) -> pd.DataFrame:
        return (
            self.design(loans).reindex(columns=self.weights.index, fill_value=0)
            * self.weights
        )

    def score(self, loans: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self.contributions(loans).sum(axis=1).to_numpy()))


def compute_reference_metrics(
    scores: np.ndarray, labels: pd.Series
) -> dict[str, float]:
    pos_scores = scores[labels == 1]
    neg_scores = scores[labels == 0]
    return {
        "mean_score": scores.mean(),
        "log_loss": -np.log(np.concatenate([pos_scores, 1 - neg_scores])).mean(),
        "auc": (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2,
        "ks": max(
            abs((pos_scores <= threshold).mean() - (neg_scores <= threshold).mean())
            for threshold in scores
        ),
    }


@pytest.fixture(scope="module")
def sets(awkward_book):
    return {
        name: get_reference_table(f"ml_{name}", awkward_book)
        for name in ("training", "testing", "inference")
    }


@pytest.fixture(scope="module")
def plain(sets):
    return ReferenceScorecard(sets["training"].to_pandas())


@pytest.fixture(scope="module")
def fitted(spark, sets):
    return scorecard.fit_scorecard(spark.createDataFrame(sets["training"]).coalesce(2))


def test_scorecard_converges_to_regularised_optimum(warehouse, sets, plain, fitted):
    saved_terms = fitted.save(warehouse).toPandas().set_index("term")
    assert saved_terms.odds_ratio.to_dict() == pytest.approx(
        np.exp(plain.weights).to_dict(), rel=1e-6
    )
    expected_support = (
        plain.design(sets["training"].to_pandas())
        .assign(interest_rate=1, log_amount=1)
        .sum()
    )
    assert saved_terms.support.to_dict() == expected_support.to_dict()


def test_scorecard_converges_with_partial_hessian(spark, sets, plain, monkeypatch):
    monkeypatch.setattr(logistic, "_LEADING_TERMS", len(plain.weights) - 2)
    terms = scorecard.fit_scorecard(
        spark.createDataFrame(sets["training"]).coalesce(1)
    ).terms
    coefficients = dict(
        terms.selectExpr("concat_ws('=', feature, value)", "coefficient").collect()
    )
    assert coefficients == pytest.approx(plain.weights.to_dict(), abs=1e-5)


def test_multi_model_fit_bounds_partition_size(spark, sets, monkeypatch):
    def record_partition_sizes(examples, penalties, start):
        partition_sizes.extend(
            to_row_counter(examples.selectExpr("spark_partition_id()")).values()
        )
        return start

    partition_sizes = []
    loans = spark.createDataFrame(sets["training"]).coalesce(1)
    examples_per_task = len(sets["training"]) // 3
    monkeypatch.setattr(scorecard, "fit_logistic", record_partition_sizes)
    monkeypatch.setattr(scorecard, "_EXAMPLES_PER_TASK", examples_per_task)
    scorecard.fit_scorecards(scorecard.replicate_per_model(loans, ["true"] * 4))
    assert (
        sum(partition_sizes) == 4 * len(sets["training"])
        and max(partition_sizes) < 2 * examples_per_task
    )


def test_saved_model_scores_new_loans_with_unseen_categories(
    spark, warehouse, sets, plain, fitted
):
    fitted.save(warehouse)
    loans = spark.createDataFrame(sets["inference"]).replace(
        "Female", "never seen", subset="gender"
    )
    loans = loans.drop("loan_id").selectExpr(
        "*", "string(monotonically_increasing_id()) AS loan_id"
    )
    features = loans.toPandas().set_index("loan_id")
    scores = (
        scorecard.score_new_loans(warehouse, loans)
        .toPandas()
        .set_index("loan_id")
        .loc[features.index]
    )
    assert list(scores.default_probability) == pytest.approx(
        plain.score(features), abs=1e-6
    )
    contributions = plain.contributions(features).drop(columns="intercept")
    assert list(scores.main_reason) == list(
        contributions.idxmax(axis=1).where(contributions.max(axis=1) > 0, None)
    )


def test_metrics_match_brute_force_reference(cluster_like, sets, plain, fitted):
    train_df, test_df = (
        cluster_like.createDataFrame(sets[name]) for name in ("training", "testing")
    )
    metric_rows = evaluation.default_scorecard_evaluation(
        train_df, test_df, fitted
    ).collect()
    assert len(metric_rows) == 2
    for row in metric_rows:
        loans = sets[row.dataset].to_pandas()
        counts = {
            "dataset": row.dataset,
            "row_count": len(loans),
            "defaults": loans.target_default.sum(),
        }
        assert row.asDict() == pytest.approx(
            counts
            | compute_reference_metrics(plain.score(loans), loans.target_default),
            abs=1e-6,
        )


def test_gains_table_keeps_tied_scores_in_same_decile(spark, sets, plain, fitted):
    test_df = spark.createDataFrame(sets["testing"])
    gains = (
        evaluation.scorecard_gains(test_df.limit(0), test_df, fitted)
        .orderBy("decile")
        .toPandas()
    )
    loans = sets["testing"].to_pandas()
    loans["score"] = plain.score(loans)
    deciles = loans.groupby(
        (loans.score.rank(method="min", ascending=False) - 1) * 10 // len(loans) + 1
    )
    assert dict(zip(gains.decile, gains.loans)) == deciles.size().to_dict()
    assert list(gains.mean_score) == pytest.approx(list(deciles.score.mean()), abs=1e-6)
    capture_rate = deciles.target_default.sum().cumsum() / loans.target_default.sum()
    assert list(gains.defaults_caught) == pytest.approx(list(capture_rate))


def test_backtest_trains_only_on_loans_observed_before_each_period(spark, sets):
    cutoffs = {
        date(2022, 1, 1): date(2021, 7, 1),
        date(2024, 7, 1): date(2024, 1, 1),
        date(2025, 1, 1): date(2024, 7, 1),
    }
    train_df, test_df = (
        spark.createDataFrame(sets[name]).coalesce(1)
        for name in ("training", "testing")
    )
    all_loans = pd.concat(
        [sets["training"].to_pandas(), sets["testing"].to_pandas()], ignore_index=True
    )
    first_period, *later_periods = sorted(
        evaluation.default_model_backtest(train_df, test_df, list(cutoffs)).collect()
    )
    assert (first_period.train_rows, first_period.auc, len(later_periods)) == (
        0,
        None,
        2,
    ) and first_period.test_rows > 0
    for row in later_periods:
        period_end = (row.period_start + pd.DateOffset(months=6)).date()
        train_loans = all_loans[all_loans.disbursement_date < cutoffs[row.period_start]]
        test_loans = all_loans[
            all_loans.disbursement_date.between(
                row.period_start, period_end, inclusive="left"
            )
        ]
        metrics = compute_reference_metrics(
            ReferenceScorecard(train_loans).score(test_loans), test_loans.target_default
        )
        expected = (
            len(train_loans),
            len(test_loans),
            test_loans.target_default.sum(),
            *list(metrics.values())[:3],
        )
        assert row[1:] == pytest.approx(expected, abs=1e-5)


def test_single_class_training_set_yields_no_model_or_scores(spark, warehouse, sets):
    non_defaults = spark.createDataFrame(sets["training"]).where("target_default = 0")
    assert scorecard.default_scorecard_fit(warehouse, non_defaults).isEmpty()
    assert scorecard.score_new_loans(warehouse, non_defaults).isEmpty()
    assert evaluation.default_scorecard_evaluation(non_defaults, non_defaults).isEmpty()
    assert challenger.default_challenger_model(
        warehouse, non_defaults, non_defaults
    ).isEmpty()


def test_challenger_learns_interaction_and_scores_match_after_reload(spark, warehouse):
    # Synthetic loans whose label is a noisy XOR of gender and region, which an additive model cannot learn.
    loans = spark.range(0, 3000, 1, 2).selectExpr(
        "string(id) AS loan_id",
        "'C1' AS fact_customer_id",
        "string(id % 5 < 2) AS gender",
        "string(id % 7 < 3) AS region",
        "int((gender != region) != (id % 23 = 0)) AS target_default",
        *(
            f"IF(id < 2900, NULL, 'unseen') AS {name}"
            for name in set(CATEGORICAL_FEATURES) - {"gender", "region"}
        ),
        *(
            f"nullif(id % 2, 0) AS {name}"
            for name in ("disbursed_amt", "interest_rate", "disbursement_month")
        ),
    )
    train_df = loans.where("int(loan_id) < 2400")
    test_df = loans.where("int(loan_id) >= 2400")
    scored_df = challenger.default_challenger_model(warehouse, train_df, test_df)
    scores = scored_df.toPandas()
    auc = compute_reference_metrics(scores.score.to_numpy(), scores.target_default)[
        "auc"
    ]
    assert len(scores) == 600 and scores.score.between(0, 1).all() and auc > 0.9
    assert warehouse.read(challenger.TEST_METRICS_TABLE).first().auc == pytest.approx(
        auc
    )
    rescored_df = challenger.Challenger.load(warehouse).score(test_df)
    assert to_row_counter(rescored_df, "loan_id", "score") == to_row_counter(
        scored_df, "loan_id", "score"
    )


def test_segments_are_non_empty_converged_and_compact(spark, small_book):
    borrowers = queries.borrower_segments(spark, small_book).toPandas()
    points = np.column_stack(
        [
            borrowers.credit_score,
            np.log(borrowers.disbursed.astype(float)),
            np.log(borrowers.loans),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(borrowers.segment) == set(range(8))
    centroids = pd.DataFrame(points).groupby(borrowers.segment).mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == borrowers.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), borrowers.segment].sum()
        <= 0.4 * (points**2).sum()
    )


@pytest.mark.parametrize("borrowers", [0, 3])
def test_identical_borrowers_share_a_segment(spark, warehouse, borrowers):
    customer_ids = [f"C{i}" for i in range(borrowers)]
    facts = make_facts_df(
        spark, [loan(key, customer_id=key) for key in [*customer_ids, "UNSCORED"]]
    )
    customers = make_customers_df(
        spark,
        [
            *map(customer, [*customer_ids, "NO LOAN"]),
            customer("UNSCORED", credit_score=None),
        ],
    )
    assert [
        row.segment
        for row in segments.borrower_segments(warehouse, facts, customers).collect()
    ] == [0] * borrowers
    assert warehouse.read(segments.SEGMENTS_TABLE).count() == (3 if borrowers else 0)


def test_injected_anomalies_rank_first_with_expected_reason(spark, warehouse):
    normal_loans = [
        loan(f"L{i}", interest_rate=str(11 + i % 3), installment_amount="47")
        for i in range(90)
    ]
    anomalies_by_reason = {
        "installment_against_terms": loan("FEES", installment_amount="400"),
        "balance_above_amount": loan(
            "GROWN", installment_amount="47", outstanding_balance="9000"
        ),
        "age_for_employment": loan("CHILD", installment_amount="47", customer_id="C2"),
    }
    facts = make_facts_df(
        spark,
        [
            *normal_loans,
            normal_loans[0],
            *anomalies_by_reason.values(),
            {"loan_id": "BLANK"},
        ],
    )
    customers = make_customers_df(
        spark, [customer("C1"), customer("C2", dob="2019-01-01")]
    )
    ranked = anomalies.unusual_loans(
        warehouse, facts, customers, make_branches_df(spark, [branch("B1")])
    ).collect()
    assert sorted(row.unusual_rank for row in ranked) == list(range(1, 95))
    top_anomalies = {
        row.main_reason: row.loan_id for row in ranked if row.unusual_rank <= 3
    }
    assert top_anomalies == {
        reason: row["loan_id"] for reason, row in anomalies_by_reason.items()
    }


def test_loan_without_peers_falls_back_to_portfolio_baseline(spark, warehouse):
    normal_loans = [loan(f"L{i}", interest_rate=str(11 + i % 3)) for i in range(90)]
    unseen_keys = {"loan_product": "x", "branch_id": "B9", "customer_id": "C9"}
    facts = make_facts_df(
        spark,
        [
            *normal_loans,
            loan("ODD", loan_amount="900000000", interest_rate="900", **unseen_keys),
        ],
    )
    tables = (
        facts,
        make_customers_df(spark, [customer("C1")]),
        make_branches_df(spark, [branch("B1")]),
    )
    first, second = (
        anomalies.unusual_loans(warehouse, *tables).orderBy("unusual_rank").take(2)
    )
    assert (
        first.loan_id == "ODD" and first.main_reason and first.score > 10 * second.score
    )
    baseline_df = (
        warehouse.read(anomalies.ANOMALY_BASELINE_TABLE)
        .where("peers = 'x'")
        .select("trait", "surprise")
    )
    assert dict(baseline_df.collect())["rate_for_product"] > 2
