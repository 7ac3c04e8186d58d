"""Entry points for the modelling jobs over the exports in `data_dir`. Models are saved to a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.history.positions import build_positions
from loanloom.operators.lineage import materialize
from loanloom.plans import datasets
from loanloom.plans.book import LoanBook
from loanloom.scoring import (
    anomalies,
    challenger,
    coverage,
    evaluation,
    features,
    horizon,
    scorecard,
    segments,
)
from loanloom.sources.warehouse import Warehouse


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which mart rows fall in the training, test and inference sets, and why the rest are excluded."""
    book = LoanBook(spark, data_dir)
    return coverage.split_coverage(book.mart, book.run_date)


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence and information value for the training set's features."""
    training, _, _ = _load_datasets(spark, data_dir)
    return features.feature_information_value(training)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift relative to the training set."""
    return features.feature_drift(*_load_datasets(spark, data_dir))


def default_scorecard_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scorecard, and return its terms with their odds ratios."""
    training, _, _ = _load_datasets(spark, data_dir)
    return scorecard.default_scorecard_fit(Warehouse.scratch(spark), training)


def fixed_horizon_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scorecard for default within six months, and return its terms with the test set's defaults."""
    training, testing, _ = _load_datasets(spark, data_dir)
    positions = build_positions(LoanBook(spark, data_dir).export("loan_extracts"))
    return horizon.fixed_horizon_scorecard(
        Warehouse.scratch(spark), training, testing, positions
    )


def default_scorecard_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the scorecard's discrimination and calibration on the training and test sets."""
    training, testing, _ = _load_datasets(spark, data_dir)
    return evaluation.default_scorecard_evaluation(training, testing)


def scorecard_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual defaults by score decile."""
    training, testing, _ = _load_datasets(spark, data_dir)
    return evaluation.scorecard_gains(training, testing)


def label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the training set's columns for label leakage."""
    return evaluation.label_leakage(LoanBook(spark, data_dir).training)


def default_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the scorecard, refitting it for each half-year period."""
    training, testing, _ = _load_datasets(spark, data_dir)
    return evaluation.default_model_backtest(training, testing)


def default_challenger_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save the challenger model, and return its scores for the test set."""
    training, testing, _ = _load_datasets(spark, data_dir)
    return challenger.default_challenger_model(
        Warehouse.scratch(spark), training, testing
    )


def score_new_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scorecard, then score the month's new loans with the saved model."""
    training, _, inference = _load_datasets(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    scorecard.fit_scorecard(training).save(warehouse)
    return scorecard.score_new_loans(warehouse, inference)


def borrower_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each borrower to one of eight segments."""
    book = LoanBook(spark, data_dir)
    return segments.borrower_segments(
        Warehouse.scratch(spark), book.facts, book.customers
    )


def unusual_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all loans by anomaly score."""
    book = LoanBook(spark, data_dir)
    return anomalies.unusual_loans(
        Warehouse.scratch(spark), book.facts, book.customers, book.branches
    )


def _load_datasets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the training, test and inference sets. Models scan them repeatedly, so the mart is materialized once."""
    book = LoanBook(spark, data_dir)
    loans = book.mart_between(datasets.TRAINING_START, datasets.INFERENCE_END)
    features_df = materialize(datasets.select_features(loans, labelled=True))
    mart = features_df.withColumnRenamed("target_default", "default_status")
    training, testing = (
        split(mart, as_of=book.run_date)
        for split in (datasets.ml_training, datasets.ml_testing)
    )
    return training, testing, datasets.ml_inference(mart)
