"""Training, test and inference datasets for default prediction, split from the mart by disbursement date.

A loan is labelled only after a minimum observation period. The labelled datasets also include `days_late` and the
delinquency buckets. These determine the label, so they must be excluded from model features to avoid target leakage.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.functions.dates import months_before
from loanloom.functions.risk import BUCKETS
from loanloom.operators.relational import filter_date_range, project_rename
from loanloom.plans.mart import BORROWER_ATTRIBUTES

TRAINING_TABLE = "analytics.ml_training"
TESTING_TABLE = "analytics.ml_testing"
INFERENCE_TABLE = "analytics.ml_inference"

# Default disbursement date ranges (inclusive) for the three datasets.
TRAINING_START = date(2022, 1, 1)
TRAINING_END = date(2024, 12, 31)
TESTING_START = date(2025, 1, 1)
TESTING_END = date(2025, 10, 1)
INFERENCE_START = date(2025, 11, 1)
INFERENCE_END = date(2025, 11, 30)
OBSERVATION_MONTHS = 6
# Datasets that depend on the run date, with their default date ranges.
LABELLED_DATE_RANGES = {
    TRAINING_TABLE: (TRAINING_START, TRAINING_END),
    TESTING_TABLE: (TESTING_START, TESTING_END),
}

_ID_COLUMNS = (
    "fact_customer_id",
    "dim_customer_id",
    "fact_branch_id",
    "dim_branch_id",
    "loan_id",
)
_LOAN_TERM_COLUMNS = (
    "loan_product",
    "disbursement_date",
    "disbursed_amt",
    "outstanding_bal",
    "interest_rate",
)
_FEATURE_COLUMNS = (
    *_ID_COLUMNS,
    *_LOAN_TERM_COLUMNS,
    *BORROWER_ATTRIBUTES,
    "region",
    "branch_type",
)
_CALENDAR_COLUMNS = ("disbursement_month", "disbursement_year")
LABELLED_COLUMNS = (
    *_FEATURE_COLUMNS,
    "days_late",
    *BUCKETS,
    "target_default",
    *_CALENDAR_COLUMNS,
)
INFERENCE_COLUMNS = (*_FEATURE_COLUMNS, *_CALENDAR_COLUMNS)


def ml_training(
    mart: DataFrame,
    start: date = TRAINING_START,
    end: date = TRAINING_END,
    months: int = OBSERVATION_MONTHS,
    as_of: date | None = None,
) -> DataFrame:
    """Return labelled loans disbursed from `start` to `end` and observed for `months` by `as_of` (default: today)."""
    loans_in_range = filter_disbursed_between(mart, start, end)
    return select_features(
        filter_observed(loans_in_range, "disbursement_date", months, as_of),
        labelled=True,
    )


def ml_testing(
    mart: DataFrame,
    start: date = TESTING_START,
    end: date = TESTING_END,
    months: int = OBSERVATION_MONTHS,
    as_of: date | None = None,
) -> DataFrame:
    """Return the out-of-time test set, built like the training set but from a later date range."""
    return ml_training(mart, start, end, months, as_of)


def ml_inference(
    mart: DataFrame, start: date = INFERENCE_START, end: date = INFERENCE_END
) -> DataFrame:
    """Return the unlabelled loans to score: those disbursed from `start` to `end` that are not in default."""
    loans_in_range = filter_disbursed_between(mart, start, end)
    return select_features(filter_not_defaulted(loans_in_range), labelled=False)


def build_datasets(mart: DataFrame, run_date: date) -> dict[str, DataFrame]:
    """Build the three datasets with their default date ranges, keyed by table name."""
    return {
        TRAINING_TABLE: ml_training(mart, as_of=run_date),
        TESTING_TABLE: ml_testing(mart, as_of=run_date),
        INFERENCE_TABLE: ml_inference(mart),
    }


def filter_disbursed_between(mart: DataFrame, start: date, end: date) -> DataFrame:
    """Keep loans disbursed from `start` to `end`. The year/month filter enables partition pruning on the stored mart."""
    start_month, end_month = (bound.year * 12 + bound.month for bound in (start, end))
    pruned_df = mart.where(
        f"disbursement_year * 12 + disbursement_month >= {start_month}"
    )
    pruned_df = pruned_df.where(
        f"disbursement_year * 12 + disbursement_month <= {end_month}"
    )
    return filter_date_range(pruned_df, "disbursement_date", start, end)


def filter_observed(
    loans: DataFrame,
    date_column: str,
    months: int = OBSERVATION_MONTHS,
    as_of: date | None = None,
) -> DataFrame:
    """Keep loans that are at least `months` calendar months old on the `as_of` date."""
    return loans.where(col(date_column) <= months_before(as_of, months))


def filter_not_defaulted(mart: DataFrame) -> DataFrame:
    """Keep loans that are not in default, including those with unknown days past due."""
    return mart.where("default_status = 0")


def select_features(mart: DataFrame, labelled: bool) -> DataFrame:
    """Select the columns of an ML dataset, including the outcome columns if `labelled` is true."""
    columns = LABELLED_COLUMNS if labelled else INFERENCE_COLUMNS
    return project_rename(mart, columns, {"target_default": "default_status"})
