"""Report which loans are included in or excluded from the training, test and inference datasets."""

from datetime import date

from pyspark.sql import DataFrame

from loanloom.functions.dates import months_before
from loanloom.functions.expressions import aliased_columns
from loanloom.plans import datasets

_SEGMENT = f"""CASE
    WHEN disbursement_date IS NULL THEN 'no_date'
    WHEN disbursement_date < DATE '{datasets.TRAINING_START}' THEN 'too_old'
    WHEN disbursement_date <= least(DATE '{datasets.TRAINING_END}', observed_until) THEN 'training'
    WHEN disbursement_date <= least(DATE '{datasets.TESTING_END}', observed_until) THEN 'testing'
    WHEN disbursement_date <= DATE '{datasets.TESTING_END}' THEN 'not_yet_observed'
    WHEN disbursement_date < DATE '{datasets.INFERENCE_START}' THEN 'gap'
    WHEN disbursement_date > DATE '{datasets.INFERENCE_END}' THEN 'too_new'
    WHEN default_status = 0 THEN 'inference'
    ELSE 'already_defaulted'
END"""


def split_coverage(mart: DataFrame, run_date: date) -> DataFrame:
    """Count all mart rows by segment: either their dataset or their exclusion reason.

    `borrowers_in_training` counts a segment's borrowers who appear in the training set. Overlap inflates test metrics.
    """
    return (
        mart.withColumn(
            "observed_until", months_before(run_date, datasets.OBSERVATION_MONTHS)
        )
        .groupBy("fact_customer_id", *aliased_columns(segment=_SEGMENT))
        .agg(*aliased_columns(loans="count(*)", defaults="sum(default_status)"))
        .selectExpr(
            "*",
            "bool_or(segment = 'training') OVER (PARTITION BY fact_customer_id) AS trained_on",
        )
        .groupBy("segment")
        .agg(
            *aliased_columns(
                row_count="sum(loans)",
                defaults="sum(defaults)",
                borrowers="count(*)",
                borrowers_in_training="count_if(trained_on)",
            )
        )
    )
