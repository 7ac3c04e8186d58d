"""Scorecard trained on default within a fixed horizon, so that loans of different ages are comparable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loanloom.functions.dates import month_number
from loanloom.functions.expressions import aliased_columns
from loanloom.history.labels import build_horizon_labels
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize
from loanloom.scoring.features import tag_datasets
from loanloom.scoring.scorecard import Scorecard, fit_scorecard, explode_terms
from loanloom.sources.warehouse import Warehouse

HORIZON_SCORECARD_TABLE = "models.fixed_horizon_scorecard"


def fixed_horizon_scorecard(
    warehouse: Warehouse,
    training: DataFrame,
    testing: DataFrame,
    positions: DataFrame,
    months: int = 6,
) -> DataFrame:
    """Fit the scorecard on default within `months` of disbursement, save it with that horizon, and return its terms.

    Each term has its odds ratio, row and default counts for the training and test sets, and mean predicted probability
    on the test set. Loans whose horizon is not covered by the extracts are excluded.
    """
    cohort = aliased_columns(cohort=month_number("disbursement_date"))
    loans = tag_datasets(training=training, testing=testing).select("*", *cohort)
    labels = build_horizon_labels(
        loans.select("loan_id", "cohort").distinct(),
        positions,
        {"target_default": months},
    )
    observed_labels = materialize(labels.where("target_default IS NOT NULL"))
    labelled_loans = materialize(
        lookup_join(
            loans.drop("target_default"), observed_labels, ["loan_id", "cohort"]
        )
    )

    scorecard = fit_scorecard(labelled_loans.where("dataset = 'training'"))
    horizon_scorecard = Scorecard(
        scorecard.terms.withColumn("horizon_months", lit(months))
    )
    saved_terms = horizon_scorecard.save(warehouse, HORIZON_SCORECARD_TABLE)
    term_stats = (
        explode_terms(
            scorecard.score(labelled_loans),
            "dataset = 'testing' AS tested",
            "target_default",
            "default_probability",
        )
        .groupBy(*aliased_columns(term="concat_ws('=', feature, value)"))
        .agg(
            *aliased_columns(
                defaults="count_if(NOT tested AND target_default = 1)",
                test_rows="count_if(tested)",
                test_defaults="count_if(tested AND target_default = 1)",
                test_mean_score="avg(default_probability) FILTER (WHERE tested)",
            )
        )
    )
    return saved_terms.select("term", "odds_ratio", "support").join(term_stats, "term")
