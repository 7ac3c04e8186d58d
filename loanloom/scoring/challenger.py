"""Random forest challenger that uses the scorecard's features plus disbursement month and can learn interactions.

Trees are poor at summing many small effects, so the forest is stacked on an additive model. That model's log odds are a
feature, and each category is encoded as its coefficient, so any cardinality fits a tree's bins and unseen categories
are treated as average. A forest trains all its trees in the same passes over the data; boosting repeats them per tree.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from loanloom.scoring.evaluation import compute_score_metrics
from loanloom.scoring.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    tag_datasets,
)
from loanloom.scoring.scorecard import Scorecard, fit_scorecards, replicate_per_model
from loanloom.session import run_concurrently
from loanloom.sources.warehouse import Warehouse

FOREST_MODEL = "models.default_challenger"
ADDITIVE_TERMS_TABLE = "models.default_challenger_terms"
TEST_METRICS_TABLE = "models.default_challenger_metrics"
TEST_SCORES_TABLE = "models.default_challenger_scores"

CANDIDATE_DEPTHS = (4, 6)
NUM_TREES = 20
VALIDATION_PERCENT = 20

_SEED = 7
_MIN_ROWS_PER_LEAF = 50
# Lower than any valid value, so a single split can isolate missing values.
_MISSING_SENTINEL = "-1e12D"
# Keeps probabilities away from 0 and 1, even when all of a loan's leaves are pure.
_MIN_PROBABILITY = 0.001


@dataclass(frozen=True)
class Challenger:
    """A fitted random forest and the additive base model it is stacked on."""

    forest: RandomForestRegressionModel
    additive: Scorecard

    @classmethod
    def load(cls, warehouse: Warehouse) -> "Challenger":
        forest = RandomForestRegressionModel.load(warehouse.folder(FOREST_MODEL))
        return cls(forest, Scorecard.load(warehouse, ADDITIVE_TERMS_TABLE))

    def save(self, warehouse: Warehouse) -> None:
        self.additive.save(warehouse, ADDITIVE_TERMS_TABLE)
        self.forest.write().overwrite().save(warehouse.folder(FOREST_MODEL))

    def score(self, loans: DataFrame) -> DataFrame:
        """Add each loan's probability of default as `score`, and its `log_odds`."""
        probability = col("prediction") * (1 - 2 * _MIN_PROBABILITY) + _MIN_PROBABILITY
        scored = self.forest.transform(_with_features(loans, self.additive)).withColumn(
            "score", probability
        )
        return scored.selectExpr(
            *loans.columns, "score", "ln(score / (1 - score)) AS log_odds"
        )


def fit_challenger(training: DataFrame) -> Challenger | None:
    """Tune tree depth on a validation split, then refit on all of `training`. Return None unless both classes occur."""
    is_validation = f"pmod(xxhash64(loan_id), 100) < {VALIDATION_PERCENT}"
    base_models = fit_scorecards(
        replicate_per_model(training, ["true", f"NOT {is_validation}"])
    )
    full_model = base_models.only(0)
    tuning_model = base_models.only(1)
    if full_model.terms.isEmpty():
        return None

    def compute_validation_loss(depth: int) -> float:
        scored = _fit(
            training.where(f"NOT {is_validation}"), tuning_model, depth
        ).score(training.where(is_validation))
        return (
            scored.selectExpr(
                "sum(-ln(IF(target_default = 1, score, 1 - score)))"
            ).first()[0]
            or 0.0
        )

    trials = (
        []
        if tuning_model.terms.isEmpty()
        else [partial(compute_validation_loss, depth) for depth in CANDIDATE_DEPTHS]
    )
    _, best_depth = min(
        zip(run_concurrently(training.sparkSession, trials), CANDIDATE_DEPTHS),
        default=(None, CANDIDATE_DEPTHS[0]),
    )
    return _fit(training, full_model, best_depth)


def default_challenger_model(
    warehouse: Warehouse, training: DataFrame, testing: DataFrame
) -> DataFrame:
    """Fit the challenger, save it along with its test scores and metrics, and return the test scores."""
    columns = ("loan_id", "fact_customer_id", "target_default")
    challenger = fit_challenger(training)
    if challenger is None:
        return testing.selectExpr(*columns, "0D AS score").limit(0)
    scored = warehouse.replace(
        TEST_SCORES_TABLE,
        challenger.score(testing).select(*columns, "score", "log_odds"),
    )

    def save_metrics() -> None:
        metrics = compute_score_metrics(tag_datasets(testing=scored))
        warehouse.replace(
            TEST_METRICS_TABLE,
            metrics.selectExpr("*", f"{challenger.forest.getMaxDepth()} AS depth"),
        )

    run_concurrently(
        warehouse.spark, [partial(challenger.save, warehouse), save_metrics]
    )
    return scored.drop("log_odds")


def _fit(training: DataFrame, base_model: Scorecard, depth: int) -> Challenger:
    # MLlib's classification trees merge leaves that predict the same class, which is nearly all of them when defaults
    # are rare. Regression trees on the 0/1 label choose the same splits and keep each leaf's default rate.
    regressor = RandomForestRegressor(
        labelCol="target_default",
        numTrees=NUM_TREES,
        maxDepth=depth,
        minInstancesPerNode=_MIN_ROWS_PER_LEAF,
        seed=_SEED,
    )
    # Persist the input because fit() scans it four times before building the first tree.
    examples = (
        _with_features(training, base_model)
        .select("features", "target_default")
        .persist()
    )
    try:
        return Challenger(regressor.fit(examples), base_model)
    finally:
        examples.unpersist()


def _with_features(loans: DataFrame, base_model: Scorecard) -> DataFrame:
    numeric_exprs = (
        f"coalesce(double({name}), {_MISSING_SENTINEL})"
        for name in (*NUMERIC_FEATURES, "disbursement_month")
    )
    features = ", ".join(
        [
            "log_odds",
            *numeric_exprs,
            *(f"parts.{name}" for name in CATEGORICAL_FEATURES),
        ]
    )
    feature_vector = array_to_vector(expr(f"array({features})")).alias("features")
    return base_model.with_log_odds(loans).select(*loans.columns, feature_vector)
