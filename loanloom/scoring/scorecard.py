"""Loan default scorecard: an interpretable logistic regression on features known at disbursement."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from loanloom.functions.expressions import aliased_columns
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import checkpoint, materialize
from loanloom.operators.ordered import OrderedGroups, sum_before
from loanloom.operators.sizing import repartition_for_parallelism
from loanloom.scoring.features import CATEGORICAL_FEATURES
from loanloom.scoring.logistic import fit_logistic
from loanloom.sources.warehouse import Warehouse

SCORECARD_TABLE = "models.default_scorecard"
SCORES_TABLE = "analytics.loan_scores"

# The objective is the mean log loss plus this weight times the sum of squared coefficients (excluding the intercept).
L2_PENALTY = 0.0005

INTERCEPT = "intercept"
# Numeric terms are centred on their training means; nulls become 0 after centring.
NUMERIC_TERMS = {
    "interest_rate": "double(interest_rate) / 10",
    "log_amount": "ln(disbursed_amt)",
}

# Each loan expands to one example per model, each far larger than its Parquet row, so the scan has too few partitions.
_EXAMPLES_PER_TASK = 200_000

_FEATURES = (INTERCEPT, *NUMERIC_TERMS, *CATEGORICAL_FEATURES)
# SQL for the feature value that multiplies each coefficient. Requires the columns added by `_with_terms`.
_VALUES = {
    INTERCEPT: "1D",
    **{
        name: f"coalesce({expr} - {name}_term.mean, 0D)"
        for name, expr in NUMERIC_TERMS.items()
    },
    **{name: f"double({name}_term IS NOT NULL)" for name in CATEGORICAL_FEATURES},
}


@dataclass(frozen=True)
class Scorecard:
    """One or more fitted models. A model whose training data lacks either class has no terms and scores no loans.

    `terms` holds one `coefficient` per `model`, `feature` and, for categorical features, `value`. `support` is the
    number of training rows the term applies to. `mean` is the training mean for a numeric feature and the default
    rate for the intercept.
    """

    terms: DataFrame

    @classmethod
    def load(cls, warehouse: Warehouse, table: str = SCORECARD_TABLE) -> "Scorecard":
        return cls(warehouse.read(table).drop("term", "odds_ratio"))

    def save(self, warehouse: Warehouse, table: str = SCORECARD_TABLE) -> DataFrame:
        """Save the model as a table with one row per term, and return that table."""
        display_cols = aliased_columns(
            term="concat_ws('=', feature, value)", odds_ratio="exp(coefficient)"
        )
        return warehouse.replace(table, self.terms.select(*display_cols, "*"))

    def only(self, model_id: int) -> "Scorecard":
        """Return a scorecard containing only the given model, renumbered to 0."""
        return Scorecard(
            self.terms.where(f"model = {model_id}").withColumn("model", lit(0))
        )

    def with_log_odds(self, loans: DataFrame) -> DataFrame:
        """Add `log_odds` and a `parts` struct of per-feature contributions. Null or unseen values contribute 0.

        With multiple models, the `model` column selects which one scores each loan.
        """
        loans_with_model = (
            loans if "model" in loans.columns else loans.withColumn("model", lit(0))
        )
        contributions = (
            f"coalesce({name}_term.coefficient, 0D) * {_VALUES[name]} AS {name}"
            for name in _FEATURES
        )
        scored = _with_terms(loans_with_model, self.terms, "coefficient")
        scored = scored.select(
            *loans.columns,
            *aliased_columns(parts=f"struct({', '.join(contributions)})"),
        )
        return scored.select(
            "*",
            *aliased_columns(
                log_odds=" + ".join(f"parts.{name}" for name in _FEATURES)
            ),
        )

    def score(self, loans: DataFrame) -> DataFrame:
        """Add `log_odds`, `default_probability` and `main_reason` (the term that raises the odds most, if any)."""
        term_names = {name: f"'{name}'" for name in NUMERIC_TERMS}
        term_names |= {name: f"'{name}=' || {name}" for name in CATEGORICAL_FEATURES}
        reasons = (
            f"struct(parts.{feature} AS part, {name} AS term)"
            for feature, name in term_names.items()
        )
        columns = aliased_columns(
            default_probability="1 / (1 + exp(-log_odds))",
            largest=f"greatest({', '.join(reasons)})",
        )
        scored = self.with_log_odds(loans).select("*", *columns)
        reason = aliased_columns(main_reason="IF(largest.part > 0, largest.term, NULL)")
        return scored.select("*", *reason).drop("largest", "parts")


def fit_scorecard(training: DataFrame) -> Scorecard:
    """Fit a scorecard with a term for every observed category; no reference level is dropped."""
    return fit_scorecards(training.selectExpr("*", "0 AS model"))


def fit_scorecards(training: DataFrame) -> Scorecard:
    """Fit one scorecard per `model` ID, each with its own terms and means, sharing the passes over the data."""
    terms = _find_terms(training)
    init_cols = aliased_columns(
        penalty=f"IF(feature = '{INTERCEPT}', 0D, {L2_PENALTY}D * model_rows)",
        coefficient=f"IF(feature = '{INTERCEPT}', ln(mean / (1 - mean)), 0D)",
    )
    init_params = terms.select("position", *init_cols).toArrow().sort_by("position")
    positions, penalties, coefficients = (
        column.to_numpy() for column in init_params.columns
    )
    if len(positions):
        indices = ", ".join(
            f"coalesce({name}_term.position, {INTERCEPT}_term.position)"
            for name in _FEATURES
        )
        columns = aliased_columns(
            label="target_default",
            terms=f"array({indices})",
            values=f"array({', '.join(_VALUES.values())})",
        )
        examples = _with_terms(training, terms, "position").select(*columns)
        (num_examples,) = (
            terms.where(f"feature = '{INTERCEPT}'").selectExpr("sum(support)").first()
        )
        coefficients = fit_logistic(
            repartition_for_parallelism(
                examples, math.ceil(num_examples / _EXAMPLES_PER_TASK)
            ),
            penalties,
            coefficients,
        )
    coefficients_df = training.sparkSession.createDataFrame(
        pa.table({"position": positions, "coefficient": coefficients})
    )
    return Scorecard(
        materialize(
            terms.join(coefficients_df, "position").drop("position", "model_rows")
        )
    )


def explode_terms(loans: DataFrame, *keep: str) -> DataFrame:
    """Unpivot to one row per loan and applicable term, with `feature` and either `value` (categorical) or `number`."""
    numeric_exprs = {INTERCEPT: "double(target_default)", **NUMERIC_TERMS}
    stack_rows = [f"'{name}', NULL, {expr}" for name, expr in numeric_exprs.items()]
    stack_rows += [f"'{name}', {name}, NULL" for name in CATEGORICAL_FEATURES]
    stacked = loans.selectExpr(
        *keep,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature, value, number)",
    )
    return stacked.where(f"value IS NOT NULL OR feature IN {tuple(numeric_exprs)}")


def replicate_per_model(loans: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Replicate each loan once per matching condition, setting `model` to the condition's index."""
    exploded = loans.selectExpr(
        "*", f"posexplode(array({', '.join(conditions)})) AS (model, met)"
    )
    return exploded.where("met").drop("met")


def default_scorecard_fit(warehouse: Warehouse, training: DataFrame) -> DataFrame:
    """Fit and save the scorecard, and return each term's odds ratio and training row count."""
    return (
        fit_scorecard(training).save(warehouse).select("term", "odds_ratio", "support")
    )


def score_new_loans(warehouse: Warehouse, inference: DataFrame) -> DataFrame:
    """Score loans with the saved scorecard, overwrite the scores table and return it."""
    columns = (
        "loan_id",
        "fact_customer_id",
        "fact_branch_id",
        "disbursed_amt",
        "default_probability",
        "main_reason",
    )
    return warehouse.replace(
        SCORES_TABLE, Scorecard.load(warehouse).score(inference).select(*columns)
    )


def _find_terms(training: DataFrame) -> DataFrame:
    """Return the terms of models with both classes present, with a zero-based `position` by descending support."""
    grouped = explode_terms(training, "model").groupBy("model", "feature", "value")
    terms = checkpoint(
        grouped.agg(*aliased_columns(support="count(*)", mean="avg(number)"))
    )
    trainable_models = terms.where(f"feature = '{INTERCEPT}' AND mean > 0 AND mean < 1")
    trainable_terms = terms.join(
        broadcast(trainable_models.selectExpr("model", "support AS model_rows")),
        "model",
    )
    keyed = trainable_terms.select(
        "*", *aliased_columns(all_models="0", rarity="-support")
    )
    ordered = OrderedGroups.of(
        keyed, ["all_models"], ["rarity", "model", "feature", "value"]
    )
    return materialize(
        ordered.look(position=sum_before("1")).rows().drop("rarity", "all_models")
    )


def _with_terms(loans: DataFrame, terms: DataFrame, field: str) -> DataFrame:
    """Add a `FEATURE_term` struct per feature with the term's `mean` and `field`. Loans without a model are dropped."""
    term_struct = f"struct(mean, {field})"
    numeric_aggs = {
        f"{name}_term": f"max(IF(feature = '{name}', {term_struct}, NULL))"
        for name in (INTERCEPT, *NUMERIC_TERMS)
    }
    # Safe to broadcast: the aggregate has one row per model.
    joined = loans.join(
        broadcast(
            terms.where("value IS NULL")
            .groupBy("model")
            .agg(*aliased_columns(**numeric_aggs))
        ),
        "model",
    )
    for name in CATEGORICAL_FEATURES:
        lookup_df = terms.where(f"feature = '{name}'").selectExpr(
            "model", f"value AS {name}", f"{term_struct} AS {name}_term"
        )
        joined = lookup_join(joined, lookup_df, ["model", name], "left", source=loans)
    return joined
