"""Predictive power and drift of the features available at disbursement."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loanloom.functions.expressions import aliased_columns
from loanloom.operators.lineage import checkpoint
from loanloom.operators.quantiles import exact_quantiles
from loanloom.operators.relational import union_by_name
from loanloom.plans.mart import BORROWER_ATTRIBUTES

CATEGORICAL_FEATURES = ("loan_product", *BORROWER_ATTRIBUTES, "region", "branch_type")
NUMERIC_FEATURES = ("disbursed_amt", "interest_rate")

# Added to every bin's count to avoid log(0) for empty bins.
_SMOOTHING = "0.5D"


def feature_information_value(training: DataFrame) -> DataFrame:
    """Return good and bad counts and weight of evidence per feature and bin, with each feature's information value."""
    counts = checkpoint(
        bin_features(training, compute_decile_cuts(training), "target_default")
        .groupBy("feature", "bin")
        .agg(
            *aliased_columns(
                goods="count_if(target_default = 0)",
                bads="count_if(target_default = 1)",
            )
        )
    )
    bin_stats = _compare_distributions(counts, ["feature"], "goods", "bads")
    information_values = bin_stats.groupBy("feature").agg(
        *aliased_columns(information_value="sum(divergence)")
    )
    return bin_stats.join(broadcast(information_values), "feature").selectExpr(
        "feature", "bin", "goods", "bads", "log_ratio AS woe", "information_value"
    )


def feature_drift(
    training: DataFrame, testing: DataFrame, inference: DataFrame
) -> DataFrame:
    """Compute each feature's population stability index (PSI) in the test and inference sets, relative to training."""
    datasets = {"training": training, "testing": testing, "inference": inference}
    counts = checkpoint(
        bin_features(tag_datasets(**datasets), compute_decile_cuts(training), "dataset")
        .groupBy("feature", "bin")
        .agg(
            *aliased_columns(
                **{name: f"count_if(dataset = '{name}')" for name in datasets}
            )
        )
        .selectExpr(
            "feature",
            "training",
            "stack(2, 'testing', testing, 'inference', inference) AS (dataset, found)",
        )
        .where("training + found > 0")
    )
    return (
        _compare_distributions(counts, ["dataset", "feature"], "found", "training")
        .where("all_found > 0 AND all_training > 0")
        .groupBy("dataset", "feature")
        .agg(
            *aliased_columns(
                bins="int(count(*))",
                psi="sum(divergence)",
                unseen_rows="sum(IF(training = 0, found, 0))",
            )
        )
    )


def tag_datasets(**datasets: DataFrame) -> DataFrame:
    """Union the datasets, tagging each row with its source name in a `dataset` column."""
    return union_by_name(
        df.selectExpr("*", f"'{name}' AS dataset") for name, df in datasets.items()
    )


def compute_decile_cuts(training: DataFrame) -> dict[str, list[Decimal]]:
    """Return the nine exact decile cut points of each numeric feature, or an empty list if it has no values."""
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS DECIMAL(12, 2))" for name in NUMERIC_FEATURES
    )
    unpivoted = training.selectExpr(
        f"stack({len(NUMERIC_FEATURES)}, {stack_args}) AS (feature, value)"
    )
    return {name: [] for name in NUMERIC_FEATURES} | dict(
        exact_quantiles(unpivoted, ["feature"], "value", 10).collect()
    )


def bin_features(
    loans: DataFrame, cuts: Mapping[str, Sequence[Decimal]], *passthrough_columns: str
) -> DataFrame:
    """Unpivot to one row per loan and `feature`. `bin` is the category, or the number of cuts below a numeric value."""
    bin_exprs = {name: name for name in CATEGORICAL_FEATURES}
    for name, edges in cuts.items():
        bin_index = " + ".join(["0", *(f"int({name} > {edge})" for edge in edges)])
        bin_exprs[name] = f"IF({name} IS NULL, NULL, string({bin_index}))"
    stack_args = ", ".join(
        f"'{name}', {expression}" for name, expression in bin_exprs.items()
    )
    return loans.selectExpr(
        *passthrough_columns, f"stack({len(bin_exprs)}, {stack_args}) AS (feature, bin)"
    )


def _compare_distributions(
    bin_counts: DataFrame, keys: Sequence[str], left_column: str, right_column: str
) -> DataFrame:
    """Add the per-bin `log_ratio` and `divergence` between the smoothed distributions of two count columns.

    `keys` identify a feature and optionally a dataset, so the totals are small enough to broadcast.
    """
    totals = {
        f"all_{column}": f"sum({column})" for column in (left_column, right_column)
    }
    left_share, right_share = (
        f"(({column} + {_SMOOTHING}) / (all_{column} + {_SMOOTHING} * bins))"
        for column in (left_column, right_column)
    )
    return bin_counts.join(
        broadcast(
            bin_counts.groupBy(*keys).agg(*aliased_columns(**totals, bins="count(*)"))
        ),
        list(keys),
    ).select(
        "*",
        *aliased_columns(
            log_ratio=f"ln({left_share} / {right_share})",
            divergence=f"({left_share} - {right_share}) * ln({left_share} / {right_share})",
        ),
    )
