"""Model discrimination and calibration metrics, on fixed datasets and in walk-forward backtests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import NumericType

from loanloom.functions.expressions import aliased_columns
from loanloom.operators.ordered import OrderedGroups, sum_before
from loanloom.plans.datasets import INFERENCE_COLUMNS, OBSERVATION_MONTHS
from loanloom.scoring.features import tag_datasets
from loanloom.scoring.scorecard import (
    Scorecard,
    fit_scorecard,
    fit_scorecards,
    replicate_per_model,
)

BACKTEST_PERIODS = (
    date(2023, 1, 1),
    date(2023, 7, 1),
    date(2024, 1, 1),
    date(2024, 7, 1),
    date(2025, 1, 1),
)
PERIOD_MONTHS = 6

# Aggregate expressions over the output of `_cumulative_counts_by_score`.
_MEAN_SCORE = "sum((bads + goods) / (1 + exp(-log_odds))) / sum(bads + goods)"
_AUC = (
    "try_divide(sum(bads * (lower_goods + goods / 2)), double(sum(bads)) * sum(goods))"
)
_KS = "max(abs(try_divide(lower_bads + bads, all_bads) - try_divide(lower_goods + goods, all_goods)))"


def compute_score_metrics(
    scored: DataFrame, group_column: str = "dataset"
) -> DataFrame:
    """Compute exact metrics of `log_odds` against `target_default`, grouped by the low-cardinality `group_column`.

    `auc` gives ties half credit, and `ks` is the Kolmogorov-Smirnov statistic between the two classes' scores. Both use
    cumulative counts by score rather than pairwise row comparisons, and are null unless both classes are present.
    """
    softplus = "(greatest(log_odds, 0) + log1p(exp(-abs(log_odds))))"
    metrics = aliased_columns(
        row_count="sum(bads + goods)",
        defaults="sum(bads)",
        mean_score=_MEAN_SCORE,
        log_loss=f"sum((bads + goods) * {softplus} - bads * log_odds) / sum(bads + goods)",
        auc=_AUC,
        ks=_KS,
    )
    return (
        _cumulative_counts_by_score(scored, group_column, "log_odds")
        .groupBy(group_column)
        .agg(*metrics)
    )


def _cumulative_counts_by_score(
    scored: DataFrame, group_column: str, score_column: str
) -> DataFrame:
    """Count `bads` and `goods` per group at each score, below that score and in total. Assumes few groups."""
    label_counts = aliased_columns(
        bads="sum(target_default)", goods="sum(1 - target_default)"
    )
    ordered = OrderedGroups.of(
        scored.groupBy(group_column, score_column).agg(*label_counts),
        [group_column],
        [score_column],
    )
    totals = (
        ordered.rows()
        .groupBy(group_column)
        .agg(*aliased_columns(all_bads="sum(bads)", all_goods="sum(goods)"))
    )
    cumulative_counts = ordered.look(
        lower_bads=sum_before("bads"), lower_goods=sum_before("goods")
    ).rows()
    return cumulative_counts.join(broadcast(totals), group_column)


def default_scorecard_evaluation(
    training: DataFrame, testing: DataFrame, scorecard: Scorecard | None = None
) -> DataFrame:
    """Evaluate a scorecard on the training and out-of-time test sets, fitting one on `training` if none is given."""
    scorecard = scorecard or fit_scorecard(training)
    return compute_score_metrics(
        scorecard.score(tag_datasets(training=training, testing=testing))
    )


def scorecard_gains(
    training: DataFrame, testing: DataFrame, scorecard: Scorecard | None = None
) -> DataFrame:
    """Build a gains table with predicted and actual default rates and cumulative capture rate per dataset and decile.

    Use it to choose a score cutoff. Decile 1 is the riskiest, and loans with tied scores share a `decile`.
    """
    scored = (scorecard or fit_scorecard(training)).score(
        tag_datasets(training=training, testing=testing)
    )
    decile = "int((all_bads + all_goods - lower_bads - lower_goods - bads - goods) * 10 DIV (all_bads + all_goods)) + 1"
    measures = aliased_columns(
        loans="sum(bads + goods)",
        defaults="sum(bads)",
        least_score="1 / (1 + exp(-min(log_odds)))",
        mean_score=_MEAN_SCORE,
        default_rate="sum(bads) / sum(bads + goods)",
    )
    capture_rate_args = "sum(defaults) OVER (PARTITION BY dataset ORDER BY decile), sum(defaults) OVER (PARTITION BY dataset)"
    deciles = (
        _cumulative_counts_by_score(scored, "dataset", "log_odds")
        .groupBy("dataset", *aliased_columns(decile=decile))
        .agg(*measures)
    )
    return deciles.select(
        "*", *aliased_columns(defaults_caught=f"try_divide({capture_rate_args})")
    )


def label_leakage(training: DataFrame) -> DataFrame:
    """Compute univariate AUC and KS for each numeric training column, and flag whether it is available at inference.

    A `ks` near 1 indicates label leakage: a model trained on that column would test well but fail in production.
    Nulls sort below all values, since missingness itself can leak the label.
    """
    candidate_fields = training.drop("target_default").schema
    numeric_columns = [
        field.name
        for field in candidate_fields
        if isinstance(field.dataType, NumericType)
    ]
    stack_args = ", ".join(f"'{name}', double({name})" for name in numeric_columns)
    unpivoted = training.selectExpr(
        "target_default",
        f"stack({len(numeric_columns)}, {stack_args}) AS (column_name, value)",
    )
    metrics = (
        _cumulative_counts_by_score(unpivoted, "column_name", "value")
        .groupBy("column_name")
        .agg(*aliased_columns(auc=_AUC, ks=_KS))
    )
    return metrics.withColumn(
        "in_inference_set", col("column_name").isin(*INFERENCE_COLUMNS)
    )


def default_model_backtest(
    training: DataFrame, testing: DataFrame, periods: Sequence[date] = BACKTEST_PERIODS
) -> DataFrame:
    """Backtest each six-month period with a scorecard fitted only on loans whose labels were known at its start.

    Metrics are null for periods with no data to fit or score.
    """
    loans = training.unionByName(testing)
    train_filters = [
        f"disbursement_date < add_months(DATE '{start}', -{OBSERVATION_MONTHS})"
        for start in periods
    ]
    test_filters = [
        f"disbursement_date >= DATE '{start}' AND disbursement_date < add_months(DATE '{start}', {PERIOD_MONTHS})"
        for start in periods
    ]
    scorecards = fit_scorecards(replicate_per_model(loans, train_filters))
    start_dates = ", ".join(f"DATE '{start}'" for start in periods)
    scored = scorecards.with_log_odds(replicate_per_model(loans, test_filters)).select(
        "target_default",
        "log_odds",
        *aliased_columns(period_start=f"array({start_dates})[model]"),
    )
    count_structs = ", ".join(
        f"""struct(
            DATE '{start}' AS period_start,
            count_if({train_filter}) AS train_rows,
            count_if({test_filter}) AS test_rows,
            count_if({test_filter} AND target_default = 1) AS test_defaults)"""
        for start, train_filter, test_filter in zip(
            periods, train_filters, test_filters
        )
    )
    metrics = compute_score_metrics(scored, "period_start").select(
        "period_start", "mean_score", "log_loss", "auc"
    )
    period_counts = loans.selectExpr(f"array({count_structs}) AS periods").selectExpr(
        "inline(periods)"
    )
    return period_counts.join(metrics, "period_start", "left")
