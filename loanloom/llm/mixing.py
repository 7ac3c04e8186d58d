"""Sample a corpus to target token proportions using iterative proportional fitting (Deming and Stephan, 1940).

Spark aggregates token counts for each combination of levels, such as source, language and topic. Raking this
contingency table to the target marginals yields a scaling factor per level. A document's sampling probability is the
product of its levels' factors.

Each distinct value of a column is a separate level. Raking can take hundreds of iterations, so small tables are fitted
in driver memory. Large tables are fitted in Spark, where the same iterations produce the same factors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from loanloom.functions.expressions import aliased_columns
from loanloom.llm.columns import (
    make_chunked_udf,
    to_struct_array,
    unique_column_name,
    to_valid_utf8,
    with_struct_fields,
)
from loanloom.llm.topics import assign_keyword_topics
from loanloom.llm.vocabularies import load_vocabulary
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize, create_temp_dir
from loanloom.operators.relational import create_small_dataframe, union_by_name

_CELLS_IN_MEMORY = 250_000
_MOST_SWEEPS = 1000
_TOLERANCE = 1e-9
_BISECTION_ITERATIONS = 48
# A probability underflows to 0 once its logarithm is this far below 0.
_LOG_UNDERFLOW_LIMIT = 750.0
_RANDOM_BITS = 53


@dataclass(frozen=True)
class Marginal:
    """Target distribution of tokens over the values of a column. Null is treated as a regular value.

    Attributes:
        weights: weight of each value, keyed by its string form. Unlisted values get zero weight.
        exponent: if `weights` is not set, each value is weighted by its token count raised to this power.
            1 preserves the original distribution and 0 makes it uniform.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if self.weights is not None and not (
            all(w >= 0 for w in self.weights.values()) and any(self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must not be negative, nor all zero"
            )


# Downweight large sources the most, and large languages and topics only slightly.
MARGINALS = (
    Marginal("source", exponent=0.5),
    Marginal("lang", exponent=0.7),
    Marginal("topic", exponent=0.7),
)
TOKEN_SHARE = 0.6


def mix_documents(
    docs_df: DataFrame,
    marginals: Sequence[Marginal] = MARGINALS,
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Add a sampling `probability` and a `sampled` flag. `docs_df` must have `n_tokens` and is scanned several times.

    In expectation, the sample contains `token_share` of all tokens, distributed according to `marginals`. Sampling is
    without replacement: a level with too few tokens is included in full and its shortfall is redistributed to the other
    levels. If marginals conflict, the first takes precedence. A null or negative `n_tokens` counts as 0. Sampling uses
    a hash of the seed, `doc_id` and `n_tokens`, so the outcome is the same across runs and for duplicate rows.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    token_count = greatest(col("n_tokens").cast("long"), lit(0))
    value_cols = [col(marginal.column).cast("string") for marginal in marginals]
    grouped = docs_df.groupBy(
        *(value_col.alias(f"value_{i}") for i, value_col in enumerate(value_cols))
    )
    cells = materialize(grouped.agg(F.sum(token_count).alias("tokens")))
    fit = _fit_in_memory if cells.count() <= _CELLS_IN_MEMORY else _fit_with_joins
    factors = list(
        map(_exclude_zero_weight_values, marginals, fit(cells, marginals, token_share))
    )
    draw = (
        shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", token_count), 64 - _RANDOM_BITS
        )
        / 2.0**_RANDOM_BITS
    )
    return _with_probability(docs_df, value_cols, factors).withColumn(
        "sampled", draw < col("probability")
    )


def add_mixing_features(
    docs_df: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Add the token count (`n_tokens`) and keyword-based `topic` computed from `text`."""
    vocabulary = load_vocabulary(vocabulary_path)

    def compute_features(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            n_tokens=vocabulary.count(texts), topic=assign_keyword_topics(texts)
        )

    return with_struct_fields(
        docs_df,
        make_chunked_udf(compute_features, "n_tokens long, topic int")(
            to_valid_utf8("text")
        ),
    )


def sample_mixture(
    docs_df: DataFrame,
    marginals: Sequence[Marginal] = MARGINALS,
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Run `add_mixing_features` and `mix_documents`, and return the sampled input rows unchanged."""
    row_col = unique_column_name(docs_df, "row")
    features_df = add_mixing_features(docs_df.withColumn(row_col, struct("*")))
    materialized_df = materialize(
        features_df.select(
            row_col, "doc_id", "n_tokens", *(marginal.column for marginal in marginals)
        )
    )
    return (
        mix_documents(materialized_df, marginals, token_share, seed)
        .where("sampled")
        .select(f"{row_col}.*")
    )


def allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate `budget` in proportion to `weights`, capping each level at `available` and redistributing the excess."""
    allocations = np.zeros(len(weights))
    uncapped = (weights > 0) & (available > 0)
    while uncapped.any():
        allocations[uncapped] = (
            (budget - allocations[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        exceeds_cap = allocations > available
        if not exceeds_cap.any():
            break
        allocations[exceeds_cap], uncapped[exceeds_cap] = available[exceeds_cap], False
    return allocations


def rake(
    cells: Sequence[np.ndarray], token_counts: np.ndarray, targets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Fit log factors per marginal so that `token_counts` times the factors' product (capped at 1) meet `targets`.

    `cells` holds each cell's level index for every marginal. A level with no tokens gets the mean log factor of the
    others. If raking does not converge, levels with cells capped at 1 miss their targets, and the first marginal is
    then fitted by bisection.
    """
    factors = [np.zeros(len(target)) for target in targets]

    def compute_expected_tokens(levels: np.ndarray, target: np.ndarray) -> np.ndarray:
        log_probs = sum(
            log_factors[indices] for log_factors, indices in zip(factors, cells)
        )
        return np.bincount(
            levels, token_counts * np.exp(np.minimum(log_probs, 0)), len(target)
        )

    for _ in range(_MOST_SWEEPS):
        max_error = 0.0
        for levels, target, log_factors in reversed(list(zip(cells, targets, factors))):
            expected = compute_expected_tokens(levels, target)
            max_error = max(max_error, np.abs(expected - target).max(initial=0))
            has_tokens = expected > 0
            with np.errstate(divide="ignore"):
                log_factors[has_tokens] += np.log(target[has_tokens]) - np.log(
                    expected[has_tokens]
                )
        if max_error <= _TOLERANCE * token_counts.sum():
            break
    else:
        first_factors = factors[0]
        has_target = targets[0] > 0
        all_factors = np.concatenate(factors)
        steps = _bisection_steps(
            len(factors) * np.abs(all_factors[np.isfinite(all_factors)]).max(initial=0)
        )
        first_factors[has_target] = steps[0]
        for step in steps:
            first_factors[has_target] -= step
            first_factors[
                compute_expected_tokens(cells[0], targets[0]) < targets[0]
            ] += step
    for levels, target, log_factors in zip(cells, targets, factors):
        log_factors[np.bincount(levels, token_counts, len(log_factors)) == 0] = (
            log_factors[target > 0].mean() if target.any() else 0
        )
    return factors


def _fit_in_memory(
    cells: DataFrame, marginals: Sequence[Marginal], token_share: float
) -> list[DataFrame]:
    """Return a DataFrame of `value` and log `factor` per marginal. `cells` has the value columns, then `tokens`."""
    *columns, token_sums = (
        cells.toArrow()
        .sort_by([(name, "ascending") for name in cells.columns[:-1]])
        .columns
    )
    encoded = [
        column.combine_chunks().dictionary_encode(null_encoding="encode")
        for column in columns
    ]
    levels = [column.indices.to_numpy().astype(np.int64) for column in encoded]
    token_counts = token_sums.to_numpy()
    targets = []
    for marginal, column, indices in zip(marginals, encoded, levels):
        available = np.bincount(indices, token_counts).astype(float)
        if marginal.weights:
            weights = np.array(
                [
                    marginal.weights.get(value, 0)
                    for value in column.dictionary.to_pylist()
                ],
                float,
            )
        else:
            weights = available**marginal.exponent
        targets.append(
            allocate_budget(token_share * token_counts.sum(), weights, available)
        )
    return [
        cells.sparkSession.createDataFrame(
            pa.table({"value": column.dictionary, "factor": factors})
        )
        for column, factors in zip(encoded, rake(levels, token_counts, targets))
    ]


def _fit_with_joins(
    cells: DataFrame, marginals: Sequence[Marginal], token_share: float
) -> list[DataFrame]:
    """Distributed version of `_fit_in_memory` for any number of cells. Only aggregates are collected to the driver."""
    spark = cells.sparkSession
    value_cols = [col(name) for name in cells.columns[:-1]]
    total_tokens = cells.agg(F.sum("tokens")).first()[0]
    levels = [
        _compute_targets(
            cells, value_col, marginal, token_share * total_tokens
        ).withColumn("factor", lit(0.0))
        for value_col, marginal in zip(value_cols, marginals)
    ]
    temp_dir = create_temp_dir(spark, "factors")

    def update_factors(index: int, iteration: int, delta: Column) -> None:
        """Recompute expected tokens (`reached`) for each level of one marginal and add `delta` to its log factor."""
        updated_df = _with_expected_tokens(
            levels[index],
            _with_probability(cells, value_cols, levels),
            value_cols[index],
        )
        # Alternate between two directories so that disk usage does not grow with the number of iterations.
        path = f"{temp_dir}/{index}-{iteration % 2}"
        updated_df.withColumn("factor", col("factor") + delta).write.parquet(
            path, mode="overwrite"
        )
        levels[index] = spark.read.schema(updated_df.schema).parquet(path)

    scaling_expr = "CASE WHEN reached = 0 THEN 0 WHEN target = 0 THEN double('-inf') ELSE ln(target) - ln(reached) END"
    for raking_iteration in range(_MOST_SWEEPS):
        for index in reversed(range(len(levels))):
            update_factors(index, raking_iteration, expr(scaling_expr))
        if (
            union_by_name(levels).selectExpr("max(abs(reached - target))").first()[0]
            <= _TOLERANCE * total_tokens
        ):
            break
    else:
        max_abs_factor = (
            union_by_name(levels)
            .where(col("factor") > -np.inf)
            .selectExpr("max(abs(factor))")
            .first()[0]
        )
        steps = _bisection_steps(len(levels) * max_abs_factor)
        has_target = col("target") > 0
        factor = col("factor")
        levels[0] = levels[0].withColumn(
            "factor", when(has_target, steps[0]).otherwise(factor)
        )
        for iteration, step in enumerate(steps, _MOST_SWEEPS):
            levels[0] = levels[0].withColumn(
                "factor", when(has_target, factor - step).otherwise(factor)
            )
            update_factors(
                0, iteration, when(col("reached") < col("target"), step).otherwise(0.0)
            )
    return list(map(_fill_empty_levels, levels))


def _bisection_steps(max_log_sum: float) -> list[float]:
    """Return halving step sizes in log space. The first dominates log factors that sum to at most `max_log_sum`."""
    return [
        float(max_log_sum + _LOG_UNDERFLOW_LIMIT) / 2**i
        for i in range(_BISECTION_ITERATIONS)
    ]


def _compute_targets(
    cells: DataFrame, value_col: Column, marginal: Marginal, budget: float
) -> DataFrame:
    """Return each `value` with its `available` tokens and the `target` that `allocate_budget` would assign it."""
    levels = cells.groupBy(value_col.alias("value")).agg(
        *aliased_columns(available="double(sum(tokens))")
    )
    if marginal.weights:
        weight_rows = [
            (name, float(weight)) for name, weight in marginal.weights.items()
        ]
        weights_df = create_small_dataframe(
            cells.sparkSession, weight_rows, "name string, weight double"
        )
        levels = levels.join(weights_df, expr("value <=> name"), "left")
    else:
        levels = levels.withColumn("weight", F.pow("available", lit(marginal.exponent)))
    levels = materialize(levels)
    weight = col("weight")
    available = col("available")
    is_eligible = expr("weight > 0 AND available > 0")

    # Increase the tokens per unit of weight until no additional level reaches its cap.
    rate, prev_capped_count = 0.0, -1
    while True:
        is_capped = rate * weight > available
        agg_exprs = (
            count_if(is_capped),
            F.sum(when(is_capped, available).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        capped_count, capped_tokens, uncapped_weight = (
            levels.where(is_eligible).agg(*agg_exprs).first()
        )
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        rate = (budget - capped_tokens) / uncapped_weight
        prev_capped_count = capped_count
    target = when(is_eligible, least(rate * weight, available)).otherwise(0.0)
    return levels.select("value", "available", target.alias("target"))


def _with_expected_tokens(
    levels: DataFrame, cell_probs_df: DataFrame, value_col: Column
) -> DataFrame:
    """Set `reached` to each level's expected number of sampled tokens, summed over its cells."""
    expected_df = cell_probs_df.select(
        value_col.alias("value"), *aliased_columns(reached="tokens * probability")
    )
    agg_exprs = aliased_columns(
        available="max(available)",
        target="max(target)",
        factor="max(factor)",
        reached="sum(reached)",
    )
    return (
        union_by_name([levels.drop("reached"), expected_df])
        .groupBy("value")
        .agg(*agg_exprs)
    )


def _fill_empty_levels(levels: DataFrame) -> DataFrame:
    """Assign levels with no tokens the mean log factor of the other levels, as `rake` does."""
    mean_factor = levels.where("target > 0").agg(avg("factor")).first()[0] or 0.0
    return levels.select(
        "value",
        when(col("available") > 0, col("factor"))
        .otherwise(mean_factor)
        .alias("factor"),
    )


def _exclude_zero_weight_values(marginal: Marginal, factors: DataFrame) -> DataFrame:
    """Ensure values with a zero or missing entry in `weights` are never sampled, even if their rows have no tokens."""
    if not marginal.weights:
        return factors
    included_values = [value for value, weight in marginal.weights.items() if weight]
    is_included = when(isnull("value"), None in included_values).otherwise(
        col("value").isin(included_values)
    )
    return factors.withColumn(
        "factor", when(is_included, col("factor")).otherwise(-np.inf)
    )


def _with_probability(
    df: DataFrame, value_cols: Sequence[Column], factors: Sequence[DataFrame]
) -> DataFrame:
    """Add a `probability` column: the product of the factors for each row's `value_cols`, capped at 1."""
    join_key = unique_column_name(df, "level")
    factor_names = [unique_column_name(df, f"factor_{i}") for i in range(len(factors))]
    joined_df = df
    for value_col, factor_df, factor_name in zip(value_cols, factors, factor_names):
        # Wrap the key in a struct to make the join null-safe.
        key_col = struct(value_col.alias("value")).alias(join_key)
        lookup_df = factor_df.select(
            struct("value").alias(join_key), col("factor").alias(factor_name)
        )
        joined_df = lookup_join(
            joined_df.select("*", key_col),
            lookup_df,
            join_key,
            "left",
            df.select(key_col),
        ).drop(join_key)
    return joined_df.withColumn(
        "probability", exp(least(reduce(add, map(col, factor_names)), lit(0.0)))
    ).drop(*factor_names)
