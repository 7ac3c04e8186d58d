"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.expressions import aliased_columns
from loanloom.operators.joins import join_group_results
from loanloom.operators.ordered import OrderedGroups, sum_before


def rank_distinct_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Rank the distinct non-null values of `column` in ascending order, returning one row per group and value.

    `ties` counts the rows with that value, `below` counts those with a smaller value, and `group_rows` is the group total.
    """
    value_counts = (
        df.where(f"{column} IS NOT NULL")
        .groupBy(*keys, column)
        .agg(*aliased_columns(ties="count(*)"))
    )
    ordered = OrderedGroups.of(value_counts, keys, [column])
    group_sizes = (
        ordered.rows().groupBy(*keys).agg(*aliased_columns(group_rows="sum(ties)"))
    )
    return join_group_results(
        ordered.look(below=sum_before("ties")).rows(), group_sizes, keys
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, parts: int
) -> DataFrame:
    """Compute `cuts`, the array of quantiles that divide each group into `parts` equal parts.

    For n values in ascending order, quantile k is the value at the 1-based position ceil(k * n / parts).
    """
    quantile_exprs = (
        f"min({column}) FILTER (WHERE (below + ties) * {parts} >= {k} * group_rows)"
        for k in range(1, parts)
    )
    return (
        rank_distinct_values(df, keys, column)
        .groupBy(*keys)
        .agg(*aliased_columns(cuts=f"array({', '.join(quantile_exprs)})"))
    )
