"""Heavy-hitter detection using mergeable sketches instead of a shuffle by value."""

import math

from pyspark.sql import DataFrame

from loanloom.functions.expressions import aliased_columns

# Number of intermediate groups for merging per-task sketches, so that no single task receives them all.
_MERGE_GROUPS = 512


def find_heavy_hitters(df: DataFrame, value_expr: str, share: float) -> DataFrame:
    """Estimate the counts of the most frequent non-null values of `value_expr` in a single pass.

    Returns every value with a relative frequency above `share` and none below `share / 2`. The estimation error is at
    most `share / 4` of the rows. The output columns are `value`, `estimate` and `total`, the exact non-null count.
    """
    # The sketch overcounts by at most 3.5 * total / num_counters.
    num_counters = math.ceil(14 / share)
    top_k = math.ceil(2 / share)
    return (
        df.selectExpr(f"{value_expr} AS value")
        .where("value IS NOT NULL")
        .selectExpr("value", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_accumulate(value, {num_counters})",
                total="count(*)",
            )
        )
        # Without a grouping key, an empty partition would emit an empty sketch, which Spark cannot serialize.
        .groupBy(*aliased_columns(everything="true"))
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_combine(sketch, {num_counters})",
                total="sum(total)",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimate)",
            "total",
        )
        .where(f"estimate > {0.75 * share} * total")
    )
