"""Operators over calendar periods (days and months), whose cardinality stays low regardless of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.expressions import aliased_columns


def number_periods(df: DataFrame, period_col: str) -> DataFrame:
    """Return the distinct non-null values of `period_col`, each with its 1-based dense rank as `period_no`.

    Each row also includes `next_period`, `first_period` and `last_period`.

    This lookup replaces a global dense rank window, which would shuffle every row to a single partition. Each task
    shuffles only its distinct periods, and the calendar bounds their number, so the result can be broadcast.
    """
    return (
        df.selectExpr(f"sort_array(collect_set({period_col})) AS periods")
        .selectExpr("periods", f"posexplode(periods) AS (position, {period_col})")
        .selectExpr(
            period_col,
            "position + 1 AS period_no",
            "get(periods, position + 1) AS next_period",
            "element_at(periods, 1) AS first_period",
            "element_at(periods, -1) AS last_period",
        )
    )


def accumulate_deltas(
    deltas: DataFrame, key: str, period_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute running totals of `measures` for every period from a key's first delta up to, but excluding, its last.

    `period_col` is an integer column. An interval spanning many periods needs only two deltas, one at its start and
    an offsetting one at its end, so the cost does not grow with its length. After aggregation, a key has at most
    one row per period, which bounds the window partition size.
    """
    over_clause = f"OVER (PARTITION BY {key} ORDER BY {period_col})"
    running_totals = {measure: f"sum({measure}) {over_clause}" for measure in measures}
    return (
        deltas.groupBy(key, period_col)
        .agg(*aliased_columns(**{measure: f"sum({measure})" for measure in measures}))
        .select(
            key,
            period_col,
            *aliased_columns(
                **running_totals, next_change=f"lead({period_col}) {over_clause}"
            ),
        )
        .where("next_change IS NOT NULL")
        .selectExpr(
            key,
            f"explode(sequence({period_col}, next_change - 1)) AS {period_col}",
            *measures,
        )
    )
