"""Approximate dashboard metrics, computed in one pass over the loans. Only bounded-size sketches are shuffled."""

from pyspark.sql import DataFrame

from loanloom.functions.expressions import aliased_columns
from loanloom.operators.frequent import find_heavy_hitters

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# A percentile's rank error is at most the group's loan count divided by this value.
_PERCENTILE_ACCURACY = 2000

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
HEAVY_HITTER_SHARE = 0.001


def approx_distinct_borrowers(mart: DataFrame) -> DataFrame:
    """Estimate distinct borrowers overall (depth 0), per branch (1), and per branch and disbursement year (2)."""
    levels = ("branch_id", "disbursement_year")
    estimate = "hll_sketch_estimate(hll_union_agg(sketch))"
    return (
        mart.where("disbursement_date IS NOT NULL")
        .withColumnRenamed("dim_branch_id", "branch_id")
        .groupBy(*levels)
        .agg(
            *aliased_columns(
                loans="count(*)",
                sketch=f"hll_sketch_agg(fact_customer_id, {_HLL_PRECISION_BITS})",
            )
        )
        .rollup(*levels)
        .agg(
            *aliased_columns(
                depth="2 - bit_count(grouping_id())",
                loans="sum(loans)",
                borrowers=estimate,
            )
        )
        .select("depth", *levels, "loans", "borrowers")
    )


def approx_loan_size_quantiles(mart: DataFrame) -> DataFrame:
    """Estimate percentiles of the disbursed amount per product and country, without interpolation."""
    fractions = ", ".join(str(percent / 100) for percent in PERCENTILES)
    amounts = (
        f"percentile_approx(disbursed_amt, array({fractions}), {_PERCENTILE_ACCURACY})"
    )
    return (
        mart.where("disbursed_amt IS NOT NULL")
        .groupBy("loan_product", "country")
        .agg(*aliased_columns(loans="count(*)", amounts=amounts))
        .selectExpr(
            "*", f"inline(arrays_zip(array{PERCENTILES}, amounts)) AS (percent, amount)"
        )
        .select("loan_product", "country", "percent", "loans", "amount")
    )


def approx_frequent_borrowers(
    facts: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return estimated loan counts for every customer id above `share` of all loans, and none below `share / 2`."""
    heavy_hitters = find_heavy_hitters(
        facts.where("customer_id != ''"), "customer_id", share
    )
    return heavy_hitters.toDF("customer_id", "loans", "total_loans")
