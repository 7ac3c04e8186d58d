"""Probability and timing of default: vintage curves, survival curves and roll-rate Markov chains."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from loanloom.functions.dates import month_number, month_start
from loanloom.functions.expressions import aliased_columns, total
from loanloom.functions.risk import BUCKETS, IN_DEFAULT
from loanloom.history.movements import get_bucket_transitions
from loanloom.history.positions import with_extract_calendar
from loanloom.operators.calendar import accumulate_deltas

# Markov chain states: the transient states, followed by the absorbing states for default and portfolio exit.
_STATES = (*BUCKETS, "gone")
_LIVE_STATES = BUCKETS[:-1]


def build_loan_lifetimes(positions: DataFrame) -> DataFrame:
    """Return one row per loan disbursed in the months covered by the extracts, with its ages in months.

    `cohort` is the disbursement month index. `default_age` is null if the loan never defaulted, `last_age` is its age
    when last observed and `cohort_age` is the cohort's age at the latest extract.
    """
    loans = positions.groupBy("loan_id").agg(
        *aliased_columns(
            loan_product="max(loan_product)",
            cohort=month_number("min(disbursement_date)"),
            defaulted_on=f"min(extract_date) FILTER (WHERE {IN_DEFAULT})",
            extract_date="max(extract_date)",
        )
    )
    ages = {
        "default_age": "defaulted_on",
        "last_age": "extract_date",
        "cohort_age": "last_extract",
    }
    return (
        with_extract_calendar(loans, positions)
        .where(
            f"cohort >= {month_number('first_extract')} AND cohort <= {month_number('last_extract')}"
        )
        .select(
            "loan_id",
            "loan_product",
            "cohort",
            *aliased_columns(
                **{name: _months_on_book(date_col) for name, date_col in ages.items()}
            ),
        )
    )


def _months_on_book(date_col: str) -> str:
    return (
        f"IF({month_number(date_col)} < cohort, 0, {month_number(date_col)} - cohort)"
    )


def vintage_curves(positions: DataFrame) -> DataFrame:
    """Compute the cumulative default rate by disbursement month and months on book."""
    deltas = build_loan_lifetimes(positions).selectExpr(
        "cohort",
        """stack(3,
            0, 1, 0,
            coalesce(default_age, 0), 0, int(default_age IS NOT NULL),
            cohort_age + 1, 0, 0) AS (months_on_book, loans, defaulted)""",
    )
    return accumulate_deltas(
        deltas, "cohort", "months_on_book", ["loans", "defaulted"]
    ).selectExpr(
        f"{month_start('cohort')} AS cohort_month",
        "months_on_book",
        "loans",
        "defaulted",
        "defaulted / loans AS default_rate",
    )


def time_to_default(positions: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves per product. Loans that never default are censored at their last observed age."""
    age_window = "PARTITION BY loan_product ORDER BY age_months"
    # Guard against log(0) when every at-risk loan defaults, which can only happen at a product's last age.
    survival = f"IF(defaults = at_risk, 0D, exp(sum(log1p(-defaults / at_risk)) OVER ({age_window})))"
    return (
        build_loan_lifetimes(positions)
        .groupBy(
            "loan_product",
            *aliased_columns(age_months="coalesce(default_age, last_age)"),
        )
        .agg(
            *aliased_columns(
                defaults="count(default_age)", censored="count_if(default_age IS NULL)"
            )
        )
        .selectExpr(
            "*", f"sum(defaults + censored) OVER ({age_window} DESC) AS at_risk"
        )
        .selectExpr(
            "loan_product",
            "age_months",
            "at_risk",
            "defaults",
            "censored",
            f"{survival} AS survival",
        )
    )


def default_probability_by_bucket(positions: DataFrame) -> DataFrame:
    """Estimate 6-month, 12-month and lifetime probability of default (PD) per product and bucket.

    Each product's bucket transitions, pooled over all extracts, form a Markov chain with default and portfolio exit as
    absorbing states. The 12-month PD is applied to the latest extract's open balances to get the expected default amount.
    """
    counts = (
        f"count_if(bucket = '{start}' AND to_bucket = '{end}')"
        for start in _LIVE_STATES
        for end in _STATES
    )
    is_open = "next_extract IS NULL AND outstanding_balance > 0"
    balances = (
        total("outstanding_balance", where=f"bucket = '{bucket}' AND {is_open}")
        for bucket in _LIVE_STATES
    )
    solve_udf = arrow_udf(
        _solve_markov_chains,
        "array<struct<moves long, pd_6 double, pd_12 double, pd_lifetime double>>",
    )
    return (
        get_bucket_transitions(positions)
        .groupBy("loan_product")
        .agg(
            *aliased_columns(
                counts=f"array({', '.join(counts)})",
                balances=f"array({', '.join(balances)})",
            )
        )
        .select(
            "loan_product",
            "balances",
            posexplode(solve_udf("counts")).alias("state", "chain"),
        )
        .selectExpr(
            "loan_product",
            f"array{_LIVE_STATES}[state] AS bucket",
            "chain.*",
            "balances[state] AS balance",
        )
        .where("moves > 0")
        .selectExpr("*", "double(balance) * pd_12 AS expected_default_12")
    )


def _solve_markov_chains(counts: pa.Array) -> pa.Array:
    matrices = counts.flatten().to_numpy().reshape(-1, len(_LIVE_STATES), len(_STATES))
    return pa.array([_solve_markov_chain(matrix) for matrix in matrices])


def _solve_markov_chain(counts: np.ndarray) -> list[dict]:
    n_transient = len(_LIVE_STATES)
    row_totals = counts.sum(axis=1)
    transition_probs = counts / np.maximum(row_totals, 1)[:, None]
    to_transient = transition_probs[:, :n_transient]
    to_default = transition_probs[:, n_transient]
    cumulative_pd = [np.zeros(n_transient)]
    for _ in range(12):
        cumulative_pd.append(to_default + to_transient @ cumulative_pd[-1])
    # Exclude states that cannot reach default so the system stays non-singular when loans cycle indefinitely.
    at_risk = np.flatnonzero(cumulative_pd[n_transient] > 0)
    lifetime_pd = np.zeros(n_transient)
    lifetime_pd[at_risk] = np.linalg.solve(
        np.eye(len(at_risk)) - to_transient[np.ix_(at_risk, at_risk)],
        to_default[at_risk],
    )
    columns = {
        "moves": row_totals,
        "pd_6": cumulative_pd[6],
        "pd_12": cumulative_pd[12],
        "pd_lifetime": np.maximum(lifetime_pd, cumulative_pd[12]),
    }
    return [
        {name: values[state] for name, values in columns.items()}
        for state in range(n_transient)
    ]
