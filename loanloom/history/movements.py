"""Loan changes between consecutive extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.expressions import cast_money, aliased_columns, total
from loanloom.functions.risk import BUCKET_EDGES, IS_LATE
from loanloom.history.positions import (
    LOAN_WINDOW,
    POSITION_VALUE_COLUMNS,
    with_extract_calendar,
)


def with_next_position(positions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the extract calendar and a `later` struct with the loan's `columns` in the next extract, or null if absent.

    A window function needs one shuffle, whereas a self-join on consecutive extracts would need two.
    """
    next_position = f"IF(lead(extract_no) {LOAN_WINDOW} = extract_no + 1, lead(struct({', '.join(columns)})) {LOAN_WINDOW}, NULL)"
    return with_extract_calendar(positions, positions).selectExpr(
        "*", f"{next_position} AS later"
    )


def pair_consecutive_positions(
    positions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each pair of consecutive extracts, return one row per loan present in either.

    The structs `earlier` and `later` hold the loan's `columns` in the two extracts, and are null where it is absent.
    """
    current_position = f"struct({', '.join(columns)})"
    return (
        with_next_position(positions, columns)
        .selectExpr(
            "*", f"lag(extract_no, 1, 0) {LOAN_WINDOW} < extract_no - 1 AS arrived"
        )
        .selectExpr(
            "loan_id",
            f"""stack(2,
                next_extract, {current_position}, later,
                IF(arrived, extract_date, NULL), NULL, {current_position}) AS (extract_date, earlier, later)""",
        )
        .where("extract_date IS NOT NULL")
    )


def extract_diff(positions: DataFrame) -> DataFrame:
    """Return a change log of the loans added, removed or changed in each extract, with the changed columns."""
    diff_exprs = (
        f"IF(earlier.{name} <=> later.{name}, NULL, '{name}')"
        for name in sorted(POSITION_VALUE_COLUMNS)
    )
    columns = aliased_columns(
        change_type="CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END",
        changed_columns=f"IF(earlier IS NULL OR later IS NULL, NULL, concat_ws(',', {', '.join(diff_exprs)}))",
        balance_change=cast_money(
            "coalesce(later.outstanding_balance, 0) - coalesce(earlier.outstanding_balance, 0)"
        ),
    )
    changed_pairs = pair_consecutive_positions(positions, POSITION_VALUE_COLUMNS).where(
        "NOT earlier <=> later"
    )
    return changed_pairs.select("extract_date", "loan_id", *columns)


def balance_movement(positions: DataFrame) -> DataFrame:
    """Compute each branch's balance roll-forward between consecutive extracts.

    opening + added - removed + moved_in - moved_out + net_change = closing

    A loan that changes branch is transferred at its previous balance, and its net change counts at the new branch.
    """
    # Unpivot each pair of positions into one posting for the earlier branch and one for the later branch.
    postings = (
        pair_consecutive_positions(positions, ["branch_id", "outstanding_balance"])
        .selectExpr(
            "extract_date",
            "coalesce(earlier.outstanding_balance, 0) AS was",
            "coalesce(later.outstanding_balance, 0) AS now",
            "earlier IS NOT NULL AND later IS NOT NULL AS stays",
            "NOT earlier.branch_id <=> later.branch_id AS moves",
            "stack(2, true, earlier, false, later) AS (opens, side)",
        )
        .where("side IS NOT NULL")
    )
    return postings.groupBy("extract_date", "side.branch_id").agg(
        *aliased_columns(
            opening=total("was", where="opens"),
            added=total("now", where="NOT opens AND NOT stays"),
            removed=total("was", where="opens AND NOT stays"),
            moved_in=total("was", where="NOT opens AND stays AND moves"),
            moved_out=total("was", where="opens AND stays AND moves"),
            net_change=total("now - was", where="NOT opens AND stays"),
            closing=total("now", where="NOT opens"),
        )
    )


def get_bucket_transitions(positions: DataFrame) -> DataFrame:
    """Add `to_bucket`: the loan's bucket in the next extract, 'gone' if absent, or null if there is no next extract."""
    to_bucket = (
        "IF(next_extract IS NULL, NULL, coalesce(later.bucket, 'gone')) AS to_bucket"
    )
    return with_next_position(positions, ["bucket"]).selectExpr("*", to_bucket)


def roll_rates(positions: DataFrame) -> DataFrame:
    """For each extract and bucket, compute the share of loans in each bucket (or 'gone') in the next extract."""
    return (
        get_bucket_transitions(positions)
        .where("to_bucket IS NOT NULL")
        .withColumnRenamed("bucket", "from_bucket")
        .groupBy("extract_date", "from_bucket", "to_bucket")
        .agg(*aliased_columns(loans="count(*)", balance=total("outstanding_balance")))
        .selectExpr(
            "*",
            "loans / sum(loans) OVER (PARTITION BY extract_date, from_bucket) AS roll_rate",
        )
    )


def delinquency_spells(positions: DataFrame) -> DataFrame:
    """Return each run of consecutive extracts in which a loan was late, with its length, peak days late and outcome."""
    outcome = f"""CASE
        WHEN next_extract IS NULL THEN 'open'
        WHEN later IS NULL THEN 'gone'
        WHEN later.days_late IS NULL THEN 'unknown'
        WHEN later.days_late < {BUCKET_EDGES[0]} THEN 'cured'
    END"""
    return (
        with_next_position(positions, ["days_late"])
        .where(IS_LATE)
        .selectExpr(
            "*", f"lag(extract_no, 1, -1) {LOAN_WINDOW} < extract_no - 1 AS begins"
        )
        .selectExpr("*", f"int(count_if(begins) {LOAN_WINDOW}) AS spell_no")
        .groupBy("loan_id", "spell_no")
        .agg(
            *aliased_columns(
                start_date="min(extract_date)",
                end_date="max(extract_date)",
                extracts="int(count(*))",
                peak_days_late="max(days_late)",
                outcome=f"max({outcome})",
            )
        )
    )
