"""Change data capture (CDC) feeds: full loan and customer rows, sent on each change between full exports.

Messages may be duplicated, late or out of order. Messages with the same `update_id` are duplicates. Updates are
ordered by `changed_at`, with the greater `update_id` breaking ties.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from loanloom.functions.expressions import aliased_columns
from loanloom.plans.cleaning import src_customer, src_loans
from loanloom.plans.star import dim_customers, fact_loans

VERSION_COLUMNS = ("changed_at", "update_id")


def get_valid_loan_updates(feed: DataFrame) -> DataFrame:
    """Return messages that have a loan id and `changed_at` as fact rows, keeping the message metadata."""
    return fact_loans(
        src_loans(
            feed.where("changed_at IS NOT NULL"), keep=[*VERSION_COLUMNS, "received_at"]
        )
    )


def get_valid_customer_updates(feed: DataFrame) -> DataFrame:
    """Return messages that have a customer id and `changed_at` as dimension rows, keeping the message metadata."""
    return dim_customers(
        src_customer(
            feed.where("changed_at IS NOT NULL"), keep=[*VERSION_COLUMNS, "received_at"]
        )
    )


def get_invalid_updates(feed: DataFrame, key: str) -> DataFrame:
    """Return the raw messages that are missing `key` or `changed_at`, with a rejection `reason`."""
    is_key_missing = f"coalesce(trim({key}), '') = ''"
    reason = f"CASE WHEN {is_key_missing} THEN 'no_{key}' WHEN changed_at IS NULL THEN 'no_changed_at' END"
    return feed.select("*", *aliased_columns(reason=reason)).where("reason IS NOT NULL")


def snapshot_to_updates(snapshot: DataFrame) -> DataFrame:
    """Convert a full export to updates with null version columns, which sort before any real update."""
    return snapshot.drop(*VERSION_COLUMNS).selectExpr(
        "*", "timestamp(NULL) AS changed_at", "bigint(NULL) AS update_id"
    )


def get_latest_per_key(updates: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row for each key. Map-side aggregation keeps the shuffle small even for hot keys."""
    value_columns = ", ".join(
        column for column in updates.columns if column not in keys
    )
    latest = updates.groupBy(*keys).agg(
        *aliased_columns(
            newest=f"max_by(struct({value_columns}), struct({', '.join(VERSION_COLUMNS)}))"
        )
    )
    return latest.selectExpr(
        *(
            column if column in keys else f"newest.{column}"
            for column in updates.columns
        )
    )


def split_by_arrival_time(feed: DataFrame, num_batches: int = 2) -> Iterator[DataFrame]:
    """Split a recorded feed into `num_batches` equal intervals of `received_at`, oldest first."""
    min_micros, max_micros = feed.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    ).first()
    if min_micros is None:
        yield feed
        return
    span = (max_micros - min_micros) // num_batches + 1
    for start in range(min_micros, min_micros + num_batches * span, span):
        yield feed.where(
            f"received_at >= timestamp_micros({start}) AND received_at < timestamp_micros({start + span})"
        )
