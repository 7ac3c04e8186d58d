"""Daily counts of loan updates per branch, by event date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.dates import MICROS_PER_DAY, utc_day
from loanloom.functions.expressions import aliased_columns
from loanloom.functions.risk import IN_DEFAULT
from loanloom.plans.updates import get_valid_loan_updates
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.runtime import start_stream, deduplicate_stream

DAILY_ACTIVITY_TABLE = "live.daily_branch_activity"

# Measure name -> (column whose distinct values are counted per day and branch, filter condition).
_COUNTS = {
    "updates": ("update_id", "true"),
    "loans": ("loan_id", "true"),
    "loans_in_default": ("loan_id", IN_DEFAULT),
    "late_arrivals": (
        "update_id",
        f"unix_micros(received_at) - unix_micros(changed_at) > {MICROS_PER_DAY}",
    ),
}


def count_daily_activity(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the daily counts. A late update corrects its event date's counts, however old."""

    def write_counts(counts: DataFrame, batch_id: int) -> None:
        warehouse.replace(DAILY_ACTIVITY_TABLE, counts)

    return start_stream(
        daily_activity(feed),
        warehouse,
        "count_daily_activity",
        write_counts,
        every,
        mode="complete",
    )


def daily_activity(feed: DataFrame) -> DataFrame:
    """Count updates, distinct loans, loans reported in default and updates over a day late, per UTC day and branch.

    Structured Streaming does not support exact distinct counts. Instead, each update is unpivoted into one row per
    measure, and those rows are deduplicated and counted. No single state entry has to hold all of a branch's loans.
    """
    stack_args = ", ".join(
        f"'{name}', IF({condition}, string({column}), NULL)"
        for name, (column, condition) in _COUNTS.items()
    )
    unpivoted = get_valid_loan_updates(feed).selectExpr(
        f"{utc_day('changed_at')} AS activity_date",
        "branch_id",
        f"stack({len(_COUNTS)}, {stack_args}) AS (measure, counted)",
    )
    count_exprs = aliased_columns(
        **{name: f"count_if(measure = '{name}')" for name in _COUNTS}
    )
    return (
        deduplicate_stream(unpivoted.where("counted IS NOT NULL"))
        .groupBy("activity_date", "branch_id")
        .agg(*count_exprs)
    )
