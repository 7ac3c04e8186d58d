"""Portfolio at risk per branch, updated incrementally from the live loan feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.expressions import aliased_columns, safe_divide, total
from loanloom.functions.risk import BUCKET_EDGES, at_risk_measures
from loanloom.operators.lineage import checkpoint
from loanloom.plans.updates import get_valid_loan_updates
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.newest import to_retract_stream
from loanloom.streaming.runtime import start_stream

OPENING_LOANS_TABLE = "live.opening_loans"
BRANCH_TOTALS_TABLE = "live.branch_portfolio_at_risk"

_LOANS_PER_SHARD = 256
_MIN_SHARDS = 256
_MIN_VERSION = f"{-(2**63)}L"
# A loan's contribution to its branch totals. `days_late` is rounded down to the lower edge of its delinquency bucket.
_CONTRIBUTION_SCHEMA = (
    "branch_id string, days_late int, loans long, owed decimal(22, 2)"
)
_DELINQUENCY_BUCKET = f"CASE {' '.join(f'WHEN days_late >= {days} THEN {days}' for days in reversed(BUCKET_EDGES))} END"
_MEASURES = at_risk_measures("sign * owed") | {"loans": "sum(sign * loans)"}


def track_portfolio_at_risk(
    warehouse: Warehouse,
    feed: DataFrame,
    facts: DataFrame,
    every: str | None = None,
    build: str = "first",
    since: datetime | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the branch totals, seeded with the `facts` of the nightly build named `build`.

    A run with the same `build` resumes from its checkpoint. A different `build` starts over from its facts and replays
    the updates changed at or after `since` (the facts' export time), or all updates if `since` is None.

    A loan's latest update replaces all its earlier rows. Each micro-batch looks up only its own loans in the state
    store and applies the delta between their new and previous contributions to the branch totals.
    """
    if warehouse.label(OPENING_LOANS_TABLE) != build:
        grouped_contributions = (
            _branch_contributions(facts)
            .where("loans > 0")
            .groupBy("loan_id", "branch_id", "days_late")
        )
        opening_loans = _to_versioned_records(
            grouped_contributions.agg(
                *aliased_columns(loans="sum(loans)", owed=total("owed"))
            ),
            _MIN_VERSION,
            "0L",
        )
        warehouse.replace(OPENING_LOANS_TABLE, opening_loans, label=build)
    query_name = (
        f"track_portfolio_at_risk-{warehouse.info(OPENING_LOANS_TABLE).version}"
    )
    num_shards = max(
        warehouse.read(OPENING_LOANS_TABLE).count() // _LOANS_PER_SHARD, _MIN_SHARDS
    )

    def apply_changes(changes: DataFrame, batch_id: int) -> None:
        # Compute the changes even for a replayed micro-batch, because doing so is what updates the state store.
        contributions = changes.selectExpr(
            "sign", f"inline(array(from_json(value, '{_CONTRIBUTION_SCHEMA}')))"
        )
        deltas = checkpoint(
            contributions.groupBy("branch_id").agg(*aliased_columns(**_MEASURES))
        )
        if warehouse.label(BRANCH_TOTALS_TABLE) != f"{query_name}/{batch_id}":
            previous_totals = (
                warehouse.read(BRANCH_TOTALS_TABLE).drop("ratio_30")
                if batch_id
                else deltas.limit(0)
            )
            warehouse.replace(
                BRANCH_TOTALS_TABLE,
                _aggregate_branch_totals(deltas.unionByName(previous_totals)),
                label=f"{query_name}/{batch_id}",
            )

    updates = get_valid_loan_updates(
        feed.where(col("changed_at") >= since) if since else feed
    )
    versioned_updates = _to_versioned_records(
        _branch_contributions(updates), "unix_micros(changed_at)", "update_id"
    )
    changes = to_retract_stream(
        warehouse.read_stream(OPENING_LOANS_TABLE).unionByName(versioned_updates),
        num_shards,
    )
    return start_stream(changes, warehouse, query_name, apply_changes, every)


def _branch_contributions(loans: DataFrame) -> DataFrame:
    """Compute each row's contribution to its branch totals. Repaid loans contribute nothing."""
    open_balance = when(col("outstanding_balance") > 0, col("outstanding_balance"))
    return loans.withColumns(
        {
            "days_late": expr(_DELINQUENCY_BUCKET),
            "loans": open_balance.isNotNull().cast("long"),
            "owed": open_balance,
        }
    )


def _to_versioned_records(
    contributions: DataFrame, time_expr: str, serial_expr: str
) -> DataFrame:
    value_expr = "to_json(struct(branch_id, days_late, loans, owed))"
    return contributions.select(
        *aliased_columns(
            key="loan_id", time=time_expr, serial=serial_expr, value=value_expr
        )
    )


def _aggregate_branch_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = {name: total(name) for name in _MEASURES} | {"loans": "sum(loans)"}
    active_branches = (
        totals.groupBy("branch_id")
        .agg(*aliased_columns(**sum_exprs))
        .where("loans > 0")
    )
    return active_branches.select(
        "*", *aliased_columns(ratio_30=safe_divide("late_30", "balance"))
    )
