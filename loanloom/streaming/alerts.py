"""Alerts for loans that enter or recover from default."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanloom.functions.risk import IN_DEFAULT
from loanloom.operators.joins import filter_by_keys
from loanloom.operators.ordered import OrderedGroups, last_before, sum_before
from loanloom.plans.updates import (
    VERSION_COLUMNS,
    snapshot_to_updates,
    get_valid_loan_updates,
)
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.runtime import (
    BATCH_COLUMN,
    INITIAL_BATCH_ID,
    start_stream,
    store_batch,
)

LATENESS_LOG_TABLE = "live.loan_lateness"
ALERTS_TABLE = "live.default_alerts"

_OBSERVATION_COLUMNS = ("loan_id", *VERSION_COLUMNS, "days_late", "outstanding_balance")
_ALERT_SCHEMA = """update_id long, loan_id string, changed_at timestamp, transition string, transition_no int,
    days_late decimal(6,2), outstanding_balance decimal(12,2)"""


def alert_on_default_transitions(
    warehouse: Warehouse, feed: DataFrame, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the alerts table. A loan starts in default if any of its rows in `facts` is.

    A late-arriving update can add a past alert and retract a later one, so every delinquency observation is logged and
    each micro-batch recomputes its loans' alerts from the log.
    """
    alerts = KeyedTable(warehouse, ALERTS_TABLE, "loan_id")
    warehouse.create(ALERTS_TABLE, StructType.fromDDL(_ALERT_SCHEMA))
    if not warehouse.exists(LATENESS_LOG_TABLE):
        store_batch(
            warehouse,
            LATENESS_LOG_TABLE,
            snapshot_to_updates(facts.where(IN_DEFAULT)).select(*_OBSERVATION_COLUMNS),
            INITIAL_BATCH_ID,
        )

    def recompute_alerts(batch_df: DataFrame, batch_id: int) -> None:
        loan_ids = store_batch(
            warehouse, LATENESS_LOG_TABLE, batch_df, batch_id
        ).select("loan_id")
        history = filter_by_keys(
            warehouse.read(LATENESS_LOG_TABLE), loan_ids, "loan_id"
        )
        alerts.replace_keys(
            loan_ids, detect_default_transitions(history.drop(BATCH_COLUMN))
        )

    observations = (
        get_valid_loan_updates(feed)
        .where("days_late IS NOT NULL")
        .select(*_OBSERVATION_COLUMNS)
    )
    return start_stream(
        observations, warehouse, "alert_on_default_transitions", recompute_alerts, every
    )


def detect_default_transitions(observations: DataFrame) -> DataFrame:
    """Return the updates that moved a loan into or out of default. Unversioned rows mark loans initially in default."""
    return (
        OrderedGroups.of(observations.distinct(), ["loan_id"], VERSION_COLUMNS)
        .look(was_in_default=last_before(IN_DEFAULT))
        .where(
            f"update_id IS NOT NULL AND ({IN_DEFAULT}) != coalesce(was_in_default, false)"
        )
        .look(earlier=sum_before("1"))
        .rows()
        .selectExpr(
            "update_id",
            "loan_id",
            "changed_at",
            f"IF({IN_DEFAULT}, 'defaulted', 'recovered') AS transition",
            "int(earlier + 1) AS transition_no",
            "days_late",
            "outstanding_balance",
        )
    )
