"""SCD Type 2 customer dimension, with one row per profile version and its validity period."""

from pyspark.sql import DataFrame

from loanloom.functions.expressions import aliased_columns
from loanloom.operators.joins import lookup_join, filter_by_keys
from loanloom.operators.ordered import (
    OrderedGroups,
    as_of_join,
    first_after,
    last_before,
    sum_before,
)
from loanloom.plans.updates import (
    VERSION_COLUMNS,
    get_latest_per_key,
    get_valid_customer_updates,
    get_valid_loan_updates,
)
from loanloom.sources.keyed_table import KeyedTable, append_new
from loanloom.sources.warehouse import TableLayout, Warehouse

HISTORY_TABLE = "history.customer_versions"
# Logs all updates, including no-ops: a late-arriving earlier update can turn a no-op into a change.
UPDATE_LOG_TABLE = "history.customer_updates"

TRACKED_COLUMNS = (
    "marital_status",
    "employment_status",
    "income_bracket",
    "region",
    "credit_score",
)
_PROFILE_EXPR = f"struct({', '.join(TRACKED_COLUMNS)}) AS profile"


def build_initial_versions(customers: DataFrame) -> DataFrame:
    """Build each customer's initial version, merging duplicate rows by taking the maximum of each column."""
    null_ts = "CAST(NULL AS TIMESTAMP)"
    profile = {name: f"max({name})" for name in TRACKED_COLUMNS}
    columns = aliased_columns(
        version_no="1",
        **profile,
        valid_from=null_ts,
        valid_to=null_ts,
        is_current="true",
    )
    return customers.groupBy("customer_id").agg(*columns)


def customer_versions(initial_versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the full history from initial versions and valid updates. The highest update id breaks timestamp ties."""
    deduped = get_latest_per_key(
        updates.selectExpr("customer_id", *VERSION_COLUMNS, _PROFILE_EXPR),
        "customer_id",
        "changed_at",
    )
    states = initial_versions.selectExpr(
        "customer_id", "valid_from", _PROFILE_EXPR
    ).union(deduped.drop("update_id"))
    return (
        OrderedGroups.of(states, ["customer_id"], ["valid_from"])
        .look(previous=last_before("profile"))
        .where("NOT profile <=> previous")
        .look(earlier_versions=sum_before("1"), valid_to=first_after("valid_from"))
        .rows()
        .selectExpr(
            "customer_id",
            "int(earlier_versions + 1) AS version_no",
            "profile.*",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def initialize_history(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Return the history table, creating it from the initial versions if it does not exist."""
    if warehouse.exists(HISTORY_TABLE):
        return warehouse.read(HISTORY_TABLE)
    return warehouse.replace(
        HISTORY_TABLE, build_initial_versions(customers), TableLayout("customer_id")
    )


def merge_into_history(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge a batch of customer updates into the history table and return the table.

    Versions of the affected customers are recomputed from all their logged updates, which handles late-arriving
    updates and makes the merge idempotent.
    """
    updates = get_valid_customer_updates(batch).select(
        "customer_id", *VERSION_COLUMNS, *TRACKED_COLUMNS
    )
    append_new(warehouse, UPDATE_LOG_TABLE, updates, "update_id")
    affected_keys = updates.select("customer_id")
    logged_updates = filter_by_keys(
        warehouse.read(UPDATE_LOG_TABLE), affected_keys, "customer_id"
    )
    history = KeyedTable(warehouse, HISTORY_TABLE, "customer_id")
    initial_versions = history.rows_of(affected_keys).where("valid_from IS NULL")
    history.replace_keys(
        affected_keys, customer_versions(initial_versions, logged_updates)
    )
    return history.read()


def loan_updates_customer_as_of(loan_feed: DataFrame, history: DataFrame) -> DataFrame:
    """Join each valid, deduplicated loan update to the customer's profile as of `changed_at`."""
    columns = (
        "update_id",
        "changed_at",
        "loan_id",
        "customer_id",
        "outstanding_balance",
        "days_late",
    )
    updates = get_valid_loan_updates(loan_feed).select(*columns)
    versions = lookup_join(
        history, updates.select("customer_id"), "customer_id", "left_semi"
    )
    states = versions.selectExpr(
        "customer_id",
        "valid_from AS changed_at",
        f"struct(version_no, {', '.join(TRACKED_COLUMNS)}) AS state",
    )
    return as_of_join(
        updates.distinct(), states, "customer_id", "changed_at", "update_id"
    ).select(*columns, "state.*")
