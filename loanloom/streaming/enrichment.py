"""Clean the live loan feed and enrich it with borrower and branch attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.risk import default_status
from loanloom.operators.joins import dimension_join, lookup_join
from loanloom.operators.lineage import persisted
from loanloom.operators.relational import filter_valid_key, project_rename
from loanloom.plans.cleaning import src_loans
from loanloom.plans.updates import VERSION_COLUMNS
from loanloom.quality.keys import DROP_REASON
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.warehouse import TableLayout, Warehouse
from loanloom.streaming.runtime import start_stream, store_batch, deduplicate_stream

# Snapshot of borrower attributes at job start, cleaned once and bucketed for lookups.
BORROWERS_TABLE = "live.borrowers"
RECEIVED_UPDATES_TABLE = "live.loan_updates"
ENRICHED_UPDATES_TABLE = "live.enriched_loan_updates"
UNMATCHED_UPDATES_TABLE = "quarantine.unmatched_loan_updates"

_ID_COLUMNS = ("update_id", "changed_at", "loan_id", "customer_id", "branch_id")
_UPDATE_COLUMNS = (
    *_ID_COLUMNS,
    "loan_product",
    "outstanding_balance",
    "days_late",
    "default_status",
)
_BORROWER_COLUMNS = ("gender", "employment_status", "income_bracket")
_BRANCH_COLUMNS = ("branch_name", "region")


def enrich_loan_updates(
    warehouse: Warehouse,
    feed: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends deduplicated updates with their default status and borrower and branch attributes.

    As in the mart, duplicate dimension keys fan out rows. Updates with no loan id or no dimension match are quarantined
    with a reason. A duplicate can arrive at any time, so the deduplication state never expires.
    """
    cleaned = src_loans(feed, keep=VERSION_COLUMNS).withColumn(
        "default_status", default_status("days_past_due")
    )
    updates = deduplicate_stream(
        project_rename(cleaned, _UPDATE_COLUMNS, {"days_late": "days_past_due"}),
        "update_id",
    )
    warehouse.replace(
        BORROWERS_TABLE,
        customers.select("customer_id", *_BORROWER_COLUMNS),
        TableLayout("customer_id"),
    )
    borrower_dim = KeyedTable(warehouse, BORROWERS_TABLE, "customer_id")
    branch_dim = branches.select("branch_id", *_BRANCH_COLUMNS)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        received = store_batch(warehouse, RECEIVED_UPDATES_TABLE, batch_df, batch_id)
        with persisted(borrower_dim.rows_of(received)) as batch_borrowers:
            store_batch(
                warehouse,
                UNMATCHED_UPDATES_TABLE,
                _find_unmatched_updates(received, batch_borrowers, branch_dim),
                batch_id,
            )
            enriched = dimension_join(
                filter_valid_key(received, "loan_id"), batch_borrowers, "customer_id"
            )
            enriched = dimension_join(
                enriched, branch_dim, "branch_id", source=received
            )
            store_batch(
                warehouse,
                ENRICHED_UPDATES_TABLE,
                enriched.select(*_UPDATE_COLUMNS, *_BORROWER_COLUMNS, *_BRANCH_COLUMNS),
                batch_id,
            )

    return start_stream(updates, warehouse, "enrich_loan_updates", enrich_batch, every)


def _find_unmatched_updates(
    updates: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return the updates that enrichment drops, each with its `reason`."""
    joined = updates
    for name, dimension in {"customer": customers, "branch": branches}.items():
        dimension_keys = dimension.selectExpr(
            f"{name}_id", f"1 AS {name}_rows"
        ).distinct()
        joined = lookup_join(
            joined, dimension_keys, f"{name}_id", "left", source=updates
        )
    return joined.selectExpr(*_UPDATE_COLUMNS, f"{DROP_REASON} AS reason").where(
        "reason IS NOT NULL"
    )
