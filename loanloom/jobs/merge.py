"""Incremental updates to the star schema, mart and ML datasets from the change feeds, between full builds.

Merged tables store the version of each changed row, so batches can be replayed or arrive out of order.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from loanloom.functions.dates import months_before
from loanloom.operators.joins import filter_by_keys
from loanloom.operators.lineage import materialize
from loanloom.operators.relational import create_small_dataframe, union_by_name
from loanloom.plans.datasets import (
    LABELLED_DATE_RANGES,
    OBSERVATION_MONTHS,
    build_datasets,
    filter_disbursed_between,
)
from loanloom.plans.mart import (
    BORROWER_COLUMNS,
    MART_TABLE,
    MONTH_RANK,
    month_rank,
    rank_months,
    build_unranked_mart,
)
from loanloom.plans.star import CUSTOMER_TABLE, FACT_TABLE, LOCATION_TABLE
from loanloom.plans.updates import (
    get_latest_per_key,
    get_invalid_updates,
    get_valid_customer_updates,
    get_valid_loan_updates,
)
from loanloom.session import run_concurrently
from loanloom.sources.keyed_table import KeyedTable, append_new
from loanloom.sources.warehouse import Warehouse

LOAN_QUARANTINE_TABLE = "quarantine.unusable_loan_updates"
CUSTOMER_QUARANTINE_TABLE = "quarantine.unusable_customer_updates"
# IDs whose changes in the star schema may not have propagated to the mart and datasets yet.
PENDING_TABLES = {
    "loan_id": "transformed.pending_loans",
    "customer_id": "transformed.pending_customers",
}
# These columns account for most of a fact row's size and are not used by the mart.
_SURROGATE_KEYS = ("sur_loan_id", "sur_customer_id", "sur_branch_id")


def merge_loan_updates(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch of loan updates into the fact table.

    A loan's latest update replaces all its rows, or is inserted if the loan is new. Invalid updates are quarantined.
    """
    _merge_batch(
        KeyedTable(warehouse, FACT_TABLE, "loan_id"),
        batch,
        get_valid_loan_updates(batch),
        LOAN_QUARANTINE_TABLE,
    )


def merge_customer_updates(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert each customer's latest update into the customer dimension, and quarantine invalid updates."""
    customers = KeyedTable(warehouse, CUSTOMER_TABLE, "customer_id")
    _merge_batch(
        customers, batch, get_valid_customer_updates(batch), CUSTOMER_QUARANTINE_TABLE
    )


def refresh_mart(
    warehouse: Warehouse,
    loan_batch: DataFrame,
    customer_batch: DataFrame,
    run_date: date | None = None,
) -> DataFrame:
    """Merge both batches into the star schema, refresh the mart and existing datasets, and return the mart.

    The result matches a full rebuild on `run_date`, which defaults to today. Only changed loans and the loans of
    changed customers are rejoined. Changed IDs stay pending until the refresh completes, so the next run also
    finishes the work of an interrupted one.
    """
    merge_jobs = [
        partial(merge_loan_updates, warehouse, loan_batch),
        partial(merge_customer_updates, warehouse, customer_batch),
    ]
    run_concurrently(warehouse.spark, merge_jobs)
    pending_ids = {table: warehouse.read(table) for table in PENDING_TABLES.values()}
    changed_loans, changed_customers = pending_ids.values()
    loan_customer_ids = warehouse.read(FACT_TABLE).select("loan_id", "customer_id")
    changed_customer_loans = filter_by_keys(
        loan_customer_ids, changed_customers, "customer_id"
    ).select("loan_id")
    stale = materialize(changed_customer_loans.union(changed_loans).distinct())
    fresh = _rebuild_stale_rows(warehouse, stale)
    run_date = run_date or date.today()
    # Update the datasets first: they only need unchanged loans from the mart, and this saves reading one mart patch.
    existing_datasets = [
        table for table in build_datasets(fresh, run_date) if warehouse.label(table)
    ]
    update_jobs = (
        partial(_update_dataset, warehouse, table, stale, fresh, run_date)
        for table in existing_datasets
    )
    run_concurrently(warehouse.spark, update_jobs)
    _update_mart(warehouse, stale, fresh)
    warehouse.replace_together(
        {table: ids.limit(0) for table, ids in pending_ids.items()}
    )
    return warehouse.read(MART_TABLE)


def _merge_batch(
    table: KeyedTable, batch: DataFrame, valid_updates: DataFrame, quarantine: str
) -> None:
    quarantine_job = partial(
        _quarantine_updates,
        table.warehouse,
        quarantine,
        get_invalid_updates(batch, table.key),
    )
    run_concurrently(
        table.warehouse.spark,
        [quarantine_job, partial(_upsert_latest, table, valid_updates)],
    )


def _quarantine_updates(
    warehouse: Warehouse, quarantine: str, messages: DataFrame
) -> None:
    if warehouse.exists(quarantine):
        # Deduplicating against quarantined messages takes several passes, each of which would rescan the whole batch.
        messages = materialize(messages)
    append_new(warehouse, quarantine, messages, "update_id")


def _upsert_latest(table: KeyedTable, updates: DataFrame) -> None:
    latest_updates = materialize(
        get_latest_per_key(updates.drop("received_at"), table.key)
    )
    table.warehouse.append(PENDING_TABLES[table.key], latest_updates.select(table.key))
    # Rows from the full export are unversioned, so any update supersedes them.
    upsert_rows = latest_updates
    if "update_id" in table.warehouse.info(table.name).columns:
        versioned_rows = table.rows_of(latest_updates, filled="update_id", unique=True)
        candidates = union_by_name([versioned_rows, latest_updates]).where(
            "update_id IS NOT NULL"
        )
        upsert_rows = get_latest_per_key(candidates, table.key)
    table.replace_keys(
        latest_updates, upsert_rows.where("update_id IS NOT NULL"), unique=True
    )


def _rebuild_stale_rows(warehouse: Warehouse, stale: DataFrame) -> DataFrame:
    """Rebuild the unranked mart rows for stale loans from the current star schema."""
    facts = materialize(
        KeyedTable(warehouse, FACT_TABLE, "loan_id")
        .rows_of(stale, unique=True)
        .drop(*_SURROGATE_KEYS)
    )
    customers = (
        KeyedTable(warehouse, CUSTOMER_TABLE, "customer_id")
        .rows_of(facts)
        .select(*BORROWER_COLUMNS)
    )
    return materialize(
        build_unranked_mart(
            facts, materialize(customers), warehouse.read(LOCATION_TABLE)
        )
    )


def _update_mart(warehouse: Warehouse, stale: DataFrame, fresh: DataFrame) -> None:
    """Replace the stale loans. Other loans are rewritten only if an added or removed month shifts their month rank."""
    mart = KeyedTable(warehouse, MART_TABLE, "loan_id")
    unchanged_rows = mart.rows_except(stale, unique=True)
    # Dates from `fresh` have no stored rank, so they never count as rank changes.
    dates = materialize(
        union_by_name([unchanged_rows, fresh])
        .select("disbursement_date", MONTH_RANK)
        .distinct()
    )
    ranks = rank_months(dates)
    rank_changes = month_rank(
        dates.withColumnRenamed(MONTH_RANK, "stored"), ranks=ranks
    ).where(f"stored != {MONTH_RANK}")
    if stale_ranks := [
        row.stored for row in rank_changes.select("stored").distinct().collect()
    ]:
        reranked_ids = materialize(
            unchanged_rows.where(unchanged_rows[MONTH_RANK].isin(stale_ranks)).select(
                "loan_id"
            )
        ).distinct()
        fresh = fresh.unionByName(
            mart.rows_of(reranked_ids, unique=True).drop(MONTH_RANK)
        )
        stale = stale.union(reranked_ids)
    mart.replace_keys(stale, month_rank(fresh, ranks=ranks), unique=True)


def _update_dataset(
    warehouse: Warehouse, table: str, stale: DataFrame, fresh: DataFrame, run_date: date
) -> None:
    """Refresh stale loans from `fresh`, and loans that have newly crossed the observation cutoff from the mart."""
    if date_range := _get_cutoff_crossing_range(warehouse, table, run_date):
        mart = KeyedTable(warehouse, MART_TABLE, "loan_id")
        unchanged_rows = mart.rows_except(stale, unique=True)
        cutoff_crossing_ids = materialize(
            filter_disbursed_between(unchanged_rows, *date_range).select("loan_id")
        ).distinct()
        if not cutoff_crossing_ids.isEmpty():
            # A duplicate ID may also have rows on other dates, and all rows for an ID are replaced together.
            fresh = fresh.unionByName(
                mart.rows_of(cutoff_crossing_ids, unique=True).drop(MONTH_RANK)
            )
            stale = stale.union(cutoff_crossing_ids)
    dataset_rows = build_datasets(fresh, run_date)[table]
    KeyedTable(warehouse, table, "loan_id").replace_keys(
        stale, dataset_rows, run_date.isoformat(), unique=True
    )


def _get_cutoff_crossing_range(
    warehouse: Warehouse, table: str, run_date: date
) -> tuple[date, date] | None:
    """Return the dataset's disbursement date range crossed by the observation cutoff since its last refresh, if any."""
    earlier_run, later_run = sorted(
        [date.fromisoformat(warehouse.label(table)), run_date]
    )
    if table not in LABELLED_DATE_RANGES or earlier_run == later_run:
        return None
    date_range_df = create_small_dataframe(
        warehouse.spark, [LABELLED_DATE_RANGES[table]], "first_day date, last_day date"
    )
    cutoffs = (
        months_before(day, OBSERVATION_MONTHS) for day in (earlier_run, later_run)
    )
    dataset_start, dataset_end, earlier_cutoff, later_cutoff = date_range_df.select(
        "*", *cutoffs
    ).first()
    start_date = max(dataset_start, earlier_cutoff)
    end_date = min(dataset_end, later_cutoff)
    return (start_date, end_date) if start_date <= end_date else None
