"""Streaming recovery tests: each job receives input incrementally, fails during a micro-batch and is restarted."""

import time
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from loanloom.plans.book import LoanBook
from loanloom.plans.mart import MART_TABLE
from loanloom.streaming import activity, alerts, enrichment, loan_files, portfolio
from loanloom.streaming.runtime import BATCH_COLUMN, LOAN_FEED_SCHEMA, read_feed
from tests import samples
from tests.comparison import assert_matches_reference
from tests.plans import executed_steps
from tests.samples import (
    to_row_counter,
    at_hour,
    loan,
    stop_before,
    update,
    write_files,
)


@pytest.fixture
def book(spark, awkward_book):
    return LoanBook(spark, awkward_book)


@pytest.fixture
def run_with_a_crash(spark, warehouse, awkward_book, tmp_path):
    """Return a runner that feeds a job the updates in two halves, injects a failure in the second and restarts it."""

    def run(start_query: Callable, method: str, table: str) -> None:
        updates = pq.read_table(f"{awkward_book}/loan_updates.parquet")
        feed_dir = tmp_path / "feed"
        midpoint = len(updates) // 2
        feed_dir.mkdir()
        feed = read_feed(spark, str(feed_dir), LOAN_FEED_SCHEMA)
        pq.write_table(updates[:midpoint], feed_dir / "first.parquet")
        start_query(feed).awaitTermination()
        pq.write_table(updates[midpoint:], feed_dir / "second.parquet")
        with stop_before(warehouse, method, table):
            start_query(feed).awaitTermination()
        start_query(feed).awaitTermination()

    return run


def test_every_update_is_enriched_or_quarantined_exactly_once(
    warehouse, book, run_with_a_crash
):
    def start_query(feed):
        return enrichment.enrich_loan_updates(
            warehouse, feed, book.customers, book.branches
        )

    run_with_a_crash(
        start_query, "replace_partition", enrichment.ENRICHED_UPDATES_TABLE
    )
    enriched_df = warehouse.read(enrichment.ENRICHED_UPDATES_TABLE).drop(BATCH_COLUMN)
    assert_matches_reference(enriched_df, "stream_enrich_loan_updates", book.data_dir)
    quarantined_ids = warehouse.read(enrichment.UNMATCHED_UPDATES_TABLE).select(
        "update_id"
    )
    source_ids = book.export("loan_updates").select("update_id").distinct()
    assert to_row_counter(
        enriched_df.select("update_id").distinct().union(quarantined_ids)
    ) == to_row_counter(source_ids)


def test_daily_activity_does_not_double_count(warehouse, book, run_with_a_crash):
    run_with_a_crash(
        lambda feed: activity.count_daily_activity(warehouse, feed),
        "replace",
        activity.DAILY_ACTIVITY_TABLE,
    )
    assert_matches_reference(
        warehouse.read(activity.DAILY_ACTIVITY_TABLE),
        "stream_daily_branch_activity",
        book.data_dir,
    )


def test_portfolio_at_risk_uses_latest_state_per_loan(
    warehouse, book, run_with_a_crash
):
    def start_query(feed):
        return portfolio.track_portfolio_at_risk(warehouse, feed, book.facts)

    run_with_a_crash(start_query, "replace", portfolio.BRANCH_TOTALS_TABLE)
    assert_matches_reference(
        warehouse.read(portfolio.BRANCH_TOTALS_TABLE),
        "stream_branch_portfolio_at_risk",
        book.data_dir,
    )


def test_micro_batch_avoids_loan_table_scans_and_new_build_resets_portfolio(
    spark, warehouse, tmp_path
):
    def run_batch(
        updates: list[dict], balances: dict[str, str], **kwargs: object
    ) -> tuple:
        pq.write_table(
            samples.table("loan_updates", updates),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
        facts = samples.make_facts_df(
            spark,
            [
                loan(loan_id, outstanding_balance=balance)
                for loan_id, balance in balances.items()
            ],
        )
        feed = read_feed(spark, str(feed_dir), LOAN_FEED_SCHEMA)
        portfolio.track_portfolio_at_risk(
            warehouse, feed, facts, **kwargs
        ).awaitTermination()
        return tuple(
            warehouse.read(portfolio.BRANCH_TOTALS_TABLE)
            .select("loans", "balance")
            .first()
        )

    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    assert run_batch(
        [update(loan("L1", outstanding_balance="1"), 1, changed=1)],
        {"L1": "10", "L2": "20"},
    ) == (2, 21)
    with executed_steps(spark) as plan_nodes:
        assert run_batch(
            [update(loan("L2", outstanding_balance="2"), 2, changed=9)], {}
        ) == (2, 3)
    scans = [
        node.description
        for node in plan_nodes
        if "Scan parquet" in node.name and "/live/" in node.description
    ]
    assert scans and all(
        "branch_portfolio_at_risk" in scan or "ReadSchema: struct<>" in scan
        for scan in scans
    )
    assert run_batch(
        [], {"L1": "100", "L2": "200", "L3": "300"}, build="second", since=at_hour(5)
    ) == (3, 402)


def test_late_updates_add_and_retract_alerts(warehouse, book, run_with_a_crash):
    def start_query(feed):
        return alerts.alert_on_default_transitions(warehouse, feed, book.facts)

    run_with_a_crash(start_query, "commit", alerts.ALERTS_TABLE)
    assert_matches_reference(
        warehouse.read(alerts.ALERTS_TABLE), "stream_default_transitions", book.data_dir
    )


def test_each_landed_file_is_ingested_once(warehouse, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {"d2/fact_db/a.csv": "loan_id,branch_id\nl1,b1\n,b1\ncut off\n"},
    )
    loan_files.ingest_loan_files(warehouse, landing_dir).awaitTermination()
    write_files(
        Path(landing_dir),
        {
            "d1/fact_db/late one.csv": "Branch ID,Loan ID\nb2,l2\n",
            "d1/customer/c.csv": "a\n1\n",
        },
    )
    with stop_before(warehouse, "replace_partition", loan_files.DELIVERED_LOANS_TABLE):
        loan_files.ingest_loan_files(warehouse, landing_dir).awaitTermination()
    loan_files.ingest_loan_files(warehouse, landing_dir).awaitTermination()
    delivered = to_row_counter(
        warehouse.read(loan_files.DELIVERED_LOANS_TABLE), "path", "loan_id", "branch_id"
    )
    assert delivered == {
        ("d2/fact_db/a.csv", "L1", "B1"): 1,
        ("d1/fact_db/late one.csv", "L2", "B2"): 1,
    }
    rejected = to_row_counter(
        warehouse.read(loan_files.REJECTED_RECORDS_TABLE), "filename", "record"
    )
    assert rejected == {("d2/fact_db/a.csv", "cut off"): 1}


def test_running_stream_ingests_special_filenames_and_restart_preserves_rows(
    warehouse, tmp_path
):
    def count_rows_by_path() -> dict:
        return to_row_counter(warehouse.read(loan_files.DELIVERED_LOANS_TABLE), "path")

    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            sum(progress.numInputRows > 0 for progress in query.recentProgress) < count
        ):
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    paths = [
        f"d1/fact_db/{name}.csv" for name in ("_a=b", ".dot", "é", "x[1]%20", "plain")
    ]
    landing_dir = write_files(
        tmp_path / "landing",
        dict.fromkeys([*paths, "d1/fact_db/unfinished"], "loan_id\nL1\n"),
    )
    query = loan_files.ingest_loan_files(
        warehouse, landing_dir, every="200 milliseconds"
    )
    try:
        wait_for_batches(1)
        Path(landing_dir, "d1/fact_db/unfinished").rename(
            Path(landing_dir, "d1/fact_db/_late.csv")
        )
        wait_for_batches(2)
    finally:
        query.stop()
    expected = {(path,): 1 for path in [*paths, "d1/fact_db/_late.csv"]}
    assert count_rows_by_path() == expected
    write_files(Path(landing_dir), dict.fromkeys([*paths, "d2/fact_db/empty.csv"], ""))
    loan_files.ingest_loan_files(warehouse, landing_dir).awaitTermination()
    assert count_rows_by_path() == expected
