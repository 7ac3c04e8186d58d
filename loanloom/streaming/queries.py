"""Run each streaming job against a new scratch warehouse until it has processed all the exports in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from loanloom.plans.book import LoanBook
from loanloom.sources.exports import EXPORT_DATE, export_path
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming import (
    activity,
    alerts,
    enrichment,
    loan_files,
    portfolio,
    refresh,
)
from loanloom.streaming.runtime import (
    BATCH_COLUMN,
    LOAD_EVENTS_SCHEMA,
    LOAN_FEED_SCHEMA,
    read_feed,
)


def stream_enrich_loan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the loan feed with borrower and branch attributes, and return the enriched updates."""
    book = LoanBook(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feed = _read_loan_feed(spark, data_dir)
    enrichment.enrich_loan_updates(
        warehouse, feed, book.customers, book.branches
    ).awaitTermination()
    return warehouse.read(enrichment.ENRICHED_UPDATES_TABLE).drop(BATCH_COLUMN)


def stream_daily_branch_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the loan feed by day and branch, and return the counts."""
    warehouse = Warehouse.scratch(spark)
    activity.count_daily_activity(
        warehouse, _read_loan_feed(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(activity.DAILY_ACTIVITY_TABLE)


def stream_branch_portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the loan feed on top of the exported facts, and return each branch's final portfolio at risk."""
    warehouse = Warehouse.scratch(spark)
    facts = LoanBook(spark, data_dir).facts
    portfolio.track_portfolio_at_risk(
        warehouse, _read_loan_feed(spark, data_dir), facts
    ).awaitTermination()
    return warehouse.read(portfolio.BRANCH_TOTALS_TABLE)


def stream_default_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the loan feed on top of the exported facts, and return an alert for each default and each recovery."""
    warehouse = Warehouse.scratch(spark)
    facts = LoanBook(spark, data_dir).facts
    alerts.alert_on_default_transitions(
        warehouse, _read_loan_feed(spark, data_dir), facts
    ).awaitTermination()
    return warehouse.read(alerts.ALERTS_TABLE)


def _read_loan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, export_path(data_dir, "loan_updates"), LOAN_FEED_SCHEMA)
