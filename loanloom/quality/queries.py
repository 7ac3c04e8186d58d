"""Entry points that run each data quality check on the exports in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.book import LoanBook
from loanloom.quality import consistency, deliveries, keys, values
from loanloom.sources.warehouse import Warehouse


def uncastable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that would fail to cast in a strict build."""
    book = LoanBook(spark, data_dir)
    return values.uncastable_values(
        book.raw_loans, book.raw_customers, book.raw_branches
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's missing values, distinct values and values nulled by cleaning."""
    book = LoanBook(spark, data_dir)
    return values.staging_column_profile(
        book.raw_loans, book.raw_customers, book.raw_branches
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that occur more than once after cleaning."""
    book = LoanBook(spark, data_dir)
    return keys.duplicate_keys(book.raw_loans, book.raw_customers, book.raw_branches)


def dropped_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a quarantine table of the loan rows excluded from the mart."""
    book = LoanBook(spark, data_dir)
    dropped = keys.dropped_loans(book.raw_loans, book.customers, book.branches)
    return Warehouse.scratch(spark).replace(keys.DROPPED_LOANS_TABLE, dropped)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between each loan file and the mart."""
    book = LoanBook(spark, data_dir)
    return keys.mart_reconciliation(book.raw_loans, book.customers, book.branches)


def loan_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans whose fields are inconsistent with each other or with the borrower or branch record."""
    book = LoanBook(spark, data_dir)
    return consistency.loan_contradictions(book.facts, book.customers, book.branches)


def default_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source default flag with the mart's label."""
    return consistency.default_label_agreement(LoanBook(spark, data_dir).facts)
