"""Entry points that build each model from the exports in `data_dir`. Tables are written to a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import cleaning, datasets, mart, star
from loanloom.plans.book import LoanBook
from loanloom.sources.warehouse import Warehouse


def src_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported loan rows, cleaned and typed."""
    return cleaning.src_loans(LoanBook(spark, data_dir).raw_loans)


def src_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported customer rows, cleaned and typed."""
    return cleaning.src_customer(LoanBook(spark, data_dir).raw_customers)


def src_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported branch rows, cleaned and typed."""
    return cleaning.src_location(LoanBook(spark, data_dir).raw_branches)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the customer dimension."""
    return Warehouse.scratch(spark).replace(
        star.CUSTOMER_TABLE, LoanBook(spark, data_dir).customers
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the branch dimension."""
    return Warehouse.scratch(spark).replace(
        star.LOCATION_TABLE, LoanBook(spark, data_dir).branches
    )


def fact_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the loan fact table."""
    return Warehouse.scratch(spark).replace(
        star.FACT_TABLE, LoanBook(spark, data_dir).facts
    )


def analytics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the loan mart."""
    book = LoanBook(spark, data_dir)
    return mart.store_mart(
        Warehouse.scratch(spark), book.facts, book.customers, book.branches
    )


def ml_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the labelled training set."""
    return Warehouse.scratch(spark).replace(
        datasets.TRAINING_TABLE, LoanBook(spark, data_dir).training
    )


def ml_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the labelled out-of-time test set."""
    return Warehouse.scratch(spark).replace(
        datasets.TESTING_TABLE, LoanBook(spark, data_dir).testing
    )


def ml_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the unlabelled set of loans to be scored."""
    return Warehouse.scratch(spark).replace(
        datasets.INFERENCE_TABLE, LoanBook(spark, data_dir).inference
    )
