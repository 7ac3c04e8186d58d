"""Entry points that run each history job and report on the exports in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.history import customers, defaults, labels, movements, positions
from loanloom.plans.book import LoanBook
from loanloom.plans.updates import split_by_arrival_time, get_valid_customer_updates
from loanloom.sources.exports import read_export
from loanloom.sources.warehouse import Warehouse


def loan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one position per loan and month-end extract, and return them with their extract number."""
    extracts = read_export(spark, data_dir, "loan_extracts")
    return positions.loan_positions(
        positions.store_positions(Warehouse.scratch(spark), extracts)
    )


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans added, removed or changed in each extract."""
    return movements.extract_diff(_read_positions(spark, data_dir))


def balance_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's balance roll-forward from one month-end to the next."""
    return movements.balance_movement(_read_positions(spark, data_dir))


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between delinquency buckets."""
    return movements.roll_rates(_read_positions(spark, data_dir))


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period of delinquency and its outcome."""
    return movements.delinquency_spells(_read_positions(spark, data_dir))


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative defaults by disbursement month and loan age."""
    return defaults.vintage_curves(_read_positions(spark, data_dir))


def time_to_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival (non-default) probability by product and loan age."""
    return defaults.time_to_default(_read_positions(spark, data_dir))


def default_probability_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate default probabilities from chained roll rates and apply them to the latest balances."""
    return defaults.default_probability_by_bucket(_read_positions(spark, data_dir))


def fixed_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each loan defaulted within its first six and twelve months."""
    return labels.fixed_horizon_labels(_read_positions(spark, data_dir))


def extract_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans in the latest month-end extract that do not match the full export."""
    return positions.extract_mismatches(
        _read_positions(spark, data_dir), LoanBook(spark, data_dir).facts
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the initial customer versions, merge each batch of the customer feed, and return the history."""
    book = LoanBook(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history = customers.initialize_history(warehouse, book.customers)
    for batch in split_by_arrival_time(book.export("customer_updates")):
        history = customers.merge_into_history(warehouse, batch)
    return history


def loan_updates_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan update to the borrower's profile as of the update time."""
    book = LoanBook(spark, data_dir)
    updates = get_valid_customer_updates(book.export("customer_updates"))
    history = customers.customer_versions(
        customers.build_initial_versions(book.customers), updates
    )
    return customers.loan_updates_customer_as_of(book.export("loan_updates"), history)


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.build_positions(read_export(spark, data_dir, "loan_extracts"))
