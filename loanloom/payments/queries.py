"""Entry points that run the payment ledger jobs on the exports in `data_dir`. Writes go to a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.history.positions import build_positions
from loanloom.payments import ledger, losses, reconciliation, settlement
from loanloom.plans.book import LoanBook
from loanloom.sources.exports import read_export
from loanloom.sources.warehouse import Warehouse


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the payment fact table."""
    return ledger.store_payments(
        Warehouse.scratch(spark), read_export(spark, data_dir, "loan_payments")
    )


def cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance movements that do not reconcile with the ledger."""
    return reconciliation.cash_reconciliation(
        _read_positions(spark, data_dir), _read_payments(spark, data_dir)
    )


def installment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every installment that has fallen due, with its settlement date."""
    return settlement.installment_settlement(
        read_export(spark, data_dir, "loan_extracts"), _read_payments(spark, data_dir)
    )


def loss_given_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss given default for each product, as a fraction of the defaulted balance."""
    return losses.loss_given_default(
        _read_positions(spark, data_dir), _read_payments(spark, data_dir)
    )


def expected_credit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the impairment stage and provision of every open loan."""
    history = _read_positions(spark, data_dir), _read_payments(spark, data_dir)
    return losses.expected_credit_loss(
        Warehouse.scratch(spark), LoanBook(spark, data_dir).facts, *history
    )


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_positions(read_export(spark, data_dir, "loan_extracts"))


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.fact_payments(read_export(spark, data_dir, "loan_payments"))
