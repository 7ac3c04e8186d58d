"""The payment fact table: deduplicated repayments, recoveries and write-offs, excluding reversed ledger entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from loanloom.functions.expressions import aliased_columns
from loanloom.functions.text import surrogate_key, to_text, trim_text
from loanloom.operators.relational import require_columns
from loanloom.plans.cleaning import CODE, DATE, MONEY
from loanloom.sources.warehouse import Warehouse

PAYMENTS_TABLE = "transformed.fact_payments"
PAYMENT_QUARANTINE_TABLE = "quarantine.unusable_payments"

LEDGER_COLUMNS = (
    "payment_id",
    "reverses_id",
    "loan_id",
    "entry_type",
    "paid_on",
    "amount",
    "principal",
)
ENTRY_TYPES = ("repayment", "recovery", "write_off")

_REJECTION_REASON_EXPR = f"""CASE
    WHEN coalesce(loan_id, '') = '' THEN 'no_loan_id'
    WHEN paid_on IS NULL THEN 'no_paid_on'
    WHEN coalesce(amount, 0) <= 0 THEN 'no_positive_amount'
    WHEN coalesce(entry_type, '') NOT IN {ENTRY_TYPES} THEN 'unknown_entry_type'
END"""


def fact_payments(ledger: DataFrame) -> DataFrame:
    """Return the valid rows from `get_unreversed_entries`, including those that reference an unknown loan."""
    return get_unreversed_entries(ledger).where("reason IS NULL").drop("reason")


def get_unreversed_entries(ledger: DataFrame) -> DataFrame:
    """Return the cleaned entries that are neither reversals nor reversed, with a rejection `reason` for invalid rows.

    Rows are deduplicated on `payment_id`. A reversal may precede its entry, and reversing a reversal does not restore
    the original entry.
    """
    require_columns(ledger, LEDGER_COLUMNS, "the ledger")
    entries = ledger.where("reverses_id IS NULL").select(
        "payment_id",
        CODE.clean(to_text("loan_id")).alias("loan_id"),
        lower(trim_text("entry_type")).alias("entry_type"),
        DATE.clean(to_text("paid_on")).alias("paid_on"),
        *(MONEY.clean(to_text(name)).alias(name) for name in ("amount", "principal")),
    )
    reversals = ledger.where("reverses_id IS NOT NULL").select(
        *aliased_columns(payment_id="reverses_id", reversed="true")
    )
    # A single aggregation both deduplicates entries and matches them to their reversals.
    agg_exprs = [F.max(name).alias(name) for name in (*entries.columns[1:], "reversed")]
    merged = (
        entries.unionByName(reversals, allowMissingColumns=True)
        .groupBy("payment_id")
        .agg(*agg_exprs)
    )
    return merged.where("reversed IS NULL").select(
        "payment_id",
        surrogate_key("loan_id").alias("sur_loan_id"),
        *entries.columns[1:],
        *aliased_columns(reason=_REJECTION_REASON_EXPR),
    )


def store_payments(warehouse: Warehouse, ledger: DataFrame) -> DataFrame:
    """Overwrite the payment fact and quarantine tables in a single pass over the ledger, and return the facts."""
    facts, rejected = warehouse.prepare_sifted(
        PAYMENTS_TABLE, get_unreversed_entries(ledger), "reason"
    )
    warehouse.replace(PAYMENT_QUARANTINE_TABLE, rejected)
    warehouse.commit(PAYMENTS_TABLE, facts)
    return warehouse.read(PAYMENTS_TABLE)
