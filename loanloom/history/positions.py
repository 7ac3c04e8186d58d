"""Loan positions: a snapshot of each loan at each month-end extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from loanloom.functions.expressions import aliased_columns
from loanloom.functions.risk import bucket_name
from loanloom.operators.calendar import number_periods
from loanloom.operators.relational import filter_valid_key, project_rename
from loanloom.plans.cleaning import src_loans
from loanloom.sources.warehouse import Warehouse

POSITIONS_TABLE = "history.loan_positions"

POSITION_VALUE_COLUMNS = (
    "customer_id",
    "branch_id",
    "loan_product",
    "disbursement_date",
    "loan_amount",
    "outstanding_balance",
    "days_late",
)

# Each loan's positions in chronological order. A loan has at most one per extract, which bounds the partition size.
LOAN_WINDOW = "OVER (PARTITION BY loan_id ORDER BY extract_no)"


def build_positions(extracts: DataFrame) -> DataFrame:
    """Clean the extracts and deduplicate by loan and extract date, taking the maximum of each column."""
    return (
        filter_valid_key(src_loans(extracts, keep=["extract_date"]), "loan_id")
        .withColumnRenamed("days_past_due", "days_late")
        .groupBy("loan_id", "extract_date")
        .agg(
            *aliased_columns(
                **{name: f"max({name})" for name in POSITION_VALUE_COLUMNS}
            )
        )
        .selectExpr("*", f"{bucket_name()} AS bucket")
    )


def store_positions(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Load extracts into the history table and return it. Reloading an extract overwrites only its own partition."""
    positions = build_positions(extracts)
    if warehouse.exists(POSITIONS_TABLE):
        for empty_extract in (
            extracts.select("extract_date")
            .subtract(positions.select("extract_date"))
            .collect()
        ):
            warehouse.replace_partition(
                POSITIONS_TABLE,
                positions.limit(0),
                "extract_date",
                empty_extract.extract_date,
            )
    warehouse.replace_partitions(
        POSITIONS_TABLE, positions.hint("rebalance", "extract_date"), "extract_date"
    )
    return warehouse.read(POSITIONS_TABLE)


def loan_positions(positions: DataFrame) -> DataFrame:
    """Return positions with `extract_no`. It is not stored, since a late-arriving extract renumbers those after it."""
    columns = [
        "loan_id",
        "extract_date",
        "extract_no",
        *POSITION_VALUE_COLUMNS,
        "bucket",
    ]
    return project_rename(with_extract_calendar(positions, positions), columns)


def with_extract_calendar(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Join `df` on `extract_date` to the extract calendar derived from `positions`.

    This adds the 1-based `extract_no` and the dates `next_extract`, `first_extract` and `last_extract`.
    """
    calendar = number_periods(positions, "extract_date").toDF(
        "extract_date", "extract_no", "next_extract", "first_extract", "last_extract"
    )
    return df.join(broadcast(calendar), "extract_date")


def extract_mismatches(positions: DataFrame, facts: DataFrame) -> DataFrame:
    """Return loans in the latest extract that are missing from `facts` or differ in branch, balance or days late.

    Sources exported on the same day should reconcile; any mismatch makes history reports differ from mart reports.
    Facts are deduplicated in the same way as positions.
    """
    compared_columns = ("branch_id", "days_late", "outstanding_balance")
    latest_extract_date = positions.agg(F.max("extract_date")).first()[0]
    deduped_facts = facts.groupBy("loan_id").agg(
        *aliased_columns(
            found="true",
            **{f"fact_{name}": f"max({name})" for name in compared_columns},
        )
    )
    diff_exprs = ", ".join(
        f"IF({name} <=> fact_{name}, NULL, '{name}')" for name in compared_columns
    )
    columns = aliased_columns(
        mismatch=f"IF(found, concat_ws(',', {diff_exprs}), 'missing')",
        extract_balance="outstanding_balance",
        fact_balance="fact_outstanding_balance",
    )
    latest_positions = positions.where(col("extract_date") == latest_extract_date)
    return (
        latest_positions.join(deduped_facts, "loan_id", "left")
        .select("loan_id", "extract_date", *columns)
        .where("mismatch != ''")
    )
