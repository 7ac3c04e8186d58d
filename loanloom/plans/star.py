"""The star schema: cleaned rows with a valid natural key, plus surrogate keys.

Rows are not deduplicated and foreign keys are not validated; `loanloom.quality` reports on both. Passthrough columns
from the cleaning layer are appended after the standard columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.entities import LOANS
from loanloom.functions.expressions import aliased_columns
from loanloom.functions.risk import BUCKET_EDGES, BUCKETS, bucket_conditions
from loanloom.functions.text import decode_gender, surrogate_key
from loanloom.operators.relational import filter_valid_key, project_rename

CUSTOMER_TABLE = "transformed.customers"
LOCATION_TABLE = "transformed.location"
FACT_TABLE = "transformed.fact_tables"

FACT_COLUMNS = (
    "sur_loan_id",
    "sur_customer_id",
    "sur_branch_id",
    "loan_id",
    "customer_id",
    "branch_id",
    "loan_product",
    "disbursement_date",
    "maturity_date",
    "loan_amount",
    "interest_rate",
    "installment_amount",
    "outstanding_balance",
    "loan_status",
    "days_late",
    *BUCKETS,
    "amount_overdue",
    "delinquency_start_date",
    "default_flag",
)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from cleaned customers, decoding the gender."""
    valid_customers = filter_valid_key(customers, "customer_id").withColumn(
        "gender", decode_gender("gender")
    )
    return valid_customers.select(
        surrogate_key("customer_id").alias("sur_customer_id"), "*"
    )


def dim_location(branches: DataFrame) -> DataFrame:
    """Build the branch dimension from cleaned branches."""
    return filter_valid_key(branches, "branch_id").select(
        surrogate_key("branch_id").alias("branch_id_sur"), "*"
    )


def fact_loans(loans: DataFrame) -> DataFrame:
    """Build the loan fact table from cleaned loans, assigning delinquency buckets by days past due."""
    surrogate_keys = {
        f"sur_{key}": surrogate_key(key)
        for key in ("loan_id", "customer_id", "branch_id")
    }
    facts = add_par_buckets(
        filter_valid_key(loans, "loan_id").withColumns(surrogate_keys), "days_past_due"
    )
    passthrough_columns = [
        column for column in loans.columns if column not in LOANS.columns
    ]
    return project_rename(
        facts, [*FACT_COLUMNS, *passthrough_columns], {"days_late": "days_past_due"}
    )


def add_par_buckets(
    loans: DataFrame, days: str, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Add the four PAR bucket columns. The matching bucket holds `days`, not the balance; the others are null."""
    buckets = {
        bucket: f"IF({condition}, {days}, NULL)"
        for bucket, condition in bucket_conditions(days, edges).items()
    }
    return loans.select("*", *aliased_columns(**buckets))
