"""The three source entities exported by the lender, and their storage locations."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """Metadata for one source entity.

    Attributes:
        name: name of its staging table.
        folder: folder that holds its CSV files in a delivery.
        export: name of its full export as a Parquet table.
        columns: columns required by the warehouse, starting with the key column.
    """

    name: str
    folder: str
    export: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def staging_table(self) -> str:
        return f"staging.{self.name}"

    @property
    def rejects_table(self) -> str:
        return f"staging.{self.name}_rejected"


LOANS = Entity(
    name="loans",
    folder="fact_db",
    export="raw_loans",
    columns=(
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
        "days_past_due",
        "amount_overdue",
        "delinquency_start_date",
        "default_flag",
    ),
)

CUSTOMERS = Entity(
    name="customers",
    folder="customer",
    export="raw_customers",
    columns=(
        "customer_id",
        "customer_name",
        "gender",
        "dob",
        "marital_status",
        "employment_status",
        "income_bracket",
        "region",
        "credit_score",
    ),
)

BRANCHES = Entity(
    name="location",
    folder="location",
    export="raw_branches",
    columns=(
        "branch_id",
        "branch_name",
        "region",
        "country",
        "manager_name",
        "opened_date",
        "branch_type",
    ),
)

ENTITIES = (LOANS, CUSTOMERS, BRANCHES)
