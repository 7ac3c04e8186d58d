"""The loan mart: loans joined to their borrower and branch, with default label, risk ratio and month rank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loanloom.functions.arithmetic import round_decimal, safe_divide, sum_or_zero
from loanloom.functions.dates import date_parts, month_number
from loanloom.functions.risk import default_status
from loanloom.operators.calendar import number_periods
from loanloom.operators.joins import bucketed_join, dimension_join, fits_broadcast
from loanloom.operators.lineage import materialize
from loanloom.operators.relational import project_rename, create_small_dataframe
from loanloom.sources.warehouse import TableLayout, Warehouse, repartition_for_layout

MART_TABLE = "analytics.analytics"
MART_LAYOUT = TableLayout(
    "loan_id", partition_by=("disbursement_year", "disbursement_month")
)

BORROWER_ATTRIBUTES = (
    "gender",
    "marital_status",
    "employment_status",
    "income_bracket",
)
BORROWER_COLUMNS = ("customer_id", "customer_name", *BORROWER_ATTRIBUTES)
BRANCH_ATTRIBUTES = ("branch_name", "region", "country", "manager_name", "branch_type")

MART_COLUMNS = (
    "fact_customer_id",
    "dim_customer_id",
    "fact_branch_id",
    "dim_branch_id",
    "loan_id",
    "customer_name",
    *BORROWER_ATTRIBUTES,
    *BRANCH_ATTRIBUTES,
    "loan_product",
    "disbursement_date",
    "maturity_date",
    "disbursed_amt",
    "outstanding_bal",
    "interest_rate",
    "loan_status",
    "days_late",
    "par_0",
    "par_30",
    "par_60",
    "par_90",
    "amount_overdue",
    "delinquency_start_date",
    "default_status",
    "portfolio_at_risk_ratio",
    "disbursement_year",
    "disbursement_month",
)
MONTH_RANK = "disbursement_month_rank"

_SOURCE_COLUMNS = {
    "fact_customer_id": "customer_id",
    "dim_customer_id": "customer_id",
    "fact_branch_id": "branch_id",
    "dim_branch_id": "branch_id",
    "disbursed_amt": "loan_amount",
    "outstanding_bal": "outstanding_balance",
}
# Sentinel greater than any real month number, so that loans with a null date rank last.
_NULL_MONTH_KEY = 2**31 - 1


def analytics(facts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Build the loan mart from the star schema as one lazy plan, which repeats the key joins to list the months."""
    return month_rank(build_unranked_mart(facts, customers, branches))


def store_mart(
    warehouse: Warehouse,
    facts: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    bucketed: bool = False,
) -> DataFrame:
    """Overwrite and return the mart table, joining the star schema only once.

    Month ranks are computed from the fact table before the join. If the join drops every loan in a month, the ranks
    are recomputed from the written rows before the table is committed. Set `bucketed` if the customers are read by
    bucket, to join them without a shuffle.
    """
    loans = _with_month(join_customers(facts, customers, bucketed))
    if fits_broadcast(branches):
        # A broadcast join preserves partitioning, so repartition for the write first, while the rows are narrower.
        loans, layout = repartition_for_layout(loans, MART_LAYOUT)
        loans = join_branches(loans, branches, source=facts)
    else:
        loans, layout = repartition_for_layout(
            join_branches(loans, branches, source=facts), MART_LAYOUT
        )
    months = rank_months(facts).collect()
    ranks = create_small_dataframe(
        facts.sparkSession, months, f"month_key int, {MONTH_RANK} bigint"
    )
    info = warehouse.prepare(
        MART_TABLE, month_rank(_select_mart_columns(loans), ranks=ranks), layout
    )
    written = warehouse.read_prepared(MART_TABLE, info)
    # Each month with at least one loan has a partition. Dropping only trailing months leaves no gap in the ranks.
    partition_count = warehouse.count_partitions(MART_TABLE, info)
    if (
        partition_count < len(months)
        and not written.where(f"{MONTH_RANK} > {partition_count}").isEmpty()
    ):
        return warehouse.replace(
            MART_TABLE, month_rank(materialize(written.drop(MONTH_RANK))), MART_LAYOUT
        )
    warehouse.commit(MART_TABLE, info)
    return written


def build_unranked_mart(
    facts: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Build the mart without the month rank, the only column that depends on other rows."""
    return _select_mart_columns(star_join(facts, customers, branches))


def star_join(facts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Join loans to the customer and branch dimensions. Unmatched loans are dropped and duplicate keys fan out."""
    return join_branches(join_customers(facts, customers), branches, source=facts)


def join_customers(
    facts: DataFrame, customers: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Add the borrower's attributes. Skewed keys, such as an institution with many loans, are split across tasks."""
    join = bucketed_join if bucketed else dimension_join
    return join(facts, project_rename(customers, BORROWER_COLUMNS), "customer_id")


def join_branches(
    facts: DataFrame, branches: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Add the branch's attributes. The mart's `region` is the branch's, not the borrower's."""
    branch_attributes = project_rename(branches, ["branch_id", *BRANCH_ATTRIBUTES])
    return dimension_join(facts, branch_attributes, "branch_id", source)


def add_par_ratio(
    loans: DataFrame, balance_column: str = "outstanding_bal"
) -> DataFrame:
    """Add `portfolio_at_risk_ratio`: the sum of `par_30`, `par_60` and `par_90` divided by the balance.

    At most one bucket is non-null and any null makes the sum 0, so the ratio is 0, or null without a balance. Mart
    consumers expect the column; use `loanloom.reports.risk.portfolio_at_risk_rollup` for a meaningful measure.
    """
    ratio = safe_divide(sum_or_zero("par_30", "par_60", "par_90"), balance_column)
    return loans.withColumn(
        "portfolio_at_risk_ratio", round_decimal(ratio, 4).cast("decimal(17,4)")
    )


def rank_months(loans: DataFrame, date_column: str = "disbursement_date") -> DataFrame:
    """Return one row per distinct disbursement month in `loans`, with a dense rank starting at 1."""
    months = number_periods(loans.selectExpr(_month_key(date_column)), "month_key")
    return months.selectExpr("month_key", f"CAST(period_no AS BIGINT) AS {MONTH_RANK}")


def month_rank(
    loans: DataFrame,
    date_column: str = "disbursement_date",
    ranks: DataFrame | None = None,
) -> DataFrame:
    """Add the dense rank of each loan's month from `ranks`, computed with `rank_months` if omitted. Nulls rank last."""
    ranks = rank_months(loans, date_column) if ranks is None else ranks
    keyed = loans.selectExpr("*", _month_key(date_column))
    return keyed.join(broadcast(ranks), "month_key", "left").drop("month_key")


def _select_mart_columns(joined: DataFrame) -> DataFrame:
    loans = add_par_ratio(_with_month(joined), "outstanding_balance")
    return project_rename(
        loans.withColumn("default_status", default_status("days_late")),
        MART_COLUMNS,
        _SOURCE_COLUMNS,
    )


def _with_month(loans: DataFrame) -> DataFrame:
    year, month = date_parts("disbursement_date")
    return loans.withColumns({"disbursement_year": year, "disbursement_month": month})


def _month_key(date_column: str) -> str:
    return f"coalesce({month_number(date_column)}, {_NULL_MONTH_KEY}) AS month_key"
