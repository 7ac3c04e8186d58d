"""Cross-column and cross-table consistency checks for the star schema."""

from pyspark.sql import DataFrame

from loanloom.functions.dates import completed_years
from loanloom.functions.expressions import aliased_columns, total
from loanloom.functions.risk import IS_LATE, default_status
from loanloom.operators.joins import lookup_join

# The violation condition for each rule. A condition that evaluates to null is not a violation.
CONTRADICTION_RULES = {
    "matures_before_disbursed": "maturity_date < disbursement_date",
    "overdue_above_balance": "amount_overdue > 0 AND amount_overdue > outstanding_balance",
    "late_without_start": f"{IS_LATE} AND delinquency_start_date IS NULL",
    "before_branch_opened": "disbursement_date < first_opened",
    "borrower_under_18": f"{completed_years('latest_dob', 'disbursement_date')} < 18",
}


def loan_contradictions(
    facts: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return one row per loan id and violated rule, with the number of violating fact rows."""
    birth_dates = customers.groupBy("customer_id").agg(
        *aliased_columns(latest_dob="max(dob)")
    )
    opening_dates = branches.groupBy("branch_id").agg(
        *aliased_columns(first_opened="min(opened_date)")
    )
    loans = lookup_join(facts, birth_dates, "customer_id", "left")
    loans = lookup_join(loans, opening_dates, "branch_id", "left")
    violations = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in CONTRADICTION_RULES.items()
    )
    return (
        loans.selectExpr("loan_id", f"explode(array({violations})) AS rule_name")
        .where("rule_name IS NOT NULL")
        .groupBy("loan_id", "rule_name")
        .agg(*aliased_columns(bad_rows="count(*)"))
    )


def default_label_agreement(facts: DataFrame) -> DataFrame:
    """Cross-tabulate the source default flag and the mart's label by product, with each cell's share of the product."""
    unknown_count = "count_if(days_late IS NULL)"
    return (
        facts.groupBy(
            "loan_product",
            "default_flag",
            default_status("days_late").alias("default_status"),
        )
        .agg(
            *aliased_columns(
                loans="count(*)",
                unknown_lateness=unknown_count,
                balance=total("outstanding_balance"),
            )
        )
        .selectExpr("*", "loans / sum(loans) OVER (PARTITION BY loan_product) AS share")
    )
