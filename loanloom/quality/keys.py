"""Key integrity checks: duplicate keys fan out loans in the mart, and missing keys drop loans from it."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from loanloom.entities import BRANCHES, CUSTOMERS, LOANS, Entity
from loanloom.functions.expressions import aliased_columns, total
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize
from loanloom.operators.relational import require_columns, union_by_name
from loanloom.plans.cleaning import clean, cleaned_column, src_loans
from loanloom.plans.star import dim_customers, dim_location, fact_loans
from loanloom.session import run_concurrently

DROPPED_LOANS_TABLE = "quarantine.dropped_loans"

# The first reason a cleaned loan is excluded from the mart. Each row count is null when its dimension has no match.
DROP_REASON = """CASE
    WHEN coalesce(loan_id, '') = '' THEN 'no_loan_id'
    WHEN coalesce(customer_id, '') = '' THEN 'no_customer_id'
    WHEN customer_rows IS NULL THEN 'unknown_customer'
    WHEN coalesce(branch_id, '') = '' THEN 'no_branch_id'
    WHEN branch_rows IS NULL THEN 'unknown_branch'
END"""


def duplicate_keys(
    raw_loans: DataFrame, raw_customers: DataFrame, raw_branches: DataFrame
) -> DataFrame:
    """Return the star schema's duplicate ids, with counts of rows, distinct rows and raw id variants.

    A `versions` count of 1 means exact duplicates; more means the source has conflicting records.
    """
    checks = [
        partial(_find_duplicate_ids, "loan", raw_loans, LOANS, fact_loans),
        partial(
            _find_duplicate_ids, "customer", raw_customers, CUSTOMERS, dim_customers
        ),
        partial(_find_duplicate_ids, "branch", raw_branches, BRANCHES, dim_location),
    ]
    return union_by_name(run_concurrently(raw_loans.sparkSession, checks))


def _find_duplicate_ids(
    label: str, raw: DataFrame, entity: Entity, model: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find duplicate ids using only the key column, then compare full rows for just those ids."""
    require_columns(raw, entity.columns, entity.name)
    keyed = raw.select(
        cleaned_column(entity.key).alias("key_value"), *entity.columns
    ).where("key_value != ''")
    raw_key_counts = keyed.groupBy("key_value", entity.key).count()
    duplicates = materialize(
        raw_key_counts.groupBy("key_value")
        .agg(*aliased_columns(row_count="sum(count)", spellings="count(*)"))
        .where("row_count > 1")
    )
    duplicate_rows = model(
        clean(
            lookup_join(
                keyed, duplicates.select("key_value"), "key_value", "left_semi"
            ),
            entity,
        )
    )
    versions = (
        duplicate_rows.distinct()
        .groupBy(*aliased_columns(key_value=entity.key))
        .agg(*aliased_columns(versions="count(*)"))
    )
    columns = ("key_value", "row_count", "versions", "spellings")
    return duplicates.join(versions, "key_value").selectExpr(
        f"'{label}' AS entity", *columns
    )


def dropped_loans(
    raw_loans: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return the staged loan rows excluded from the mart, with their source file and first matching drop reason."""
    columns = (
        "loan_id",
        "customer_id",
        "branch_id",
        "loan_amount",
        "outstanding_balance",
        "filename",
    )
    loans = _with_match_counts(raw_loans, customers, branches)
    return loans.selectExpr(*columns, f"{DROP_REASON} AS reason").where(
        "reason IS NOT NULL"
    )


def mart_reconciliation(
    raw_loans: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Reconcile row counts and amounts for each loan file: raw - keyless - orphan + extra = mart.

    Extra rows come from join fan-out on duplicate customer and branch ids. They are counted without being generated.
    """
    weights = {
        "raw": "1",
        "keyless": "IF(keyless, 1, 0)",
        "orphan": "IF(NOT keyless AND copies = 0, 1, 0)",
        "extra": "greatest(copies - 1, 0)",
        "mart": "copies",
    }
    row_counts = {f"{name}_rows": f"sum({weight})" for name, weight in weights.items()}
    amounts = {
        f"{name}_amount": total(f"loan_amount * {weight}")
        for name, weight in weights.items()
    }
    return (
        _with_match_counts(raw_loans, customers, branches)
        .selectExpr("*", "coalesce(loan_id, '') = '' AS keyless")
        .selectExpr(
            "*", "IF(keyless, 0, coalesce(customer_rows * branch_rows, 0)) AS copies"
        )
        .groupBy("filename")
        .agg(*aliased_columns(**row_counts, **amounts))
    )


def _with_match_counts(
    raw_loans: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return cleaned loans with the number of matching rows in each dimension."""
    loans = src_loans(raw_loans, keep=["filename"])
    customer_counts = customers.groupBy("customer_id").agg(
        *aliased_columns(customer_rows="count(*)")
    )
    branch_counts = branches.groupBy("branch_id").agg(
        *aliased_columns(branch_rows="count(*)")
    )
    loans = lookup_join(loans, customer_counts, "customer_id", "left")
    return lookup_join(loans, branch_counts, "branch_id", "left")
