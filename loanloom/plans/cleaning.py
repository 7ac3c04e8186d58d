"""The cleaning layer: casts and normalises the raw string columns of the exports. No rows are added or dropped.

Values that cannot be cast become null. In strict mode the whole table is validated first and any cast error fails the
job, regardless of which columns and rows are used downstream.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from loanloom.entities import BRANCHES, CUSTOMERS, LOANS, Entity
from loanloom.functions.casts import (
    date_fault,
    guarded_date,
    number_fault,
    to_decimal,
    to_int,
)
from loanloom.functions.text import normalize_code, title_case, to_text, trim_text
from loanloom.operators.relational import require_columns

_MAX_ERROR_EXAMPLES = 5


class UncastableValueError(ValueError):
    """Raised in strict mode when a value cannot be cast to its column's type."""


@dataclass(frozen=True)
class CleaningRule:
    """A column's cleaning function and, for casts, a function deriving the error reason from the raw and cast values."""

    clean: Callable[[Column], Column]
    fault: Callable[[Column, Column], Column] | None = None


CODE = CleaningRule(normalize_code)
TITLE_CASE = CleaningRule(title_case)
DATE = CleaningRule(partial(guarded_date, strict=False), date_fault)
INTEGER = CleaningRule(partial(to_int, strict=False), number_fault)
MONEY = CleaningRule(
    partial(to_decimal, precision=12, scale=2, strict=False), number_fault
)
PERCENT = CleaningRule(
    partial(to_decimal, precision=5, scale=2, strict=False), number_fault
)
DAY_COUNT = CleaningRule(
    partial(to_decimal, precision=6, scale=2, strict=False), number_fault
)

# A column uses the same rule in every table that it appears in.
CLEANING_RULES = {
    "loan_id": CODE,
    "customer_id": CODE,
    "branch_id": CODE,
    "loan_product": TITLE_CASE,
    "disbursement_date": DATE,
    "maturity_date": DATE,
    "loan_amount": MONEY,
    "interest_rate": PERCENT,
    "installment_amount": MONEY,
    "outstanding_balance": MONEY,
    "loan_status": CleaningRule(to_text),
    "days_past_due": DAY_COUNT,
    "amount_overdue": MONEY,
    "delinquency_start_date": DATE,
    "default_flag": INTEGER,
    "customer_name": TITLE_CASE,
    "gender": CODE,
    "dob": DATE,
    "marital_status": TITLE_CASE,
    "employment_status": TITLE_CASE,
    "income_bracket": CleaningRule(trim_text),
    "region": TITLE_CASE,
    "credit_score": INTEGER,
    "branch_name": TITLE_CASE,
    "country": TITLE_CASE,
    "manager_name": TITLE_CASE,
    "opened_date": DATE,
    "branch_type": TITLE_CASE,
}


@cache
def cleaned_column(name: str) -> Column:
    """Return the cleaning expression for column `name`. Cached because building it takes dozens of JVM calls."""
    return CLEANING_RULES[name].clean(to_text(name)).alias(name)


def clean(
    raw_df: DataFrame, entity: Entity, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the entity's cleaned columns followed by the `keep` columns unchanged. Raises if a column is missing."""
    require_columns(raw_df, entity.columns, entity.name)
    if strict:
        require_castable(raw_df, entity)
    return raw_df.select(*map(cleaned_column, entity.columns), *keep)


def src_loans(
    raw_df: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean loans: normalise the IDs and product, and cast the dates, amounts, rate, days past due and default flag."""
    return clean(raw_df, LOANS, strict, keep)


def src_customer(
    raw_df: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean customers: normalise the ID, name and categorical columns, and cast the birth date and credit score."""
    return clean(raw_df, CUSTOMERS, strict, keep)


def src_location(
    raw_df: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean branches: normalise the ID, names and categorical columns, and cast the opening date."""
    return clean(raw_df, BRANCHES, strict, keep)


def find_cast_errors(
    raw_df: DataFrame, entity: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per value that cannot be cast, with the `keep` columns, `column_name`, `raw_value` and `reason`."""
    require_columns(raw_df, entity.columns, entity.name)
    checks = array(
        *(
            _build_cast_check(name)
            for name in entity.columns
            if CLEANING_RULES[name].fault
        )
    )
    return raw_df.select(*keep, inline(checks)).where("reason IS NOT NULL")


def require_castable(raw_df: DataFrame, entity: Entity) -> None:
    """Raise `UncastableValueError` with a few examples if any value in the table cannot be cast."""
    cast_errors = find_cast_errors(raw_df, entity).take(_MAX_ERROR_EXAMPLES)
    if cast_errors:
        examples = "; ".join(
            f"{error.column_name} = {error.raw_value!r} ({error.reason})"
            for error in cast_errors
        )
        raise UncastableValueError(
            f"{entity.name} holds values that cannot be cast, such as {examples}"
        )


@cache
def _build_cast_check(name: str) -> Column:
    rule = CLEANING_RULES[name]
    raw_value = to_text(name)
    reason = rule.fault(raw_value, rule.clean(raw_value))
    return struct(
        lit(name).alias("column_name"),
        raw_value.alias("raw_value"),
        reason.alias("reason"),
    )
