"""Value-level checks for the staged exports."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from loanloom.entities import ENTITIES, Entity
from loanloom.functions.expressions import aliased_columns
from loanloom.operators.relational import (
    require_columns,
    create_small_dataframe,
    union_by_name,
)
from loanloom.operators.sizing import repartition_for_parallelism, tasks_for
from loanloom.plans.cleaning import CLEANING_RULES, find_cast_errors

# Unpivoted rows store an index into this list, since the table and column names would be larger than the value.
_COLUMNS = [(entity.export, name) for entity in ENTITIES for name in entity.columns]


def uncastable_values(
    raw_loans: DataFrame, raw_customers: DataFrame, raw_branches: DataFrame
) -> DataFrame:
    """Return each value that would fail to cast in a strict build, with its file, reason and count in that file."""
    cast_errors = union_by_name(
        find_cast_errors(raw, entity, keep=["filename"]).selectExpr(
            f"'{entity.export}' AS table_name", "*"
        )
        for entity, raw in zip(ENTITIES, (raw_loans, raw_customers, raw_branches))
    )
    return cast_errors.groupBy(*cast_errors.columns).agg(
        *aliased_columns(occurrences="count(*)")
    )


def staging_column_profile(
    raw_loans: DataFrame, raw_customers: DataFrame, raw_branches: DataFrame
) -> DataFrame:
    """Profile each staged column: nulls, blanks, values nulled by cleaning, and raw and cleaned distinct counts.

    Values are counted before cleaning, so each distinct raw value is cleaned only once. Ids and names have high
    cardinality, so rows are repartitioned before each count to bound the task size.
    """
    tables = (raw_loans, raw_customers, raw_branches)
    unpivoted = union_by_name(map(_unpivot_columns, ENTITIES, tables))
    raw_counts = (
        unpivoted.groupBy("column_no", "raw")
        .agg(*aliased_columns(times="count(*)"))
        .withColumn("cleaned", _clean_cell())
    )
    # Group values that clean to null by their raw value, to avoid skew on the null key.
    raw_counts = raw_counts.select(
        "*", *aliased_columns(lost="IF(cleaned IS NULL, raw, NULL)")
    )
    group_keys = ("column_no", "cleaned", "lost")
    counts = {
        "row_count": "sum(times)",
        "null_rows": "sum(IF(raw IS NULL, times, 0))",
        "blank_rows": "sum(IF(trim(raw) = '', times, 0))",
        "lost_rows": "sum(IF(trim(raw) != '' AND cleaned IS NULL, times, 0))",
        "distinct_raw": "count(raw)",
    }
    per_value = (
        repartition_for_parallelism(
            raw_counts, sum(map(tasks_for, tables)), *group_keys
        )
        .groupBy(*group_keys)
        .agg(*aliased_columns(**counts))
    )
    totals = aliased_columns(
        **{name: f"sum({name})" for name in counts}, distinct_clean="count(cleaned)"
    )
    column_lookup = create_small_dataframe(
        raw_loans.sparkSession,
        [(index, *column) for index, column in enumerate(_COLUMNS)],
        "column_no int, table_name string, column_name string",
    )
    profile = column_lookup.join(
        per_value.groupBy("column_no").agg(*totals), "column_no", "left"
    )
    return profile.drop("column_no").fillna(0)


def _unpivot_columns(entity: Entity, raw: DataFrame) -> DataFrame:
    require_columns(raw, entity.columns, entity.name)
    as_strings = raw.select(
        *aliased_columns(**{name: f"CAST({name} AS STRING)" for name in entity.columns})
    )
    pairs = ", ".join(
        f"{_COLUMNS.index((entity.export, name))}, {name}" for name in entity.columns
    )
    return repartition_for_parallelism(as_strings, tasks_for(raw)).selectExpr(
        f"stack({len(entity.columns)}, {pairs}) AS (column_no, raw)"
    )


@cache
def _clean_cell() -> Column:
    """Build an expression that cleans `raw` with the rule for its `column_no` and casts the result to string."""
    rules = [CLEANING_RULES[name] for _, name in _COLUMNS]
    indices_by_rule = {
        rule: [index for index, candidate in enumerate(rules) if candidate is rule]
        for rule in rules
    }
    return coalesce(
        *(
            when(col("column_no").isin(indices), rule.clean(col("raw")).cast("string"))
            for rule, indices in indices_by_rule.items()
        )
    )
