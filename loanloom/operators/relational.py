"""Projections, filters and unions shared across layers."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise `MissingColumnsError` listing any `required_columns` that are missing from `df`."""
    present = {column.lower() for column in df.columns}
    missing = [column for column in required_columns if column not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def project_rename(
    df: DataFrame,
    columns: Iterable[str],
    source_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select `columns` in order. `source_columns` maps output names to source names for renamed columns."""
    source_columns = source_columns or {}
    return df.selectExpr(
        *(
            (
                f"`{source_columns[name]}` AS `{name}`"
                if name in source_columns
                else f"`{name}`"
            )
            for name in columns
        )
    )


def filter_valid_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` is neither null nor blank."""
    return df.where(f"trim(CAST({key} AS STRING)) != ''")


def filter_date_range(df: DataFrame, column: str, start: date, end: date) -> DataFrame:
    """Keep the rows where `column` is between `start` and `end`, inclusive. Rows with a null date are dropped."""
    return df.where(f"{column} >= DATE '{start}' AND {column} <= DATE '{end}'")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of metadata, such as file names or coefficients.

    Using Arrow gives Spark a relation of known size that it can read without starting Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    )
