"""Helpers for comparing a Spark result with its reference SQL definition, evaluated by DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.definitions import load_sql_definition


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with every export in `data_dir` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def get_reference_table(name: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(load_sql_definition(name)))


def get_reference_rows(name: str, data_dir: str) -> list[dict]:
    return get_reference_table(name, data_dir).to_pylist()


def assert_matches_reference(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the reference, ignoring row order and floating-point rounding."""
    actual = result_df.toArrow()
    expected = get_reference_table(name, data_dir)
    assert _column_types(actual) == _column_types(expected), set(
        _column_types(actual)
    ) ^ set(_column_types(expected))
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
