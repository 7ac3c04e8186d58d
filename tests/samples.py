"""Builders for small test inputs. All names and values are synthetic."""

import csv
import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from loanloom.entities import BRANCHES, CUSTOMERS, LOANS, Entity
from loanloom.history import positions
from loanloom.payments.ledger import LEDGER_COLUMNS
from loanloom.plans import cleaning, star


def _string_fields(columns: Iterable[str]) -> list[tuple[str, pa.DataType]]:
    return [(column, pa.string()) for column in columns]


_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_MESSAGE_FIELDS = [
    ("update_id", pa.int64()),
    ("changed_at", _UTC_TIMESTAMP),
    ("received_at", _UTC_TIMESTAMP),
]
_EVENT_FIELDS = [
    ("event_id", pa.int64()),
    ("load_id", pa.int64()),
    *_string_fields(["table_name", "status"]),
    ("event_at", _UTC_TIMESTAMP),
]
SCHEMAS = {
    **{
        entity.export: _string_fields([*entity.columns, "filename"])
        for entity in (LOANS, CUSTOMERS, BRANCHES)
    },
    "csv_files": [
        ("path", pa.string()),
        ("modified_at", _UTC_TIMESTAMP),
        ("content", pa.string()),
    ],
    "loan_extracts": [*_string_fields(LOANS.columns), ("extract_date", pa.date32())],
    "loan_updates": [*_MESSAGE_FIELDS, *_string_fields(LOANS.columns)],
    "customer_updates": [*_MESSAGE_FIELDS, *_string_fields(CUSTOMERS.columns)],
    "load_events": _EVENT_FIELDS,
    "loan_payments": [
        ("payment_id", pa.int64()),
        ("reverses_id", pa.int64()),
        *_string_fields(LEDGER_COLUMNS[2:]),
    ],
}


def loan(loan_id: str | None, **values: object) -> dict:
    default_terms = (
        "C1",
        "B1",
        "mortgage",
        "2024-01-15",
        "2026-01-15",
        "1000",
        "12",
        "50",
    )
    default_state = ("500", "Active", "0", "0", None, "0")
    return (
        dict(
            zip(LOANS.columns, (loan_id, *default_terms, *default_state)),
            filename="loans.csv",
        )
        | values
    )


def customer(customer_id: str | None, **values: object) -> dict:
    defaults = (
        "ann lee",
        "female",
        "1980-05-05",
        "single",
        "employed",
        "Low",
        "north",
        "650",
    )
    return (
        dict(zip(CUSTOMERS.columns, (customer_id, *defaults)), filename="customers.csv")
        | values
    )


def branch(branch_id: str | None, **values: object) -> dict:
    defaults = ("main street", "south", "utopia", "bo chen", "2001-01-01", "urban")
    return (
        dict(zip(BRANCHES.columns, (branch_id, *defaults)), filename="branches.csv")
        | values
    )


def extract(loan_id: str, iso_date: str, **values: object) -> dict:
    return loan(loan_id, **values) | {"extract_date": date.fromisoformat(iso_date)}


def payment(
    payment_id: int,
    loan_id: str | None,
    paid_on: str | None,
    amount: str | None,
    **values: object,
) -> dict:
    return (
        dict(
            zip(
                LEDGER_COLUMNS,
                (payment_id, None, loan_id, "repayment", paid_on, amount, amount),
            )
        )
        | values
    )


def at_hour(offset_hours: float) -> datetime:
    return datetime(2025, 12, 1, tzinfo=UTC) + timedelta(hours=offset_hours)


def update(
    row: dict, update_id: int, changed: float | None, received: float = 0
) -> dict:
    changed_at = None if changed is None else at_hour(changed)
    return row | {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": at_hour(received),
    }


def table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=pa.schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def make_facts_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return star.fact_loans(cleaning.src_loans(make_df(spark, "raw_loans", rows)))


def make_customers_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return star.dim_customers(
        cleaning.src_customer(make_df(spark, "raw_customers", rows))
    )


def make_branches_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return star.dim_location(
        cleaning.src_location(make_df(spark, "raw_branches", rows))
    )


def build_positions_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return positions.build_positions(make_df(spark, "loan_extracts", rows))


def write_exports(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all nine exports to `output_dir` as Parquet. Omitted tables are written with no rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def to_csv_text(entity: Entity, rows: Sequence[dict]) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, entity.columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def build_delivery_files(name: str, loans: Sequence[dict]) -> dict[str, str]:
    """Return CSV contents keyed by path for a complete delivery of `loans`, customer C1 and branch B1."""
    return {
        f"{name}/fact_db/loans.csv": to_csv_text(LOANS, loans),
        f"{name}/customer/customers.csv": to_csv_text(CUSTOMERS, [customer("C1")]),
        f"{name}/location/branches.csv": to_csv_text(BRANCHES, [branch("B1")]),
    }


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    for relative_path, content in files.items():
        (output_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / relative_path).write_bytes(content.encode())
    return str(output_dir)


def to_row_counter(df: DataFrame, *columns: str) -> Counter:
    """Collect `df` into a Counter of row tuples, selecting only `columns` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


@contextmanager
def stop_before(owner: object, method: str, table_name: str) -> Iterator[None]:
    """Inject a failure just before `method` runs for `table_name` and assert that the block raises it."""
    original_method = getattr(owner, method)

    def fail_on_target_table(name: str, *args: object, **kwargs: object) -> object:
        if name == table_name:
            raise InterruptedError("stopped by the test")
        return original_method(name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(owner, method, fail_on_target_table)
        yield
