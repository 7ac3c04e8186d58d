"""Exactly-once ingestion of loan files from the landing folder into a table of all deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.entities import LOANS
from loanloom.functions.expressions import aliased_columns, total
from loanloom.functions.risk import IS_LATE
from loanloom.operators.lineage import persisted
from loanloom.plans.cleaning import src_loans
from loanloom.plans.star import fact_loans
from loanloom.sources.csv_headers import CsvDialect, read_headers
from loanloom.sources.csv_reader import accepted, read_records, rejected
from loanloom.sources.files import StoredFile
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.landing_source import watch_landing
from loanloom.streaming.runtime import (
    BATCH_COLUMN,
    create_batch_table,
    start_stream,
    store_batch,
)

INGESTED_FILES_TABLE = "live.ingested_loan_files"
DELIVERED_LOANS_TABLE = "live.delivered_loans"
REJECTED_RECORDS_TABLE = "quarantine.delivered_loan_records"


def ingest_loan_files(
    warehouse: Warehouse,
    landing: str,
    dialect: CsvDialect = CsvDialect(),
    every: str | None = None,
) -> StreamingQuery:
    """Watch the landing folder and append the fact rows of each new loan file, with its `delivery` and `path`.

    Files must be moved into place atomically. The stream carries only file listings. Each micro-batch selects the files
    not yet recorded as ingested and parses each using its own header. Changing or deleting a file after ingestion does
    not affect the stored rows.
    """
    spark = warehouse.spark
    listings = watch_landing(spark, landing, LOANS)
    create_batch_table(warehouse, INGESTED_FILES_TABLE, listings)
    create_batch_table(
        warehouse,
        DELIVERED_LOANS_TABLE,
        _delivered_loans(read_records(spark, [], LOANS.columns)),
    )

    def ingest_batch(listing: DataFrame, batch_id: int) -> None:
        ingested_files = warehouse.read(INGESTED_FILES_TABLE).where(
            f"{BATCH_COLUMN} < {batch_id}"
        )
        new_files = store_batch(
            warehouse,
            INGESTED_FILES_TABLE,
            listing.join(ingested_files, "name", "left_anti"),
            batch_id,
        )
        csv_files = read_headers(
            spark, [StoredFile(*row) for row in new_files.collect()], dialect
        )
        with persisted(
            read_records(spark, csv_files, LOANS.columns, dialect)
        ) as records:
            store_batch(warehouse, REJECTED_RECORDS_TABLE, rejected(records), batch_id)
            store_batch(
                warehouse, DELIVERED_LOANS_TABLE, _delivered_loans(records), batch_id
            )

    return start_stream(listings, warehouse, "ingest_loan_files", ingest_batch, every)


def _delivered_loans(records: DataFrame) -> DataFrame:
    valid_records = accepted(records).selectExpr(
        *LOANS.columns, "split_part(filename, '/', 1) AS delivery", "filename AS path"
    )
    return fact_loans(src_loans(valid_records, keep=["delivery", "path"]))


def delivery_totals(delivered_loans: DataFrame) -> DataFrame:
    """Return the file count, loan count, total balance and delinquent loan count per delivery and branch."""
    return delivered_loans.groupBy("delivery", "branch_id").agg(
        *aliased_columns(
            files="count(DISTINCT path)",
            loans="count(*)",
            balance=total("outstanding_balance"),
            late_loans=f"count_if({IS_LATE})",
        )
    )
