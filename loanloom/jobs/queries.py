"""Entry points that run each job once on the exports in `data_dir`, using a new scratch warehouse."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.entities import BRANCHES, CUSTOMERS, ENTITIES, LOANS, Entity
from loanloom.functions.expressions import aliased_columns, total
from loanloom.jobs import merge, nightly, typed_load
from loanloom.operators.lineage import checkpoint, materialize
from loanloom.operators.relational import (
    project_rename,
    create_small_dataframe,
    union_by_name,
)
from loanloom.plans.book import LoanBook
from loanloom.plans.datasets import INFERENCE_TABLE, TESTING_TABLE, TRAINING_TABLE
from loanloom.plans.mart import MART_TABLE
from loanloom.plans.star import FACT_COLUMNS, FACT_TABLE
from loanloom.plans.updates import split_by_arrival_time, snapshot_to_updates
from loanloom.sources.database import SETTING_PREFIX, Database
from loanloom.sources.exports import EXPORT_DATE, read_export
from loanloom.sources.warehouse import Warehouse

REBUILD_DATES = (date(2025, 3, 31), date(2025, 8, 31), date(2026, 4, 1))
# Run dates for two refreshes, and the arrival timestamp that separates their batches.
REFRESH_DATES = (date(2026, 1, 1), date(2026, 4, 1))
SECOND_BATCH_START = datetime(2026, 1, 1, tzinfo=UTC)

_FEEDS = ("loan_updates", "customer_updates")
_DATASET_TABLES = {
    "training": TRAINING_TABLE,
    "testing": TESTING_TABLE,
    "inference": INFERENCE_TABLE,
}


def _get_database(spark: SparkSession) -> Database:
    return (
        Database.from_settings(spark)
        if spark.conf.get(f"{SETTING_PREFIX}url", None)
        else Database.embedded(spark)
    )


def _get_stored_totals(warehouse: Warehouse) -> tuple:
    tables = (LOANS.staging_table, MART_TABLE, *_DATASET_TABLES.values())
    staged_count, mart_count, *dataset_counts = (
        f"count_if(source = '{table}')" for table in tables
    )
    measures = [
        staged_count,
        mart_count,
        total("outstanding_bal"),
        "count_if(default_status = 1)",
        *dataset_counts,
    ]
    if not warehouse.exists(MART_TABLE):
        return (0,) * len(measures)
    measure_columns = {MART_TABLE: ("outstanding_bal", "default_status")}
    table_dfs = (
        warehouse.read(table).select(
            *measure_columns.get(table, ()), *aliased_columns(source=f"'{table}'")
        )
        for table in tables
    )
    return union_by_name(table_dfs).selectExpr(*measures).first()
