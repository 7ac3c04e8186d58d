"""Stage a delivery with inferred column types instead of strings, for exploring new or changed exports."""

from functools import partial

from pyspark.sql import DataFrame

from loanloom.entities import ENTITIES, Entity
from loanloom.operators.lineage import checkpoint
from loanloom.operators.relational import create_small_dataframe, union_by_name
from loanloom.session import run_concurrently
from loanloom.sources.csv_headers import CsvDialect, read_headers
from loanloom.sources.csv_reader import accepted, read_records
from loanloom.sources.csv_types import apply_types, infer_file_types, infer_table_types
from loanloom.sources.deliveries import Delivery
from loanloom.sources.warehouse import Warehouse


def infer_csv_types(
    warehouse: Warehouse, delivery: Delivery, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Load each entity folder into `staging.NAME_typed`, and report the inferred column types per file and table."""
    jobs = (
        partial(_stage_typed, warehouse, delivery, entity, dialect)
        for entity in ENTITIES
    )
    return union_by_name(run_concurrently(warehouse.spark, jobs))


def _stage_typed(
    warehouse: Warehouse, delivery: Delivery, entity: Entity, dialect: CsvDialect
) -> DataFrame:
    spark = warehouse.spark
    files = read_headers(spark, delivery.files[entity], dialect)
    valid_rows = accepted(read_records(spark, files, dialect=dialect))
    file_types_df = checkpoint(infer_file_types(valid_rows, files))
    table_types = infer_table_types(file_types_df)
    warehouse.replace(
        f"{entity.staging_table}_typed", apply_types(valid_rows, table_types)
    )
    table_types_df = create_small_dataframe(
        spark, table_types.items(), "column_name string, table_type string"
    )
    report = file_types_df.join(table_types_df, "column_name")
    return report.selectExpr(
        "filename AS path", "column_name", "filled", "file_type", "table_type"
    )
