"""Read the lender's exports: Parquet files or directories named `NAME.parquet` under one data directory."""

from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.sources import hadoop

# Snapshot date of the full exports, used as the run date for queries over them.
EXPORT_DATE = date(2025, 11, 30)


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table without transforming it."""
    path = export_path(data_dir, name)
    return spark.read.schema(get_export_schema(spark, path)).parquet(path)


def export_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def get_export_schema(spark: SparkSession, path: str) -> StructType:
    """Return the schema from the Parquet footers, cached to avoid a Spark job unless the table has changed."""
    return _read_schema_cached(spark, path, hadoop.get_mtime_and_size(spark, path))


@lru_cache(maxsize=64)
def _read_schema_cached(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    return spark.read.parquet(path).schema
