"""Register Parquet data in the session catalog. These operations change only metadata, never data files."""

import logging
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.session import unless_set

_LOCK = threading.Lock()

log = logging.getLogger(__name__)


def columns_to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {column_type}" for name, column_type in columns.items())


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    with _LOCK:
        if not spark.catalog.databaseExists(schema):
            spark.sql(f"CREATE SCHEMA {schema} LOCATION {_quote_literal(location)}")


def definition(
    columns: Mapping[str, str],
    location: str,
    partition_by: Sequence[str],
    bucket_key: str | None = None,
    num_buckets: int = 0,
) -> str:
    """Build the DDL that follows `CREATE TABLE name` for an external table."""
    partitioning = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    bucketing = (
        f"CLUSTERED BY ({bucket_key}) INTO {num_buckets} BUCKETS" if num_buckets else ""
    )
    return f"({columns_to_ddl(columns)}) USING parquet {partitioning} {bucketing} LOCATION {_quote_literal(location)}"


def register_table(
    spark: SparkSession, name: str, table_definition: str, partitioned: bool
) -> None:
    """Register `name` as an external table."""
    recover_statements = (
        [f"ALTER TABLE {name} RECOVER PARTITIONS"] if partitioned else []
    )
    _redefine(
        spark, name, f"CREATE TABLE {name} {table_definition}", *recover_statements
    )


def add_partition(spark: SparkSession, name: str, column: str, value: object) -> None:
    """Register one partition of an external table without running partition discovery."""
    if spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({column} = {_quote_literal(str(value))})"
        )


@contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name and drop the table on exit. Bucketed I/O requires a catalog table."""
    name = f"default.loanloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def scan_files(spark: SparkSession, table_definition: str) -> DataFrame:
    """Read files using `table_definition`, leaving no entry in the catalog."""
    partition_discovery_conf = {"spark.sql.hive.manageFilesourcePartitions": "false"}
    with _LOCK, passing_name(spark) as name, unless_set(
        spark, partition_discovery_conf
    ):
        spark.sql(f"CREATE TABLE {name} {table_definition}")
        return spark.table(name)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    _redefine(spark, name, f"CREATE VIEW {name} AS {query}")


def _redefine(spark: SparkSession, name: str, *statements: str) -> None:
    with _LOCK:
        table_type = (
            spark.catalog.getTable(name).tableType
            if spark.catalog.tableExists(name)
            else None
        )
        if table_type == "MANAGED":
            log.warning(
                "%s is not registered: that would drop a managed table of the same name, with its data",
                name,
            )
            return
        if table_type:
            spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
        for statement in statements:
            spark.sql(statement)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
