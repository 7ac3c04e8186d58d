"""Read and write relational database tables over JDBC."""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, xxhash64

from loanloom.operators.lineage import create_temp_dir
from loanloom.session import is_local_mode

SETTING_PREFIX = "spark.loanloom.database."
BATCH_SIZE = 10_000

# Number of keys sampled per range when choosing the bounds of a partitioned read.
_KEYS_PER_RANGE = 32
_MAX_BOUND_LENGTH = 64
_JDBC_DIALECTS_CLASS = "org.apache.spark.sql.jdbc.JdbcDialects"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The URL and properties may contain credentials and are never displayed or logged.

    Attributes:
        url: the JDBC URL.
        properties: additional JDBC options, such as `user` and `password`.
        connections: the maximum number of concurrent connections per table.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        if not (self.url or "").startswith("jdbc:"):
            raise ValueError(
                f"no database connection: set {SETTING_PREFIX}url to a JDBC URL"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build from `spark.loanloom.database.url`, `.user` and `.password`. Raises ValueError without a JDBC URL."""
        settings = {
            name: spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("url", "user", "password")
        }
        return cls(
            settings.pop("url"),
            {name: value for name, value in settings.items() if value is not None},
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new embedded Derby database, visible only to this process, for testing loads in local mode."""
        if not is_local_mode(spark):
            raise ValueError(
                f"executors cannot reach an embedded database: set {SETTING_PREFIX}url to a JDBC URL"
            )
        temp_dir = create_temp_dir(spark, "database")
        if not temp_dir.startswith("file:"):
            return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
        path = temp_dir.removeprefix("file:")
        # Derby would otherwise write its log, which names the database, into the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{path}/derby.log"
        )
        return cls(f"jdbc:derby:{path}/derby;create=true")


def create_schema(spark: SparkSession, database: Database, schema: str) -> None:
    """Create the schema if it does not exist. This is also the first use of the connection."""
    session, normalize_case = _open_jdbc_catalog(spark, database)
    session.sql(f"CREATE SCHEMA IF NOT EXISTS target.{normalize_case(schema)}")


def write_jdbc(
    df: DataFrame, database: Database, table: str, batch_size: int = BATCH_SIZE
) -> None:
    """Overwrite the table with `df`, inserting in batches of `batch_size`.

    An existing table is truncated, never dropped, to preserve its indexes, grants and views. Columns missing from the
    table are added, and columns missing from `df` are left null.
    """
    _add_columns(df, database, table)
    writer = df.write.options(
        batchsize=batch_size, numPartitions=database.connections, truncate=True
    )
    writer.jdbc(
        database.url, table, mode="overwrite", properties=dict(database.properties)
    )


def read_jdbc(
    spark: SparkSession, database: Database, table: str, predicates: Sequence[str] = ()
) -> DataFrame:
    """Read a table using one connection per predicate. Every row must match exactly one of `predicates`, if given."""
    reader = spark.read.options(fetchsize=BATCH_SIZE, **database.properties)
    return reader.jdbc(database.url, table, predicates=list(predicates) or None)


def build_range_predicates(df: DataFrame, key: str, database: Database) -> list[str]:
    """Sample `df` to build index-friendly predicates that split a table into balanced ranges of a string column."""
    keys = df.select(
        left(col(key).cast("string"), lit(_MAX_BOUND_LENGTH)).alias("bound")
    ).dropna()
    sampled_keys = keys.orderBy(xxhash64("bound")).take(
        _KEYS_PER_RANGE * database.connections
    )
    # Only keys that need no escaping in any SQL dialect are used as bounds.
    safe_keys = sorted(
        {bound for (bound,) in sampled_keys if re.fullmatch(r"[\w-]+", bound, re.ASCII)}
    )
    bounds = safe_keys[_KEYS_PER_RANGE::_KEYS_PER_RANGE]
    if not bounds or dict(df.dtypes)[key] != "string":
        return []
    column = (
        getattr(df.sparkSession._jvm, _JDBC_DIALECTS_CLASS)
        .get(database.url)
        .quoteIdentifier(key)
    )
    # Derby stores strings as CLOBs, which it cannot compare.
    key_expr = (
        f"CAST({column} AS VARCHAR({_MAX_BOUND_LENGTH}))"
        if database.url.startswith("jdbc:derby:")
        else column
    )
    # Each predicate includes all lower bounds, so the ranges stay disjoint even if the database's collation differs.
    lower_conditions = [f"{key_expr} >= '{bound}'" for bound in bounds]
    predicates = [
        " AND ".join([*lower_conditions[:i], f"{key_expr} < '{bound}'"])
        for i, bound in enumerate(bounds)
    ]
    return [
        f"({predicates[0]} OR {column} IS NULL)",
        *predicates[1:],
        " AND ".join(lower_conditions),
    ]


def _add_columns(df: DataFrame, database: Database, table: str) -> None:
    session, normalize_case = _open_jdbc_catalog(df.sparkSession, database)
    qualified_name = f"target.{normalize_case(table)}"
    if session.catalog.tableExists(qualified_name):
        existing_columns = {
            column.lower() for column in session.table(qualified_name).columns
        }
        for column, column_type in df.dtypes:
            if column.lower() not in existing_columns:
                session.sql(
                    f"ALTER TABLE {qualified_name} ADD COLUMN `{column}` {column_type}"
                )


def _open_jdbc_catalog(
    spark: SparkSession, database: Database
) -> tuple[SparkSession, Callable[[str], str]]:
    """Return a session with the database as catalog `target`, and a case normalizer for its unquoted identifiers."""
    # Use a separate session to keep the connection settings out of the caller's config.
    session = spark.newSession()
    catalog_key = "spark.sql.catalog.target"
    session.conf.set(
        catalog_key,
        "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
    )
    for name, value in {"url": database.url, **database.properties}.items():
        session.conf.set(f"{catalog_key}.{name}", value)
    schemas = [row[0] for row in session.sql("SHOW SCHEMAS IN target").collect()]
    return session, (
        str.upper if schemas and all(name.isupper() for name in schemas) else str
    )
