"""Shared utilities for streaming jobs: reading a feed, starting a query and writing a micro-batch."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.entities import LOANS
from loanloom.session import get_parallelism_settings, unless_set
from loanloom.sources import hadoop
from loanloom.sources.warehouse import Warehouse

LOAN_FEED_SCHEMA = (
    "update_id long, changed_at timestamp, received_at timestamp, "
    + ", ".join(f"{column} string" for column in LOANS.columns)
)
LOAD_EVENTS_SCHEMA = (
    "event_id long, load_id long, table_name string, status string, event_at timestamp"
)

BATCH_COLUMN = "batch_id"
# Batch ID for the initial load that a job writes before processing its stream.
INITIAL_BATCH_ID = -1
# Limits the micro-batch size, and therefore the number of rows a single key can send to a stateful task.
BYTES_PER_BATCH = 8 * 1024**3

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_feed(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read the Parquet directory or file at `path` as a streaming DataFrame."""
    parent, _, name = hadoop.escape_glob(hadoop.qualify_path(spark, path)).rpartition(
        "/"
    )
    # Spark's file source only accepts a single file if its path is a glob pattern.
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{parent}/{{{name}}}")
    )


def deduplicate_stream(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream, however late duplicates arrive. If `keys` are given, only those columns are kept in state.

    Spark shuffles all duplicates of a row to one task, so each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        list(keys) or None
    )


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handle_batch` on each micro-batch, resuming from the warehouse checkpoint for `name`.

    The query polls for new input every `trigger_interval`, such as "1 minute". Without an interval it processes the
    available data and then stops. State is kept off-heap in RocksDB unless the session configures a state store.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(mode).foreachBatch(handle_batch).trigger(**trigger)
    )
    writer = writer.option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{name}"
    )
    spark = df.sparkSession
    with unless_set(
        spark,
        {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            **get_parallelism_settings(spark),
        },
    ):
        return writer.start()


def create_batch_table(
    warehouse: Warehouse, table: str, template_df: DataFrame
) -> None:
    """Create a table for `store_batch`, so that it can be read before its first micro-batch."""
    warehouse.create(
        table, template_df.selectExpr("*", f"0L AS {BATCH_COLUMN}").schema, BATCH_COLUMN
    )


def store_batch(
    warehouse: Warehouse, table: str, df: DataFrame, batch_id: int
) -> DataFrame:
    """Write a micro-batch to its own partition and return the stored rows. A replay overwrites that partition."""
    batch_df = df.selectExpr("*", f"{batch_id}L AS {BATCH_COLUMN}")
    return warehouse.replace_partition(table, batch_df, BATCH_COLUMN, batch_id)
