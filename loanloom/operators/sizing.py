"""Scale partition counts with input size so that the amount of data per task stays roughly constant."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from loanloom.session import get_shuffle_partitions

# Rows take about 20x as much space in a hash table as in Parquet.
_TASK_BYTES = 4 << 20
_MAX_PARTITIONS = 1 << 16


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the source tables of `rows`, or None if unknown. Does not trigger a Spark job.

    Spark's estimate for `rows` itself is unreliable: it shrinks with each dropped column, however little data that
    column holds, and is multiplied at each join.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = [
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    ]
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return None if max(leaf_sizes) >= default_size else sum(leaf_sizes)


def tasks_for(rows: DataFrame) -> int:
    """Return the number of tasks needed for each partition of `rows` to fit in a hash table."""
    input_bytes = estimate_input_bytes(rows)
    return (
        get_shuffle_partitions(rows.sparkSession)
        if input_bytes is None
        else math.ceil(input_bytes / _TASK_BYTES)
    )


def repartition_for_parallelism(
    rows: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Repartition `rows` by `keys` (evenly if none) into `num_partitions`, or more if cores would otherwise be idle.

    Adaptive query execution, which sizes partitions by compressed bytes, does not coalesce these partitions.
    """
    spark = rows.sparkSession
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    # Round-robin partitioning would sort each partition first. Hashing the partition ID spreads out duplicate rows.
    partition_cols = keys or (spark_partition_id(), *rows.columns)
    return rows.repartition(
        max(min(num_partitions, _MAX_PARTITIONS), min_partitions), *partition_cols
    )
