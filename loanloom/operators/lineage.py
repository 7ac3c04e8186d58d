"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.session import is_local_mode
from loanloom.sources import hadoop


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`, as a full URI.

    Only a session on a single machine may go without one, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="loanloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return hadoop.qualify_path(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, so that later actions read from the checkpoint directory."""
    if rows.sparkSession.sparkContext.getCheckpointDir() is None:
        get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory under the checkpoint directory that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, prefix)
    hadoop.make_temp_folder(spark, temp_dir)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet so that Spark plans downstream joins using the result's actual size."""
    spark = rows.sparkSession
    path = f"{create_temp_dir(spark, 'intermediate')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
