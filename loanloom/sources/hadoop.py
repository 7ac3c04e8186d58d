"""Hadoop FileSystem helpers for metadata and small files on any file system the session can access."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified: absolute, with the default file system's scheme if it has none."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_mtime_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the modification time and size of a file or directory, for change detection."""
    file_system, hadoop_path = _resolve_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under `directory` that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing to a temporary path and renaming it."""
    file_system, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def make_folders(spark: SparkSession, *directories: str) -> None:
    """Create each directory if it does not exist."""
    for directory in directories:
        file_system, hadoop_path = _resolve_path(spark, directory)
        file_system.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted when the application exits. Raises FileExistsError if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    if file_system.exists(hadoop_path):
        raise FileExistsError(directory)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
