"""List and open delivered files with PyArrow, on the driver or inside executor tasks.

A location is a fully qualified path with a scheme, as returned by `hadoop.qualify_path`.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from loanloom.operators.lineage import create_temp_dir
from loanloom.sources.hadoop import qualify_path

Item = TypeVar("Item")
Result = TypeVar("Result")

_URI_PATTERN = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Up to this many small requests, a thread pool is faster than a Spark job.
_REQUESTS_PER_TASK = 256


class StoredFile(NamedTuple):
    """File metadata: the `name` used in reports, location, size in bytes and modification time."""

    name: str
    location: str
    size: int
    modified_ns: int = 0


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI_PATTERN.fullmatch(location).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}{quote(path)}"
    )


def list_files(
    spark: SparkSession, directory: str, recursive: bool = False, prefix: str = ""
) -> list[StoredFile]:
    """List the files in `directory`, named as `prefix` plus their relative path. Returns [] if it does not exist."""
    return list_files_at(qualify_path(spark, directory), recursive, prefix)


def list_files_at(
    location: str, recursive: bool = False, prefix: str = ""
) -> list[StoredFile]:
    """Like `list_files`, but takes a qualified location and needs no SparkSession."""
    file_system, path = _resolve(location)
    if file_system.get_file_info(path).type != fs.FileType.Directory:
        return []
    entries = file_system.get_file_info(fs.FileSelector(path, recursive=recursive))
    file_stats = sorted(
        (entry.path[len(path) + 1 :], entry.size, entry.mtime_ns)
        for entry in entries
        if entry.is_file
    )
    return [
        StoredFile(prefix + name, f"{location}/{name}", size, mtime_ns)
        for name, size, mtime_ns in file_stats
    ]


def list_folders_at(location: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `location`."""
    file_system, path = _resolve(location)
    entries = file_system.get_file_info(fs.FileSelector(path))
    return sorted(
        entry.base_name for entry in entries if entry.type == fs.FileType.Directory
    )


def reuse_temp_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory and yield it repeatedly, clearing its contents between iterations."""
    temp_dir = create_temp_dir(spark, purpose)
    file_system, path = _resolve(temp_dir)
    while True:
        yield temp_dir
        file_system.delete_dir_contents(path)


def open_file(location: str) -> pa.NativeFile:
    file_system, path = _resolve(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str, workspace: str) -> Iterator[pa.NativeFile]:
    """Stage a file in `workspace`, then move it to `location`, so a failed task leaves no partial file there."""
    file_system, path = _resolve(location)
    _, temp_path = _resolve(f"{workspace}/{uuid4().hex}")
    for file_path in (temp_path, path):
        file_system.create_dir(file_path.rpartition("/")[0])
    with file_system.open_output_stream(temp_path, compression=None) as output:
        yield output
    file_system.move(temp_path, path)


def overwrite_file(location: str) -> pa.NativeFile:
    file_system, path = _resolve(location)
    return file_system.open_output_stream(path, compression=None)


@contextmanager
def working_folder(workspace: str) -> Iterator[str]:
    """Yield a temporary directory in `workspace` for one task's files, and delete it on exit."""
    file_system, path = _resolve(temp_dir := f"{workspace}/{uuid4().hex}")
    file_system.create_dir(path)
    try:
        yield temp_dir
    finally:
        file_system.delete_dir(path)


def map_requests(
    spark: SparkSession, request_fn: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one small file request per item, using threads or, for many items, a Spark job. Preserves input order."""
    if len(items) <= _REQUESTS_PER_TASK:
        with ThreadPoolExecutor() as pool:
            return list(pool.map(request_fn, items))
    return (
        spark.sparkContext.parallelize(items, len(items) // _REQUESTS_PER_TASK + 1)
        .map(request_fn)
        .collect()
    )
