"""Filesystem utilities for shared storage.

The driver uses the Hadoop FileSystem API, with the same credentials as Spark's built-in readers.
Python workers have no JVM access, so they use Arrow filesystems.
"""

import logging
from collections.abc import Sequence
from copy import copy
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MAX_FILE_BYTES = 2**29


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory, or 0 if the path does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


class OwnedPath:
    """A previously unused path owned by this run. The library only deletes paths it owns."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(f"{path} is already in use.")
        self.spark, self.path = spark, path

    def inside(self, name: str) -> Self:
        """Return a handle to a file or directory that this run created under the path."""
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the path for deletion when the driver exits. The path must already exist."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.deleteOnExit(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and host so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _glob(spark: SparkSession, directory: str, pattern: str) -> Sequence:
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths in a directory that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, directory, pattern)]


def last_glob_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the last :func:`glob_paths` match, or None, without fetching the rest from the JVM."""
    statuses = _glob(spark, directory, pattern)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path exists and is not a directory containing only Spark output files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    n_entries, n_spark_entries = (
        len(_glob(spark, path, pattern)) for pattern in ("*", "{part-*,part=*,_*,.*}")
    )
    if n_entries > n_spark_entries or fs.getFileStatus(hadoop_path).isFile():
        raise FileExistsError(
            f"{path} is not an earlier output, so it will not be replaced."
        )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file that is small enough to fit in driver memory and be sent to executors."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {_MAX_FILE_BYTES} bytes.")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.partial")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"Could not create {path}.")


def resolve_arrow_path(url: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URL from :func:`qualify_path`."""
    scheme, _, rest = url.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def is_arrow_accessible(url: str) -> bool:
    """Return whether a file is accessible via :func:`resolve_arrow_path`, checking this node only."""
    try:
        fs, path = resolve_arrow_path(url)
        return fs.get_file_info(path).is_file
    except (OSError, pa.ArrowException) as error:
        log.warning("Only Spark's own readers can open %s: %s", url, error)
        return False
