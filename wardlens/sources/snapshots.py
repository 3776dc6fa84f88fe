"""Versioned tables that are published atomically, allowing concurrent reads.

Each snapshot is written to the next numbered directory and supersedes the previous one only once
it is complete. A run retains its two latest snapshots and never deletes those of another run.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.filesystem import (
    OwnedPath,
    qualify_path,
    last_glob_match,
    read_bytes,
    create_file_atomically,
)
from wardlens.sources.parquet import SUCCESS_MARKER, write_table


class SnapshotTable:
    """A table stored as versioned snapshots in plain Parquet."""

    marker = SUCCESS_MARKER

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._own_snapshots: list[OwnedPath] = []

    def read(self) -> DataFrame:
        """Read the latest complete snapshot."""
        marker_path = last_glob_match(self.spark, self.folder, f"*/{self.marker}")
        if marker_path is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}.")
        return self._open(posixpath.dirname(marker_path))

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the latest snapshot and return a DataFrame that reads it back."""
        last_version_path = last_glob_match(self.spark, self.folder, "[0-9]" * 10)
        version = (
            int(posixpath.basename(last_version_path)) + 1 if last_version_path else 0
        )
        snapshot = OwnedPath(self.spark, f"{self.folder}/{version:010d}")
        self._write(df, snapshot.path)
        self._own_snapshots.append(snapshot)
        while len(self._own_snapshots) > 2:
            self._own_snapshots.pop(0).remove()
        return self._open(snapshot.path)

    def _write(self, df: DataFrame, path: str) -> None:
        write_table(df, path)

    def _open(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)


class BucketedTable(SnapshotTable):
    """A snapshot table bucketed and sorted by a key, with one file per bucket.

    Filters on the key benefit from bucket pruning, and joins on the key do not shuffle the table.
    Spark only tracks bucketing in its catalog, so the bucket count is stored alongside the data
    files and any session can re-register the table. No metastore is needed.
    """

    marker = "_buckets.json"

    def __init__(self, spark: SparkSession, folder: str, key: str, n_buckets: int = 64):
        super().__init__(spark, folder)
        self.key, self.n_buckets = key, n_buckets

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary external table name. Its files and DataFrames survive the drop."""
        table_name = f"spark_catalog.default.wardlens_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.repartition(self.n_buckets, self.key).write.bucketBy(
            self.n_buckets, self.key
        )
        with self._passing_name() as table_name:
            writer.sortBy(self.key).saveAsTable(
                table_name, "parquet", path=qualify_path(self.spark, path)
            )
        metadata = {
            "n_buckets": self.n_buckets,
            "columns": df.schema.toNullable().toDDL(),
        }
        create_file_atomically(
            self.spark, f"{path}/{self.marker}", json.dumps(metadata).encode()
        )

    def _open(self, path: str) -> DataFrame:
        metadata = json.loads(read_bytes(self.spark, f"{path}/{self.marker}"))
        location = (
            qualify_path(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        with self._passing_name() as table_name:
            self.spark.sql(f"""
                CREATE TABLE {table_name} ({metadata["columns"]}) USING parquet
                CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`)
                INTO {metadata["n_buckets"]:d} BUCKETS LOCATION '{location}'""")
            return self.spark.table(table_name)
