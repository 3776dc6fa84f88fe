"""A merge-on-read upsert table that stores each batch's changed rows as plain Parquet."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.groups import dedup_by_key
from wardlens.session import create_small_df
from wardlens.sources.filesystem import glob_paths
from wardlens.sources.parquet import SUCCESS_MARKER, write_table


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table partitioned by ``batch``. A key's current row has the highest ``precedence``.

    Any tool can read it by applying that rule. A batch is committed once its success marker exists,
    and a replayed batch overwrites its own partition.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    precedence: str = "batch"

    def write(self, batch_id: int, changed_df: DataFrame) -> None:
        """Write the rows inserted or updated by a batch."""
        write_table(changed_df, f"{self.folder}/batch={batch_id}")

    def _finished(self) -> dict[int, str]:
        markers = glob_paths(self.spark, self.folder, f"batch=*/{SUCCESS_MARKER}")
        return {
            int(path.rpartition("=")[2]): path
            for path in map(posixpath.dirname, markers)
        }

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed batch."""
        return max(self._finished(), default=-1) + 1

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by one batch, or an empty DataFrame for a negative ID."""
        if batch_id < 0:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/batch={batch_id}"
        )

    def read(self, up_to: int | None = None) -> DataFrame:
        """Return the current row for each key, optionally as of batch ``up_to``."""
        return dedup_by_key(
            self.history(up_to), self.keys, [F.desc(self.precedence)]
        ).drop("batch")

    def history(self, up_to: int | None = None) -> DataFrame:
        """Return all committed rows with their ``batch``, optionally through batch ``up_to``."""
        paths = self._finished()
        schema = f"{self.schema}, batch bigint"
        batch_ids = paths if up_to is None else range(up_to + 1)
        if missing := [batch_id for batch_id in batch_ids if batch_id not in paths]:
            raise ValueError(f"{self.folder} lacks batch {missing[0]}.")
        if not batch_ids:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(paths.get, batch_ids))
