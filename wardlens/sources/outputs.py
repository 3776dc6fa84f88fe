"""Manage the output directory for a job's tables, models and reports."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.session import new_scratch_path
from wardlens.sources.delimited import write_csv
from wardlens.sources.filesystem import exists, read_bytes, create_file_atomically
from wardlens.sources.parquet import is_complete, write_table

log = logging.getLogger(__name__)


class Outputs:
    """Writer for a job's named outputs. Each has its own subdirectory, overwritten on rerun.

    If ``output_dir`` is not set, a new scratch path in the session's shared directory is used.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job_name: str):
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_scratch_path(spark, job_name)
        )
        log.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        return write_table(df, self.path(name))

    def csv(self, name: str, df: DataFrame) -> str:
        """Write a CSV table and return its path."""
        path = self.path(f"{name}.csv")
        write_csv(df, path)
        return path

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable CSV report under ``reports``."""
        log.info("Report: %s", self.csv(f"reports/{name}", df))

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`table`, but reuse the table if a previous run completed it."""
        if is_complete(self.spark, self.path(name)):
            log.info("Stage %s is already finished.", name)
            return self.spark.read.parquet(self.path(name))
        return self.table(name, build_fn())

    def pin(self, name: str, **settings) -> None:
        """Persist the run's settings, and raise if resuming a run that used different ones."""
        path = self.path(f"{name}_settings.json")
        current_json = json.dumps(settings, sort_keys=True, default=repr).encode()
        if not exists(self.spark, path):
            create_file_atomically(self.spark, path, current_json)
        elif (stored_json := read_bytes(self.spark, path)) != current_json:
            raise ValueError(
                f"{self.folder} holds a run with other settings, {stored_json.decode()}. "
                "Choose a new output folder."
            )
