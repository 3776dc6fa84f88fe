"""Read and write Parquet tables, including tensors indexed by key instead of by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.columns import require_columns
from wardlens.sources.filesystem import check_replaceable, exists

SUCCESS_MARKER = "_SUCCESS"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table, overwriting previous output, and return a DataFrame that reads it back."""
    check_replaceable(df.sparkSession, path)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write completed. An interrupted write leaves no success marker."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def write_tensor(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = ("subject_id",),
    column: str = "series",
) -> None:
    """Write one float32 array of shape (hours, channels) per key, plus ``padding`` if present."""
    padding = [F.col("padding").cast("array<float>")] if "padding" in df.columns else []
    write_table(
        df.select(*keys, F.col(column).cast("array<array<float>>"), *padding), path
    )


def scan_tensor(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = ("subject_id",),
    columns: Sequence[str] = ("series",),
) -> DataFrame:
    """Read the keyed arrays written by :func:`write_tensor`."""
    df = spark.read.parquet(path)
    require_columns(df, [*keys, *columns], path)
    return df.select(*keys, *columns)
