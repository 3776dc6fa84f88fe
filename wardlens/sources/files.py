"""List, read and write large directory trees on executors, so no single process holds all files."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.columns import extended_schema, union_all
from wardlens.session import materialize, create_small_df, repartition_for_compute
from wardlens.sources.filesystem import exists, qualify_path, resolve_arrow_path
from wardlens.sources.java import load_java_function

_ENTRY_SCHEMA = "path string, is_folder boolean, n_bytes bigint"
_BATCH_BYTES = 32 * 2**20


def scan_file_manifest(
    spark: SparkSession, root: str, suffix: str = "", hand_back_at: int = 256
) -> DataFrame:
    """List ``path`` (relative to ``root``) and ``n_bytes`` for every file ending in ``suffix``.

    Tasks traverse the tree breadth-first and stream paginated listings, so memory use does not
    grow with directory size. Once a traversal has ``hand_back_at`` pending directories, it returns
    them to be repartitioned, which prevents skew from large subtrees. Unlike Spark's file sources,
    this also lists empty files and names that start with ``.`` or ``_``.
    """
    if not exists(spark, root):
        raise FileNotFoundError(f"There is no folder {root}.")
    file_lister = load_java_function(spark, "WardlensListFiles")
    jvm_sql = spark._jvm.org.apache.spark.sql
    file_lister.setUp(
        spark._jsc.hadoopConfiguration(),
        qualify_path(spark, root),
        suffix,
        hand_back_at,
    )
    encoder = jvm_sql.Encoders.row(jvm_sql.types.StructType.fromDDL(_ENTRY_SCHEMA))

    listings = []
    dirs_df = create_small_df(spark, [("",)], "path string")
    while True:
        listings.append(
            materialize(DataFrame(dirs_df._jdf.flatMap(file_lister, encoder), spark))
        )
        pending_df = listings[-1].filter("is_folder").select("path")
        if pending_df.isEmpty():
            return union_all(listings).filter(~F.col("is_folder")).drop("is_folder")
        dirs_df = repartition_for_compute(pending_df, "path")


def load_files(df: DataFrame, path_column: str, root: str) -> DataFrame:
    """Add ``file_bytes`` from each row's path under ``root``, dropping rows with no file."""
    url = qualify_path(df.sparkSession, root)

    def load_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_dir = resolve_arrow_path(url)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch[path_column].to_pylist(), start=1):
                contents.append(
                    _read_if_present(fs, _join_under_base(base_dir, path))
                    if path
                    else None
                )
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                    rows = batch.slice(end - len(contents), len(contents))
                    yield rows.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    # Sort by path so that a table written from these rows supports row group skipping by path.
    sorted_df = repartition_for_compute(df, path_column).sortWithinPartitions(
        path_column
    )
    loaded_df = sorted_df.mapInArrow(
        load_partition, extended_schema(df, "file_bytes binary")
    )
    return loaded_df.filter(F.col("file_bytes").isNotNull())


def _read_if_present(fs: arrow_fs.FileSystem, path: str) -> bytes | None:
    try:
        with fs.open_input_file(path) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def export_files(df: DataFrame, path_column: str, root: str) -> DataFrame:
    """Write each row's ``file_bytes`` to its path under ``root``. Paths must be unique.

    Returns the remaining columns plus ``n_bytes``, the written size reported by the filesystem.
    Each file is written as ``_<task>.partial`` in its target directory and renamed once complete,
    so a failed or retried task never leaves a corrupt file at a final path. A shared staging
    directory would make all tasks contend on the rename.
    """
    url = qualify_path(df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_dir = resolve_arrow_path(url)
        fs.create_dir(base_dir)
        temp_name = f"_{uuid.uuid4().hex}.partial"
        for batch in batches:
            targets = [
                _join_under_base(base_dir, path)
                for path in batch[path_column].to_pylist()
            ]
            for directory in sorted({posixpath.dirname(target) for target in targets}):
                fs.create_dir(directory)
            for target, content in zip(targets, batch["file_bytes"]):
                temp_path = f"{posixpath.dirname(target)}/{temp_name}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_py())
                fs.move(temp_path, target)
            sizes = pa.array(
                [info.size for info in fs.get_file_info(targets)], pa.int64()
            )
            yield batch.drop_columns("file_bytes").append_column("n_bytes", sizes)

    schema = extended_schema(df.drop("file_bytes"), "n_bytes bigint")
    return materialize(df.mapInArrow(write_partition, schema))


def _join_under_base(base_dir: str, path: str) -> str:
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"The path {path!r} leads out of its folder.")
    return f"{base_dir}/{path}"
