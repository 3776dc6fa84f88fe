"""Locate and read input tables in any supported format."""

import json
import posixpath
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.clinical import LOG_ITEMS
from wardlens.functions.paths import is_xray
from wardlens.operators.columns import require_columns
from wardlens.operators.joins import prefilter_by_keys
from wardlens.operators.ordering import assign_index
from wardlens.session import materialize, run_concurrently, ensure_min_partitions
from wardlens.sources.delimited import read_raw_csv, scan_csv
from wardlens.sources.files import load_files
from wardlens.sources.filesystem import exists, read_bytes
from wardlens.sources.images import decode_files, list_xrays, scan_images
from wardlens.sources.schemas import INPUT_SCHEMAS, REQUIRED_COLUMNS

IMAGE_TREE = "images"
_TABLE_EXTENSIONS = (".parquet", ".csv.gz", ".csv")


class Delivery:
    """Reader for a job's input tables.

    ``location`` is usually a directory in which each table is a file or subdirectory named
    ``<table>.parquet``, ``<table>.csv.gz`` or ``<table>.csv``. X-rays are read either from the
    ``image_files`` table or from a directory tree named ``images``.

    For sources with other locations or names, pass a mapping from source name to path, or a
    ``.json`` file containing that mapping, whose paths may be relative to the file. Mapped table
    paths are read as CSV unless they end in ``.parquet``.
    """

    def __init__(self, spark: SparkSession, location: str | Mapping[str, str]):
        self.spark = spark
        if isinstance(location, Mapping):
            self.location = {
                name: str(path).rstrip("/") for name, path in location.items()
            }
        elif str(location).endswith(".json"):
            base_dir = posixpath.dirname(location)
            manifest = json.loads(read_bytes(spark, str(location)))
            self.location = {
                name: (
                    path if urlsplit(path).scheme else posixpath.join(base_dir, path)
                ).rstrip("/")
                for name, path in manifest.items()
            }
        else:
            self.location = str(location).rstrip("/")

    def _places(self, name: str) -> list[str]:
        if isinstance(self.location, dict):
            return [self.location[name]] if name in self.location else []
        extensions = [""] if name == IMAGE_TREE else _TABLE_EXTENSIONS
        return [f"{self.location}/{name}{extension}" for extension in extensions]

    def _find(self, name: str) -> str | None:
        return next(
            (path for path in self._places(name) if exists(self.spark, path)), None
        )

    def path(self, name: str) -> str:
        """Return the path of a table or of the image directory."""
        path = self._find(name)
        if path is None:
            searched_paths = " or ".join(self._places(name)) or "no path was given"
            raise FileNotFoundError(f"The source {name} is missing: {searched_paths}.")
        return path

    @property
    def image_root(self) -> str:
        return self.path(IMAGE_TREE)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read some or all columns of a table using its declared schema.

        An event log already ingested to Parquet keeps its parsed ``charttime`` timestamps.
        """
        path = self.path(name)
        schema = INPUT_SCHEMAS[name]
        if not path.endswith(".parquet"):
            return scan_csv(self.spark, path, schema, columns)
        if (
            name in LOG_ITEMS
            and ("charttime", "timestamp_ntz") in self._untyped(path).dtypes
        ):
            schema = schema.replace("charttime string", "charttime timestamp_ntz")
        return self.spark.read.schema(schema).parquet(path).select(*columns or "*")

    def __getitem__(self, name: str) -> DataFrame:
        """Read the required columns of a table."""
        return self.read(name, REQUIRED_COLUMNS.get(name))

    def check(self, names: Sequence[str]) -> None:
        """Validate that the tables and their required columns exist, without reading any rows."""
        run_concurrently(self.spark, *[partial(self._check, name) for name in names])

    def _check(self, name: str) -> None:
        path = self.path(name)
        required = REQUIRED_COLUMNS.get(name, ())
        if not path.endswith(".parquet"):
            required = [column for column in required if column != "seq"]
        require_columns(self._untyped(path), required, f"The source {name} at {path}")

    def _untyped(self, path: str) -> DataFrame:
        is_parquet = path.endswith(".parquet")
        return (
            self.spark.read.parquet(path)
            if is_parquet
            else read_raw_csv(self.spark, path, [])
        )

    def read_in_order(self, name: str) -> DataFrame:
        """Read all declared columns present in a table, plus ``seq`` for CSV sources."""
        path = self.path(name)
        declared_schema = StructType.fromDDL(INPUT_SCHEMAS[name])
        source_columns = self._untyped(path).columns
        columns = [
            column for column in declared_schema.names if column in source_columns
        ]
        if path.endswith(".parquet"):
            return self.read(name, columns)
        schema = INPUT_SCHEMAS[name] + (
            "" if "seq" in declared_schema.names else ", seq bigint"
        )
        return scan_csv(
            self.spark, path, schema, list(dict.fromkeys([*columns, "seq"]))
        )

    @cached_property
    def _has_image_table(self) -> bool:
        return self._find("image_files") is not None

    @cached_property
    def _tree(self) -> DataFrame:
        return list_xrays(self.spark, self.image_root).select("image_path")

    def _xray_rows(self, *columns: str) -> DataFrame:
        files_df = self.read("image_files", ["image_path", *columns])
        return files_df.filter(is_xray(F.col("image_path")))

    def _xray_contents(self) -> DataFrame:
        return ensure_min_partitions(self._xray_rows("file_bytes"), "image_path")

    def xray_paths(self, ordered: bool = False) -> DataFrame:
        """Return the ``image_path`` of every X-ray, plus ``seq`` if ``ordered``.

        For an image directory, ``seq`` follows path order.
        """
        if self._has_image_table:
            return self._xray_rows("seq") if ordered else self._xray_rows()
        return (
            assign_index(self._tree, ["image_path"], "seq") if ordered else self._tree
        )

    def xray_bytes(self, exclude_df: DataFrame) -> DataFrame:
        """Return ``image_path`` and ``file_bytes`` for every X-ray not in ``exclude_df``.

        If there are few excluded paths, Spark broadcasts them and the join does not shuffle the
        file contents.
        """
        excluded_paths_df = materialize(exclude_df.select("image_path"))
        if self._has_image_table:
            return self._xray_contents().join(
                excluded_paths_df, "image_path", "left_anti"
            )
        return self.with_bytes(
            self.xray_paths().join(excluded_paths_df, "image_path", "left_anti")
        )

    def xray_bitmaps(self) -> DataFrame:
        """Return ``image_path`` and ``bitmap`` for every X-ray, decoded in the task that reads it."""
        if self._has_image_table:
            return decode_files(self._xray_contents())
        return scan_images(self.spark, self.image_root)

    def measure_xrays(self, *metrics: Column) -> DataFrame:
        """Return each X-ray's ``image_path`` and ``metrics``, computed as ``file_bytes`` is read."""
        files_df = (
            self._xray_contents()
            if self._has_image_table
            else self.with_bytes(self._tree)
        )
        return files_df.select("image_path", *metrics)

    def _wanted_contents(self, df: DataFrame) -> DataFrame:
        return prefilter_by_keys(self._xray_contents(), df, "image_path")

    def with_bytes(self, df: DataFrame) -> DataFrame:
        """Add ``file_bytes`` by ``image_path``, dropping rows with no matching file."""
        if not self._has_image_table:
            return load_files(df, "image_path", self.image_root)
        df = materialize(df)
        return self._wanted_contents(df).join(df, "image_path")

    def with_bitmaps(self, df: DataFrame, *metrics: Column) -> DataFrame:
        """Add ``bitmap`` by ``image_path``, dropping rows with no matching file.

        For an image directory, only the referenced files are read. For an image table, rows are
        filtered, decoded and downscaled before the join, so it only shuffles small bitmaps. Any
        ``metrics`` are also added, computed from the same ``file_bytes`` that are decoded.
        """
        if not self._has_image_table:
            return decode_files(self.with_bytes(df).select("*", *metrics))
        df = materialize(df)
        files_df = self._wanted_contents(df).select("*", *metrics)
        return decode_files(files_df).join(df, "image_path")
