"""Decode image files into bitmaps.

Spark's ``image`` source decodes with the JDK's ImageIO, but it only accepts a list of files, not a
binary column, and adds several milliseconds of overhead per file. This module calls the same codec
through the Java UDF in ``WardlensDecodeImage.java``, which accepts bytes from a table, stream or
directory and downscales while decoding, so full-size bitmaps are never stored in a row.
"""

import threading
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.paths import XRAY_SUFFIX
from wardlens.sources.files import load_files, scan_file_manifest
from wardlens.sources.java import load_java_function

# Bitmaps are at most 224 pixels per side. ``levels`` holds row-major pixel intensities as 16-bit
# little-endian values in units of 1/256 level: one per pixel for greyscale, three (RGB) for colour.
# The ``full_*`` and ``mean_*`` fields describe the image before downscaling.
BITMAP_SCHEMA = """
    height int, width int, planes int, levels binary,
    full_height int, full_width int, mean_red double, mean_green double, mean_blue double"""

_DECODER_UDF_NAME = "wardlens_decode_image"
_registration_lock = threading.Lock()
_sessions_with_decoder = weakref.WeakSet()


def _register_decoder(spark: SparkSession) -> None:
    decoder = load_java_function(spark, "WardlensDecodeImage")
    result_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(BITMAP_SCHEMA)
    spark._jsparkSession.udf().register(_DECODER_UDF_NAME, decoder, result_type)


def decode_files(files_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with a decoded ``bitmap``, or null if the bytes are not an image.

    A file truncated after its header is partially decoded, regardless of its declared dimensions.
    Colour profiles are not applied.
    """
    spark = files_df.sparkSession
    with _registration_lock:
        if spark not in _sessions_with_decoder:
            _register_decoder(spark)
            _sessions_with_decoder.add(spark)
    return files_df.withColumn(
        "bitmap", F.call_udf(_DECODER_UDF_NAME, "file_bytes")
    ).drop("file_bytes")


def list_xrays(spark: SparkSession, root: str) -> DataFrame:
    """Return ``image_path`` and ``n_bytes`` for every X-ray under ``root``."""
    return scan_file_manifest(spark, root, XRAY_SUFFIX).withColumnRenamed(
        "path", "image_path"
    )


def scan_images(spark: SparkSession, root: str) -> DataFrame:
    """Return ``image_path`` and ``bitmap`` for every X-ray under ``root``."""
    paths_df = list_xrays(spark, root).select("image_path")
    return decode_files(load_files(paths_df, "image_path", root))
