"""Content-addressed store that caches deep image features across runs.

Inference costs far more per image than reading and hashing the file, so features are keyed by the
file's SHA-256 and stored in a directory named after the network's SHA-256. Copied, moved or
redelivered files reuse cached features; a changed file or network triggers recomputation.
"""

from hashlib import sha256
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models.image import DeepBackbone
from wardlens.operators.images import Reduction, map_levels
from wardlens.operators.joins import lookup_join
from wardlens.plans.images import report_unreadable
from wardlens.plans.inputs import load_deep_backbone
from wardlens.session import ScratchScope, materialize
from wardlens.sources.delivery import Delivery
from wardlens.sources.outputs import Outputs
from wardlens.sources.updates import UpsertTable

# Unreadable images are stored with null features so that they are not retried.
_STORE_SCHEMA = "digest binary, features array<float>"


def _content_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("file_bytes", F.lit(b"")), 256)).alias("digest")


def _embed_new_files(
    source: Delivery,
    files: DataFrame,
    backbone: Reduction,
    store: UpsertTable,
    batch_size: int,
) -> None:
    """Embed one file per digest missing from the store and write the features in batches."""
    new_files = lookup_join(
        files, store.history().select("digest"), ["digest"], "left_anti"
    )
    unique_files = materialize(
        new_files.groupBy("digest").agg(F.min("image_path").alias("image_path"))
    )
    n_batches = ceil(unique_files.count() / batch_size)
    for batch_idx in range(n_batches):
        with ScratchScope():
            batch_files = unique_files.filter(
                F.pmod(F.xxhash64("digest"), n_batches) == batch_idx
            )
            images = source.with_bitmaps(
                batch_files, _content_digest().alias("decoded")
            )
            unchanged_images = images.filter("decoded = digest").select(
                "digest", "bitmap"
            )
            store.write(
                store.next_batch(), map_levels(unchanged_images, backbone, "features")
            )


def refresh_deep_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    onnx_file: str | None = None,
    batch_size: int = 2_000_000,
) -> DataFrame:
    """Incrementally refresh ``image_features``, embedding only images that are not yet cached.

    The outputs match those of ``extract_deep_features``: files removed from the delivery are also
    removed from the outputs. The result has one row per X-ray, with null ``features`` if it is
    unreadable. ``reused`` indicates whether an earlier run had already cached its content.

    New features are written to ``feature_store`` in batches of about ``batch_size`` images, so an
    interrupted run loses at most one batch. A file modified mid-run may fail the job but cannot
    corrupt the store. Concurrent runs must not share an output directory.
    """
    if batch_size < 1:
        raise ValueError("A batch must hold at least one image.")
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "deep-features")
    network_bytes = load_deep_backbone(source, onnx_file)
    store_dir = outputs.path(f"feature_store/{sha256(network_bytes).hexdigest()}")
    store = UpsertTable(spark, store_dir, _STORE_SCHEMA, ["digest"])

    file_changed_error = F.raise_error(
        F.format_string("%s changed during the run.", "image_path")
    )
    is_reused = F.coalesce(
        F.col("batch") < store.next_batch(), file_changed_error
    ).alias("reused")
    with ScratchScope() as scratch:
        files = materialize(source.measure_xrays(_content_digest()))
        _embed_new_files(
            source, files, DeepBackbone(spark, network_bytes), store, batch_size
        )
        files_with_features = lookup_join(files, store.history(), ["digest"], "left")
        image_features = scratch.keep(
            files_with_features.select("image_path", "features", is_reused)
        )
    outputs.table(
        "image_features", image_features.filter("features IS NOT NULL").drop("reused")
    )
    report_unreadable(outputs, image_features, F.col("features"))
    return image_features
