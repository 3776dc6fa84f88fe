"""Jobs that build the patient feature table and derive summaries and extracts from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.clinical import LABELS, SEED, SERIES_LOGS
from wardlens.operators.columns import array_to_columns
from wardlens.operators.features import (
    FEATURE_COLUMNS,
    build_display_cards,
    assemble_feature_table,
)
from wardlens.operators.groups import distinct_keys
from wardlens.operators.labels import aggregate_patient_labels
from wardlens.operators.ordering import assign_index
from wardlens.operators.series import concat_channels, add_summary_features
from wardlens.plans.inputs import load_labelled_xrays
from wardlens.plans.sampling import select_random_patients
from wardlens.plans.series import build_cohort_series
from wardlens.session import materialize, run_concurrently
from wardlens.sources.delivery import Delivery
from wardlens.sources.files import export_files, scan_file_manifest
from wardlens.sources.filesystem import exists
from wardlens.sources.outputs import Outputs
from wardlens.sources.parquet import scan_tensor, write_tensor


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: DataFrame | None = None,
    images: DataFrame | None = None,
    series_dir: str | None = None,
) -> DataFrame:
    """Build one row per cohort patient with labels, one X-ray path and 32 summary features.

    ``feat_0`` to ``feat_7`` are the means of the eight normalised channels, followed by their
    standard deviations, minima and maxima. The ``features`` output table also has the full series.

    ``cohort`` defaults to all candidates and the curated ``images`` to their X-rays. If
    ``series_dir`` is set, ``vitals`` and ``labs`` are loaded from it and the logs are not read.
    """
    source = Delivery(spark, data_dir)
    xrays = materialize(load_labelled_xrays(source))
    cohort_ids = distinct_keys(xrays if cohort is None else cohort)
    if series_dir is None:
        series, _ = build_cohort_series(source, cohort=cohort_ids)
    else:
        vitals, labs = (
            scan_tensor(spark, f"{series_dir}/{name}", columns=["series", "padding"])
            for name in SERIES_LOGS
        )
        series = concat_channels(vitals, labs)
    curated_images = xrays if images is None else images
    feature_table = assemble_feature_table(
        cohort_ids, aggregate_patient_labels(xrays), series, curated_images
    )
    return (
        Outputs(spark, output_dir, "features")
        .table("features", feature_table)
        .drop("series", "padding")
    )


def patient_cards(
    spark: SparkSession,
    data_dir: str,
    features: DataFrame | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Build a display card per patient with eight channel means and overall series statistics.

    ``requests`` selects the patients (default: all). Normalisation always uses all patients.
    """
    if features is None:
        series, _ = build_cohort_series(Delivery(spark, data_dir))
        features = array_to_columns(
            add_summary_features(series), "features", FEATURE_COLUMNS
        )
    return build_display_cards(features, requests)


def build_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: DataFrame | None = None,
    n: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Export a self-contained demo bundle of randomly sampled patients (100 by default).

    The bundle contains ``extract.csv``, ``series`` and ``images/<patient_id>.jpg``. A sampled
    patient whose image is missing is omitted from all three, leaving a gap in ``patient_id``.
    Fails if the output directory contains X-rays that the new bundle would not overwrite.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "extract")

    def sample_patients(df: DataFrame) -> DataFrame:
        indexed_patients = assign_index(
            distinct_keys(df), ["subject_id"], "original_idx"
        )
        return select_random_patients(indexed_patients, n, seed).withColumnRenamed(
            "sample_idx", "patient_id"
        )

    if features is None:
        xrays = materialize(load_labelled_xrays(source))
        sample, (series, _) = run_concurrently(
            spark,
            lambda: sample_patients(xrays),
            lambda: build_cohort_series(source, cohort=xrays),
        )
        sampled_features = assemble_feature_table(
            sample, aggregate_patient_labels(xrays), series, xrays
        )
    else:
        sampled_features = sample_patients(features).join(features, "subject_id")
    return write_extract(materialize(sampled_features), source, outputs)


def _check_no_stale_images(outputs: Outputs, files: DataFrame) -> None:
    """Raise if leftover images from an earlier bundle would leak into the new one."""
    images_dir = outputs.path("images")
    if exists(outputs.spark, images_dir):
        existing_files = scan_file_manifest(outputs.spark, images_dir)
        existing_files = existing_files.select(
            F.concat(F.lit("images/"), "path").alias("image_path")
        )
        if not existing_files.join(files, "image_path", "left_anti").isEmpty():
            raise FileExistsError(
                f"{images_dir} holds other X-rays. Choose a new output folder."
            )


def write_extract(
    sampled_features: DataFrame, source: Delivery, outputs: Outputs
) -> DataFrame:
    """Write the extract bundle from feature rows with ``patient_id`` and ``original_idx``."""
    files = source.with_bytes(sampled_features.select("patient_id", "image_path"))
    files = files.withColumn(
        "image_path", F.format_string("images/%d.jpg", "patient_id")
    )
    _check_no_stale_images(outputs, files)
    exported_files = export_files(files, "image_path", outputs.folder)

    bundle_rows = sampled_features.withColumnRenamed("image_path", "source_path").join(
        exported_files, "patient_id"
    )
    metadata_columns = [
        "patient_id",
        "original_idx",
        "subject_id",
        "source_path",
        "image_path",
        "n_bytes",
    ]
    csv_rows = bundle_rows.select(*metadata_columns, *LABELS, *FEATURE_COLUMNS)
    run_concurrently(
        outputs.spark,
        lambda: outputs.csv("extract", csv_rows),
        lambda: write_tensor(bundle_rows, outputs.path("series"), ["patient_id"]),
    )
    return csv_rows
