"""Streaming jobs that update the curated image set and patient image scores as X-rays arrive."""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from wardlens.clinical import LABELS, STUDIES_PER_PATIENT
from wardlens.functions.paths import is_xray
from wardlens.models.image import patient_image_scores, score_bitmaps
from wardlens.models.tensors import load_tensors
from wardlens.operators.cohort import join_metadata
from wardlens.operators.joins import restrict_to_cohort
from wardlens.session import materialize
from wardlens.sources.delivery import Delivery
from wardlens.sources.images import decode_files
from wardlens.sources.outputs import Outputs
from wardlens.sources.schemas import columns_ddl
from wardlens.sources.updates import UpsertTable
from wardlens.streaming.feed import Feed

_STUDIES_DDL = (
    "studies array<struct<study_id: bigint, image_path: string, dicom_id: string>>"
)
CURATED_SCHEMA = f"subject_id bigint, {_STUDIES_DDL}"
SCORES_SCHEMA = f"""
    subject_id bigint, n_images bigint, n_unreadable bigint, {columns_ddl(LABELS, "double")}"""


def _read_xray_stream(spark: SparkSession, feed: Feed, *columns: str) -> DataFrame:
    files = feed.read(spark, "image_files")
    return files.where(is_xray(F.col("image_path"))).select("image_path", *columns)


def _precurate_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate and cap each patient's studies within each batch to reduce the shuffle size."""
    for files in batches:
        sorted_files = files.sort_values(["study_id", "image_path"])
        studies = sorted_files.drop_duplicates(["subject_id", "study_id"])
        yield studies.groupby("subject_id").head(STUDIES_PER_PATIENT)


def _update_lowest_studies(
    key: tuple, arrived: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Track a patient's lowest study IDs, each with its lowest path, and emit them on change."""
    selected = previous = list(map(tuple, state.get[0])) if state.exists else []
    for files in arrived:
        candidates = [
            *selected,
            *zip(files.study_id.tolist(), files.image_path, files.dicom_id),
        ]
        by_study_id = {study[0]: study for study in sorted(candidates, reverse=True)}
        selected = sorted(by_study_id.values())[:STUDIES_PER_PATIENT]
    if selected != previous:
        state.update((selected,))
        yield pd.DataFrame({"subject_id": key, "studies": [selected]})


def stream_curated_images(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``curated_images`` with one image per study and up to five studies per ICU patient.

    A study evicted by a lower study ID can never qualify again, so the state holds only five per
    patient. They are stored as one array, so a single upsert covers inserts, updates and deletes.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "curation-stream")
    table = UpsertTable(
        spark, outputs.path("curated_images"), CURATED_SCHEMA, ["subject_id"]
    )
    metadata = materialize(
        restrict_to_cohort(source["image_metadata"], source["stays"])
    )

    def curate_images(files: DataFrame) -> DataFrame:
        by_patient = files.mapInPandas(_precurate_batches, files.schema).groupBy(
            "subject_id"
        )
        return by_patient.applyInPandasWithState(
            _update_lowest_studies, CURATED_SCHEMA, _STUDIES_DDL, "update", "NoTimeout"
        )

    joined = join_metadata(_read_xray_stream(spark, feed), metadata)
    feed.run_with_state(joined, curate_images, outputs, table.write)
    studies = table.read().select(
        "subject_id", F.posexplode("studies").alias("place", "kept")
    )
    rank = (F.col("place") + 1).alias("study_rank")
    return studies.select(
        "subject_id", "kept.study_id", rank, "kept.image_path", "kept.dicom_id"
    )


def stream_image_scores(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None = None
) -> DataFrame:
    """Score incoming X-rays with the saved model and upsert patient means into ``image_scores``.

    The state holds each patient's running sums. Per-file scores are stored in ``joined``, whose
    ``readable=false`` partition lists the unreadable files.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "image-stream")
    table = UpsertTable(
        spark, outputs.path("image_scores"), SCORES_SCHEMA, ["subject_id"]
    )
    bitmaps = decode_files(_read_xray_stream(spark, feed, "file_bytes"))
    scored = score_bitmaps(bitmaps, load_tensors(source["saved_models"], "image"))
    joined = join_metadata(scored, materialize(source["image_metadata"]))
    joined = joined.withColumn("readable", F.col(LABELS[0]).isNotNull())
    feed.run_with_state(
        joined, patient_image_scores, outputs, table.write, ["readable"]
    )
    return table.read()
