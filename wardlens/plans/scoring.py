"""Jobs that score patients with the saved networks and align the scores for fusion."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.clinical import BASE_MODELS, LABELS
from wardlens.models.inference import OnnxModel
from wardlens.models.sequence import embed_series, recurrent_network, score_series
from wardlens.models.static import score_static
from wardlens.models.tensors import load_tensors
from wardlens.operators.cohort import join_demographics, join_first_conditions
from wardlens.operators.columns import array_to_columns
from wardlens.operators.groups import distinct_keys, pool_sequence
from wardlens.operators.joins import raise_if_missing_members
from wardlens.operators.labels import explode_by_label
from wardlens.operators.ordering import assign_index
from wardlens.operators.scores import (
    align_model_scores,
    filter_final_scores,
    filter_fully_scored,
    pivot_scores,
    find_incomplete_patients,
    union_model_scores,
    score_readiness,
)
from wardlens.plans.cohort import build_cohort
from wardlens.plans.images import score_images
from wardlens.plans.inputs import (
    load_base_scores,
    load_flagged_admissions,
    load_icu_xrays,
)
from wardlens.plans.series import build_cohort_series
from wardlens.session import materialize, run_concurrently
from wardlens.sources.delivery import Delivery
from wardlens.sources.filesystem import read_bytes
from wardlens.sources.outputs import Outputs


def _unpivot_scores(scores: DataFrame) -> DataFrame:
    return explode_by_label(scores, ["subject_id"], score=F.array(*LABELS))


def score_static_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each candidate with the saved static network. Missing features yield null scores.

    Writes ``static_scores``.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "static-scores")
    patients = join_demographics(
        distinct_keys(load_icu_xrays(source)), source["patients"]
    )
    patients = join_first_conditions(patients, load_flagged_admissions(source))
    scores = score_static(patients, load_tensors(source["saved_models"], "static"))
    return _unpivot_scores(outputs.table("static_scores", scores))


def _resolve_series_features(source: Delivery, features: DataFrame | None) -> DataFrame:
    return build_cohort_series(source)[0] if features is None else features


def embed_sequences(
    spark: SparkSession, data_dir: str, features: DataFrame | None = None
) -> DataFrame:
    """Compute a pooled embedding of each patient's series with the saved recurrent network."""
    source = Delivery(spark, data_dir)
    tensors = load_tensors(source["saved_models"], "sequence")
    return embed_series(_resolve_series_features(source, features), tensors)


def score_sequence_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: DataFrame | None = None,
    onnx_file: str | None = None,
) -> DataFrame:
    """Score each patient with the saved recurrent network and write ``sequence_scores``.

    ``onnx_file`` is the path to an alternative model that maps a 24 x 8 series to four logits.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "sequence-scores")
    if onnx_file is None:
        network = recurrent_network(load_tensors(source["saved_models"], "sequence"))
    else:
        network = OnnxModel(spark, read_bytes(spark, onnx_file))
    scores = score_series(_resolve_series_features(source, features), network)
    return _unpivot_scores(outputs.table("sequence_scores", scores))


def pool_image_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum of each patient's image-level scores."""
    scores = filter_final_scores(Delivery(spark, data_dir)["model_scores"])
    image_scores = scores.filter(F.col("model_name") == "image")
    pooled = pool_sequence(image_scores, "subject_id", F.array(*LABELS), len(LABELS))
    output_cols = [
        f"{statistic}_{label}" for statistic in ("mean", "max") for label in LABELS
    ]
    return array_to_columns(
        pooled.withColumnRenamed("n_vectors", "n_images"), "pooled", output_cols
    )


def _with_row_index(cohort: DataFrame) -> DataFrame:
    """Return cohort members with ``row_idx``, assigned in ``subject_id`` order if absent."""
    if "row_idx" in cohort.columns:
        return cohort.select("row_idx", "subject_id").dropna()
    return assign_index(distinct_keys(cohort), ["subject_id"])


def align_scores(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    scores_dir: str | None = None,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Align each model's scores to the cohort's row order and flag missing scores.

    The cohort defaults to all ICU patients ordered by ID, and the scores to those in the delivery.
    With ``strict``, raises if any cohort member is missing a model's scores.
    """
    source = Delivery(spark, data_dir)
    indexed_cohort = _with_row_index(source["stays"] if cohort is None else cohort)
    aligned = align_model_scores(
        load_base_scores(source, scores_dir), indexed_cohort, strict
    )
    return aligned.select("row_idx", "model_name", "subject_id", *LABELS, "complete")


def check_cohort_scores(
    spark: SparkSession,
    data_dir: str,
    cohort_path: str | None = None,
    sequence_path: str | None = None,
    static_path: str | None = None,
    image_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report each model's cohort coverage before fusion, and any scored patients outside it.

    The paths point to the cohort job's ``subject_ids`` and the tables written by the scoring or
    training jobs. If a path is omitted, its table is first generated from the delivery using the
    saved networks. With ``strict``, raises an error identifying members with incomplete scores.
    """
    outputs = Outputs(spark, None, "score-check")

    def read_or_build(path: str | None, job: Callable, table_name: str) -> DataFrame:
        if path is None:
            job(spark, data_dir, outputs.folder)
        return spark.read.parquet(path or outputs.path(table_name))

    cohort, *score_dfs = run_concurrently(
        spark,
        partial(read_or_build, cohort_path, build_cohort, "subject_ids"),
        partial(
            read_or_build, sequence_path, score_sequence_network, "sequence_scores"
        ),
        partial(read_or_build, static_path, score_static_network, "static_scores"),
        partial(read_or_build, image_path, score_images, "image_scores"),
    )
    readiness = score_readiness(
        union_model_scores(dict(zip(BASE_MODELS, score_dfs))), _with_row_index(cohort)
    )
    if strict:
        raise_if_missing_members(
            readiness.filter("status = 'incomplete'"), "complete scores"
        )
    return readiness


def stack_and_report(scores: DataFrame, outputs: Outputs) -> DataFrame:
    """Pivot model scores to one row per patient, and report and drop incomplete patients."""
    pivoted = materialize(pivot_scores(scores))
    outputs.report("patients_left_out", find_incomplete_patients(pivoted))
    return filter_fully_scored(pivoted)


def stack_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fusion model's twelve inputs for each patient scored by all three base models."""
    scores = filter_final_scores(Delivery(spark, data_dir)["model_scores"])
    return stack_and_report(scores, Outputs(spark, output_dir, "stacking"))
