"""Serving jobs that chain scoring, fusion and explanation into application-facing outputs."""

from collections.abc import Callable
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.clinical import BASE_MODELS, LOG_ITEMS, SERIES_LOGS
from wardlens.models.image import patient_image_scores, score_bitmaps
from wardlens.models.sequence import (
    recurrent_network,
    score_sequence_model,
    score_series,
)
from wardlens.models.static import score_static
from wardlens.models.tensors import load_tensors
from wardlens.operators.cohort import (
    curate_images,
    first_curated_path,
    join_demographics,
    join_first_conditions,
)
from wardlens.operators.features import build_series
from wardlens.operators.groups import distinct_keys
from wardlens.operators.series import ChannelScale
from wardlens.plans.features import patient_cards
from wardlens.plans.fusion import serve_predictions, top_risk_drivers
from wardlens.plans.inputs import (
    load_event_logs,
    load_flagged_admissions,
    load_icu_xrays,
)
from wardlens.plans.series import load_scales
from wardlens.session import materialize, run_concurrently
from wardlens.sources.delivery import Delivery
from wardlens.sources.outputs import Outputs

Scorer = Callable[[DataFrame], DataFrame]


class _BaseModels(NamedTuple):
    """Scorers for the three base models, plus the sequence model's normalisation statistics."""

    scales: list[ChannelScale]
    sequence: Scorer
    static: Scorer
    image: Scorer


def _load_delivery_models(source: Delivery) -> _BaseModels:
    sequence, static, image = (
        load_tensors(source["saved_models"], name) for name in BASE_MODELS
    )
    scales_df = source["series_scales"].filter(F.col("series_name").isin(*SERIES_LOGS))
    stats_by_series = {name: stats for name, *stats in scales_df.take(len(SERIES_LOGS))}
    if missing := [name for name in SERIES_LOGS if name not in stats_by_series]:
        raise ValueError(f"series_scales lacks the statistics of {', '.join(missing)}.")
    channel_stats = [
        stats_by_series[name]
        for name, log in SERIES_LOGS.items()
        for _ in LOG_ITEMS[log]
    ]
    return _BaseModels(
        [ChannelScale(channel, *stats) for channel, stats in enumerate(channel_stats)],
        partial(score_series, network=recurrent_network(sequence)),
        partial(score_static, tensors=static),
        partial(score_bitmaps, tensors=image),
    )


def _load_trained_models(spark: SparkSession, run_dir: str) -> _BaseModels:
    sequence, static, image = (
        load_tensors(spark.read.parquet(f"{run_dir}/{name}_model"), name)
        for name in BASE_MODELS
    )
    series_scales = [
        sorted(load_scales(spark, f"{run_dir}/{name}_scales")) for name in SERIES_LOGS
    ]
    return _BaseModels(
        [
            scale._replace(channel=index)
            for index, scale in enumerate(chain(*series_scales))
        ],
        partial(score_sequence_model, tensors=sequence),
        partial(score_static, tensors=static, impute=True),
        partial(score_bitmaps, tensors=image),
    )


def predict_with_saved_networks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Run end-to-end inference on events, patient records and curated X-rays with saved models.

    Models and normalisation statistics come from the delivery's ``saved_models`` and
    ``series_scales``, or from the output of ``raw_files_to_predictions`` in ``run_dir``. Nothing is
    fitted, so a patient's prediction is independent of the other patients in the delivery.
    Returns fused predictions, omitting candidates that any of the three base models cannot score.
    Writes each model's scores.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "inference")
    models = (
        _load_delivery_models(source)
        if run_dir is None
        else _load_trained_models(spark, run_dir)
    )
    xrays = materialize(load_icu_xrays(source))

    def write_sequence_scores() -> DataFrame:
        grid, _ = build_series(
            load_event_logs(source), source["stays"], xrays, scales=models.scales
        )
        return outputs.table("sequence_scores", models.sequence(grid))

    def write_static_scores() -> DataFrame:
        patients = join_demographics(distinct_keys(xrays), source["patients"])
        patients = join_first_conditions(patients, load_flagged_admissions(source))
        return outputs.table("static_scores", models.static(patients))

    def write_image_scores() -> DataFrame:
        bitmaps = source.with_bitmaps(
            curate_images(xrays).select("subject_id", "image_path")
        )
        return outputs.table(
            "image_scores", patient_image_scores(models.image(bitmaps))
        )

    run_concurrently(
        spark, write_sequence_scores, write_static_scores, write_image_scores
    )
    return serve_predictions(
        spark, data_dir, run_dir and f"{run_dir}/fusion_model", outputs.folder
    )


def build_patient_reports(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    scores_dir: str | None = None,
    features: DataFrame | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Build one denormalised report record per candidate, for UI lookups by patient.

    Each record holds the patient card, the X-ray's ``image_path`` and a ``findings`` array. This
    lists each label with its probability, threshold, decision, ground truth and ``risk_drivers``
    (log-odds contributions, strongest first). ``findings`` is null if any model's scores are missing.
    """
    cards, predictions, drivers = run_concurrently(
        spark,
        partial(patient_cards, spark, data_dir, features, requests),
        partial(serve_predictions, spark, data_dir, model_dir, scores_dir, requests),
        partial(top_risk_drivers, spark, data_dir, model_dir, scores_dir, requests),
    )
    if features is None:
        features = first_curated_path(load_icu_xrays(Delivery(spark, data_dir)))
    cards = cards.join(features.select("subject_id", "image_path"), "subject_id")

    join_keys = ["subject_id", "label"]
    driver_struct = F.struct(
        "driver_rank", F.struct("input_name", "contribution").alias("shown")
    )
    ranked_drivers = drivers.groupBy(join_keys).agg(
        F.sort_array(F.collect_list(driver_struct))["shown"].alias("ranked")
    )
    risk_drivers = F.coalesce("ranked", F.array()).alias("risk_drivers")
    finding_struct = F.struct(
        "label", "probability", "threshold", "decision", "y", risk_drivers
    )
    sorted_findings = F.sort_array(F.collect_list(finding_struct))
    by_patient = predictions.join(ranked_drivers, join_keys, "left").groupBy(
        "subject_id"
    )
    return cards.join(
        by_patient.agg(sorted_findings.alias("findings")), "subject_id", "left"
    )
