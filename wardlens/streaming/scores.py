"""Streaming jobs that update fused predictions and evaluation metrics from base model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models.fusion import FusionModel, score_fusion
from wardlens.operators.labels import aggregate_patient_labels
from wardlens.operators.metrics import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    confusion_counts,
    rate_columns,
)
from wardlens.operators.scores import (
    apply_thresholds,
    filter_final_scores,
    build_labelled_cases,
    stack_scores,
)
from wardlens.session import materialize
from wardlens.sources.delivery import Delivery
from wardlens.sources.outputs import Outputs
from wardlens.sources.updates import UpsertTable
from wardlens.streaming.feed import Feed

PREDICTIONS_SCHEMA = """
    subject_id bigint, label string, probability double, threshold double, decision int"""
COUNTS_SCHEMA = """
    model_name string, label string, tn bigint, fp bigint, fn bigint, tp bigint, f1 double"""


def stream_predictions(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None = None
) -> DataFrame:
    """Emit ``predictions`` once all three models have scored a patient, and upsert later changes.

    The state holds each patient's running sums, so the scores may arrive arbitrarily far apart.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "prediction-stream")
    keys = ["subject_id", "label"]
    table = UpsertTable(spark, outputs.path("predictions"), PREDICTIONS_SCHEMA, keys)
    model = FusionModel.from_table(source["saved_models"])

    def write_batch(batch_id: int, stacked_scores: DataFrame) -> None:
        scored = score_fusion(stacked_scores, model.forests).drop("log_odds")
        table.write(batch_id, apply_thresholds(scored, model.thresholds, "probability"))

    scores = filter_final_scores(feed.read(spark, "model_scores"))
    feed.run(stack_scores(scores, model.image_weight), outputs, write_batch)
    return table.read()


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running confusion matrix and F1 per model and label in ``confusion_counts``.

    The totals are small, so every micro-batch writes them in full and the next reads only that batch.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "confusion-stream")
    keys = ["model_name", "label"]
    table = UpsertTable(spark, outputs.path("confusion_counts"), COUNTS_SCHEMA, keys)
    patient_labels = materialize(aggregate_patient_labels(source["study_labels"]))
    count_columns = list(CONFUSION_CELLS)

    def write_batch(batch_id: int, scores: DataFrame) -> None:
        cases = build_labelled_cases(scores, patient_labels, ["model_name"])
        batch_counts = confusion_counts(
            apply_thresholds(cases, DEFAULT_THRESHOLD), keys
        )
        combined = (
            table.changed_by(batch_id - 1)
            .select(*keys, *count_columns)
            .unionByName(batch_counts)
        )
        totals = combined.groupBy(keys).agg(
            *[F.sum(column).alias(column) for column in count_columns]
        )
        table.write(batch_id, totals.withColumn("f1", rate_columns()["f1"]))

    feed.run(
        filter_final_scores(feed.read(spark, "model_scores")).drop("dicom_id"),
        outputs,
        write_batch,
    )
    return table.read()
