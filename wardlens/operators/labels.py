"""Clean, aggregate and join study- and patient-level labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.clinical import LABELS
from wardlens.functions.encoding import any_positive, encode_indicator
from wardlens.functions.numbers import positive_class_weight
from wardlens.operators.columns import fill_missing
from wardlens.operators.joins import lookup_join


def clean_labels(df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Binarise labels: only an exact 1 is positive. Uncertain and unmentioned findings become 0."""
    return df.withColumns(
        {label: encode_indicator(F.col(label), 1) for label in labels}
    )


def aggregate_patient_labels(
    df: DataFrame, *extra_aggs: Column, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Aggregate labels and ``extra_aggs`` per patient. A label is 1 if any of their rows has it."""
    label_aggs = [F.max(label).alias(label) for label in labels]
    return clean_labels(df, labels).groupBy("subject_id").agg(*label_aggs, *extra_aggs)


def join_labels(images: DataFrame, study_labels: DataFrame) -> DataFrame:
    """Join study labels onto images. Labels default to 0 for studies without a report."""
    join_keys = ["subject_id", "study_id"]
    positive_studies = clean_labels(
        study_labels.filter(any_positive()).select(*join_keys, *LABELS)
    )
    return fill_missing(
        lookup_join(images, positive_studies, join_keys, "left"), LABELS
    )


def join_ground_truth(df: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``truth``, the patient's labels in ``LABELS`` order, from study- or patient-level labels.

    Only patients with a positive label are joined; all others default to zeros.
    """
    positive_patients = aggregate_patient_labels(labelled.filter(any_positive()))
    ground_truth = positive_patients.select(
        "subject_id", F.array(*LABELS).alias("truth")
    )
    joined = lookup_join(df, ground_truth, ["subject_id"], "left")
    return joined.withColumn("truth", F.coalesce("truth", F.lit([0] * len(LABELS))))


def explode_by_label(
    df: DataFrame, id_columns: Sequence[str], **vectors: Column
) -> DataFrame:
    """Explode vectors in ``LABELS`` order into one row per ``label`` and one column per vector."""
    label_structs = [
        F.struct(
            F.lit(label).alias("label"),
            *[vector[i].alias(name) for name, vector in vectors.items()],
        )
        for i, label in enumerate(LABELS)
    ]
    return df.select(*id_columns, F.inline(F.array(*label_structs)))


def compute_class_weights(train_df: DataFrame) -> DataFrame:
    """Return each label's positive and negative counts and the ``pos_weight`` that balances them."""
    positive_counts = [F.count_if(F.col(label).eqNullSafe(1)) for label in LABELS]
    counts = train_df.agg(
        F.count("*").alias("n_rows"), F.array(*positive_counts).alias("positives")
    )
    return (
        explode_by_label(counts, ["n_rows"], n_positive=F.col("positives"))
        .withColumn("n_negative", F.col("n_rows") - F.col("n_positive"))
        .withColumn(
            "pos_weight",
            positive_class_weight(F.col("n_positive"), F.col("n_negative")),
        )
        .drop("n_rows")
    )
