"""Jobs for sampling, dataset splitting, class weighting and feature scaling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.clinical import SEED, STATIC_FEATURES
from wardlens.functions.encoding import any_positive
from wardlens.operators import labels, sampling
from wardlens.operators.cohort import encode_demographics, join_first_conditions
from wardlens.operators.columns import union_all
from wardlens.operators.features import SCALING_SCHEMA, fit_scaling, standard_scale
from wardlens.operators.groups import distinct_keys
from wardlens.operators.joins import lookup_join
from wardlens.plans.inputs import load_flagged_admissions
from wardlens.session import materialize, run_concurrently, create_small_df
from wardlens.sources.delivery import Delivery
from wardlens.sources.outputs import Outputs

SAMPLE_SIZE = 100


def _load_patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.aggregate_patient_labels(Delivery(spark, data_dir)["study_labels"])


def _with_any_positive(patients: DataFrame) -> DataFrame:
    return patients.select("subject_id", any_positive().alias("any_positive"))


def select_random_patients(patients: DataFrame, n: int | None, seed: int) -> DataFrame:
    """Sample exactly ``n`` random patients, or up to ``SAMPLE_SIZE`` if ``n`` is None."""
    sample_size = SAMPLE_SIZE if n is None else n
    return sampling.sample_exact(
        patients, sample_size, seed=seed, allow_fewer=n is None
    )


def balance_classes(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Flag all positive patients and an equal-sized random sample of negatives as kept."""
    patients = _with_any_positive(_load_patient_labels(spark, data_dir))
    return sampling.balance_classes(patients, F.col("any_positive"), seed=seed)


def shuffle_patients(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each patient a position in a reproducible random order."""
    patients = Delivery(spark, data_dir).read("patients", ["subject_id"])
    return sampling.shuffle_rows(patients, seed=seed)


def sample_patients(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of patients. Raises if ``n`` exceeds their count."""
    return select_random_patients(Delivery(spark, data_dir)["patients"], n, seed)


def split_images(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Build two 80/20 splits of the images: one by image and one grouped by patient.

    Only the grouped split prevents patient leakage between the training and validation sets.
    """
    images = Delivery(spark, data_dir).read(
        "image_metadata", ["dicom_id", "subject_id"]
    )
    image_splits, patient_splits = run_concurrently(
        spark,
        partial(sampling.split_random, images, "dicom_id", seed=seed),
        partial(sampling.split_random, distinct_keys(images), "subject_id", seed=seed),
    )
    joined = lookup_join(
        image_splits.withColumnRenamed("split", "image_split"),
        patient_splits.withColumnRenamed("split", "patient_split"),
        ["subject_id"],
    )
    return joined.select("dicom_id", "subject_id", "image_split", "patient_split")


def split_stratified(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Build two 80/20 patient splits, one stratified by any finding and one by pneumonia."""
    patients = _load_patient_labels(spark, data_dir)
    strata = {
        "any_positive": any_positive().cast("int"),
        "pneumonia": F.col("pneumonia"),
    }

    def build_split(scheme: str) -> DataFrame:
        stratum = strata[scheme].alias("stratum")
        patient_strata = patients.select(
            F.lit(scheme).alias("scheme"), "subject_id", stratum
        )
        return sampling.split_stratified(patient_strata, F.col("stratum"), seed=seed)

    return union_all(
        run_concurrently(spark, *[partial(build_split, scheme) for scheme in strata])
    )


def split_three_way(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the patients 70/15/15, stratified so that all splits have the same positive rate."""
    patients = _with_any_positive(_load_patient_labels(spark, data_dir))
    return sampling.split_three_way(patients, F.col("any_positive"), seed=seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's positive class weight at study level and at patient level."""
    studies = Delivery(spark, data_dir)["study_labels"]
    labels_by_unit = {
        "study": studies,
        "patient": labels.aggregate_patient_labels(studies),
    }
    return union_all(
        labels.compute_class_weights(labels_df).select(F.lit(unit).alias("unit"), "*")
        for unit, labels_df in labels_by_unit.items()
    )


def scale_static_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise all patients' static features using statistics fitted on patients with a stay.

    Writes the fitted means and standard deviations to ``scaling``.
    """
    source = Delivery(spark, data_dir)
    train_ids = distinct_keys(source["stays"]).withColumn("is_train", F.lit(True))
    patients = materialize(
        join_first_conditions(
            encode_demographics(source["patients"]), load_flagged_admissions(source)
        )
        .join(train_ids, "subject_id", "left")
        .fillna({"is_train": False})
        .select("subject_id", "is_train", *STATIC_FEATURES)
    )
    scaling_params = fit_scaling(patients.filter("is_train"), STATIC_FEATURES)
    outputs = Outputs(spark, output_dir, "static-scaling")
    outputs.table("scaling", create_small_df(spark, scaling_params, SCALING_SCHEMA))
    return standard_scale(patients, scaling_params)
