"""Jobs that publish a serving table with one record per patient and run lookups against it.

The store is bucketed and sorted by patient, so a single-patient lookup reads only one file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.clinical import FUSION_INPUTS, LABELS
from wardlens.functions.arrays import columns_to_array
from wardlens.operators.features import FEATURE_COLUMNS, assemble_feature_table
from wardlens.operators.groups import distinct_keys
from wardlens.operators.joins import lookup_in_store
from wardlens.operators.labels import aggregate_patient_labels
from wardlens.operators.scores import stack_scores
from wardlens.plans.inputs import load_base_scores, load_labelled_xrays
from wardlens.plans.series import build_cohort_series
from wardlens.session import materialize
from wardlens.sources.delivery import Delivery
from wardlens.sources.outputs import Outputs
from wardlens.sources.snapshots import BucketedTable

# Targets a file size of about 100 MB per full bucket.
PATIENTS_PER_BUCKET = 100_000
MIN_BUCKETS = 32


def publish_patient_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    features: DataFrame | None = None,
    scores_dir: str | None = None,
) -> DataFrame:
    """Publish every patient's labels, X-ray path, features, series and fusion inputs for lookups.

    ``features`` is a saved feature table; by default it is built from all candidates.
    ``fusion_inputs`` is null for patients missing a base model score. Publishing is atomic: lookups
    use the previous snapshot until the new one is complete, and only the new one afterwards.
    """
    source = Delivery(spark, data_dir)
    cohort = features
    if features is None:
        xrays = materialize(load_labelled_xrays(source))
        cohort = materialize(distinct_keys(xrays))
        series, _ = build_cohort_series(source, cohort=cohort)
        features = assemble_feature_table(
            cohort, aggregate_patient_labels(xrays), series, xrays
        )
    records = features.select(
        *("subject_id", *LABELS, "image_path"),
        columns_to_array(FEATURE_COLUMNS).alias("features"),
        F.col("series").cast("array<array<float>>"),
    )
    fusion_inputs = columns_to_array(FUSION_INPUTS).alias("fusion_inputs")
    scores = stack_scores(load_base_scores(source, scores_dir)).select(
        "subject_id", fusion_inputs
    )
    n_buckets = max(cohort.count() // PATIENTS_PER_BUCKET, MIN_BUCKETS)
    store = BucketedTable(spark, str(store_dir), "subject_id", n_buckets)
    return store.publish(records.join(scores, "subject_id", "left"))


def open_patient_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Open the latest published snapshot. Applications should reuse it across requests."""
    return BucketedTable(spark, str(store_dir), "subject_id").read()


def lookup_patients(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    subject_id: int | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Look up ``subject_id``, or each patient in ``requests``, in the patient store.

    If neither is given, all patients with a stay are looked up. Patients missing from the store
    have ``found`` set to false and null record fields. Given ``store_dir`` and a request, only the
    store is read. Without ``store_dir``, a store is first published from the delivery.
    """
    if store_dir is None:
        store_dir = Outputs(spark, None, "patient-store").folder
        publish_patient_store(spark, data_dir, store_dir)
    if subject_id is None and requests is None:
        requests = Delivery(spark, data_dir).read("stays", ["subject_id"])
    store = open_patient_store(spark, store_dir)
    return lookup_in_store(requests if subject_id is None else subject_id, store)
