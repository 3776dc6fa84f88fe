"""Build the image table and the patient cohort from X-ray files and hospital records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.clinical import CONDITIONS, SEED, STUDIES_PER_PATIENT
from wardlens.functions.encoding import any_positive, encode_indicator
from wardlens.functions.paths import file_id
from wardlens.operators.columns import union_all
from wardlens.operators.groups import limit_per_group, dedup_by_key, distinct_keys
from wardlens.operators.joins import lookup_join, restrict_to_cohort
from wardlens.operators.labels import aggregate_patient_labels
from wardlens.operators.sampling import balance_classes, shuffle_rows


def join_metadata(xrays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add ``dicom_id``, subject and study to X-ray files, dropping files without metadata."""
    with_id = xrays.withColumn("dicom_id", file_id(F.col("image_path")))
    return lookup_join(
        with_id, metadata.select("dicom_id", "subject_id", "study_id"), ["dicom_id"]
    )


def reconcile_files(xrays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Report whether each ``dicom_id`` has files, metadata or both."""
    files = xrays.groupBy(file_id(F.col("image_path")).alias("dicom_id")).agg(
        F.count("*").alias("n_files"),
        F.min(F.struct("seq", "image_path")).alias("first"),
    )
    status = (
        F.when(F.col("n_files").isNull(), "no_file")
        .when(F.col("subject_id").isNull(), "no_metadata")
        .otherwise("matched")
    )
    return files.join(metadata, "dicom_id", "full").select(
        "dicom_id",
        status.alias("status"),
        F.coalesce("n_files", F.lit(0)).alias("n_files"),
        F.col("first.image_path").alias("first_path"),
        "subject_id",
        "study_id",
    )


def encode_demographics(patients: DataFrame) -> DataFrame:
    """Encode ``gender`` as 1 for exactly 'M', else 0; rename ``anchor_age`` (years) to ``age``."""
    is_male = encode_indicator(F.col("gender"), "M")
    return patients.withColumn("gender", is_male).withColumnRenamed("anchor_age", "age")


def join_demographics(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``gender`` and ``age``. Both are null for subjects missing from ``patients``."""
    return lookup_join(df, encode_demographics(patients), ["subject_id"], "left")


def join_admissions(
    images: DataFrame, admissions: DataFrame, patients: DataFrame, block_size: int = 64
) -> DataFrame:
    """Left join images to admissions by patient, giving one row per image and admission.

    ``patients`` must have one row per patient. It filters the images and adds its columns to them.

    Spark sizes tasks by their input and cannot anticipate this join's fan-out. Patients with many
    admissions are therefore salted into blocks, each of which is joined to the images separately.
    The block count is attached to the patient row, which avoids an extra join on the images.
    """
    n_admissions = F.col("n_admissions")
    n_blocks = F.coalesce("_blocks", F.lit(1))
    hot_keys = _admission_counts(admissions).filter(n_admissions > block_size)
    hot_keys = hot_keys.select(
        "subject_id", F.ceil(n_admissions / block_size).alias("_blocks")
    )

    replicated = lookup_join(
        images, patients.join(hot_keys, "subject_id", "left"), ["subject_id"]
    )
    replicated = replicated.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    salted = lookup_join(admissions.drop("seq"), hot_keys, ["subject_id"], "left")
    salted = salted.withColumn("_block", F.pmod(F.xxhash64("hadm_id"), n_blocks))
    joined = lookup_join(
        replicated, salted.drop("_blocks"), ["subject_id", "_block"], "left"
    )
    is_empty_block = F.col("_blocks").isNotNull() & F.col("hadm_id").isNull()
    return joined.filter(~is_empty_block).drop("_block", "_blocks")


def join_first_conditions(df: DataFrame, admissions: DataFrame) -> DataFrame:
    """Add the condition flags from each patient's first admission, or null if there is none."""
    first_admissions = dedup_by_key(admissions, ["subject_id"], ["seq", "hadm_id"])
    return df.join(
        first_admissions.select("subject_id", *CONDITIONS), "subject_id", "left"
    )


def assemble_entities(
    images: DataFrame, patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Build one row per patient in the labelled images, with labels, demographics and conditions.

    Each input is reduced to patient level first, which avoids an image-by-admission fan-out.
    """
    enriched = aggregate_patient_labels(images).join(
        encode_demographics(patients), "subject_id", "left"
    )
    return join_first_conditions(enriched, admissions)


def collect_paths(images: DataFrame, order_by: str = "seq") -> DataFrame:
    """Collect each patient's paths into an ordered ``image_paths`` array, keeping duplicates.

    The array grows with the patient's row count. It is meant for exports; no other job reads it.
    """
    sorted_rows = F.sort_array(F.collect_list(F.struct(order_by, "image_path")))
    return images.groupBy("subject_id").agg(
        sorted_rows["image_path"].alias("image_paths")
    )


def repeat_per_admission(path_lists: DataFrame, admissions: DataFrame) -> DataFrame:
    """Repeat each path per admission to match the image table, without shuffling the duplicates."""
    with_counts = path_lists.join(_admission_counts(admissions), "subject_id", "left")
    n_repeats = _repeat_count().cast("int")
    repeated = F.flatten(
        F.transform("image_paths", lambda path: F.array_repeat(path, n_repeats))
    )
    return with_counts.select("subject_id", repeated.alias("image_paths"))


def _admission_counts(admissions: DataFrame) -> DataFrame:
    return admissions.groupBy("subject_id").agg(F.count("*").alias("n_admissions"))


def _repeat_count() -> Column:
    return F.coalesce("n_admissions", F.lit(1))


def sample_balanced_cohort(candidates: DataFrame, seed: int = SEED) -> DataFrame:
    """Sample a class-balanced cohort and add each row's shuffled position as ``row_idx``."""
    balanced = balance_classes(candidates, any_positive(), seed=seed)
    return shuffle_rows(balanced.filter("kept").select(candidates.columns), seed=seed)


def _tiebreak_columns(images: DataFrame) -> list[str]:
    return [name for name in ("image_path", "hadm_id") if name in images.columns]


def one_per_study(images: DataFrame) -> DataFrame:
    """Deduplicate by study, keeping the row with the lowest path, then the lowest admission id."""
    return dedup_by_key(images, ["subject_id", "study_id"], _tiebreak_columns(images))


def select_first_studies(studies: DataFrame, n: int = STUDIES_PER_PATIENT) -> DataFrame:
    """Keep each patient's ``n`` studies with the lowest ids and add a 1-based ``study_rank``."""
    return limit_per_group(studies, ["subject_id"], ["study_id"], n, "study_rank")


def curate_images(
    images: DataFrame, cohort: DataFrame | None = None, n: int = STUDIES_PER_PATIENT
) -> DataFrame:
    """Select the cohort's images, keeping one per study and at most ``n`` per patient.

    The cap stops frequently imaged patients from dominating the image model's training data.
    """
    return select_first_studies(one_per_study(restrict_to_cohort(images, cohort)), n)


def first_curated_path(images: DataFrame) -> DataFrame:
    """Return the ``image_path`` that curation keeps for each patient's lowest study id."""
    first_path = F.min(F.struct("study_id", "image_path"))["image_path"]
    return images.groupBy("subject_id").agg(first_path.alias("image_path"))


def cohort_funnel(
    xrays: DataFrame, labelled: DataFrame, admissions: DataFrame, stays: DataFrame
) -> DataFrame:
    """Count the rows and patients left after each of the eight cohort selection stages.

    ``labelled`` contains the X-rays that have metadata, with their labels. Stage sizes are derived
    from per-patient counts, so the stages themselves are never built.
    """
    study_stats = labelled.groupBy("subject_id", "study_id").agg(
        F.count("*").alias("n_files"), F.max(any_positive()).alias("positive")
    )
    patient_stats = (
        study_stats.groupBy("subject_id")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.count("*").alias("n_studies"),
            F.max("positive").alias("positive"),
        )
        .join(_admission_counts(admissions), "subject_id", "left")
        .join(
            distinct_keys(stays).withColumn("has_stay", F.lit(True)),
            "subject_id",
            "left",
        )
    )

    def build_stage(
        stage_no: int, name: str, n_rows: Column, n_patients: Column
    ) -> Column:
        return F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.coalesce(n_rows, F.lit(0)).alias("n_rows"),
            n_patients.cast("bigint").alias("n_patients"),
        )

    has_stay = F.col("has_stay")
    n_studies = F.col("n_studies")
    n_joined_rows = F.col("n_files") * _repeat_count()
    n_capped = F.least(n_studies, F.lit(STUDIES_PER_PATIENT))
    n_total = F.count("*")
    n_icu = F.count_if(has_stay)
    n_positive = F.count_if(has_stay & F.col("positive"))
    n_balanced = n_positive + F.least(n_positive, n_icu - n_positive)
    file_stage = xrays.agg(
        F.array(build_stage(1, "files", n_total, F.lit(None))).alias("stages")
    )
    patient_stages = patient_stats.agg(
        F.array(
            build_stage(2, "with_metadata", F.sum("n_files"), n_total),
            build_stage(3, "with_admissions", F.sum(n_joined_rows), n_total),
            build_stage(
                4, "intensive_care", F.sum(F.when(has_stay, n_joined_rows)), n_icu
            ),
            build_stage(5, "one_per_study", F.sum(F.when(has_stay, n_studies)), n_icu),
            build_stage(6, "capped", F.sum(F.when(has_stay, n_capped)), n_icu),
            build_stage(7, "positive", n_positive, n_positive),
            build_stage(8, "balanced", n_balanced, n_balanced),
        ).alias("stages")
    )
    return union_all([file_stage, patient_stages]).select(F.inline("stages"))
