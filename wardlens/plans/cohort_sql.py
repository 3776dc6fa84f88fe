"""DuckDB SQL reference queries that define the expected output of the cohort jobs."""

from wardlens.clinical import CONDITION_PATTERNS, CONDITIONS
from wardlens.plans.sql_text import render_each

ANY_FINDING = f"({render_each('{0} IS NOT DISTINCT FROM 1', separator=' OR ')})"

XRAY_FILES = """
SELECT *, regexp_extract(image_path, '[^/]*$') AS base_name,
       replace(base_name, '.jpg', '') AS dicom_id
FROM image_files WHERE ends_with(image_path, '.jpg')
"""

XRAYS_WITH_METADATA = (
    f"SELECT * FROM ({XRAY_FILES}) JOIN image_metadata USING (dicom_id)"
)

LABELLED_XRAYS = f"""
SELECT image_path, seq, dicom_id, subject_id, study_id,
       {render_each("({0} IS NOT DISTINCT FROM 1)::INT AS {0}")}
FROM ({XRAYS_WITH_METADATA}) LEFT JOIN study_labels USING (subject_id, study_id)
WHERE subject_id IN (SELECT subject_id FROM stays)
"""

CANDIDATE_LABELS = f"""
SELECT subject_id, {render_each("max({0}) AS {0}")} FROM ({LABELLED_XRAYS}) GROUP BY subject_id
"""

CONDITION_CODE_SETS = f"""
SELECT *, count(*) OVER (PARTITION BY condition_name) AS n_codes
FROM (
    SELECT DISTINCT condition_name, icd_code
    FROM code_dictionary
    JOIN (VALUES {render_each("{0}", CONDITION_PATTERNS.items())}) AS conditions(condition_name, pattern)
      ON regexp_matches(
          translate(long_title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          pattern)
)
"""

ADMISSION_CONDITIONS = f"""
SELECT hadm_id, subject_id, hospital_expire_flag AS mortality_flag,
       {render_each("max(condition_name IS NOT DISTINCT FROM '{0}')::INT AS {0}", CONDITIONS)}
FROM admissions
LEFT JOIN diagnoses USING (subject_id, hadm_id)
LEFT JOIN ({CONDITION_CODE_SETS}) USING (icd_code)
GROUP BY ALL
"""

FIRST_CONDITIONS = f"""
SELECT subject_id, {render_each("{0}", CONDITIONS)}
FROM ({ADMISSION_CONDITIONS}) JOIN admissions USING (subject_id, hadm_id)
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY seq) = 1
"""

DEMOGRAPHICS = """
SELECT subject_id, (gender IS NOT DISTINCT FROM 'M')::INT AS gender, anchor_age AS age
FROM patients
"""

ENCODED_DEMOGRAPHICS = """
SELECT subject_id, (gender IS NOT DISTINCT FROM 'M')::INT AS gender,
       CASE patients.gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 END AS gender_code,
       anchor_age::FLOAT AS age
FROM patients
"""

IMAGE_TABLE = f"""
SELECT image_path, dicom_id, subject_id, study_id, gender, age, hadm_id, mortality_flag,
       {render_each("{0}", CONDITIONS)}, {render_each("{0}")}
FROM ({LABELLED_XRAYS})
LEFT JOIN ({DEMOGRAPHICS}) USING (subject_id)
LEFT JOIN ({ADMISSION_CONDITIONS}) USING (subject_id)
"""

COHORT_CANDIDATES = f"""
SELECT * FROM (
    SELECT subject_id, {render_each("max({0}) AS {0}")}, list(image_path ORDER BY seq) AS image_paths,
           gender, age
    FROM ({IMAGE_TABLE}) JOIN image_files USING (image_path)
    GROUP BY ALL
)
LEFT JOIN ({FIRST_CONDITIONS}) USING (subject_id)
"""

CURATED_IMAGES = f"""
SELECT subject_id, study_id,
       (dense_rank() OVER (PARTITION BY subject_id ORDER BY study_id))::INT AS study_rank,
       * EXCLUDE (subject_id, study_id)
FROM ({IMAGE_TABLE})
QUALIFY study_rank <= 5
    AND row_number() OVER (PARTITION BY subject_id, study_id ORDER BY image_path, hadm_id) = 1
"""

_COUNT_EXPRS = "count(*), count(DISTINCT subject_id)"

STAGE_COUNTS = f"""
WITH known AS ({XRAYS_WITH_METADATA}),
     repeated AS (SELECT subject_id, study_id FROM known LEFT JOIN admissions USING (subject_id)),
     in_care AS (FROM repeated WHERE subject_id IN (SELECT subject_id FROM stays)),
     studies AS (SELECT DISTINCT * FROM in_care),
     capped AS (
         FROM studies QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY study_id) <= 5),
     classes AS (
         SELECT count(*) FILTER ({ANY_FINDING}) AS p, count(*) - p AS n FROM ({CANDIDATE_LABELS}))
SELECT 1 AS stage_no, 'files' AS stage, count(*) AS n_rows, NULL::BIGINT AS n_patients
FROM ({XRAY_FILES})
UNION ALL SELECT 2, 'with_metadata', {_COUNT_EXPRS} FROM known
UNION ALL SELECT 3, 'with_admissions', {_COUNT_EXPRS} FROM repeated
UNION ALL SELECT 4, 'intensive_care', {_COUNT_EXPRS} FROM in_care
UNION ALL SELECT 5, 'one_per_study', {_COUNT_EXPRS} FROM studies
UNION ALL SELECT 6, 'capped', {_COUNT_EXPRS} FROM capped
UNION ALL SELECT 7, 'positive', p, p FROM classes
UNION ALL SELECT 8, 'balanced', p + least(p, n), p + least(p, n) FROM classes
"""

PATIENT_LABELS = f"""
SELECT subject_id, {render_each("max({0} IS NOT DISTINCT FROM 1)::INT AS {0}")},
       bool_or({ANY_FINDING}) AS any_positive, count(*) AS n_studies,
       count(*) FILTER ({ANY_FINDING}) AS n_positive_studies
FROM study_labels GROUP BY subject_id
"""

RECONCILED_IMAGES = f"""
SELECT dicom_id,
       CASE WHEN count(image_path) = 0 THEN 'no_file'
            WHEN subject_id IS NULL THEN 'no_metadata'
            ELSE 'matched' END AS status,
       count(image_path) AS n_files, arg_min(image_path, seq) AS first_path, subject_id, study_id
FROM ({XRAY_FILES}) FULL JOIN image_metadata USING (dicom_id)
GROUP BY dicom_id, subject_id, study_id
"""

FIRST_IMAGES = f"""
SELECT subject_id, min(study_id) AS study_id,
       coalesce(first(image_path ORDER BY study_id, seq), '') AS image_path
FROM (SELECT DISTINCT subject_id FROM stays) LEFT JOIN ({XRAYS_WITH_METADATA}) USING (subject_id)
GROUP BY subject_id
"""

IMAGES_BY_STUDY = """
SELECT dicom_id, subject_id, study_id,
       row_number() OVER (ORDER BY study_id, dicom_id) - 1 AS row_idx,
       row_number() OVER (PARTITION BY subject_id ORDER BY study_id, dicom_id) - 1 AS patient_idx
FROM image_metadata
"""
