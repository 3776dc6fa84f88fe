"""DuckDB reference queries for the class weighting and feature scaling jobs."""

from wardlens.clinical import STATIC_FEATURES
from wardlens.plans.cohort_sql import DEMOGRAPHICS, FIRST_CONDITIONS, PATIENT_LABELS
from wardlens.plans.sql_text import render_each, render_union

_CLASS_COUNTS_TEMPLATE = (
    "count(*) FILTER ({0} = 1) AS n_positive, count(*) - n_positive AS n_negative"
)

CLASS_WEIGHTS = f"""
WITH patient_labels AS ({PATIENT_LABELS})
SELECT *, n_negative / (n_positive + 1e-6) AS pos_weight
FROM (
    {render_union("SELECT 'study' AS unit, '{0}' AS label, " + _CLASS_COUNTS_TEMPLATE + " FROM study_labels")}
    UNION ALL
    {render_union("SELECT 'patient', '{0}', " + _CLASS_COUNTS_TEMPLATE + " FROM patient_labels")}
)
"""

_SCALED_FEATURE_TEMPLATE = """
({0} - avg({0}) FILTER (is_train) OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (is_train) OVER (), 0), 1) AS {0}"""

SCALED_STATIC_FEATURES = f"""
SELECT subject_id, is_train, {render_each(_SCALED_FEATURE_TEMPLATE, STATIC_FEATURES)}
FROM (
    SELECT *, subject_id IN (SELECT subject_id FROM stays) AS is_train
    FROM ({DEMOGRAPHICS}) LEFT JOIN ({FIRST_CONDITIONS}) USING (subject_id)
)
"""
