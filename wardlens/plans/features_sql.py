"""DuckDB reference queries for the feature jobs."""

from itertools import product

from wardlens.clinical import CHANNELS, FUSION_INPUTS
from wardlens.plans.cohort_sql import CANDIDATE_LABELS, LABELLED_XRAYS
from wardlens.plans.scoring_sql import STACKED_SCORES
from wardlens.plans.series_sql import COHORT_CELLS
from wardlens.plans.sql_text import render_each

_STATISTICS = list(product(["avg", "stddev_pop", "min", "max"], range(len(CHANNELS))))

FEATURE_TABLE = f"""
SELECT * FROM ({CANDIDATE_LABELS})
JOIN (
    SELECT subject_id, first(image_path ORDER BY study_id, image_path) AS image_path
    FROM ({LABELLED_XRAYS}) GROUP BY subject_id
) USING (subject_id)
JOIN (
    SELECT subject_id, {render_each("{0[0]}(value) FILTER (channel = {0[1]}) AS feat_{1}", _STATISTICS)}
    FROM ({COHORT_CELLS}) GROUP BY subject_id
) USING (subject_id)
"""

PATIENT_CARDS = f"""
SELECT subject_id, {render_each("round(avg(value) FILTER (channel = {1}), 3) AS {0}_mean", CHANNELS)},
       count(DISTINCT hour)::INT AS n_hours, count(DISTINCT channel)::INT AS n_channels,
       round(avg(value), 3) AS series_mean, round(stddev_pop(value), 3) AS series_std
FROM ({COHORT_CELLS}) GROUP BY subject_id
"""

PATIENT_RECORDS = f"""
SELECT subject_id, image_path IS NOT NULL AS found, {render_each("{0}")}, image_path,
       if(found, [{render_each("feat_{1}", _STATISTICS)}], NULL) AS features, series,
       if(found, inputs, NULL) AS fusion_inputs
FROM (SELECT DISTINCT subject_id FROM stays)
LEFT JOIN ({FEATURE_TABLE}) USING (subject_id)
LEFT JOIN (
    SELECT subject_id, list(channels ORDER BY hour) AS series
    FROM (
        SELECT subject_id, hour, list(value::FLOAT ORDER BY channel) AS channels
        FROM ({COHORT_CELLS}) GROUP BY ALL
    ) GROUP BY ALL
) USING (subject_id)
LEFT JOIN (
    SELECT subject_id, [{render_each("{0}", FUSION_INPUTS)}] AS inputs FROM ({STACKED_SCORES})
) USING (subject_id)
"""
