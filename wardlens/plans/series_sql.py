"""DuckDB reference queries for the time series jobs."""

from wardlens.clinical import CHANNELS
from wardlens.plans.cohort_sql import LABELLED_XRAYS
from wardlens.plans.events_sql import HOURLY_CELLS, VALID_EVENTS
from wardlens.plans.sql_text import render_each

PADDED_CELLS = f"""
SELECT subject_id, hour, channel, value IS NOT NULL AS observed, coalesce(value, 0) AS raw_value
FROM (
    SELECT subject_id, (slot // 8)::INT AS hour, (slot % 8)::INT AS channel
    FROM (SELECT *, unnest(range(192)) AS slot FROM (SELECT DISTINCT subject_id FROM stays))
)
LEFT JOIN ({HOURLY_CELLS}) USING (subject_id, hour, channel)
"""

NORMALISED_CELLS = f"""
SELECT *, avg(raw_value) FILTER (is_member) OVER log AS cohort_mean,
       stddev_pop(raw_value) FILTER (is_member) OVER log AS cohort_std,
       (raw_value - cohort_mean) / (cohort_std + 1e-6) AS value
FROM (
    SELECT *, subject_id IN (SELECT subject_id FROM ({LABELLED_XRAYS})) AS is_member
    FROM ({PADDED_CELLS})
)
WINDOW log AS (PARTITION BY channel < 5)
"""

COHORT_CELLS = f"""
SELECT subject_id, hour, channel, observed, raw_value, value
FROM ({NORMALISED_CELLS}) WHERE is_member
"""

VITALS = f"SELECT * FROM ({COHORT_CELLS}) WHERE channel < 5"

LABS = f"SELECT * REPLACE (channel - 5 AS channel) FROM ({COHORT_CELLS}) WHERE channel >= 5"

NEW_PATIENT_CELLS = f"""
SELECT subject_id, hour, channel, raw_value, cohort_mean, cohort_std, value
FROM ({NORMALISED_CELLS}) WHERE NOT is_member
"""

VITALS_PROFILE = f"""
SELECT count(DISTINCT subject_id) AS n_patients, 24 AS n_hours, 5 AS n_channels,
       count(*) AS total_cells, count(*) FILTER (raw_value <> 0) AS nonzero_cells,
       count(*) FILTER (observed) AS observed_cells,
       round_even(10000 * nonzero_cells / nullif(total_cells, 0), 0) / 10000 AS coverage
FROM ({VITALS})
"""

ADMISSION_SERIES = f"""
SELECT subject_id, hadm_id, hour,
       {render_each("coalesce(arg_max(value, seq) FILTER (channel = {1}), 0) AS {0}", CHANNELS)},
       count(DISTINCT channel)::INT AS n_observed
FROM (SELECT *, unnest(range(24))::INT AS hour
      FROM (SELECT DISTINCT subject_id, hadm_id FROM stays))
LEFT JOIN ({VALID_EVENTS}) USING (subject_id, hadm_id, hour)
GROUP BY subject_id, hadm_id, hour
"""

CHANNEL_SUMMARY = f"""
SELECT subject_id, channel, count(*) FILTER (observed)::INT AS n_observed,
       avg(raw_value) AS mean_value, stddev_pop(raw_value) AS std_value,
       min(raw_value) AS min_value, max(raw_value) AS max_value
FROM ({PADDED_CELLS}) GROUP BY subject_id, channel
"""

STORED_SERIES = f"""
SELECT subject_id, hour, {render_each("(max(raw_value) FILTER (channel = {1}))::FLOAT AS {0}", CHANNELS)}
FROM ({PADDED_CELLS}) GROUP BY subject_id, hour
"""
