"""DuckDB reference queries for the event jobs."""

from wardlens.clinical import LAB_ITEMS, VITAL_ITEMS
from wardlens.plans.sql_text import render_each, is_nan, known

TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"

# A timestamp is valid only if parsing and formatting it round-trips to the original string.
VALID_TIME = f"""
CASE WHEN strftime(try_strptime(charttime, {TIME_FORMAT}), {TIME_FORMAT}) = charttime
     AND charttime BETWEEN '0001' AND '9999-99'
     THEN try_strptime(charttime, {TIME_FORMAT}) END
"""

CLASSIFIED_EVENTS = f"""
SELECT *, floor(date_diff('microsecond', anchor, time) / 3600e6)::INT AS hour,
       CASE WHEN channel IS NULL THEN 'other_item'
            WHEN valuenum IS NULL OR {is_nan("valuenum")} THEN 'no_value'
            WHEN anchor IS NULL THEN 'no_anchor'
            WHEN time IS NULL THEN 'bad_time'
            WHEN hour < 0 THEN 'too_early'
            WHEN hour > 23 THEN 'too_late' END AS reason,
       CASE WHEN isinf(valuenum) THEN sign(valuenum) * 3.4028235e38 ELSE valuenum END AS value
FROM (
    SELECT *, {VALID_TIME} AS time, 'chart_events' AS log_name,
           list_position({list(VITAL_ITEMS.values())}, itemid) - 1 AS channel
    FROM chart_events
    UNION ALL
    SELECT *, {VALID_TIME}, 'lab_events', list_position({list(LAB_ITEMS.values())}, itemid) + 4
    FROM lab_events
)
LEFT JOIN (SELECT subject_id, hadm_id, arg_max(intime, seq) AS anchor FROM stays GROUP BY ALL)
USING (subject_id, hadm_id)
"""

VALID_EVENTS = f"SELECT * FROM ({CLASSIFIED_EVENTS}) WHERE reason IS NULL"

ANCHORED_EVENTS = f"""
SELECT DISTINCT channel, seq, subject_id, hadm_id, anchor, time AS charttime, hour,
       reason IS NULL AS in_window, valuenum
FROM ({CLASSIFIED_EVENTS}) WHERE reason IS NULL OR reason IN ('too_early', 'too_late')
"""

HOURLY_CELLS = f"""
SELECT subject_id, hour, channel, max(seq) AS seq, arg_max(value, seq) AS value,
       count(DISTINCT seq) AS n_events
FROM ({VALID_EVENTS}) GROUP BY subject_id, hour, channel
"""

EVENT_OUTCOMES = f"""
SELECT log_name, coalesce(reason, if(place = 1, 'kept', 'overwritten')) AS outcome,
       count(*) AS n_rows, count(DISTINCT subject_id) AS n_patients
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY reason, subject_id, hour, channel ORDER BY seq DESC) AS place
    FROM ({CLASSIFIED_EVENTS})
)
GROUP BY ALL
"""

CHANNEL_COVERAGE = f"""
SELECT channel, hour, any_value(n_patients) AS n_patients, count(value) AS n_observed,
       count(*) FILTER (value <> 0) AS n_nonzero,
       n_nonzero / nullif(any_value(n_patients), 0) AS coverage
FROM (
    SELECT (slot // 24)::INT AS channel, (slot % 24)::INT AS hour,
           (SELECT count(DISTINCT subject_id) FROM stays) AS n_patients
    FROM range(192) AS slots(slot)
)
LEFT JOIN ({HOURLY_CELLS}) USING (channel, hour)
GROUP BY channel, hour
"""

FIRST_KNOWN_VALUES = f"""
SELECT subject_id, min(seq) AS first_seq,
       {render_each("arg_min({0}, seq) AS {0}", ["hadm_id", "charttime", "valuenum", "valueuom"])}
FROM (SELECT * REPLACE ({known("valuenum")}) FROM chart_events)
GROUP BY subject_id
"""
