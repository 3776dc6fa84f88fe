"""DuckDB reference queries for the evaluation jobs."""

from wardlens.plans.sql_text import is_nan, render_union

_CASES_OF_LABEL = """
SELECT model_name, epoch_no, '{0}' AS label, {0} AS score,
       (subject_id IN (SELECT subject_id FROM study_labels WHERE {0} = 1))::INT AS y
FROM model_scores WHERE NOT """ + is_nan("{0}")

CASES = render_union(_CASES_OF_LABEL)
FINAL_CASES = f"SELECT * FROM ({CASES}) WHERE epoch_no IS NULL"

_RATES = """
coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def build_ranking_sql(cases_sql: str, group_columns: str) -> str:
    """Build a query for rank-sum AUROC and average precision per group."""
    return f"""
    SELECT {group_columns}, count(*) AS n_cases, count(*) FILTER (y = 1) AS n_positive,
           n_cases - n_positive AS n_negative,
           (sum(y * middle_rank) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auroc,
           avg(share_above) FILTER (y = 1) AS average_precision
    FROM (
        SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS middle_rank,
               avg(y) OVER (PARTITION BY {group_columns} ORDER BY score DESC) AS share_above
        FROM ({cases_sql})
        WINDOW upwards AS (PARTITION BY {group_columns} ORDER BY score)
    )
    GROUP BY {group_columns}
    """


RANKING = build_ranking_sql(FINAL_CASES, "model_name, label")
RANKING_BY_EPOCH = build_ranking_sql(CASES, "model_name, epoch_no, label")

AUROC = f"SELECT model_name, label, n_positive, n_negative, auroc FROM ({RANKING})"

AVERAGE_PRECISION = f"""
SELECT model_name, label, n_cases, n_positive, average_precision FROM ({RANKING})
"""

MACRO_METRICS = f"""
SELECT model_name, avg(auroc) AS macro_auroc, count(auroc)::INT AS n_auroc_labels,
       avg(average_precision) AS macro_average_precision,
       count(average_precision)::INT AS n_precision_labels
FROM ({RANKING}) GROUP BY model_name
"""

CLASSIFICATION_METRICS = f"""
SELECT model_name, label,
       count(*) FILTER (y = 0 AND score < 0.5) AS tn,
       count(*) FILTER (y = 0 AND score >= 0.5) AS fp,
       count(*) FILTER (y = 1 AND score < 0.5) AS fn,
       count(*) FILTER (y = 1 AND score >= 0.5) AS tp,
       (tp + tn) / count(*) AS accuracy, {_RATES}
FROM ({FINAL_CASES}) GROUP BY model_name, label
"""

THRESHOLD_SWEEP = f"""
SELECT model_name, label, step_no, threshold,
       count(*) FILTER (y = 1 AND score >= threshold) AS tp,
       count(*) FILTER (y = 0 AND score >= threshold) AS fp,
       count(*) FILTER (y = 1 AND score < threshold) AS fn, {_RATES}
FROM (
    SELECT *, 0.3::DOUBLE + step_no * (0.5::DOUBLE / 99) AS threshold
    FROM (SELECT *, unnest(range(100))::INT AS step_no FROM ({FINAL_CASES}))
)
GROUP BY model_name, label, step_no, threshold
"""

TUNED_THRESHOLDS = f"""
SELECT model_name, label, if(f1 > 0, threshold, 0.5) AS threshold, f1
FROM ({THRESHOLD_SWEEP})
QUALIFY row_number() OVER (PARTITION BY model_name, label ORDER BY f1 DESC, step_no) = 1
"""

WEIGHTED_LOG_LOSS = f"""
SELECT model_name, label, count(*) AS n_cases, pos_weight,
       avg(if(y = 1, -pos_weight * ln(p), -ln(1 - p))) AS loss
FROM (
    SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p,
           sum(1 - y) OVER finding / (sum(y) OVER finding + 1e-6) AS pos_weight
    FROM ({FINAL_CASES})
    WINDOW finding AS (PARTITION BY model_name, label)
)
GROUP BY model_name, label, pos_weight
"""

EPOCH_HISTORY = f"""
WITH RECURSIVE epochs AS MATERIALIZED (
    SELECT model_name, epoch_no, avg(auroc) AS macro_auroc, count(auroc)::INT AS n_labels,
           row_number() OVER (PARTITION BY model_name ORDER BY epoch_no) AS step
    FROM (SELECT DISTINCT model_name, epoch_no FROM model_scores WHERE epoch_no IS NOT NULL)
    LEFT JOIN ({RANKING_BY_EPOCH}) USING (model_name, epoch_no)
    GROUP BY model_name, epoch_no
), progress(model_name, step, gain, best_so_far, epochs_without_gain) AS (
    SELECT DISTINCT model_name, 0::BIGINT, false, 0::DOUBLE, 0 FROM epochs
    UNION ALL
    SELECT e.model_name, e.step, coalesce(macro_auroc - best_so_far > 1e-12, false) AS gains,
           if(gains, macro_auroc, best_so_far), if(gains, 0, epochs_without_gain + 1)
    FROM progress p JOIN epochs e ON e.model_name = p.model_name AND e.step = p.step + 1
)
SELECT * EXCLUDE (step) FROM epochs JOIN progress USING (model_name, step)
"""

BEST_EPOCHS = f"""
WITH history AS MATERIALIZED ({EPOCH_HISTORY}),
     stops AS (
         SELECT model_name,
                min(epoch_no) FILTER (model_name = 'sequence' AND epochs_without_gain = 10)
                    AS early,
                coalesce(early, max(epoch_no)) AS stop_epoch
         FROM history GROUP BY model_name)
SELECT model_name, max(epoch_no) FILTER (gain) AS best_epoch,
       arg_max(macro_auroc, epoch_no) FILTER (gain) AS best_macro_auroc, stop_epoch,
       early IS NOT NULL AS stopped_early
FROM history JOIN stops USING (model_name) WHERE epoch_no <= stop_epoch
GROUP BY model_name, stop_epoch, early
"""
