"""DuckDB reference queries for the jobs that apply the saved fusion model."""

from wardlens.clinical import BASE_MODELS, FUSION_INPUTS, LABELS
from wardlens.plans.cohort_sql import PATIENT_LABELS
from wardlens.plans.evaluation_sql import build_ranking_sql
from wardlens.plans.scoring_sql import SAVED_WEIGHTS, STACKED_SCORES
from wardlens.plans.sql_text import render_each

_TREE_TENSOR_TEMPLATE = (
    "list(weight ORDER BY place) FILTER (tensor_name = 'fusion.{0}') AS {0}"
)
_NEXT_NODE_TEMPLATE = """
2 * node_{1} + if(inputs[feature[node_{1} + 1]::INT + 1] < cut[node_{1} + 1], 1, 2) AS node_{0}"""

FUSION_LABELS = f"""
SELECT place AS label_no, {list(LABELS)}[place + 1] AS label,
       {render_each("max(weight) FILTER (tensor_name = 'fusion.{0}') AS {0}", ["bias", "threshold"])}
FROM ({SAVED_WEIGHTS}) WHERE tensor_name IN ('fusion.bias', 'fusion.threshold') GROUP BY place
"""

FUSED_SCORES = f"""
WITH trees AS (
         SELECT place // width // 500 AS label_no, {render_each(_TREE_TENSOR_TEMPLATE, ["feature", "cut", "leaf"])}
         FROM ({SAVED_WEIGHTS})
         WHERE tensor_name IN ('fusion.feature', 'fusion.cut', 'fusion.leaf')
         GROUP BY place // width),
     cases AS (
         SELECT subject_id, [{render_each("{0}", FUSION_INPUTS)}] AS inputs, unnest(range(4)) AS label_no,
                coalesce(unnest([{render_each("{0}")}]), 0) AS y
         FROM ({STACKED_SCORES}) LEFT JOIN ({PATIENT_LABELS}) USING (subject_id)),
     walks AS (
         SELECT subject_id, label_no, 0 AS node_0, {render_each(_NEXT_NODE_TEMPLATE, [1, 2, 3, 4])},
                leaf[node_4 - 14] AS reached
         FROM cases JOIN trees USING (label_no))
SELECT *, bias + total AS log_odds, 1 / (1 + exp(-log_odds)) AS probability
FROM (SELECT subject_id, label_no, sum(reached) AS total FROM walks GROUP BY ALL)
JOIN cases USING (subject_id, label_no)
JOIN ({FUSION_LABELS}) USING (label_no)
"""

PREDICTIONS = f"""
SELECT subject_id, label, log_odds, probability,
       printf('%.1f%%', 100 * probability) AS percent_text, threshold,
       (probability >= threshold)::INT AS decision, y, decision = y AS agrees
FROM ({FUSED_SCORES})
"""

_COMPARISON_SCORES = f"""
SELECT label, y, unnest({[*BASE_MODELS, "fusion"]}) AS model_name,
       unnest([{render_each("inputs[4 * {1} + label_no + 1]", BASE_MODELS)}, probability]) AS score
FROM ({FUSED_SCORES})
"""

FUSION_AGAINST_BASE = f"""
SELECT label, model_name, n_cases AS n_patients, auroc, average_precision,
       max(auroc) FILTER (model_name = 'fusion') OVER (PARTITION BY label) - auroc AS auroc_gain
FROM ({build_ranking_sql(_COMPARISON_SCORES, "label, model_name")})
"""

BUNDLE_CHECK = f"""
SELECT label, 500 AS n_trees, threshold, 2.5::DOUBLE AS image_weight,
       count(probability) AS n_scored, avg(probability) AS mean_probability, 0::BIGINT AS n_changed
FROM ({FUSION_LABELS}) LEFT JOIN ({FUSED_SCORES}) USING (label, threshold)
GROUP BY label, threshold
"""
