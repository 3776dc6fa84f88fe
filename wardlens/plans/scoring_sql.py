"""DuckDB reference queries for the scoring jobs."""

from itertools import product

from wardlens.clinical import BASE_MODELS, FUSION_INPUTS, LABELS, STATIC_FEATURES
from wardlens.plans.cohort_sql import COHORT_CANDIDATES
from wardlens.plans.sql_text import render_each, known

FINAL_SCORES = f"""
SELECT subject_id, model_name, {render_each(known("{0}"))}
FROM model_scores WHERE epoch_no IS NULL
"""

POOLED_IMAGE_SCORES = f"""
SELECT subject_id, count(*) AS n_images,
       {render_each("avg({0}) AS mean_{0}")}, {render_each("max({0}) AS max_{0}")}
FROM ({FINAL_SCORES}) WHERE model_name = 'image' GROUP BY subject_id
"""

ALIGNED_SCORES = f"""
SELECT row_idx, model_name, subject_id, {render_each("avg({0}) AS {0}")},
       {render_each("count({0}) > 0", separator=" AND ")} AS complete
FROM (
    SELECT *, unnest({list(BASE_MODELS)}) AS model_name
    FROM (SELECT DISTINCT subject_id, dense_rank() OVER (ORDER BY subject_id) - 1 AS row_idx
          FROM stays)
)
LEFT JOIN ({FINAL_SCORES}) USING (subject_id, model_name)
GROUP BY row_idx, model_name, subject_id
"""

_FUSION_INPUT_TEMPLATE = """
avg({0[1]}) FILTER (model_name = '{0[0]}') * if('{0[0]}' = 'image', 2.5, 1) AS {0[0]}_{0[1]}"""

STACKED_SCORES = f"""
SELECT subject_id, {render_each(_FUSION_INPUT_TEMPLATE, product(BASE_MODELS, LABELS))}
FROM ({FINAL_SCORES}) GROUP BY subject_id
HAVING {render_each("{0} IS NOT NULL", FUSION_INPUTS, " AND ")}
"""

SAVED_WEIGHTS = """
SELECT tensor_name, dims[-1] AS width, generate_subscripts(weights, 1) - 1 AS place,
       unnest(weights) AS weight
FROM saved_models
"""

_DENSE_LAYER_TEMPLATE = """
layer_{0} AS (
    SELECT subject_id, b.place AS unit,
           sum(if({0} = 1, x, greatest(x, 0)) * w.weight) + any_value(b.weight) AS x
    FROM layer_{1}
    JOIN weights w ON w.tensor_name = 'static.w{0}' AND w.place % w.width = unit
    JOIN weights b ON b.tensor_name = 'static.b{0}' AND b.place = w.place // w.width
    GROUP BY subject_id, b.place
)"""

STATIC_NETWORK_SCORES = f"""
WITH weights AS (FROM ({SAVED_WEIGHTS}) WHERE starts_with(tensor_name, 'static.')),
     candidates AS ({COHORT_CANDIDATES}),
     layer_0 AS (
         SELECT subject_id, unit, (raw - m.weight) / s.weight AS x
         FROM (
             SELECT subject_id, unnest(range(6)) AS unit,
                    unnest([{render_each("{0}", STATIC_FEATURES)}]) AS raw
             FROM candidates WHERE {render_each("{0} IS NOT NULL", STATIC_FEATURES, " AND ")}
         )
         JOIN weights m ON m.tensor_name = 'static.mean' AND m.place = unit
         JOIN weights s ON s.tensor_name = 'static.scale' AND s.place = unit
     ),
     {render_each(_DENSE_LAYER_TEMPLATE, [1, 2, 3, 4])}
SELECT subject_id, {list(LABELS)}[unit + 1] AS label, 1 / (1 + exp(-x)) AS score
FROM (SELECT subject_id, unnest(range(4)) AS unit FROM candidates)
LEFT JOIN layer_4 USING (subject_id, unit)
"""
