"""DuckDB SQL equivalents of the queries in :mod:`labloom.queries.serving`."""

from labloom.queries.lab import MEASURES, SENSITIVE_ATTRIBUTES
from labloom.queries.lab_sql import (
    CLASSIFIERS,
    LATEST_DIAGNOSES,
    LOAD_TIME_COLUMNS,
    MEASURE_LIST,
    NULL_REVIEW_COLUMNS,
    SAMPLES,
    batch_start,
    expand_template,
    predictions,
    weighted_metrics_sql,
)

CLASS_PROBABILITIES = f"""
SELECT sample_id, prediction, predicted_class, probability FROM {predictions()}"""

_LATEST_LOGISTIC_MODELS = """(
    SELECT * FROM model_versions WHERE kind = 'logistic'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name))"""

CLASS_SIZES_BY_LATEST_MODEL = f"""
SELECT model_name, model_version AS version_no, predicted_class, count(*) AS samples
FROM {predictions(_LATEST_LOGISTIC_MODELS)} GROUP BY ALL"""

SAMPLES_WITH_PREDICTIONS = f"""
SELECT sample_id, {MEASURE_LIST}, diagnosis, predicted_class, diagnosis = predicted_class AS agrees
FROM {SAMPLES} LEFT JOIN {LATEST_DIAGNOSES} USING (sample_id)
LEFT JOIN {predictions()} USING (sample_id)"""

BOOSTED_SCORES = f"""
WITH RECURSIVE screen AS (
    SELECT * FROM model_versions WHERE model_name = 'finding_screen'
    ORDER BY version_no DESC LIMIT 1),
nodes AS (SELECT * FROM tree_nodes WHERE version_id = (SELECT version_id FROM screen)),
cases AS MATERIALIZED (SELECT DISTINCT * FROM scored_cases),
walk AS (
    SELECT case_id, unnest((SELECT list(node_id) FROM nodes WHERE is_root)) AS node_id FROM cases
    UNION ALL
    SELECT case_id, CASE
        WHEN node_kind = 'below'
            AND CASE feature {expand_template("WHEN '@' THEN @", MEASURES, " ")} END < threshold THEN left_id
        WHEN node_kind = 'equals'
            AND CASE feature {expand_template("WHEN '@' THEN @", SENSITIVE_ATTRIBUTES, " ")} END = category THEN left_id
        ELSE right_id END
    FROM walk JOIN nodes USING (node_id) JOIN cases USING (case_id) WHERE node_kind <> 'leaf'),
totals AS (
    SELECT case_id, (SELECT intercepts[1] FROM screen) + sum(leaf_value) AS total
    FROM walk JOIN nodes USING (node_id) WHERE node_kind = 'leaf' GROUP BY case_id)
SELECT case_id, CASE WHEN abs(total) < 1e-9 THEN 0 ELSE total END AS margin,
    1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS prediction
FROM scored_cases JOIN totals USING (case_id)"""

_MONTHLY_PAIRS = f"""
SELECT date_trunc('month', timezone('UTC', received_at))::DATE AS part,
    diagnosis AS truth, predicted_class AS said
FROM {SAMPLES} JOIN {LATEST_DIAGNOSES} USING (sample_id) JOIN {predictions()} USING (sample_id)"""

METRICS_BY_MONTH = f"""
SELECT part AS month_start, row_count AS examples, accuracy, "precision", recall, f1
FROM {weighted_metrics_sql(_MONTHLY_PAIRS)}"""

VERSION_COMPARISON = f"""
WITH judged AS MATERIALIZED (
    SELECT model_version AS part, diagnosis AS truth, predicted_class AS said,
        said <> arg_max(said, part) OVER (PARTITION BY sample_id) AS differs
    FROM {predictions(CLASSIFIERS)} JOIN {LATEST_DIAGNOSES} USING (sample_id))
SELECT part AS version_no, coalesce(row_count, 0) AS examples, accuracy, f1,
    coalesce(changed, 0) AS changed
FROM (SELECT version_no AS part FROM {CLASSIFIERS})
LEFT JOIN {weighted_metrics_sql("SELECT * FROM judged")} USING (part)
LEFT JOIN (SELECT part, count(*) FILTER (differs) AS changed FROM judged GROUP BY part)
    USING (part)"""

SCORED_BATCHES = f"""
SELECT sample_id, id, {batch_start("n")} AS batch_start, mean_wbc_rbc, std_wbc_rbc,
    model_version, prediction, top_probability, {NULL_REVIEW_COLUMNS}, {LOAD_TIME_COLUMNS}
FROM (SELECT *, count(*) OVER () AS n FROM {SAMPLES}) JOIN {predictions()} USING (sample_id)"""
