"""DuckDB SQL equivalents of the :mod:`labloom.queries.training` queries that do not fit a model."""

from labloom.queries.lab_sql import CONFUSION_COUNTS, weighted_metrics_sql

_CODES = "SELECT dataset_type AS part, true_code AS truth, predicted_code AS said FROM scored_cases"

WEIGHTED_METRICS = (
    f"SELECT part AS dataset_type, * EXCLUDE (part) FROM {weighted_metrics_sql(_CODES)}"
)

BINARY_METRICS = f"""
WITH outcomes AS (
    SELECT dataset_type, true_code <> 0 AS truth, predicted_code <> 0 AS said FROM scored_cases)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT dataset_type, {CONFUSION_COUNTS} FROM outcomes GROUP BY dataset_type)"""
