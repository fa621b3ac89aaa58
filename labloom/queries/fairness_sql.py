"""DuckDB reference SQL for :mod:`labloom.queries.fairness`."""

from labloom.queries.lab import AUDITED_ATTRIBUTES
from labloom.queries.lab_sql import (
    CONFUSION_COUNTS,
    NAN_AS_NULL,
    expand_template,
    group_memberships_sql,
    union_all_sql,
)

_LARGEST_FIRST = "ORDER BY group_size DESC, group_value"


def _confusion_sql(memberships: str, condition: str = "true") -> str:
    return f"""(
    SELECT attribute, group_value, {CONFUSION_COUNTS}, count(*) AS group_size
    FROM {memberships} WHERE {condition} GROUP BY attribute, group_value)"""


def _rates_sql(confusion_query: str) -> str:
    """Build SQL for each group's rates, with its own and the base group's hit and trial counts."""
    return f"""(
    WITH counts AS (
        SELECT *, sum(tp + fp) OVER (PARTITION BY attribute) AS flagged FROM {confusion_query}),
    spread AS (
        SELECT attribute, group_value, group_size,
            unnest(['tpr', 'fnr', 'tnr', 'fpr', 'precision', 'fdr', 'npv', 'for', 'pprev', 'ppr'])
                AS metric,
            unnest([tp, fn, tn, fp, tp, fp, tn, fn, tp + fp, tp + fp]) AS hits,
            unnest([tp + fn, tp + fn, tn + fp, tn + fp, tp + fp, tp + fp, tn + fn, tn + fn,
                group_size, flagged::BIGINT]) AS trials
        FROM counts)
    SELECT *, hits / nullif(trials, 0) AS rate, first(group_value) OVER peers AS base_group,
        first(hits) OVER peers AS base_hits, first(trials) OVER peers AS base_trials
    FROM spread WINDOW peers AS (PARTITION BY attribute, metric {_LARGEST_FIRST}))"""


def _disparities_sql(confusion_query: str) -> str:
    return f"""
    SELECT attribute, group_value, metric, group_size, rate, base_group,
        rate / nullif(base_hits / nullif(base_trials, 0), 0) AS vs_majority,
        rate / nullif(min(rate) OVER (PARTITION BY attribute, metric), 0) AS vs_minimum,
        round(vs_majority, 9) BETWEEN 0.8 AND 1.25 AS parity
    FROM {_rates_sql(confusion_query)}"""


_CONFUSION = _confusion_sql(group_memberships_sql())
_TEST_CONFUSION = _confusion_sql(group_memberships_sql(), "dataset_type = 'test'")

SENSITIVE_GROUPS = (
    f"SELECT DISTINCT attribute, group_value FROM {group_memberships_sql()}"
)

GROUP_CONFUSION = f"""
SELECT attribute, group_value, tp, fp, fn, tn, tp + fp AS pp, tn + fn AS pn,
    tp + fn AS label_positives, tn + fp AS label_negatives, group_size,
    (SELECT count(*) FROM scored_cases) AS total, (tp + fn) / group_size AS prevalence
FROM {_CONFUSION}"""

GROUP_RATES = f"""
SELECT attribute, group_value, group_size,
    tp / nullif(tp + fn, 0) AS tpr, fn / nullif(tp + fn, 0) AS fnr,
    tn / nullif(tn + fp, 0) AS tnr, fp / nullif(tn + fp, 0) AS fpr,
    tp / nullif(tp + fp, 0) AS "precision", fp / nullif(tp + fp, 0) AS fdr,
    tn / nullif(tn + fn, 0) AS npv, fn / nullif(tn + fn, 0) AS "for",
    (tp + fp) / group_size AS pprev,
    (tp + fp) / nullif(sum(tp + fp) OVER (PARTITION BY attribute), 0) AS ppr,
    (tp + fn) / group_size AS prev
FROM {_CONFUSION}"""

CLASSIFICATION_DISPARITIES = _disparities_sql(_CONFUSION)

DISPARITY_VS_MAJORITY = (
    f"SELECT * EXCLUDE (vs_minimum, parity) FROM ({CLASSIFICATION_DISPARITIES})"
)

DISPARITY_VS_MINIMUM = f"""
SELECT * EXCLUDE (base_group, vs_majority, parity) FROM ({CLASSIFICATION_DISPARITIES})"""

_AT_OR_ABOVE_MEDIAN = f"coalesce({NAN_AS_NULL} >= (SELECT median({NAN_AS_NULL}) FROM scored_cases), false)"
_FERRITIN_MEMBERSHIP = f"""
    SELECT '@' AS attribute, coalesce(@::VARCHAR, '(missing)') AS group_value,
        {expand_template(_AT_OR_ABOVE_MEDIAN, ["ferritin"])} AS truth,
        {expand_template(_AT_OR_ABOVE_MEDIAN, ["ferritin_estimate"])} AS said
    FROM scored_cases"""

REGRESSION_DISPARITIES = _disparities_sql(
    _confusion_sql(f"({union_all_sql(_FERRITIN_MEMBERSHIP, AUDITED_ATTRIBUTES)})")
)

DISPARITY_SIGNIFICANCE = f"""
SELECT attribute, group_value, metric, base_group, hits, trials,
    CASE WHEN trials > 0 AND base_trials > 0 AND p > 0 AND p < 1
        THEN (rate - base_hits / base_trials) / sqrt(p * (1 - p) * (1 / trials + 1 / base_trials))
    END AS z,
    abs(z) > 1.959964 AS significant
FROM (SELECT *, (hits + base_hits) / nullif(trials + base_trials, 0) AS p FROM {_rates_sql(_CONFUSION)})
WHERE metric IN ('fpr', 'fnr', 'fdr', 'for', 'pprev')"""


def _all_have_parity_sql(*metrics: str) -> str:
    return expand_template("any_value(parity) FILTER (metric = '@')", metrics, " AND ")


PARITY_RESULTS = f"""
SELECT attribute, group_value,
    {_all_have_parity_sql("fdr", "fpr")} AS type_1, {_all_have_parity_sql("for", "fnr")} AS type_2,
    {_all_have_parity_sql("tpr", "fpr")} AS equalized_odds,
    {_all_have_parity_sql("ppr", "pprev")} AS unsupervised, type_1 AND type_2 AS supervised
FROM ({CLASSIFICATION_DISPARITIES}) GROUP BY attribute, group_value"""

CONFUSION_DIFFERENCE = f"""
WITH cells AS (
    SELECT attribute, group_value, group_size, unnest([1, 0, 1, 0]) AS label,
        unnest([1, 1, 0, 0]) AS prediction, unnest([tp, fp, fn, tn]) AS n
    FROM {_TEST_CONFUSION})
SELECT attribute, group_value, label, prediction, n / group_size AS group_share,
    (sum(n) OVER cell - n) / nullif(sum(group_size) OVER cell - group_size, 0) AS rest_share,
    group_share - rest_share AS difference
FROM cells WINDOW cell AS (PARTITION BY attribute, label, prediction)"""

METRICS_BY_GROUP = f"""
WITH controlled AS (
    SELECT *, unnest(['all', CASE WHEN truth THEN 'positive' ELSE 'negative' END]) AS control
    FROM {group_memberships_sql()} WHERE dataset_type = 'test')
SELECT attribute, group_value, control, count(*) AS row_count, avg((truth = said)::INT) AS accuracy,
    avg(said::INT) FILTER (truth) AS recall, avg(said::INT) FILTER (NOT truth) AS fpr,
    avg((NOT said)::INT) FILTER (truth) AS fnr, avg(said::INT) AS selection_rate
FROM controlled GROUP BY attribute, group_value, control"""

_INTEGER_MEASURE_MEMBERSHIP = """
    SELECT '@' AS attribute, try_cast(@ AS HUGEINT)::VARCHAR AS group_value,
        true_code <> 0 AS truth, predicted_code <> 0 AS said
    FROM scored_cases WHERE NOT EXISTS (FROM scored_cases WHERE @ <> floor(@))"""
_CANDIDATE_MEMBERSHIPS = f"""(
    SELECT attribute, group_value, truth, said FROM {group_memberships_sql()}
    UNION ALL {union_all_sql(_INTEGER_MEASURE_MEMBERSHIP)})"""

DETECTED_ATTRIBUTE_AUDIT = f"""
SELECT attribute, group_value, group_size,
    fp / nullif(fp + tn, 0) AS fpr, fn / nullif(fn + tp, 0) AS fnr,
    fpr / nullif(first(fpr) OVER peers, 0) AS fpr_vs_majority,
    fnr / nullif(first(fnr) OVER peers, 0) AS fnr_vs_majority
FROM {_confusion_sql(_CANDIDATE_MEMBERSHIPS)}
WINDOW peers AS (PARTITION BY attribute {_LARGEST_FIRST})
QUALIFY 100 * count(*) OVER (PARTITION BY attribute) <= 5 * (SELECT count(*) FROM scored_cases)"""

PER_CLASS_AUDIT = f"""
WITH classes AS (
    SELECT true_code AS code FROM scored_cases UNION SELECT predicted_code FROM scored_cases),
judged AS (
    SELECT attribute, group_value, code::INT AS class_code,
        true_code = code AS truth, predicted_code = code AS said
    FROM (SELECT *, unnest((SELECT list(code) FROM classes)) AS code FROM {group_memberships_sql()})),
counts AS (
    SELECT class_code, attribute, group_value, {CONFUSION_COUNTS}, count(*) AS group_size
    FROM judged GROUP BY class_code, attribute, group_value)
SELECT * EXCLUDE (group_size), tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
    tpr / nullif(first(tpr) OVER peers, 0) AS tpr_vs_majority,
    fpr / nullif(first(fpr) OVER peers, 0) AS fpr_vs_majority
FROM counts WINDOW peers AS (PARTITION BY class_code, attribute {_LARGEST_FIRST})"""
