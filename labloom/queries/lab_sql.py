"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

from labloom.queries.lab import AUDITED_ATTRIBUTES, FEATURES, MEASURES

TEXT_COLUMNS = ("drawn_on", "sex", "ward", "analyzer", "panel", "tube_ml", "remark")
DOUBLE_COLUMNS = ("age_years", *MEASURES)
OTHER_COLUMNS = ("sample_id", "patient_id", "lab_id", "received_at", "id")


def expand_template(
    template: str, names: Iterable[str] = MEASURES, separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union_all_sql(template: str, names: Iterable[str] = MEASURES) -> str:
    """Expand ``template`` for each name and combine the queries with ``UNION ALL``."""
    return expand_template(template, names, " UNION ALL ")


NAN_AS_NULL = "(CASE WHEN NOT isnan(@) THEN @ END)"
MEASURE_LIST = expand_template("@")
HAS_ALL_MEASURES = expand_template("NOT isnan(@)", separator=" AND ")
LOAD_TIME_COLUMNS = "1748736000000 AS load_ms, DATE '2025-06-01' AS load_date"
NULL_REVIEW_COLUMNS = """
    NULL::VARCHAR AS acceptance_status, NULL::BIGINT AS accepted_time,
    NULL::VARCHAR AS accepted_by_id, NULL::VARCHAR AS accepted_by_name,
    NULL::DOUBLE AS moderated_value"""

_WBC = expand_template(NAN_AS_NULL, ["wbc"])
_RBC = expand_template(NAN_AS_NULL, ["rbc"])
CELL_MEAN = f"coalesce(({_WBC} + {_RBC}) / 2, {_WBC}, {_RBC}) AS mean_wbc_rbc"
CELL_STDDEV = f"abs({_WBC} - {_RBC}) / sqrt(2) AS std_wbc_rbc"

# Deduplicated samples with derived features and row ids assigned in key order.
SAMPLES = f"""(
    SELECT * EXCLUDE (id), row_number() OVER (ORDER BY sample_id) AS id,
        {CELL_MEAN}, {CELL_STDDEV}
    FROM (SELECT DISTINCT * FROM blood_counts))"""

LATEST_DIAGNOSES = """(
    SELECT sample_id, arg_max(diagnosis, diagnosed_at) AS diagnosis,
        max(diagnosed_at) AS diagnosed_at
    FROM diagnoses WHERE diagnosis IS NOT NULL GROUP BY sample_id)"""

CLASSIFIERS = "(SELECT * FROM model_versions WHERE model_name = 'count_classifier')"
LATEST_CLASSIFIER = f"(SELECT * FROM {CLASSIFIERS} ORDER BY version_no DESC LIMIT 1)"


def predictions(models_sql: str = LATEST_CLASSIFIER) -> str:
    """Build SQL that scores each complete sample with every logistic model in ``models_sql``."""
    return f"""(
    WITH readings AS (
        SELECT sample_id, unnest([{expand_template("'@'", FEATURES)}]) AS feature,
            unnest([{expand_template("@", FEATURES)}]) AS reading
        FROM {SAMPLES} WHERE {HAS_ALL_MEASURES}),
    model_classes AS (
        SELECT version_id, feature_names, unnest(range(len(classes))) AS code,
            unnest(classes) AS class_name, unnest(intercepts) AS intercept,
            unnest(weights) AS weights
        FROM {models_sql}),
    terms AS (
        SELECT version_id, code, class_name, intercept,
            unnest(feature_names) AS feature, unnest(weights) AS weight
        FROM model_classes),
    scores AS (
        SELECT sample_id, version_id, code, class_name, intercept + sum(weight * reading) AS score
        FROM readings JOIN terms USING (feature)
        GROUP BY sample_id, version_id, code, class_name, intercept),
    odds AS (
        SELECT *, exp(score - max(score) OVER (PARTITION BY sample_id, version_id)) AS odds
        FROM scores),
    shares AS (
        SELECT *, odds / sum(odds) OVER (PARTITION BY sample_id, version_id) AS share FROM odds)
    SELECT sample_id, model_name, version_no AS model_version,
        arg_min(code, (-score, code))::DOUBLE AS prediction,
        arg_min(class_name, (-score, code)) AS predicted_class,
        list(share ORDER BY code) AS probability, max(share) AS top_probability
    FROM shares JOIN model_versions USING (version_id)
    GROUP BY sample_id, model_name, version_no)"""


def batch_start(row_count: str, first_id: str = "1") -> str:
    """Build SQL for the lowest id of the batch containing ``id``; batches start at ``first_id``."""
    batch_size = f"greatest(5000, ({row_count} + 2) // 3)"
    return f"({first_id} + (id - {first_id}) // {batch_size} * {batch_size})"


def weighted_metrics_sql(predictions_sql: str) -> str:
    """Build SQL for support-weighted classification metrics, grouped by ``part``.

    ``predictions_sql`` must return ``part``, ``truth`` (label) and ``said`` (prediction).
    """
    return f"""(
    WITH pairs AS ({predictions_sql}),
    actual AS (
        SELECT part, truth AS class, count(*) AS size, count(*) FILTER (truth = said) AS hits
        FROM pairs GROUP BY ALL),
    predicted AS (SELECT part, said AS class, count(*) AS calls FROM pairs GROUP BY ALL)
    SELECT part, sum(size)::BIGINT AS row_count, sum(hits) / sum(size) AS accuracy,
        sum(size * coalesce(hits / calls, 0)) / sum(size) AS "precision",
        sum(size * hits / size) / sum(size) AS recall,
        sum(size * 2 * hits / (size + coalesce(calls, 0))) / sum(size) AS f1
    FROM actual LEFT JOIN predicted USING (part, class) GROUP BY part)"""


def group_memberships_sql(attributes: Iterable[str] = AUDITED_ATTRIBUTES) -> str:
    """Build SQL for one row per scored case and attribute, with its group and binary outcomes."""
    template = """
        SELECT '@' AS attribute, coalesce(@::VARCHAR, '(missing)') AS group_value, dataset_type,
            scored_at, true_code, predicted_code,
            true_code <> 0 AS truth, predicted_code <> 0 AS said
        FROM scored_cases"""
    return f"({union_all_sql(template, attributes)})"


CONFUSION_COUNTS = """
    count(*) FILTER (truth AND said) AS tp, count(*) FILTER (NOT truth AND said) AS fp,
    count(*) FILTER (truth AND NOT said) AS fn, count(*) FILTER (NOT truth AND NOT said) AS tn"""
