"""DuckDB reference SQL for :mod:`labloom.queries.experiments`."""

_TRIALS = """(
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY started_at, trial_id)::INT AS trial
    FROM (SELECT DISTINCT * FROM tuning_trials))"""
_PARAMETERS = """
    hyper_parameters.c AS c, hyper_parameters.max_iter AS max_iter,
    hyper_parameters.fit_intercept AS fit_intercept, hyper_parameters.penalty AS penalty"""

FLAT_TRIALS = f"""
SELECT trial_id, search_id, trial, status, CASE WHEN isinf(loss) THEN 0 ELSE loss END AS loss,
    metrics.f1 AS f1, metrics."precision" AS "precision", metrics.accuracy AS accuracy,
    metrics.recall AS recall, {_PARAMETERS},
    duration_s, primary_metric, max_evaluations, early_stopping
FROM {_TRIALS}"""

EARLY_STOP_POINTS = f"""
WITH usable AS (
    SELECT search_id, trial, CASE WHEN isfinite(loss) THEN loss END AS loss FROM {_TRIALS}),
compared AS (
    SELECT *, min(loss) OVER (
        PARTITION BY search_id ORDER BY trial
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
    FROM usable),
streaks AS (
    SELECT *, sum((NOT coalesce(loss < best + 0.0001 * abs(best), false))::INT) OVER (
        PARTITION BY search_id ORDER BY trial ROWS 9 PRECEDING) AS idle
    FROM compared),
stopped AS (
    SELECT *, min(CASE WHEN idle = 10 THEN trial END) OVER (PARTITION BY search_id) AS stop_trial
    FROM streaks)
SELECT search_id, count(*)::INT AS trials, stop_trial,
    min(loss) FILTER (stop_trial IS NULL OR trial <= stop_trial) AS best_loss
FROM stopped GROUP BY search_id, stop_trial"""

BEST_TRIALS = f"""
SELECT search_id, trial_id, trial, primary_metric,
    CASE primary_metric WHEN 'f1' THEN metrics.f1 WHEN 'precision' THEN metrics."precision"
        WHEN 'accuracy' THEN metrics.accuracy WHEN 'recall' THEN metrics.recall END AS score,
    {_PARAMETERS}
FROM {_TRIALS} WHERE status = 'ok' AND NOT isnan(score)
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY score DESC, trial) = 1"""

BEST_RUNS = """
SELECT experiment_id, tags['data_experiment'] AS variant, run_id, metrics['f1_score'] AS f1_score,
    count(*) OVER (PARTITION BY experiment_id, variant) AS runs
FROM experiment_runs WHERE variant IS NOT NULL AND NOT isnan(f1_score)
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, variant ORDER BY f1_score DESC, run_id) = 1"""

RUN_COMPARISON = """
SELECT run_id, experiment_id,
    row_number() OVER (PARTITION BY experiment_id ORDER BY start_time, run_id) AS position,
    start_time, tags['data_experiment'] AS variant,
    metrics['group_fpr'] AS group_fpr, metrics['rest_fpr'] AS rest_fpr,
    metrics['group_fnr'] AS group_fnr, metrics['rest_fnr'] AS rest_fnr
FROM experiment_runs WHERE group_fpr > 0 AND NOT isnan(group_fpr)"""


def _task_metric_sql(metric_name: str) -> str:
    json_path = f"""'$."Task Metrics"."{metric_name}"'"""
    return f"""CASE WHEN is_task AND json_type(event, {json_path}) IN ('BIGINT', 'UBIGINT')
        THEN json_extract(event, {json_path})::BIGINT ELSE 0 END"""


COMPUTE_USAGE = f"""
WITH events AS MATERIALIZED (
    SELECT job_run_id, CASE WHEN try(json_type(log_line)) = 'OBJECT' THEN log_line END AS event
    FROM (SELECT DISTINCT * FROM task_logs)),
typed AS (
    SELECT *, json_extract_string(event, '$.Event') = 'SparkListenerTaskEnd' AS is_task FROM events)
SELECT job_run_id, count(*) FILTER (is_task) AS tasks, count(*) FILTER (event IS NULL) AS bad_lines,
    sum({_task_metric_sql("Executor CPU Time")}) / 1e9 AS cpu_seconds,
    max({_task_metric_sql("Peak Execution Memory")}) / 1048576 AS peak_memory_mib,
    sum({_task_metric_sql("Memory Bytes Spilled")})::BIGINT AS memory_spilled,
    sum({_task_metric_sql("Disk Bytes Spilled")})::BIGINT AS disk_spilled
FROM typed GROUP BY job_run_id"""
