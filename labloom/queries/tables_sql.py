"""DuckDB SQL equivalents of the queries in :mod:`labloom.queries.tables`."""

from labloom.queries.lab_sql import (
    HAS_ALL_MEASURES,
    LOAD_TIME_COLUMNS,
    MEASURE_LIST,
    NULL_REVIEW_COLUMNS,
)

_RECEIVED_MS = "floor(epoch_us(received_at) / 1000)::BIGINT"
_DIAGNOSED_MS = "floor(epoch_us(diagnosed_at) / 1000)::BIGINT"
_IN_PERIOD = f"{_RECEIVED_MS} BETWEEN 1709251200000 AND 1730419200000"

ALL_DIAGNOSES = "SELECT * FROM diagnoses"

AUDIT_COLUMNS = """
SELECT case_id, sex, age_band, payer, lab_id, true_code, predicted_code FROM scored_cases"""

APPENDED_CODES = (
    "SELECT case_id, dataset_type, true_code, predicted_code FROM scored_cases"
)


def _describe_table_sql(table: str, role: str, key: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS position,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE[]' THEN 'array<double>'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(type) END AS data_type,
        name = '{key}' AS is_key, '{role}' AS role,
        (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(DISTINCT {key}) FROM {table}) AS key_count
    FROM pragma_table_info('{table}')"""


TABLE_SUMMARY = f"""
{_describe_table_sql("blood_counts", "source", "sample_id")} UNION ALL
{_describe_table_sql("diagnoses", "ground_truth", "sample_id")} UNION ALL
{_describe_table_sql("scored_cases", "train_output", "case_id")}"""

CODES_BY_ROLE = """
SELECT case_id, sex, age_band, true_code AS label, predicted_code AS prediction FROM scored_cases"""

COUNTS_WITHOUT_LINE_NUMBERS = "SELECT * EXCLUDE (id) FROM blood_counts"

DIAGNOSES_WITH_LOAD_TIME = f"SELECT *, {LOAD_TIME_COLUMNS} FROM diagnoses"

SAMPLES_NUMBERED_BY_RECEIPT = """
SELECT *, row_number() OVER (ORDER BY received_at, sample_id) AS id
FROM (SELECT DISTINCT sample_id, received_at FROM blood_counts)"""

PREDICTIONS_FOR_REVIEW = (
    f"SELECT case_id, predicted_code, {NULL_REVIEW_COLUMNS} FROM scored_cases"
)

DELIVERIES_IN_PERIOD = (
    f"SELECT sample_id, lab_id, received_at FROM blood_counts WHERE {_IN_PERIOD}"
)

COMPLETE_DELIVERIES = (
    f"SELECT sample_id, {MEASURE_LIST} FROM blood_counts WHERE {HAS_ALL_MEASURES}"
)

TEST_CODES = """
SELECT case_id, true_code, predicted_code FROM scored_cases WHERE dataset_type = 'test'"""

CODES_WITH_SPLIT = (
    "SELECT case_id, true_code, predicted_code, dataset_type FROM scored_cases"
)

FEATURE_LABEL_PAIRS = f"""
SELECT sample_id, {MEASURE_LIST}, diagnosis
FROM blood_counts JOIN diagnoses USING (sample_id)
WHERE {_IN_PERIOD} AND {_DIAGNOSED_MS} BETWEEN 1709251200000 AND 1733011200000
    AND diagnosis IS NOT NULL AND {HAS_ALL_MEASURES}"""

INPUT_EXTENT = f"""
SELECT 'features' AS input_name, count(*) AS row_count,
    min({_RECEIVED_MS}) AS first_ms, max({_RECEIVED_MS}) AS last_ms
FROM blood_counts WHERE {_IN_PERIOD}
UNION ALL
SELECT 'labels', count(*), min({_DIAGNOSED_MS}), max({_DIAGNOSED_MS}) FROM diagnoses"""

TRAINING_ROW_LOSSES = f"""
WITH deliveries AS (
    SELECT lab_id, row_number() OVER (PARTITION BY sample_id) > 1 AS is_copy,
        sample_id IN (SELECT sample_id FROM diagnoses WHERE diagnosis IS NOT NULL) AS labelled,
        coalesce({HAS_ALL_MEASURES}, false) AS complete
    FROM blood_counts)
SELECT lab_id, count(*) AS raw_rows, count(*) FILTER (is_copy) AS repeated,
    count(*) FILTER (NOT is_copy AND NOT labelled) AS unlabelled,
    count(*) FILTER (NOT is_copy AND labelled AND NOT complete) AS incomplete,
    count(*) FILTER (NOT is_copy AND labelled AND complete) AS usable
FROM deliveries GROUP BY lab_id"""
