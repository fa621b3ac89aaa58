"""DuckDB reference SQL for :mod:`labloom.queries.features`."""

from labloom.queries.lab_sql import (
    CELL_STDDEV,
    CELL_MEAN,
    LOAD_TIME_COLUMNS,
    MEASURE_LIST,
    NAN_AS_NULL,
    SAMPLES,
    batch_start,
    expand_template,
    union_all_sql,
)


def _parse_date_sql(
    pattern: str, year: int, month: int, day: int, century: int = 0
) -> str:
    """Build SQL that parses a date from the given capture groups of ``pattern``, or yields null."""
    year_sql, month_sql, day_sql = (
        f"try_cast(regexp_extract(drawn_on, '^{pattern}$', {group}) AS INT)"
        for group in (year, month, day)
    )
    return f"try(make_date(nullif({century} + {year_sql}, 0), {month_sql}, {day_sql}))"


PARSED_DATES = f"""
SELECT sample_id, drawn_on, coalesce(
    {_parse_date_sql(r"(\d\d)-(\d\d)-(\d{4})", 3, 1, 2)},
    {_parse_date_sql(r"(\d\d)-(\d\d)-(\d{4})", 3, 2, 1)},
    {_parse_date_sql(r"(\d{4})-(\d\d)-(\d\d)", 1, 2, 3)},
    {_parse_date_sql(r"(\d\d?)/(\d\d?)/(\d{4})", 3, 1, 2)},
    {_parse_date_sql(r"(\d\d)/(\d\d)/(\d\d)", 3, 1, 2, century=2000)},
    {_parse_date_sql(r"(\d\d)\.(\d\d)\.(\d{4})", 3, 1, 2)},
    {_parse_date_sql(r"(\d\d)\.(\d\d)\.(\d{4})", 3, 2, 1)},
    {_parse_date_sql(r"(\d{4})-(\d\d)-(\d\d)", 1, 3, 2)}) AS drawn_date
FROM blood_counts"""

_RECEIVED_UTC = "timezone('UTC', received_at)"

DATE_PARTS = f"""
SELECT sample_id, year({_RECEIVED_UTC})::INT AS received_year,
    quarter({_RECEIVED_UTC})::INT AS received_quarter, month({_RECEIVED_UTC})::INT AS received_month,
    (day({_RECEIVED_UTC}) // 7)::INT AS received_week
FROM blood_counts"""

ROW_STATISTICS = f"""
SELECT sample_id, list_count(readings)::INT AS present, coalesce(list_sum(readings), 0) AS row_sum,
    list_avg(readings) AS row_mean, list_stddev_samp(readings) AS row_stddev
FROM (SELECT sample_id, [{expand_template(NAN_AS_NULL)}] AS readings FROM blood_counts)"""

CELL_COUNT_MEANS = f"SELECT sample_id, {CELL_MEAN} FROM blood_counts"

CELL_COUNT_STDDEVS = f"SELECT sample_id, {CELL_STDDEV} FROM blood_counts"

_WHITE_TOTAL = (
    expand_template(f"coalesce({NAN_AS_NULL}, 0)", ["lymn", "neutn"], " + ")
    + " AS white_total"
)

WHITE_TOTALS = f"SELECT sample_id, {_WHITE_TOTAL} FROM blood_counts"

_RECODED_SEX = "CASE WHEN sex IN ('f', 'Female') THEN 'F' WHEN sex IN ('m', 'Male') THEN 'M' ELSE sex END"

RECODED_VALUES = f"""
SELECT sample_id, {_RECODED_SEX} AS sex,
    CASE WHEN ward IN ('outpatient', 'Out-patient') THEN 'Outpatient' ELSE ward END AS ward
FROM blood_counts"""


def _exceeds_limit_sql(column: str, limit: int) -> str:
    return f"coalesce({column} > {limit} AND NOT isnan({column}), false)"


def _clip_upper_sql(column: str, cap: int) -> str:
    return f"CASE WHEN {_exceeds_limit_sql(column, cap)} THEN {cap} ELSE {column} END AS {column}"


PLAUSIBLE_HEMOGLOBIN = f"""
SELECT sample_id, lab_id, hgb FROM blood_counts WHERE NOT {_exceeds_limit_sql("hgb", 25)}"""

TOP_READINGS = f"""
SELECT measure,
    row_number() OVER (PARTITION BY measure ORDER BY reading DESC, sample_id)::INT AS position,
    sample_id, reading
FROM ({union_all_sql("SELECT DISTINCT '@' AS measure, sample_id, @ AS reading FROM blood_counts")})
WHERE NOT isnan(reading) QUALIFY position <= 10"""

CAPPED_READINGS = f"""
SELECT sample_id, {_clip_upper_sql("wbc", 50)}, {_clip_upper_sql("hgb", 25)}, {_clip_upper_sql("plt", 1000)},
    {_exceeds_limit_sql("wbc", 50)}::INT + {_exceeds_limit_sql("hgb", 25)}::INT + {_exceeds_limit_sql("plt", 1000)}::INT AS clipped
FROM blood_counts"""

_ORDINAL = """
    CASE WHEN @ IS NOT NULL THEN dense_rank() OVER (ORDER BY @ NULLS LAST) - 1 END::INT AS @_code"""

ORDINAL_CODES = f"""
SELECT sample_id, {expand_template(_ORDINAL, ["sex", "ward", "analyzer"])} FROM blood_counts"""


def _class_codes_sql(source: str) -> str:
    return f"""(
    SELECT diagnosis,
        (row_number() OVER (ORDER BY count(*) DESC, diagnosis) - 1)::DOUBLE AS diagnosis_code
    FROM {source} WHERE diagnosis IS NOT NULL GROUP BY diagnosis)"""


INDEXED_LABELS = f"SELECT * FROM diagnoses LEFT JOIN {_class_codes_sql('diagnoses')} USING (diagnosis)"

IMPUTED_MEASURES = f"""
SELECT sample_id, is_train,
    {expand_template(f"coalesce({NAN_AS_NULL}, avg(CASE WHEN is_train THEN {NAN_AS_NULL} END) OVER ()) AS @")},
    {expand_template(f"({NAN_AS_NULL} IS NULL)::INT", separator=" + ")} AS gaps
FROM (SELECT *, received_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' AS is_train FROM blood_counts)"""

BINARIZED_AT_MEDIAN = f"""
WITH numbers AS (
    SELECT case_id, {expand_template(f"{NAN_AS_NULL} AS @", ["ferritin", "ferritin_estimate"])} FROM scored_cases),
cut AS (
    SELECT *, (SELECT median(ferritin) FROM numbers) AS target_median,
        (SELECT median(ferritin_estimate) FROM numbers) AS estimate_median
    FROM numbers)
SELECT case_id, coalesce(ferritin >= target_median, false)::INT AS label,
    coalesce(ferritin_estimate >= estimate_median, false)::INT AS prediction,
    target_median, estimate_median
FROM cut"""

CLEANED_FEATURES = f"""
SELECT sample_id, year({_RECEIVED_UTC})::INT AS received_year,
    month({_RECEIVED_UTC})::INT AS received_month, (day({_RECEIVED_UTC}) // 7)::INT AS received_week,
    {_WHITE_TOTAL}, {_clip_upper_sql("wbc", 50)}, hgb, {_clip_upper_sql("plt", 1000)},
    {expand_template(_ORDINAL, ["sex", "ward"])}
FROM (SELECT * REPLACE ({_RECODED_SEX} AS sex) FROM {SAMPLES} WHERE NOT {_exceeds_limit_sql("hgb", 25)})"""

PREPARED_FEATURES = f"""
SELECT sample_id, id, {MEASURE_LIST}, mean_wbc_rbc, std_wbc_rbc, {LOAD_TIME_COLUMNS} FROM {SAMPLES}"""

_INGESTED_LABELS = """(
    SELECT *, row_number() OVER (ORDER BY sample_id, diagnosed_at) AS id, count(*) OVER () AS n
    FROM (SELECT DISTINCT * FROM diagnoses))"""
_CODED_LABELS = (
    f"{_INGESTED_LABELS} JOIN {_class_codes_sql(_INGESTED_LABELS)} USING (diagnosis)"
)

PREPARED_LABELS = f"""
SELECT sample_id, diagnosed_at, id, diagnosis_code, {LOAD_TIME_COLUMNS} FROM {_CODED_LABELS}"""

PREPARED_LABEL_BATCHES = f"""
SELECT sample_id, diagnosed_at, id, {batch_start("n")} AS batch_start, diagnosis_code, {LOAD_TIME_COLUMNS}
FROM {_CODED_LABELS}"""
