"""DuckDB SQL equivalents of the queries in :mod:`labloom.queries.integrity`."""

from collections.abc import Sequence

from labloom.queries.integrity import CATEGORY_COLUMNS
from labloom.queries.lab import AUDITED_ATTRIBUTES, MEASURES
from labloom.queries.lab_sql import (
    DOUBLE_COLUMNS,
    NAN_AS_NULL,
    OTHER_COLUMNS,
    TEXT_COLUMNS,
    expand_template,
    union_all_sql,
)


def _unpivot_sql(table: str, kind: str, columns: Sequence[str]) -> str:
    number_expr = NAN_AS_NULL if kind == "double" else "NULL::DOUBLE"
    value_expr = f"({NAN_AS_NULL} + 0)::VARCHAR" if kind == "double" else "@::VARCHAR"
    template = f"""
        SELECT '{table}' AS table_name, '@' AS column_name, '{kind}' AS kind, row_no,
            {value_expr} AS value, {number_expr} AS number, @ IS NULL AS is_null
        FROM numbered_{table}"""
    return union_all_sql(template, columns)


# Unpivot both raw tables to one row per cell and profile each column.
_PROFILE_CTES = f"""
numbered_blood_counts AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM blood_counts),
numbered_diagnoses AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM diagnoses),
cells AS MATERIALIZED (
    {_unpivot_sql("blood_counts", "text", TEXT_COLUMNS)} UNION ALL
    {_unpivot_sql("blood_counts", "double", DOUBLE_COLUMNS)} UNION ALL
    {_unpivot_sql("blood_counts", "other", OTHER_COLUMNS)} UNION ALL
    {_unpivot_sql("diagnoses", "text", ("diagnosis",))} UNION ALL
    {_unpivot_sql("diagnoses", "other", ("sample_id", "diagnosed_at"))}),
profiles AS (
    SELECT table_name, column_name, kind, count(*) AS row_count,
        count(DISTINCT value) + bool_or(value IS NULL)::INT AS distinct_values,
        column_name NOT IN ('received_at', 'diagnosed_at')
            AND count(*) FILTER (number <> floor(number)) = 0 AS eligible,
        eligible AND 100 * distinct_values <= 5 * row_count AS is_categorical
    FROM cells GROUP BY table_name, column_name, kind),
detected AS (SELECT * FROM cells JOIN profiles USING (table_name, column_name, kind))"""

_SINGLE_VALUE = """
SELECT table_name, column_name, count(value) AS present_rows, count(DISTINCT value) > 1 AS passed
FROM cells GROUP BY table_name, column_name"""

_SPECIAL_CHARACTERS = r"""
SELECT table_name, column_name, count(*) FILTER (value <> '') AS text_rows,
    count(*) FILTER (value <> '' AND NOT regexp_matches(value, '[\p{L}\p{N}]')) AS special_rows,
    special_rows / nullif(text_rows, 0) AS share, coalesce(share <= 0.001, true) AS passed
FROM cells WHERE kind = 'text' GROUP BY table_name, column_name"""

_MIXED_NULLS = """
SELECT table_name, column_name, count(DISTINCT spelling)::INT AS spellings,
    count(spelling) AS missing_rows, spellings <= 1 AS passed
FROM (
    SELECT *, CASE WHEN is_null THEN 'true null' WHEN value IS NULL THEN 'not a number'
        WHEN lower(trim(value, ' ')) IN ('', 'null', 'none', 'nan', 'n/a')
        THEN lower(trim(value, ' ')) END AS spelling
    FROM cells)
GROUP BY table_name, column_name"""

_MIXED_TYPES = r"""
SELECT table_name, column_name,
    count(*) FILTER (regexp_full_match(trim(value, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
        AS number_rows,
    count(value) - number_rows AS text_rows,
    least(number_rows, text_rows) / nullif(count(value), 0) AS rare_share,
    coalesce(rare_share NOT BETWEEN 0.01 AND 0.1, true) AS passed
FROM cells WHERE kind = 'text' GROUP BY table_name, column_name"""

_STRING_VARIANTS = r"""
SELECT table_name, column_name, regexp_replace(lower(value), '[^\p{L}\p{N}]', '', 'g') AS base_form,
    list_sort(list(DISTINCT value)) AS variants, count(*) AS row_count
FROM cells WHERE kind = 'text' AND base_form <> ''
GROUP BY table_name, column_name, base_form HAVING count(DISTINCT value) > 1"""

_STRING_LENGTH = """
WITH lengths AS (
    SELECT table_name, column_name, length(value) AS size
    FROM detected WHERE kind = 'text' AND NOT is_categorical),
quartiles AS (
    SELECT table_name, column_name, quantile_cont(size, 0.25) AS q1, quantile_cont(size, 0.75) AS q3
    FROM lengths GROUP BY ALL)
SELECT table_name, column_name, q1, q3,
    count(*) FILTER (size < q1 - 4 * (q3 - q1) OR size > q3 + 4 * (q3 - q1)) AS outlier_rows,
    outlier_rows / nullif(count(size), 0) AS share, outlier_rows = 0 AS passed
FROM lengths JOIN quartiles USING (table_name, column_name)
GROUP BY table_name, column_name, q1, q3"""


def _duplicate_counts_sql(table: str, columns: str) -> str:
    return f"""
    SELECT (SELECT count(*) FROM {table}) AS row_count, count(*) AS distinct_rows
    FROM (SELECT DISTINCT {columns} FROM {table})"""


_DUPLICATE_CHECK_COLUMNS = """
    (row_count - distinct_rows) / nullif(row_count, 0) AS share,
    coalesce(share <= 0.05, true) AS passed"""
_ALL_COLUMNS_NAN_AS_NULL = (
    f"* REPLACE ({expand_template(f'{NAN_AS_NULL} AS @', DOUBLE_COLUMNS)})"
)


def _numeric_correlation_sql(numeric_predicate: str) -> str:
    return f"""
    WITH chosen AS (
        SELECT table_name, column_name, row_no, number FROM detected WHERE {numeric_predicate}
        QUALIFY bool_and(number IS NOT NULL) OVER (PARTITION BY table_name, row_no)),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY table_name, column_name ORDER BY number)
            + (count(*) OVER (PARTITION BY table_name, column_name, number) - 1) / 2 AS mean_rank
        FROM chosen)
    SELECT table_name, a.column_name AS column_a, b.column_name AS column_b, count(*) AS row_count,
        nullif(corr(a.mean_rank, b.mean_rank), 'nan'::DOUBLE) AS correlation,
        coalesce(abs(correlation) <= 0.9, true) AS passed
    FROM ranked a JOIN ranked b USING (table_name, row_no) WHERE a.column_name < b.column_name
    GROUP BY table_name, column_a, column_b"""


def _categorical_association_sql(categorical_predicate: str) -> str:
    return f"""
    WITH chosen AS (
        SELECT table_name, column_name, row_no, value FROM detected WHERE {categorical_predicate}),
    joint AS (
        SELECT table_name, a.column_name AS column_a, b.column_name AS column_b,
            a.value AS x, b.value AS y, count(*) AS n
        FROM chosen a JOIN chosen b USING (table_name, row_no) WHERE a.column_name < b.column_name
        GROUP BY ALL),
    margins AS (
        SELECT *, sum(n) OVER (PARTITION BY table_name, column_a, column_b) AS total,
            sum(n) OVER (PARTITION BY table_name, column_a, column_b, x) AS n_x,
            sum(n) OVER (PARTITION BY table_name, column_a, column_b, y) AS n_y
        FROM joint),
    measured AS (
        SELECT table_name, column_a, column_b, 2 * sum(n * ln(n / n_x * total / n_y))
            / nullif(sum(n * (ln(total / n_x) + ln(total / n_y))), 0) AS u
        FROM margins GROUP BY ALL)
    SELECT table_name, column_a, column_b, CASE WHEN u < 1e-9 THEN 0 ELSE u END AS association,
        coalesce(u <= 0.9, true) AS passed
    FROM measured"""


def _mixed_association_sql(categorical_predicate: str, numeric_predicate: str) -> str:
    return f"""
    WITH pairs AS (
        SELECT table_name, a.column_name AS category_column, b.column_name AS numeric_column,
            a.value AS category, b.number AS x
        FROM (SELECT * FROM detected WHERE {categorical_predicate}) a
        JOIN (SELECT * FROM detected WHERE {numeric_predicate}) b USING (table_name, row_no)),
    overall AS (
        SELECT table_name, category_column, numeric_column, count(x) AS row_count, avg(x) AS mean,
            CASE WHEN min(x) < max(x) THEN var_pop(x) * count(x) END AS squares
        FROM pairs GROUP BY ALL),
    categories AS (
        SELECT table_name, category_column, numeric_column, category, count(x) AS n, avg(x) AS own
        FROM pairs GROUP BY ALL),
    measured AS (
        SELECT table_name, category_column, numeric_column, row_count,
            sqrt(sum(n * (own - mean) ^ 2 / squares)) AS ratio
        FROM overall JOIN categories USING (table_name, category_column, numeric_column)
        GROUP BY ALL)
    SELECT * EXCLUDE (ratio), CASE WHEN ratio < 1e-6 THEN 0 ELSE ratio END AS association,
        coalesce(ratio <= 0.9, true) AS passed
    FROM measured"""


def _blood_counts_check_sql(check_sql: str) -> str:
    return f"""
    WITH {_PROFILE_CTES} SELECT * EXCLUDE (table_name) FROM ({check_sql}) WHERE table_name = 'blood_counts'"""


_IS_MEASURE = f"""column_name IN ({expand_template("'@'")})"""
_IS_CATEGORY = f"""column_name IN ({expand_template("'@'", CATEGORY_COLUMNS)})"""
_IS_NUMERIC = "kind = 'double' AND NOT is_categorical"

CATEGORICAL_COLUMNS = f"WITH {_PROFILE_CTES} SELECT * EXCLUDE (kind) FROM profiles"
SINGLE_VALUE = _blood_counts_check_sql(_SINGLE_VALUE)
SPECIAL_CHARACTERS = _blood_counts_check_sql(_SPECIAL_CHARACTERS)
MIXED_NULLS = _blood_counts_check_sql(_MIXED_NULLS)
MIXED_TYPES = _blood_counts_check_sql(_MIXED_TYPES)
STRING_VARIANTS = _blood_counts_check_sql(_STRING_VARIANTS)
STRING_LENGTH = _blood_counts_check_sql(_STRING_LENGTH)
NUMERIC_CORRELATION = _blood_counts_check_sql(_numeric_correlation_sql(_IS_MEASURE))
CATEGORICAL_ASSOCIATION = _blood_counts_check_sql(
    _categorical_association_sql(_IS_CATEGORY)
)
MIXED_ASSOCIATION = _blood_counts_check_sql(
    _mixed_association_sql(_IS_CATEGORY, _IS_MEASURE)
)

FEATURE_ASSOCIATIONS = f"""
WITH numbered_scored_cases AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM scored_cases),
detected AS MATERIALIZED (
    {_unpivot_sql("scored_cases", "other", AUDITED_ATTRIBUTES)} UNION ALL
    {_unpivot_sql("scored_cases", "double", MEASURES)})
SELECT 'numeric_correlation' AS method, column_a, column_b, correlation AS association, passed
    FROM ({_numeric_correlation_sql(_IS_MEASURE)})
UNION ALL SELECT 'categorical_association', column_a, column_b, association, passed
    FROM ({_categorical_association_sql("kind = 'other'")})
UNION ALL SELECT 'mixed_association', least(category_column, numeric_column),
        greatest(category_column, numeric_column), association, passed
    FROM ({_mixed_association_sql("kind = 'other'", _IS_MEASURE)})"""

DUPLICATE_ROWS = f"""
SELECT *, {_DUPLICATE_CHECK_COLUMNS} FROM (
    SELECT 'all_columns' AS scope, * FROM ({_duplicate_counts_sql("blood_counts", _ALL_COLUMNS_NAN_AS_NULL)})
    UNION ALL SELECT 'measures', * FROM ({_duplicate_counts_sql("blood_counts", expand_template(NAN_AS_NULL))}))"""

INTEGRITY_RESULTS = f"""
WITH {_PROFILE_CTES}
SELECT table_name, 'single_value' AS check_name, column_name AS subject, passed
    FROM ({_SINGLE_VALUE})
UNION ALL SELECT table_name, 'special_characters', column_name, passed FROM ({_SPECIAL_CHARACTERS})
UNION ALL SELECT table_name, 'mixed_nulls', column_name, passed FROM ({_MIXED_NULLS})
UNION ALL SELECT table_name, 'mixed_types', column_name, passed FROM ({_MIXED_TYPES})
UNION ALL SELECT table_name, 'string_length', column_name, passed FROM ({_STRING_LENGTH})
UNION ALL SELECT table_name, 'string_variants', column_name, count(base_form) = 0
    FROM profiles LEFT JOIN ({_STRING_VARIANTS}) USING (table_name, column_name)
    WHERE kind = 'text' GROUP BY table_name, column_name
UNION ALL SELECT table_name, 'duplicate_rows', '*', passed FROM (
    SELECT *, {_DUPLICATE_CHECK_COLUMNS} FROM (
        SELECT 'blood_counts' AS table_name, * FROM ({_duplicate_counts_sql("blood_counts", _ALL_COLUMNS_NAN_AS_NULL)})
        UNION ALL SELECT 'diagnoses', * FROM ({_duplicate_counts_sql("diagnoses", "*")})))
UNION ALL SELECT table_name, 'numeric_correlation', column_a || '|' || column_b, passed
    FROM ({_numeric_correlation_sql(_IS_NUMERIC)})
UNION ALL SELECT table_name, 'categorical_association', column_a || '|' || column_b, passed
    FROM ({_categorical_association_sql("is_categorical")})
UNION ALL SELECT table_name, 'mixed_association',
        least(category_column, numeric_column) || '|' || greatest(category_column, numeric_column),
        passed
    FROM ({_mixed_association_sql("is_categorical", _IS_NUMERIC)})"""
