"""DuckDB SQL equivalents of the non-random queries in :mod:`labloom.queries.sampling`."""

from labloom.queries.lab_sql import MEASURE_LIST

FIRST_TEST_CASES = f"""
SELECT case_id, row_number() OVER (ORDER BY case_id)::INT AS position, {MEASURE_LIST}, true_code
FROM (SELECT DISTINCT * FROM scored_cases WHERE dataset_type = 'test')
QUALIFY position <= 500"""

CLASS_WEIGHTS = """
SELECT case_id, (true_code <> 0)::INT AS label,
    CASE WHEN true_code <> 0 THEN count(*) OVER () / sum((true_code <> 0)::INT) OVER () - 1
        ELSE 1 END AS weight
FROM scored_cases WHERE dataset_type = 'train'"""
