"""DuckDB SQL equivalent of the :mod:`labloom.queries.mitigation` query that needs no fitting."""

GROUP_ROC_POINTS = """
WITH cases AS (
    SELECT coalesce(sex, '(missing)') AS sex, coalesce(age_band, '(missing)') AS age_band,
        probability[1] AS cutoff, (true_code <> 0)::INT AS positive
    FROM (SELECT DISTINCT * FROM scored_cases WHERE dataset_type = 'train'))
SELECT DISTINCT sex, age_band, cutoff,
    (sum(positive) OVER flagged)::BIGINT AS tp, (sum(1 - positive) OVER flagged)::BIGINT AS fp,
    tp / nullif(sum(positive) OVER whole, 0) AS tpr,
    fp / nullif(sum(1 - positive) OVER whole, 0) AS fpr
FROM cases
WINDOW whole AS (PARTITION BY sex, age_band),
    flagged AS (PARTITION BY sex, age_band ORDER BY cutoff)"""
