"""Build training examples from samples and their diagnoses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, expr, first, lit

from labloom.functions.columns import all_present
from labloom.functions.rowwise import row_mean, row_stddev
from labloom.operators.joins import latest_per_key


def row_statistic_names(columns: Sequence[str]) -> tuple[str, str]:
    """Return the names of the derived features, such as ``mean_wbc_rbc`` and ``std_wbc_rbc``."""
    suffix = "_".join(columns)
    return f"mean_{suffix}", f"std_{suffix}"


def add_row_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the mean and the sample standard deviation across ``columns`` as features."""
    mean_col, stddev_col = row_statistic_names(columns)
    return df.withColumns(
        {mean_col: row_mean(columns), stddev_col: row_stddev(columns)}
    )


def current_labels(
    labels_df: DataFrame, keys: Sequence[str], label: str, time_col: str | None = None
) -> DataFrame:
    """Return one non-null label per key, taking the latest revision by ``time_col`` if given."""
    non_null_df = labels_df.select(
        *keys, label, col(time_col or label).alias("_time")
    ).dropna(subset=[label])
    return latest_per_key(non_null_df, keys, "_time").drop("_time")


def training_examples(
    features_df: DataFrame,
    labels_df: DataFrame,
    keys: Sequence[str],
    label: str,
    time_col: str | None = None,
) -> DataFrame:
    """Join features to their current labels, returning one row per key that has both.

    Both sides are deduplicated on the join keys, reusing the shuffle that the join already needs.
    """
    deduplicated_df = features_df.dropDuplicates(list(keys))
    return deduplicated_df.join(
        current_labels(labels_df, keys, label, time_col), list(keys)
    )


def count_row_attrition(
    features_df: DataFrame,
    labels_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label: str,
    by: Sequence[str],
) -> DataFrame:
    """Count how many ``raw_rows`` in each group are duplicate, unlabelled, incomplete or usable."""
    samples_df = features_df.groupBy(*keys).agg(
        *(first(name).alias(name) for name in by),
        count("*").alias("_copies"),
        bool_and(all_present(columns)).alias("_complete"),
    )
    labelled_keys = labels_df.dropna(subset=[label]).select(
        *keys, lit(True).alias("_labelled")
    )
    joined_df = samples_df.join(
        labelled_keys.dropDuplicates(list(keys)), list(keys), "left"
    )
    return joined_df.groupBy(*by).agg(
        expr("sum(_copies) AS raw_rows"),
        expr("sum(_copies - 1) AS repeated"),
        expr("count_if(_labelled IS NULL) AS unlabelled"),
        expr("count_if(_labelled AND NOT _complete) AS incomplete"),
        expr("count_if(_labelled AND _complete) AS usable"),
    )
