"""Seeded stratified sampling of training data, with row and byte limits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, octet_length, row_number

from labloom.functions.draws import random_sort_key, uniform


def sample_rows_per_label(
    df: DataFrame,
    label: str,
    key: str,
    label_counts: Mapping[object, int],
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``max_rows`` distinct ``key`` values per label from the whole DataFrame.

    ``label_counts`` gives the approximate number of values per label. Each label is downsampled to
    about twice ``max_rows`` before the shuffle, to avoid sending all of its rows to one task.
    """
    fractions = [
        (label_value, 2.0 * max_rows / max(count, 1))
        for label_value, count in label_counts.items()
    ]
    fraction_map = create_map(*(lit(item) for pair in fractions for item in pair))
    is_sampled = (
        uniform([key], seed) < fraction_map[col(label)] if label_counts else lit(False)
    )
    sample_window = Window.partitionBy(label).orderBy(random_sort_key([key], seed), key)
    sampled_df = df.select(label, key).filter(is_sampled).distinct()
    ranked_df = sampled_df.withColumn("_rank", row_number().over(sample_window))
    return ranked_df.filter(col("_rank") <= max_rows).drop("_rank")


def sample_bytes_per_label(
    df: DataFrame, label: str, text: str, max_bytes: int, seed: int
) -> DataFrame:
    """Sample distinct texts per label, stopping before their total size exceeds ``max_bytes``.

    ``df`` must already be derived from a bounded number of rows.
    """
    text_bytes = octet_length(text) + 1
    sample_window = Window.partitionBy(label).orderBy(
        random_sort_key([text], seed), text
    )
    distinct_df = df.select(label, text).filter(text_bytes <= max_bytes).distinct()
    cumulative_df = distinct_df.withColumn(
        "_bytes", F.sum(text_bytes).over(sample_window)
    )
    return cumulative_df.filter(col("_bytes") <= max_bytes).drop("_bytes")
