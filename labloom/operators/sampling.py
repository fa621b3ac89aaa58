"""Samples, splits and class weights. Membership depends only on a row's key and the seed."""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from labloom.functions.draws import RANDOM_KEY_BITS, random_sort_key, uniform
from labloom.functions.frozen import serialize_value, deserialize_value
from labloom.operators.rows import SPLIT_COLUMN, TEST, TRAIN

MAX_EXTRACT_ROWS = 100_000
CELL_BITS = 10
SORTED_ROWS = 4_096


def _rows_for_first_keys(
    df: DataFrame, keys: Sequence[str], n: int, *order: Column
) -> DataFrame:
    """Return one row for each of the first ``n`` keys, shuffling only key columns to find them."""
    if n > MAX_EXTRACT_ROWS:
        raise ValueError(
            f"An extract has at most {MAX_EXTRACT_ROWS} rows; use a split instead"
        )
    top_keys_df = df.select(*keys).distinct().orderBy(*order, *keys).limit(n)
    return df.join(broadcast(top_keys_df), list(keys), "left_semi").dropDuplicates(
        list(keys)
    )


def first_rows(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return one row for each of the ``n`` lowest keys, with a 1-based ``position``.

    Intended for small extracts.
    """
    value_columns = [name for name in df.columns if name not in keys]
    sorted_rows = sort_array(collect_list(struct(*keys, *value_columns)))
    top_df = _rows_for_first_keys(df, keys, n).agg(sorted_rows.alias("kept"))
    return top_df.select(posexplode("kept")).select(
        "col.*", (col("pos") + 1).alias("position")
    )


def sample_fraction(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.1, seed: int = 123
) -> DataFrame:
    """Sample each key with probability ``fraction``."""
    return df.filter(uniform(keys, seed) < fraction)


def sample_n(
    df: DataFrame, keys: Sequence[str], n: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to ``n`` keys without replacement into a small extract with one row per key."""
    return _rows_for_first_keys(df, keys, n, random_sort_key(keys, seed))


def split_random(
    df: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, float] | None = None,
    seed: int = 42,
) -> DataFrame:
    """Assign each key a random ``dataset_type`` by ``weights`` (default: 80% train, 20% test)."""
    weights = weights or {TRAIN: 0.8, TEST: 0.2}
    random_value = uniform(keys, seed) * sum(weights.values())
    upper_bounds = zip(weights, accumulate(weights.values()), strict=True)
    cases = [when(random_value < bound, name) for name, bound in upper_bounds]
    return df.withColumn(SPLIT_COLUMN, coalesce(*cases[:-1], lit(list(weights)[-1])))


def split_exact(
    df: DataFrame, keys: Sequence[str], test_size: float = 0.2, seed: int = 0
) -> DataFrame:
    """Assign exactly ``ceil(test_size * n)`` random rows to test and the rest to train.

    Keys must be unique. The test rows are those with the lowest random sort keys. Successive
    histograms each narrow the search for the cutoff about 1000x, avoiding a full sort or shuffle.
    """
    if not 0 < test_size < 1:
        raise ValueError("The test size must lie between 0 and 1")
    random_key = random_sort_key(keys, seed)
    bucket_df, rank = _find_quantile_bucket(df, random_key, Fraction(str(test_size)))
    sort_key = struct(random_key.alias("_ticket"), *keys)
    lowest_df = bucket_df.select(sort_key.alias("place")).orderBy("place").limit(rank)
    cutoff = deserialize_value(
        lowest_df.agg(serialize_value(F.max("place"))).first()[0],
        lowest_df.schema["place"].dataType,
    )
    return df.withColumn(SPLIT_COLUMN, when(sort_key <= cutoff, TEST).otherwise(TRAIN))


def _find_quantile_bucket(
    df: DataFrame, random_key: Column, share: Fraction
) -> tuple[DataFrame, int]:
    """Return the small bucket containing the ``share`` quantile and the quantile's rank in it."""
    bucket_df, rank = df, None
    for shift in range(RANDOM_KEY_BITS - CELL_BITS, -1, -CELL_BITS):
        histogram = sorted(
            bucket_df.groupBy(shiftright(random_key, shift)).count().collect()
        )
        cumulative_counts = list(accumulate(size for _, size in histogram))
        if not cumulative_counts:
            return bucket_df, 0
        rank = rank or math.ceil(share * cumulative_counts[-1])
        index = bisect_left(cumulative_counts, rank)
        bucket_id, size = histogram[index]
        bucket_df = df.filter(shiftright(random_key, shift) == bucket_id)
        rank = rank - (cumulative_counts[index] - size)
        if size <= SORTED_ROWS:
            break
    return bucket_df, rank


def balancing_weight(row_count: int, positives: int, label: str = "label") -> Column:
    """Return a weight column that gives classes 1 and 0 the same total weight."""
    return when(
        col(label) == 1, row_count / positives - 1 if positives else 1.0
    ).otherwise(1.0)


def add_class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Add a ``weight`` column computed by :func:`balancing_weight` from the class counts."""
    row_count, positives = df.agg(count("*"), count_if(col(label) == 1)).first()
    return df.withColumn("weight", balancing_weight(row_count, positives, label))
