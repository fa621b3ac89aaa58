"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    expr,
    first,
    floor,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, IntegralType, StringType

from labloom.functions.columns import quoted, sum_sql
from labloom.session import run_concurrently, slot_count

BROADCAST_BYTES = 16 * 2**20
HOT_KEYS = 10_000
COPIES_PER_CHUNK = 50_000
KEY_RANGES = 64
_KEY_BUCKETS = 1_024
_MAX_SALTS = 4_096


def total_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of ``df`` in bytes."""
    sizes = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        name = quoted(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(f"coalesce(octet_length({name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(f"coalesce(4L * octet_length(to_json({name})), 0)")
    return expr(f"coalesce(sum({sum_sql(sizes)}), 0)")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key of a wide DataFrame, dropping duplicates map-side before the shuffle.

    With string columns, aggregating the row as a single struct is faster than ``dropDuplicates``.
    """
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    if not value_columns:
        return df.distinct()
    deduplicated_df = df.groupBy(*keys).agg(first(struct(*value_columns)).alias("_row"))
    return deduplicated_df.select(*keys, "_row.*").select(*map(quoted, df.columns))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    return df.agg(total_bytes(df)).first()[0] <= BROADCAST_BYTES


def find_broadcastable_values(df: DataFrame, column: str) -> set:
    """Return the values of a low-cardinality ``column`` whose rows pass :func:`fits_broadcast`."""
    sizes = df.groupBy(column).agg(total_bytes(df)).collect()
    return {value for value, size in sizes if size <= BROADCAST_BYTES}


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight: str,
    small: bool | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per key.

    A small lookup table is broadcast; pass ``small`` to reuse a :func:`fits_broadcast` result.
    A large one uses a single shuffle join. The hottest keys, ranked by the row count in the
    ``weight`` column, are salted, and no other key holds more than ``1 / HOT_KEYS`` of all rows.
    Only hashes of the hot keys are broadcast, so the size is bounded regardless of key length.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(broadcast(lookup_df.drop(weight)), keys, "left")
    key_hash = xxhash64(*map(quoted, keys))
    skewed_df = lookup_df.filter(col(weight) > COPIES_PER_CHUNK).select(
        key_hash.alias("_hash"), weight
    )
    num_salts = least(ceil(F.max(weight) / COPIES_PER_CHUNK), lit(_MAX_SALTS)).alias(
        "_salts"
    )
    hot_keys_df = (
        skewed_df.orderBy(desc(weight), "_hash")
        .limit(HOT_KEYS)
        .groupBy("_hash")
        .agg(num_salts)
    )

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        cast_keys = (
            col(quoted(key)).try_cast(lookup_df.schema[key].dataType) for key in keys
        )
        joined_df = input_df.withColumn("_hash", xxhash64(*cast_keys)).join(
            broadcast(hot_keys_df), "_hash", "left"
        )
        return joined_df.withColumn("_salt", expr(salt_sql)).drop("_hash", "_salts")

    # Salt by partition ID: unlike a random salt, it is stable across task retries.
    salted_df = add_salt(df, "spark_partition_id() % coalesce(_salts, 1)")
    replicated_df = add_salt(
        lookup_df.drop(weight), "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    keys_not_null = expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    # Null keys never match, so they can be spread across partitions.
    salt = when(keys_not_null, col("_salt")).otherwise(spark_partition_id())
    return (
        salted_df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], "left")
        .drop("_salt")
    )


@dataclass(frozen=True)
class KeySet:
    """A batch's keys and their precomputed statistics, used to filter much larger tables."""

    rows: DataFrame
    row_count: int
    most_copies: int
    has_null: bool
    small: bool
    lowest: object
    highest: object

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], copies: str | None = None
    ) -> "KeySet":
        """Compute key statistics. If ``df`` is pre-aggregated, ``copies`` is its count column."""
        keys_df = df.select(*keys)
        first_key = col(keys[0])
        any_null = expr(" OR ".join(f"{quoted(key)} IS NULL" for key in keys))
        max_copies_expr = F.max(copies or lit(1))
        row_count, max_copies, null_count, size_bytes, min_key, max_key = df.agg(
            F.count("*"),
            max_copies_expr,
            count_if(any_null),
            total_bytes(keys_df),
            F.min(first_key),
            F.max(first_key),
        ).first()
        return cls(
            keys_df,
            row_count,
            max_copies or 0,
            null_count > 0,
            size_bytes <= BROADCAST_BYTES,
            min_key,
            max_key,
        )

    @cached_property
    def in_range(self) -> Column:
        """A predicate on the first key column that enables file skipping.

        For integer keys it excludes the widest gaps, so a late-arriving key does not force a scan
        of everything between it and the other keys.
        """
        first_key = col(self.rows.columns[0])
        key_type = self.rows.schema[0].dataType
        if not isinstance(key_type, IntegralType | StringType):
            return lit(True)
        if isinstance(key_type, StringType) or self.lowest == self.highest:
            return first_key.between(self.lowest, self.highest)
        bucket = floor(first_key / ((self.highest - self.lowest) // _KEY_BUCKETS + 1))
        bounds_df = (
            self.rows.filter(first_key.isNotNull())
            .groupBy(bucket)
            .agg(F.min(first_key), F.max(first_key))
        )
        buckets, lows, highs = zip(*sorted(bounds_df.collect()), strict=True)
        gaps = [i for i in range(1, len(buckets)) if buckets[i] > buckets[i - 1] + 1]
        splits = sorted(
            sorted(gaps, key=lambda i: highs[i - 1] - lows[i])[: KEY_RANGES - 1]
        )
        predicates = (
            first_key.between(lows[start], highs[end - 1])
            for start, end in pairwise([0, *splits, len(buckets)])
        )
        return reduce(or_, predicates)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to a superset of the matching rows without shuffling it.

        The key ranges enable file skipping. The result is exact if the keys can be broadcast.
        """
        df = df.filter(self.in_range)
        return (
            df.join(broadcast(self.rows), self.rows.columns, "left_semi")
            if self.small
            else df
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows of ``df`` that match one of the keys."""
        df = self.narrow(df)
        return (
            df
            if self.small
            else df.join(self.rows.distinct(), self.rows.columns, "left_semi")
        )


def latest_per_key(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Return the latest row per key by ``time_column``, breaking ties on the other columns.

    Uses an aggregation rather than a window, so rows are reduced before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, time_column)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(time_column, *value_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def join_features_labels(
    features: DataFrame, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join features and labels. Duplicate keys fan out and null keys are dropped.

    Rows are first counted by key to detect skew. Without hot keys, each side is shuffled once.
    Otherwise duplicates are collapsed to counts before the join and exploded after it, and
    heavily duplicated pairs are split into chunks across multiple tasks.
    """
    spark = features.sparkSession
    chunk_size = COPIES_PER_CHUNK
    key_counts = (
        df.groupBy(*keys).agg(F.count("*").alias("_rows")) for df in (features, labels)
    )
    max_counts = run_concurrently(
        spark, [df.agg(F.max("_rows")).first for df in key_counts]
    )
    if math.prod(count or 0 for (count,) in max_counts) <= chunk_size:
        return features.join(labels, list(keys))
    left_df = features.groupBy(*features.columns).agg(F.count("*").alias("_left"))
    right_df = labels.groupBy(*labels.columns).agg(F.count("*").alias("_right"))
    repeat_sql = (
        f"array_repeat(true, int(least(_left * _right - _first, {chunk_size}L)))"
    )
    # Set the partition count explicitly, or Spark would coalesce the tiny unexploded chunks.
    num_partitions = max(
        4 * slot_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        left_df.join(right_df, list(keys))
        .withColumn(
            "_first", expr(f"explode(sequence(0L, _left * _right - 1, {chunk_size}L))")
        )
        .repartition(num_partitions, *keys, "_first")
        .withColumn("_copy", expr(f"explode({repeat_sql})"))
        .drop("_left", "_right", "_first", "_copy")
    )


def left_join_by_key(
    df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join labels or predictions onto ``df`` by key, keeping unmatched rows.

    Both sides must have one row per key.
    """
    return df.join(right_df, list(keys), "left")
