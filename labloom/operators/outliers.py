"""Local outlier probabilities (Kriegel, Kröger, Schubert and Zimek 2009)."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, when

from labloom.functions.columns import all_present, double_sql, number_sql, quoted
from labloom.operators.neighbours import nearest_neighbours
from labloom.workspace import checkpoint

# Abramowitz and Stegun's approximation 7.1.26 of the error function, accurate to 1.5e-7.
_ERF_SCALE = 0.3275911
_ERF_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def compute_outlier_probabilities(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int = 10,
    extent: float = 3.0,
    num_curves: int = 3,
    search_window: int = 192,
) -> DataFrame:
    """Compute each row's local outlier probability (LoOP), from 0 to 1.

    Returns the key, ``neighbours`` (nearest first), ``spread`` (the root mean square of their
    distances) and ``outlier_probability``. Uses Gower distance: the mean over columns of the
    absolute difference divided by the column's range. Rows with missing values are dropped and the
    rest are deduplicated by key. The result is empty unless more than ``k`` rows remain.
    ``num_curves`` and ``search_window`` control the accuracy of :func:`nearest_neighbours`.
    """
    feature_names = [f"x{position}" for position in range(len(columns))]
    complete_df = df.filter(all_present(columns)).selectExpr(
        quoted(key), *map(number_sql, columns)
    )
    features_df = complete_df.toDF("key", *feature_names)
    min_max_exprs = (f"(min({x}), max({x}))" for x in feature_names)
    ranges = features_df.selectExpr(*min_max_exprs).first()
    scaled_exprs = [
        f"({x} - {double_sql(low)}) / {double_sql(high - low)}" if low != high else "0D"
        for x, (low, high) in zip(feature_names, ranges, strict=True)
    ]
    points_df = features_df.dropDuplicates(["key"]).selectExpr(
        "key", f"array({', '.join(scaled_exprs)}) AS point"
    )
    sum_squares_sql = (
        "aggregate(distances, 0D, (total, distance) -> total + distance * distance)"
    )
    knn_df = nearest_neighbours(points_df, k, num_curves, search_window)
    spread_sql = f"sqrt({sum_squares_sql} / {k}) AS spread"
    spreads_df = knn_df.selectExpr(
        "spark_partition_id() AS part", "key", "neighbours", spread_sql
    )
    factor = expr("coalesce(try_divide(spread, around) - 1, 0D)")
    factors_df = checkpoint(
        _with_mean_neighbour_spread(checkpoint(spreads_df)).withColumn("factor", factor)
    )
    mean_square = factors_df.selectExpr("avg(factor * factor)").first()[0]
    scale = extent * math.sqrt(2 * (mean_square or 1))
    probability = when(col("factor") > 0, _erf(col("factor") / scale)).otherwise(0.0)
    return factors_df.select(
        col("key").alias(key),
        "neighbours",
        "spread",
        probability.alias("outlier_probability"),
    )


def _with_mean_neighbour_spread(spreads_df: DataFrame) -> DataFrame:
    """Add ``around``, the mean spread of a row's neighbours.

    Each partition (``part``) covers a bounded range of a space-filling curve, so most neighbours
    are in the same partition. Only external neighbours are joined, once per partition. A key is
    referenced only by nearby rows, so the join is not skewed.
    """
    spreads_df = spreads_df.filter("key IS NOT NULL")
    num_partitions = (spreads_df.agg(F.max("part")).first()[0] or 0) + 1
    grouped = spreads_df.repartitionById(num_partitions, "part").groupBy("part")
    external_keys_df = grouped.applyInArrow(
        _find_external_neighbours, spreads_df.select("part", "key").schema.toNullable()
    )
    lookup_df = external_keys_df.join(
        spreads_df.select("key", "spread"), "key"
    ).repartitionById(num_partitions, "part")
    schema = spreads_df.schema.toNullable().add("around", "double")
    return grouped.cogroup(lookup_df.groupBy("part")).applyInArrow(
        _append_neighbour_spread, schema
    )


def _find_external_neighbours(part: pa.Table) -> pa.Table:
    neighbour_keys = pc.list_flatten(part["neighbours"]).unique()
    keys = neighbour_keys.filter(
        pc.invert(pc.is_in(neighbour_keys, part["key"].combine_chunks()))
    )
    return pa.table({"part": pa.repeat(part["part"][0], len(keys)), "key": keys})


def _append_neighbour_spread(part: pa.Table, answers: pa.Table) -> pa.Table:
    keys, spreads = (
        pa.concat_arrays(part[name].chunks + answers[name].chunks)
        for name in ("key", "spread")
    )
    neighbour_spreads = spreads.take(
        pc.index_in(pc.list_flatten(part["neighbours"]), keys)
    )
    mean_spreads = np.nanmean(
        np.asarray(neighbour_spreads).reshape(len(part), -1), axis=1
    )
    return part.append_column("around", pa.array(mean_spreads))


def _erf(positive_x: Column) -> Column:
    t = 1 / (1 + _ERF_SCALE * positive_x)
    polynomial = lit(0.0)
    for coefficient in reversed(_ERF_COEFFICIENTS):
        polynomial = (polynomial + coefficient) * t
    return 1 - polynomial * exp(-positive_x * positive_x)
