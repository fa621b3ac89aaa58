"""Detection and handling of missing values and outliers in numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnan,
    lit,
    pmod,
    row_number,
    when,
)

from labloom.functions.columns import number, number_sql, explode_rows_sql, text_sql
from labloom.functions.draws import random_sort_key

_BUCKETS_PER_RANK = 8


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's mean, ignoring missing values, or ``None`` if it has no values."""
    means = df.selectExpr(*(f"avg({number_sql(name)})" for name in columns)).first()
    return dict(zip(columns, means, strict=True))


def impute_mean(
    train_df: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Fill missing values in ``df`` with the mean from ``train_df``, or null if there is none."""
    means = column_means(train_df, columns)
    return df.withColumns(
        {name: coalesce(number(name), lit(means[name])) for name in columns}
    )


def exceeds(name: str, threshold: float) -> Column:
    """Test whether the column exceeds ``threshold``. Missing values give false, never null."""
    return col(name).isNotNull() & (col(name) > threshold) & ~isnan(name)


def split_at_threshold(
    df: DataFrame, name: str, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose value is missing or at most ``threshold``, and rows above it."""
    return df.filter(~exceeds(name, threshold)), df.filter(exceeds(name, threshold))


def clip_upper(
    df: DataFrame, caps: Mapping[str, float], count_as: str | None = None
) -> DataFrame:
    """Clip each column to its cap, optionally counting clipped values per row in ``count_as``."""
    updates = {
        name: when(exceeds(name, cap), cap).otherwise(col(name))
        for name, cap in caps.items()
    }
    if count_as:
        updates[count_as] = sum(
            exceeds(name, cap).cast("int") for name, cap in caps.items()
        )
    return df.withColumns(updates)


def top_n_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], n: int = 10
) -> DataFrame:
    """Return each column's ``n`` largest values as ``measure``, ``position``, keys and ``reading``.

    Ties are broken by key, and duplicate rows count once. A first pass hashes the keys into buckets
    and takes each bucket's maximum. The n-th highest maximum is a lower bound for the top ``n``, so
    smaller values are filtered out before the shuffle and sort.
    """
    buckets_df = df.groupBy(
        pmod(random_sort_key(keys, 0), lit(_BUCKETS_PER_RANK * n))
    ).agg(*(expr(f"max({number_sql(name)})") for name in columns))
    maxima = buckets_df.collect()
    lower_bounds = []
    for i in range(1, len(columns) + 1):
        sorted_maxima = sorted(
            (row[i] for row in maxima if row[i] is not None), reverse=True
        )
        lower_bounds.append(
            sorted_maxima[n - 1] if len(sorted_maxima) >= n else float("-inf")
        )

    unpivot_sql = explode_rows_sql(
        {
            "measure": text_sql(name),
            "reading": number_sql(name),
            "_floor": f"double('{bound!r}')",
        }
        for name, bound in zip(columns, lower_bounds, strict=True)
    )
    candidates = (
        df.select(*keys, expr(unpivot_sql)).filter("reading >= _floor").distinct()
    )
    window = Window.partitionBy("measure").orderBy(desc("reading"), *keys)
    ranked_df = candidates.withColumn("position", row_number().over(window))
    return ranked_df.filter(col("position") <= n).select(
        "measure", "position", *keys, "reading"
    )
