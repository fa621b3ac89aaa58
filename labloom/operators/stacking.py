"""Helpers for applying the same transformation to many columns in batches.

Columnar formats can read a few columns at a time at no extra cost. Batching keeps each generated
method small enough to compile and produces multiple tasks even for a single file.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame

from labloom.functions.columns import explode_rows_sql

T = TypeVar("T")

COLUMNS_PER_BATCH = 7


def map_column_batches(
    columns: Sequence[T], transform: Callable[[Sequence[T]], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to small batches of ``columns`` and union the results."""
    starts = range(0, len(columns), COLUMNS_PER_BATCH)
    return reduce(
        DataFrame.union, (transform(columns[i : i + COLUMNS_PER_BATCH]) for i in starts)
    )


def unpivot_columns(
    df: DataFrame, projections: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Unpivot each row of ``df`` into one row per projection.

    A projection maps output names to SQL expressions over a single input column.
    """
    return map_column_batches(
        projections, lambda batch: df.selectExpr(explode_rows_sql(batch))
    )
