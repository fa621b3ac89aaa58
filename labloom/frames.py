"""Helpers for transferring bounded amounts of data between Spark, Arrow and NumPy."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence, Sized
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batch = TypeVar("Batch", bound=Sized)


def create_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from records, using Arrow so that no Python workers are needed."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``. Raise rather than truncate if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def group_batches(
    batches: Iterable[Batch], target_size: int, size_fn: Callable[[Batch], int] = len
) -> Iterator[list[Batch]]:
    """Group consecutive batches until each group reaches ``target_size`` (in rows by default)."""
    group, size = [], 0
    for batch in batches:
        group.append(batch)
        size += size_fn(batch)
        if size >= target_size:
            yield group
            group, size = [], 0
    if size:
        yield group


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
