"""Projections, filters and the metadata columns added by jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_millis, unix_millis
from pyspark.sql.types import TimestampType

from labloom.functions.columns import quoted

BATCH_COLUMNS = ("batch_start", "batch_end")
# Load time columns: the names used by upstream systems, then those used by this library.
LOAD_TIME_COLUMNS = ("date", "timestamp", "load_ms", "load_date")

# Columns a reviewer fills in when accepting or correcting a prediction.
REVIEW_COLUMNS = {
    "acceptance_status": "string",
    "accepted_time": "bigint",
    "accepted_by_id": "string",
    "accepted_by_name": "string",
    "moderated_value": "double",
}

SPLIT_COLUMN = "dataset_type"
TRAIN, TEST = "train", "test"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def project_columns(
    df: DataFrame, columns: Sequence[str], aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in the given order, renaming those in ``aliases``."""
    aliases = aliases or {}
    return df.selectExpr(
        *(f"{quoted(c)} AS {quoted(aliases.get(c, c))}" for c in columns)
    )


def drop_system_columns(df: DataFrame, keep_id: bool = False) -> DataFrame:
    """Drop an upstream layer's load time columns, batch bounds and row id, where present."""
    return df.drop(*LOAD_TIME_COLUMNS, *BATCH_COLUMNS, *([] if keep_id else ["id"]))


def stamp_load_time(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add a constant load time as ``load_ms`` (epoch milliseconds) and ``load_date`` (UTC).

    ``at`` defaults to the current time. A naive datetime is treated as UTC.
    """
    at = at or datetime.now(UTC)
    at = at.astimezone(UTC) if at.tzinfo else at.replace(tzinfo=UTC)
    epoch_ms = (at - _EPOCH) // timedelta(milliseconds=1)
    return df.withColumns(
        {"load_ms": lit(epoch_ms).cast("long"), "load_date": lit(at.date())}
    )


def add_review_columns(df: DataFrame) -> DataFrame:
    """Add null columns for a reviewer to accept or correct a prediction later."""
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in REVIEW_COLUMNS.items()}
    )


def filter_id_range(df: DataFrame, start: int, end: int) -> DataFrame:
    """Keep the rows with ``start <= id <= end``."""
    return df.filter(col("id").between(start, end))


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(
        subset=[quoted(name) for name in (df.columns if columns is None else columns)]
    )


@dataclass(frozen=True)
class TimeWindow:
    """An inclusive range in epoch milliseconds on a timestamp or epoch-millisecond column.

    Bounds often come from job parameters, so they may be strings. If either is null, empty or zero,
    no filter is applied.
    """

    column: str = "load_ms"
    start_ms: int | str | None = None
    end_ms: int | str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter rows to the window. The column is not cast, which allows predicate pushdown."""
        if any(bound in (None, "", "0", 0) for bound in (self.start_ms, self.end_ms)):
            return df
        start = lit(int(self.start_ms))
        end_exclusive = lit(int(self.end_ms) + 1)
        if self._holds_timestamps(df):
            start = timestamp_millis(start)
            end_exclusive = timestamp_millis(end_exclusive)
        return df.filter(
            (col(self.column) >= start) & (col(self.column) < end_exclusive)
        )

    def extent(self, df: DataFrame) -> DataFrame:
        """Aggregate the rows in the window into ``row_count``, ``first_ms`` and ``last_ms``."""
        epoch_ms = (
            unix_millis(self.column) if self._holds_timestamps(df) else col(self.column)
        )
        return self.apply(df).agg(
            count("*").alias("row_count"),
            F.min(epoch_ms).alias("first_ms"),
            F.max(epoch_ms).alias("last_ms"),
        )

    def _holds_timestamps(self, df: DataFrame) -> bool:
        return isinstance(df.schema[self.column].dataType, TimestampType)


def find_split_column(df: DataFrame) -> str:
    """Return the first column name starting with ``dataset_type``; other tools add a suffix."""
    for name in df.columns:
        if name.startswith(SPLIT_COLUMN):
            return name
    raise ValueError(f"No column starts with {SPLIT_COLUMN!r} among {df.columns}")


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter rows to the given split and drop the split column."""
    split_column = find_split_column(df)
    return df.filter(col(quoted(split_column)) == split).drop(split_column)


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add the split column to both DataFrames and union them by name, keeping duplicates."""
    return train_df.withColumn(SPLIT_COLUMN, lit(TRAIN)).unionByName(
        test_df.withColumn(SPLIT_COLUMN, lit(TEST))
    )
