"""Incremental table loads in batches of consecutive row ids.

Each batch is a partition identified by its minimum and maximum id. A table's *cursor* (high-water
mark) is the highest id published in the catalog, so one statement both publishes a batch and
advances the cursor. A run that fails after writing its files commits nothing, and the next run
reprocesses the same ids. Each table supports only one writer at a time.

Before a batch is published, its bounds and the current cursor are saved in a table property.
Reading the cursor then takes a single partition lookup, regardless of the number of batches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from labloom.operators.rows import BATCH_COLUMNS, filter_id_range
from labloom.sources.tables import Table

# Upper bound on the ids per batch. It is large because each batch adds a job and a partition.
DEFAULT_BATCH_SIZE = 50_000_000
_BATCHES_PER_SCAN = 1_000
_LATEST_BATCH_PROPERTY = "labloom.latest_batch"


class CursorError(RuntimeError):
    """A table's cursor cannot be read. Restarting from the first id would duplicate rows."""


@dataclass(frozen=True)
class Batch:
    """A range of row ids from ``start`` to ``end``, inclusive."""

    start: int
    end: int

    @property
    def partition(self) -> dict[str, int]:
        return {"batch_start": self.start, "batch_end": self.end}

    def rows_of(self, source: DataFrame) -> DataFrame:
        if set(BATCH_COLUMNS) <= set(source.columns):
            source = source.filter(
                f"batch_end >= {self.start} AND batch_start <= {self.end}"
            )
        return filter_id_range(source, self.start, self.end).drop(*BATCH_COLUMNS)

    def publish(self, df: DataFrame, target: Table, every_id: bool = False) -> None:
        """Append ``df`` and advance the cursor to the end of this batch.

        With ``every_id``, the row count must equal the size of the id range. Otherwise ``df`` may
        have fewer rows or be empty.
        """
        if not target.exists():
            ensure_batch_table(df, target)
        target.set_note(
            _LATEST_BATCH_PROPERTY, f"{read_cursor(target)} {self.start} {self.end}"
        )
        target.add_partition(
            df, self.partition, self.end - self.start + 1 if every_id else None
        )


def ensure_batch_table(df: DataFrame, target: Table) -> None:
    """Create an empty ``target`` if it does not exist, so that readers can resolve its schema."""
    target.prepare_partitioned(df, dict.fromkeys(BATCH_COLUMNS, "BIGINT"))


def read_cursor(table: Table) -> int:
    """Return the end id of the last batch published to ``table``, or 0 if there is none."""
    if not table.exists():
        return 0
    if table.partition_columns() != list(BATCH_COLUMNS):
        raise CursorError(f"{table.name} exists but was not written in batches")
    latest_batch = table.note(_LATEST_BATCH_PROPERTY)
    try:
        if latest_batch is None:
            return max(
                (int(partition["batch_end"]) for partition in table.partitions()),
                default=0,
            )
        previous_cursor, start, end = map(int, latest_batch.split())
    except ValueError as error:
        raise CursorError(
            f"{table.name} has a batch without a readable last id"
        ) from error
    return end if table.has_partition(Batch(start, end).partition) else previous_cursor


def iter_pending_batches(
    source: DataFrame, target: Table, batch_size: int
) -> Iterator[Batch]:
    """Yield the batches of ``source`` after the cursor of ``target``, in id order.

    Each scan computes the bounds of many batches, to avoid rescanning the backlog for every
    batch.
    """
    if batch_size < 1:
        raise ValueError("The batch size must be at least 1")
    cursor = read_cursor(target)
    while True:
        backlog = source.filter(col("id") > cursor)
        if "batch_end" in source.columns:
            backlog = backlog.filter(col("batch_end") > cursor)
        id_ranges = backlog.groupBy(expr(f"(id - {cursor + 1}) DIV {batch_size}")).agg(
            F.min("id").alias("start"), F.max("id").alias("end")
        )
        batch_bounds = id_ranges.orderBy("start").take(_BATCHES_PER_SCAN)
        yield from (Batch(row.start, row.end) for row in batch_bounds)
        if len(batch_bounds) < _BATCHES_PER_SCAN:
            return
        cursor = batch_bounds[-1].end


def process_batches(
    source: DataFrame,
    target: Table,
    transform: Callable[[DataFrame], DataFrame],
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_batches: int | None = 1,
    pre_batch_hook: Callable[[Batch], None] | None = None,
) -> list[Batch]:
    """Transform and append up to ``max_batches`` pending batches, or all of them if it is ``None``.

    Returns the processed batches. No data is written if none are pending. ``pre_batch_hook`` may
    write side outputs, and is called again when an interrupted batch is retried.
    """
    processed_batches = []
    for batch in islice(iter_pending_batches(source, target, batch_size), max_batches):
        if pre_batch_hook:
            pre_batch_hook(batch)
        batch.publish(transform(batch.rows_of(source)), target)
        processed_batches.append(batch)
    if not target.exists():
        ensure_batch_table(transform(source.drop(*BATCH_COLUMNS)), target)
    return processed_batches
