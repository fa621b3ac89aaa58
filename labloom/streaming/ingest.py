"""Streaming feature ingestion and label upserts."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from labloom.operators.encoding import code_column
from labloom.plans.ingest import ingest_rows
from labloom.plans.prepare import QUARANTINE
from labloom.sources.batches import Batch, read_cursor
from labloom.sources.merge import KeyedTable
from labloom.sources.tables import Table
from labloom.streaming.arrivals import LandingZone, StreamConfig


def stream_ingest(
    spark: SparkSession,
    inbox: LandingZone,
    target: str,
    keys: Sequence[str],
    schedule: StreamConfig,
) -> StreamingQuery:
    """Ingest each key once with a gap-free row id, dropping duplicates however late they arrive."""

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        table = Table(batch_df.sparkSession, target)
        ingest_rows(batch_df, table, keys, _next_load_timestamp(table))

    return schedule.for_each_batch(inbox.read(spark), ingest_batch)


def _next_load_timestamp(table: Table) -> datetime:
    """Return the later of now and the last batch's load time, in case the clock moved backwards."""
    now = datetime.now(UTC)
    cursor = read_cursor(table)
    if not cursor:
        return now
    last_load_ms = (
        Batch(cursor, cursor).rows_of(table.read()).agg(F.max("load_ms")).first()[0]
    )
    return max(
        now, datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=last_load_ms)
    )


def stream_upsert_labels(
    spark: SparkSession,
    inbox: LandingZone,
    target: str,
    keys: Sequence[str],
    label: str,
    time: str,
    classes: Sequence[str],
    schedule: StreamConfig,
) -> StreamingQuery:
    """Upsert the latest label per key by ``time``, even if labels arrive out of order.

    ``<label>_code`` is the label's index in ``classes``, or null. Rows with a null label or time
    go to ``<target>_quarantine`` instead. The target is a :class:`KeyedTable`, so each micro-batch
    writes only the labels that changed.
    """
    position = array_position(lit(list(classes)).cast("array<string>"), col(label))
    label_code = when(position > 0, position - 1.0)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = Table(batch_df.sparkSession, target)
        is_valid = col(label).isNotNull() & col(time).isNotNull()
        table.companion(QUARANTINE).put_partition(
            batch_df.filter(~is_valid), {"micro_batch": batch_id}
        )
        encoded_df = batch_df.filter(is_valid).withColumn(
            code_column(label), label_code
        )
        KeyedTable(table, keys, time).upsert(encoded_df)

    return schedule.for_each_batch(inbox.read(spark), upsert_batch)
