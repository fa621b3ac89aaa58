"""Incremental ingestion: deduplicate a raw table and add a load time and consecutive row ids."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from labloom.operators.joins import KeySet, deduplicate_by_key
from labloom.operators.ordering import Ranges, assign_row_id
from labloom.operators.rows import drop_system_columns, stamp_load_time
from labloom.sources.batches import Batch, ensure_batch_table, read_cursor
from labloom.sources.files import open_source, require_columns
from labloom.sources.lineage import Lineage
from labloom.sources.tables import Table
from labloom.workspace import checkpoint

# Range partitions are sized by distinct keys, so this also caps their skew factor.
LOW_DUPLICATION_THRESHOLD = 16


def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str],
    at: datetime | None = None,
    *,
    role: str = "ingested",
    lineage: Lineage | None = None,
) -> int:
    """Load one row per ``source`` key missing from ``target`` and return the number added.

    The target and its database are created if absent. Reruns neither lose nor duplicate rows, even
    after an interruption. ``at`` is the load time and defaults to the current time.
    """
    source_table = open_source(spark, source)
    target_table = Table(spark, target)
    added = ingest_rows(source_table.read(), target_table, keys, at)
    lineage = lineage or Lineage.beside(target_table)
    lineage.record(
        target_table, role, keys, inputs=[source_table.name], details={"added": added}
    )
    return added


def ingest_rows(
    df: DataFrame, target: Table, keys: Sequence[str], at: datetime | None
) -> int:
    """Append one row per new key, assigning ids in key order after the target's highest id.

    Rows with the same key are treated as duplicates. New keys are identified first from the key
    columns alone; the other columns are read once, or not at all if there are no new keys.
    """
    df = drop_system_columns(df)
    require_columns(df, keys)
    cursor = read_cursor(target)
    new_keys_df = key_counts_df = df.groupBy(*keys).agg(count("*").alias("_copies"))
    if cursor:
        existing_keys_df = KeySet.of(df, keys).narrow(target.read().select(*keys))
        new_keys_df = key_counts_df.join(existing_keys_df, list(keys), "left_anti")
    candidate_keys = new_keys = KeySet.of(
        checkpoint(new_keys_df), keys, copies="_copies"
    )
    if new_keys.has_null:
        raise ValueError(f"Some rows have a null in the key {list(keys)}")

    # Row id assignment already shuffles the rows, so it also drops duplicates and, if there are too
    # many new keys to filter by broadcast, previously loaded rows. An earlier deduplication shuffle
    # is only needed when a key is heavily duplicated.
    hints = {
        "outline": new_keys.rows,
        "row_count": new_keys.row_count,
        "drop_copies": True,
    }
    if cursor:
        df = new_keys.narrow(df)
    if cursor and not new_keys.small:
        candidate_keys = KeySet.of(
            checkpoint(new_keys.narrow(key_counts_df)), keys, copies="_copies"
        )
        hints["sieve"] = Ranges.fit(candidate_keys.rows, keys, candidate_keys.row_count)
    if candidate_keys.most_copies > LOW_DUPLICATION_THRESHOLD:
        df = deduplicate_by_key(df, keys)
    numbered_df = assign_row_id(stamp_load_time(df, at), keys, cursor, **hints)
    if new_keys.row_count:
        Batch(cursor + 1, cursor + new_keys.row_count).publish(
            numbered_df, target, every_id=True
        )
    else:
        ensure_batch_table(numbered_df, target)
    return new_keys.row_count
