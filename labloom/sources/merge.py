"""Idempotent inserts and upserts into keyed tables, at a cost that scales with the batch size.

Each batch appends only new or updated rows, as one partition sorted by key to enable file skipping
in later merges. Readers query a view over the active partitions. When there are too many, the
newest are compacted into one. An older partition is included only once the newer ones together
reach its size, so each row is rewritten a logarithmic number of times.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from labloom.functions.columns import quoted, text_sql
from labloom.operators.joins import KeySet, latest_per_key, deduplicate_by_key
from labloom.sources.tables import Table
from labloom.workspace import checkpoint, generate_unique_name

MAX_LIVE_PARTS = 32
ROWS_PER_FILE = 1_000_000
_ACTIVE_PARTS_PROPERTY = "labloom.live_parts"


@dataclass(frozen=True)
class KeyedTable:
    """A ``view`` with one row per key, backed by the single-writer table ``<view>_parts``.

    If a ``time`` column is set, rows can be updated and the view returns the latest row per key.
    """

    view: Table
    keys: Sequence[str]
    time: str | None = None

    @property
    def parts(self) -> Table:
        return self.view.companion("parts")

    def insert_new(self, df: DataFrame, incoming_keys: KeySet) -> DataFrame:
        """Insert one row for each key not already in the table, scanning the table once.

        ``incoming_keys`` must cover the keys of ``df``, on all key columns or a prefix of them.
        Returns all existing and inserted rows that match ``incoming_keys``.
        """
        existing_df = checkpoint(incoming_keys.select(self._stored(df)))
        new_df = checkpoint(
            deduplicate_by_key(df, self.keys).join(
                existing_df, list(self.keys), "left_anti"
            )
        )
        self._append(new_df)
        return existing_df.unionByName(new_df)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, keeping the latest row per key by ``time`` regardless of arrival order."""
        existing_df = KeySet.of(df, self.keys).narrow(self._stored(df))
        latest_times = existing_df.groupBy(*self.keys).agg(
            F.max(self.time).alias("_stored_at")
        )
        incoming_df = latest_per_key(df, self.keys, self.time).join(
            latest_times, list(self.keys), "left"
        )
        is_newer = col("_stored_at").isNull() | (col(self.time) > col("_stored_at"))
        self._append(checkpoint(incoming_df.filter(is_newer).drop("_stored_at")))

    def _live_parts(self) -> dict[str, int]:
        """Return the row count of each active partition, oldest first."""
        return json.loads(self.parts.note(_ACTIVE_PARTS_PROPERTY) or "{}")

    def _stored(self, template_df: DataFrame) -> DataFrame:
        self.parts.prepare_partitioned(template_df, {"part": "STRING"})
        return self._rows_of(list(self._live_parts()))

    def _rows_of(self, part_ids: list[str]) -> DataFrame:
        return self.parts.read().filter(col("part").isin(part_ids)).drop("part")

    def _append(self, df: DataFrame) -> None:
        """Append ``df``, compact if needed, and commit by recording the active partitions.

        If a run fails between the commit and the view update, any retry repairs the view.
        """
        active_parts = self._live_parts()
        if row_count := df.count():
            active_parts[self._write(df, row_count)] = row_count
        if len(active_parts) > MAX_LIVE_PARTS:
            parts_to_compact = dict([active_parts.popitem(), active_parts.popitem()])
            while active_parts and next(reversed(active_parts.values())) <= sum(
                parts_to_compact.values()
            ):
                parts_to_compact.update([active_parts.popitem()])
            compacted_df = self._rows_of(list(parts_to_compact))
            if self.time:
                compacted_df = checkpoint(
                    latest_per_key(compacted_df, self.keys, self.time)
                )
            row_count = compacted_df.count()
            active_parts[self._write(compacted_df, row_count)] = row_count
        self.parts.set_note(_ACTIVE_PARTS_PROPERTY, json.dumps(active_parts))
        self.view.define_view(self._view_sql(list(active_parts)))

    def _write(self, df: DataFrame, row_count: int) -> str:
        part_id = generate_unique_name()
        repartitioned_df = df.repartitionByRange(
            -(-row_count // ROWS_PER_FILE), *self.keys
        )
        self.parts.add_partition(
            repartitioned_df.sortWithinPartitions(*self.keys), {"part": part_id}
        )
        return part_id

    def _view_sql(self, active_parts: list[str]) -> str:
        columns = self.parts.read().drop("part").columns
        source_sql = f"{self.parts.identifier} WHERE part IN ({', '.join(map(text_sql, active_parts or ['']))})"
        if not self.time:
            return f"SELECT {_format_column_list(columns)} FROM {source_sql}"
        value_columns = [
            name for name in columns if name not in (*self.keys, self.time)
        ]
        keys_sql = _format_column_list(self.keys)
        latest_sql = f"max(struct({_format_column_list([self.time, *value_columns])}))"
        select_exprs = (
            quoted(c) if c in self.keys else f"_latest.{quoted(c)}" for c in columns
        )
        dedup_sql = f"SELECT {keys_sql}, {latest_sql} AS _latest FROM {source_sql} GROUP BY {keys_sql}"
        return f"SELECT {', '.join(select_exprs)} FROM ({dedup_sql})"


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))
