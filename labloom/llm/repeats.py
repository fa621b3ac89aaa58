"""Exact substring deduplication across documents, using partitioned suffix arrays.

A suffix array over the whole corpus would be many times the corpus size. However, only identical
*windows* of ``length`` bytes matter, and identical windows have the same *anchor* (minimizer): the
minimum hash of their 24-byte substrings. Suffixes are therefore partitioned by anchor, and each
partition is sorted independently. A *stretch* is a run of consecutive windows that share an
anchor, fourteen windows on average.

1. Hash documents into shards. Each shard reports its stretch count per anchor.
2. Drop anchors with only one stretch in the corpus, which cannot repeat, and send the rest back.
3. Each shard sends the text of the matching stretches to their anchor's partition.
4. Each partition sorts the suffixes of its distinct stretches by bucket-pointer refinement. In each
   final bucket, all windows except those with the smallest document id are duplicates.
5. Each shard removes its duplicates.

Hashes are only used for routing and matches are compared byte for byte, so the result is exact.
The text is shuffled once, and the shuffle output is read three times. Stretches are deduplicated
within a shard before they are sent. To avoid skew, the windows of a hot anchor are routed
individually by a hash of their full contents.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from labloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix,
    parent_indices,
    chunk_slices,
    run_offsets,
    spread,
)
from labloom.llm.batches import (
    ROW_BYTES,
    Passage,
    to_binary_array,
    build_list_array,
    to_utf8_buffer,
)
from labloom.llm.expressions import column
from labloom.llm.parcels import (
    MESSAGE_SCHEMA,
    concat_messages,
    pack_messages,
    unpack_records,
    unpack_payloads,
)
from labloom.llm.suffix_buckets import GRAM_BYTES, byte_ngrams, sort_suffixes
from labloom.session import compute_task_count

ANCHOR_BYTES = 24
HOT_STRETCHES = 16_384
_WINDOWS_PER_SPAN = 64
_MIN_SHARD_BYTES = 2**18
_HASHED_AT_ONCE = 2**16
_SORTED_AT_ONCE = 2**16
_SENT_AT_ONCE = 2**24

_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("stretches", "<u4")])
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i8"), ("windows", "u1"), ("section", "u1")]
)
# If ``back`` > 0, a window is a duplicate only if the window ``back`` bytes earlier is one.
_REPEAT_DTYPE = np.dtype([("start", "<i8"), ("windows", "<i4"), ("back", "<i4")])
_ADDED_COLUMNS_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, length: long>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = 8 * 2**20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a row with a smaller integer id.

    Matching uses the original UTF-8 bytes. ``text`` is replaced by ``n_bytes``, ``removed`` (the
    maximal removed spans, with zero-based byte offsets) and ``kept`` (the remaining bytes). These
    overwrite columns of the same name; all other columns are preserved. With ``whole_characters``,
    partially removed characters are removed entirely, so that ``kept`` is valid UTF-8.

    Null texts are treated as empty, and null ids sort last. Duplicates within a document, or
    between rows that share an id, are retained. Each task needs about twenty times ``shard_bytes``
    of memory; larger shards improve shuffle compression.
    """
    if length < GRAM_BYTES:
        raise ValueError(f"Repeats must have at least {GRAM_BYTES} bytes")
    row_bytes = coalesce(octet_length(column(text)), lit(0)).cast("long") + ROW_BYTES
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
    num_shards = compute_task_count(
        docs.sparkSession, total_bytes, min(_MIN_SHARD_BYTES, shard_bytes), shard_bytes
    )
    passthrough = Passage.of(docs, _ADDED_COLUMNS_SCHEMA, dropped=[text])
    id_col, text_col = (
        passthrough.rows.columns[docs.columns.index(name)] for name in (key, text)
    )
    stages = _DedupStages(
        length, whole_characters, num_shards, id_col, text_col, passthrough.schema.names
    )

    def group_by_partition(df: DataFrame, number: str) -> GroupedData:
        return df.repartitionById(num_shards, number).groupBy(number)

    def apply_to_partitions(messages_df: DataFrame, stage: Callable) -> DataFrame:
        partitions = group_by_partition(messages_df, "target")
        return partitions.applyInArrow(
            lambda keys, messages: stage(keys[0].as_py(), messages), MESSAGE_SCHEMA
        )

    def apply_to_shards(
        messages_df: DataFrame, stage: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = shards.cogroup(group_by_partition(messages_df, "target"))
        return cogrouped.applyInArrow(
            lambda keys, rows, messages: stage(keys[0].as_py(), rows, messages), schema
        )

    shard_id = pmod(xxhash64(id_col, text_col), lit(num_shards)).cast("int")
    shards = group_by_partition(passthrough.rows.withColumn("shard", shard_id), "shard")
    anchor_counts_df = shards.applyInArrow(
        lambda keys, rows: stages.count_anchors(keys[0].as_py(), rows), MESSAGE_SCHEMA
    )
    shared_anchors_df = apply_to_partitions(
        anchor_counts_df, stages.find_shared_anchors
    )
    stretches_df = apply_to_shards(
        shared_anchors_df, stages.send_stretches, MESSAGE_SCHEMA
    )
    duplicates_df = apply_to_partitions(stretches_df, stages.find_repeats)
    return apply_to_shards(duplicates_df, stages.cut_repeats, passthrough.schema).toDF(
        *passthrough.names
    )


@dataclass(frozen=True)
class _Shard:
    """A shard's rows in deterministic order, with their texts concatenated into one byte buffer."""

    rows: pa.Table
    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        buffers = [
            self.data[spread(starts[chunk], sizes[chunk])]
            for chunk in chunk_slices(sizes, _HASHED_AT_ONCE)
        ]
        return to_binary_array(
            np.concatenate([self.data[:0], *buffers]), lengths_to_offsets(sizes)
        )


@dataclass(frozen=True)
class _DedupStages:
    """The five deduplication stages. Shard and partition ids are both in ``range(count)``.

    A route is a hash whose upper 32 bits are the partition id and whose lower 32 bits are a tag
    within that partition.
    """

    length: int
    whole_characters: bool
    count: int
    id_name: str
    text_name: str
    result_names: list[str]

    def count_anchors(self, number: int, rows: pa.Table) -> pa.Table:
        routes, stretch_counts = np.unique(
            self._stretches(self._shard(rows))[2], return_counts=True
        )
        records = np.rec.fromarrays(
            [routes & 0xFFFFFFFF, stretch_counts], _ANCHOR_DTYPE
        )
        return pack_messages(number, routes >> 32, records)

    def find_shared_anchors(self, number: int, messages: pa.Table) -> pa.Table:
        records, shard_ids = unpack_records(messages, _ANCHOR_DTYPE)
        anchor_codes, _ = pd.factorize(records["tag"])
        totals = np.bincount(anchor_codes, records["stretches"])[anchor_codes]
        # Shards only need to know whether an anchor is hot, and a two-valued field compresses well.
        records["stretches"] = np.where(totals >= HOT_STRETCHES, HOT_STRETCHES, 0)
        return pack_messages(number, shard_ids[totals > 1], records[totals > 1])

    def send_stretches(
        self, number: int, rows: pa.Table, messages: pa.Table
    ) -> pa.Table:
        shard, (shared_anchors, partition_ids) = self._shard(rows), unpack_records(
            messages, _ANCHOR_DTYPE
        )
        starts, window_counts, routes = self._stretches(shard)
        anchor_idx = pd.Index(
            partition_ids.astype(np.int64) << 32 | shared_anchors["tag"]
        ).get_indexer(routes)
        matched = np.flatnonzero(anchor_idx >= 0)
        # Identical stretches share a route, so sorting by route groups them into the same chunk.
        matched = matched[routes[matched].argsort()]
        hot = shared_anchors["stretches"][anchor_idx[matched]] > 0
        outgoing = self._send(
            number, shard, starts[matched], window_counts[matched], routes[matched], hot
        )
        return concat_messages(outgoing)

    def find_repeats(self, number: int, messages: pa.Table) -> pa.Table:
        resolved = messages.filter(messages["payload"].is_null())
        messages = messages.filter(messages["payload"].is_valid())
        records, shard_ids = unpack_records(messages, _SPAN_DTYPE)
        sizes = records["windows"].astype(np.int64) + self.length - 1
        texts = to_binary_array(unpack_payloads(messages), lengths_to_offsets(sizes))
        order = records["section"].argsort(kind="stable")
        section_offsets = run_offsets(records["section"][order])
        duplicates = [np.empty(0, _REPEAT_DTYPE)]
        senders = [shard_ids[:0]]
        for chunk in chunk_slices(
            np.diff(lengths_to_offsets(sizes[order])[section_offsets]), _SORTED_AT_ONCE
        ):
            record_idx = order[
                section_offsets[chunk.start] : section_offsets[chunk.stop]
            ]
            stretch_idx, chunk_duplicates = self._repeated_windows(
                records[record_idx], texts.take(record_idx)
            )
            duplicates.append(chunk_duplicates)
            senders.append(shard_ids[record_idx[stretch_idx]])
        return concat_messages(
            [
                resolved,
                pack_messages(number, *map(np.concatenate, (senders, duplicates))),
            ]
        )

    def cut_repeats(self, number: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        shard = self._shard(rows)
        starts, ends = _window_runs(
            unpack_records(messages, _REPEAT_DTYPE)[0], len(shard.data)
        )
        ends = ends + self.length - 1
        row_idx = shard.rows_at(starts)
        for _ in range(3 * self.whole_characters):
            starts -= (shard.data[starts] >> 6 == 2) & (starts > shard.bounds[row_idx])
            ends += (shard.data.take(ends, mode="clip") >> 6 == 2) & (
                ends < shard.bounds[row_idx + 1]
            )
        ends = np.maximum.accumulate(ends)
        runs = run_offsets(np.cumsum(starts > np.roll(ends, 1)) + row_idx)
        starts = starts[runs[:-1]]
        ends = ends[runs[1:] - 1]
        row_idx = row_idx[runs[:-1]]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(shard.data)]]
        )
        retained_bytes = shard.data[
            (np.arange(len(boundaries) - 1) % 2 == 0).repeat(np.diff(boundaries))
        ]
        spans_per_row = np.bincount(row_idx, minlength=len(shard.ids))
        retained_offsets = (
            shard.bounds
            - lengths_to_offsets(ends - starts)[lengths_to_offsets(spans_per_row)]
        )
        fields = [starts - shard.bounds[row_idx], ends - starts]
        removed_spans = build_list_array(
            pa.StructArray.from_arrays(fields, ["start", "length"]), spans_per_row
        )
        added_columns = [
            np.diff(shard.bounds),
            removed_spans,
            to_binary_array(retained_bytes, retained_offsets).cast("binary"),
        ]
        passthrough = shard.rows.select(self.result_names[: -len(added_columns)])
        return pa.table([*passthrough.columns, *added_columns], self.result_names)

    def _shard(self, rows: pa.Table) -> _Shard:
        rows = rows.sort_by(
            [(self.id_name, "ascending"), (self.text_name, "ascending")]
        )
        ids = (
            rows[self.id_name]
            .cast(pa.int64())
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()
        )
        return _Shard(rows, ids, *to_utf8_buffer(rows[self.text_name].combine_chunks()))

    def _route(self, hashes: np.ndarray) -> np.ndarray:
        hashes = mix(hashes)
        return ((hashes >> 32) * self.count >> 32 << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def _stretches(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor route of every stretch, in order."""
        anchor_size = min(ANCHOR_BYTES, max(self.length // 2, GRAM_BYTES))
        # Windows starting at or after a text's limit would overlap the next text.
        limits = np.maximum(shard.bounds[1:] - self.length + 1, shard.bounds[:-1])
        is_start = np.zeros(len(shard.data) + 1, bool)
        is_start[shard.bounds] = is_start[limits] = True
        num_windows = max(len(shard.data) - self.length + 1, 0)
        starts = [limits[:0]]
        routes = [limits[:0]]
        previous_anchor = np.uint64(0)
        for offset in range(0, num_windows, _HASHED_AT_ONCE):
            chunk = shard.data[offset : offset + _HASHED_AT_ONCE + self.length - 1]
            anchors = _sliding_minima(
                _window_hashes(chunk, anchor_size), self.length - anchor_size + 1
            )
            anchor_changed = anchors != np.append(previous_anchor, anchors[:-1])
            positions = np.flatnonzero(
                anchor_changed | is_start[offset : offset + len(anchors)]
            )
            starts.append(offset + positions)
            routes.append(self._route(anchors[positions]))
            previous_anchor = anchors[-1]
        starts = np.concatenate(starts)
        routes = np.concatenate(routes)
        ends = np.append(starts[1:], num_windows)[: len(starts)]
        in_bounds = starts < limits.repeat(
            np.diff(np.searchsorted(starts, shard.bounds))
        )
        span_counts = -((starts - ends) // _WINDOWS_PER_SPAN) * in_bounds
        starts = starts.repeat(span_counts) + _WINDOWS_PER_SPAN * spread(0, span_counts)
        window_counts = np.minimum(ends.repeat(span_counts) - starts, _WINDOWS_PER_SPAN)
        return starts, window_counts, routes.repeat(span_counts)

    def _send(
        self,
        number: int,
        shard: _Shard,
        starts: np.ndarray,
        window_counts: np.ndarray,
        routes: np.ndarray | None,
        hot: np.ndarray,
    ) -> Iterator[pa.Table]:
        """Yield stretches as messages. Without ``routes``, route single windows by content hash.

        Only the first of a set of identical stretches is sent. Copies in later documents are known
        duplicates, and copies in the same document inherit the first one's result. Records for
        these copies go to the partition with the same id as the shard, which returns them as is.
        """
        sizes = window_counts + self.length - 1
        for chunk in chunk_slices(
            sizes, _SENT_AT_ONCE if routes is not None else _SENT_AT_ONCE // 8
        ):
            chunk_starts = starts[chunk]
            chunk_counts = window_counts[chunk]
            is_hot = hot[chunk]
            texts = shard.excerpts(chunk_starts, sizes[chunk])
            ids = shard.ids[shard.rows_at(chunk_starts)]
            text_codes = texts.dictionary_encode().indices.to_numpy()
            back_offsets = chunk_starts - _min_id_per_group(text_codes, chunk_starts)
            is_first = back_offsets == 0
            in_later_doc = ids > _min_id_per_group(text_codes, ids)
            resolved = _merge_adjacent_spans(
                chunk_starts[~is_first],
                chunk_counts[~is_first],
                np.where(in_later_doc, 0, back_offsets)[~is_first],
            )
            yield pack_messages(number, np.full(len(resolved), number), resolved)

            if routes is None:
                chunk_routes = self._route(
                    _window_hashes(to_utf8_buffer(texts)[0], self.length)[
                        :: self.length
                    ]
                )
            else:
                chunk_routes = routes[chunk]
            send_idx = np.flatnonzero(is_first & ~is_hot)
            send_idx = send_idx[chunk_starts[send_idx].argsort()]
            records = np.rec.fromarrays(
                [ids, chunk_starts, chunk_counts, chunk_routes & 0xFF], _SPAN_DTYPE
            )
            yield pack_messages(
                number,
                chunk_routes[send_idx] >> 32,
                records[send_idx],
                texts.take(send_idx),
            )

            hot_window_starts = spread(
                chunk_starts[is_first & is_hot], chunk_counts[is_first & is_hot]
            )
            ones = np.ones_like(hot_window_starts)
            yield from self._send(
                number, shard, hot_window_starts, ones, None, ones == 0
            )

    def _repeated_windows(
        self, records: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find runs of windows whose suffix bucket contains a smaller document id.

        Return the stretch index and the duplicate record of each run.
        """
        encoded = texts.dictionary_encode()
        data, offsets = to_utf8_buffer(encoded.dictionary)
        _, pointers = sort_suffixes(data, self.length)
        window_counts = records["windows"]
        buckets = pointers[spread(offsets[encoded.indices.to_numpy()], window_counts)]
        stretch_idx = parent_indices(window_counts)
        ids = records["doc_id"][stretch_idx]
        duplicate_idx = np.flatnonzero(ids > _min_id_per_group(buckets, ids))
        runs = run_offsets(
            duplicate_idx - np.arange(len(duplicate_idx)) + stretch_idx[duplicate_idx]
        )
        first_windows = duplicate_idx[runs[:-1]]
        stretch_idx = stretch_idx[first_windows]
        starts = (
            records["start"][stretch_idx]
            + first_windows
            - lengths_to_offsets(window_counts)[stretch_idx]
        )
        return stretch_idx, np.rec.fromarrays(
            [starts, np.diff(runs), np.zeros_like(starts)], _REPEAT_DTYPE
        )


def _window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` bytes."""
    ngrams = byte_ngrams(data)
    num_windows = len(data) - size + 1
    hashes = np.zeros(num_windows, np.uint64)
    for i in range(math.ceil(size / GRAM_BYTES)):
        offset = min(i * GRAM_BYTES, size - GRAM_BYTES)
        hashes ^= hashes >> 29
        hashes += ngrams[offset : offset + num_windows]
        hashes *= GOLDEN_GAMMA
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _min_id_per_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each element's group."""
    min_ids = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids[groups]


def _merge_adjacent_spans(
    starts: np.ndarray, window_counts: np.ndarray, back_offsets: np.ndarray
) -> np.ndarray:
    """Merge contiguous stretches with the same back offset into a single duplicate record."""
    order = starts.argsort()
    starts = starts[order]
    back_offsets = back_offsets[order]
    window_offsets = lengths_to_offsets(window_counts[order])
    runs = np.union1d(
        run_offsets(starts - window_offsets[:-1]), run_offsets(back_offsets)
    )
    return np.rec.fromarrays(
        [starts[runs[:-1]], np.diff(window_offsets[runs]), back_offsets[runs[:-1]]],
        _REPEAT_DTYPE,
    )


def _window_runs(duplicates: np.ndarray, size: int) -> np.ndarray:
    """Return the start and end offsets of duplicate window runs in a shard of ``size`` bytes."""
    is_duplicate = np.zeros(size, bool)
    confirmed = duplicates[duplicates["back"] == 0]
    backrefs = duplicates[duplicates["back"] > 0]
    for chunk in chunk_slices(confirmed["windows"], _HASHED_AT_ONCE):
        is_duplicate[spread(confirmed["start"][chunk], confirmed["windows"][chunk])] = (
            True
        )
    positions = spread(backrefs["start"], backrefs["windows"])
    # Two passes are needed: a back-reference can point to a hot stretch whose individually routed
    # windows have back-references of their own.
    for _ in range(2):
        is_duplicate[positions] |= is_duplicate[
            positions - backrefs["back"].repeat(backrefs["windows"])
        ]
    return np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
