"""Multisets of word shingles, and their BagMinHash signatures (Ertl, 2018).

Each shingle has one rate-1 Poisson process per weight level (1, 2, 3 and so on), and each point of
a process is assigned to a random slot. A bag containing a shingle ``c`` times runs its first ``c``
processes, and its signature identifies the earliest point in every slot. Two bags match in a slot
if and only if the earliest point of their union comes from a shared process. This happens with
probability ``sum(min(counts)) / sum(max(counts))``: their weighted Jaccard similarity.

Levels are not simulated individually. They form binary trees over (0, 1], (1, 2], (2, 4], (4, 8]
and so on, where each node is the merged process of its levels. A random child inherits the node's
first point and the other draws a new one, so nodes whose first point arrives too late are pruned.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from labloom.llm.arrays import (
    GOLDEN_GAMMA,
    RangeHashes,
    lengths_to_offsets,
    mix,
    parent_indices,
    chunk_slices,
    run_offsets,
    spread,
)
from labloom.llm.batches import row_chunk_slices
from labloom.llm.words import Words

# The remaining bits of a sort key hold the text's row index within its chunk.
_SHINGLE_BITS = 48
_EMPTY_SLOT = np.uint64(2**64 - 1)
_POINTS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Bags:
    """Each text's distinct shingle hashes, in ascending order, and their occurrence counts."""

    shingles: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Bags":
        """Shingle texts on whitespace, ignoring case. A short text yields a single shingle."""
        chunks = [
            _count_shingles(texts[rows], shingle_words)
            for rows in row_chunk_slices(texts)
        ]
        shingles, counts, lengths = map(np.concatenate, zip(*chunks, strict=True))
        offsets = lengths_to_offsets(lengths)
        return cls(shingles, counts, offsets, np.add.reduceat(counts, offsets[:-1]))

    def digests(self) -> np.ndarray:
        """Return a content hash for each bag."""
        weighted = mix(self.shingles) * self.counts.astype(np.uint64)
        return np.add.reduceat(weighted, self.bounds[:-1]).view(np.int64)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingles, counts and number of distinct shingles of the selected bags."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = spread(self.bounds[rows], lengths)
        return self.shingles[indices], self.counts[indices], lengths

    def similarity(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the exact weighted Jaccard similarity of bag ``row`` to each of ``other_rows``."""
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        shingles, counts, lengths = self.entries(other_rows)
        idx = row_slice.start + np.searchsorted(self.shingles[row_slice][:-1], shingles)
        common = np.where(
            self.shingles[idx] == shingles, np.minimum(self.counts[idx], counts), 0
        )
        intersection = np.add.reduceat(common, lengths_to_offsets(lengths)[:-1])
        return intersection / (
            self.totals[row] + self.totals[other_rows] - intersection
        )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return a matrix with one byte per bag and slot: a hash of the slot's earliest point.

    Points are sampled up to a time horizon by which most bags have filled all slots. The rest are
    retried with the horizon doubled, so the result does not depend on the initial estimate.
    """
    signatures = np.empty((len(bags.totals), num_slots), np.uint8)
    pending = np.arange(len(signatures))
    expected_points = num_slots * (np.log(num_slots) + 2)
    while len(pending):
        has_empty_slot = np.empty(len(pending), bool)
        for chunk in chunk_slices(
            bags.totals[pending] + int(expected_points), _POINTS_PER_BATCH
        ):
            rows = pending[chunk]
            horizons = expected_points / bags.totals[rows]
            minima = _compute_slot_minima(
                *_first_points(bags, rows, horizons), horizons, num_slots
            )
            signatures[rows] = minima.astype(np.uint8)
            has_empty_slot[chunk] = minima.max(axis=1) == _EMPTY_SLOT
        pending = pending[has_empty_slot]
        expected_points = 2 * expected_points
    return signatures


def _count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words.of(texts, lambda char: not char.isspace())
    shingles_per_text = np.maximum(np.diff(words.bounds) - width + 1, 1)
    rows = parent_indices(shingles_per_text)
    starts = spread(words.bounds[:-1], shingles_per_text)
    range_hasher = RangeHashes(words.hashes(words.starts, words.ends))
    hashes = range_hasher(starts, np.minimum(starts + width, words.bounds[rows + 1]))
    keys = np.sort(
        rows.astype(np.uint64) << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS)
    )
    offsets = run_offsets(keys)
    shingles = keys[offsets[:-1]] & (2**_SHINGLE_BITS - 1)
    return shingles, np.diff(offsets).astype(np.int32), np.bincount(rows[offsets[:-1]])


def _exponential_variates(draws: np.ndarray) -> np.ndarray:
    """Generate rate-1 exponential variates from the upper 32 bits of each random number."""
    return -np.log(((draws >> 32) + 0.5) / 2**32)


def _first_points(
    bags: Bags, rows: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bag index, seed and first arrival time of leaves within their bag's horizon."""
    shingles, counts, lengths = bags.entries(rows)
    bag_ids = parent_indices(lengths)
    num_trees = np.frexp(counts - 1)[1] + 1
    entry_ids, high = parent_indices(num_trees), 1 << spread(0, num_trees)
    low = high >> 1
    seeds = mix(shingles[entry_ids] + high.astype(np.uint64) * GOLDEN_GAMMA)
    times = _exponential_variates(mix(seeds)) / (high - low)
    leaves = []
    while len(entry_ids):
        is_active = (times < horizons[bag_ids[entry_ids]]) & (low < counts[entry_ids])
        is_leaf = high - low == 1
        leaf, inner = np.flatnonzero(is_active & is_leaf), np.flatnonzero(
            is_active & ~is_leaf
        )
        leaves.append((bag_ids[entry_ids[leaf]], seeds[leaf], times[leaf]))
        entry_ids, low, high, seeds, times = (
            x[inner] for x in (entry_ids, low, high, seeds, times)
        )
        middle = (low + high) >> 1
        draws, *child_seeds = mix(
            seeds + GOLDEN_GAMMA * np.arange(1, 4, dtype=np.uint64)[:, None]
        )
        later = times + _exponential_variates(draws) / (middle - low)
        upper_first = (draws & 1) == 1
        times = np.append(
            np.where(upper_first, later, times), np.where(upper_first, times, later)
        )
        entry_ids, seeds = np.tile(entry_ids, 2), np.concatenate(child_seeds)
        low, high = np.append(low, middle), np.append(middle, high)
    return tuple(map(np.concatenate, zip(*leaves, strict=True)))


def _compute_slot_minima(
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    horizons: np.ndarray,
    num_slots: int,
) -> np.ndarray:
    """Simulate to each horizon. Return each slot's earliest time, with a hash in its low byte."""
    minima = np.full(len(horizons) * num_slots, _EMPTY_SLOT)

    def update_minima(
        bag_ids: np.ndarray, draws: np.ndarray, times: np.ndarray
    ) -> None:
        slot = ((draws & 0xFFFFFF00) * num_slots >> 32).view(np.int64)
        np.minimum.at(
            minima,
            bag_ids * num_slots + slot,
            times.view(np.uint64) >> 8 << 8 | draws & 0xFF,
        )

    update_minima(bag_ids, mix(seeds), times)
    num_drawn = 1
    while len(bag_ids):
        counters = np.arange(num_drawn, num_drawn + 1 + num_drawn // 4, dtype=np.uint64)
        draws = mix(seeds + GOLDEN_GAMMA * counters[:, None])
        arrivals = _exponential_variates(draws)
        for row in arrivals:
            times = np.add(times, row, out=row)
        in_range = arrivals < horizons[bag_ids]
        update_minima(
            np.broadcast_to(bag_ids, draws.shape)[in_range],
            draws[in_range],
            arrivals[in_range],
        )
        active = np.flatnonzero(in_range[-1])
        bag_ids, seeds, times = bag_ids[active], seeds[active], times[active]
        num_drawn += len(counters)
    return minima.reshape(-1, num_slots)
