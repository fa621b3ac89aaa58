"""Vectorized byte-pair encoding (BPE) of many pieces using tree concatenation.

Encoding a piece directly takes one pass per merge, which is quadratic in its length. Long pieces
are therefore split into a binary tree, and the leaves of all pieces are encoded in one batch.
Adjacent halves are then joined level by level: a window around the boundary is re-encoded and
expanded until its first and last tokens match the existing tokens of the left and right halves.
A token sequence is a piece's encoding if and only if every adjacent pair of tokens encodes to
itself, so the result is identical to encoding the whole piece directly (Berglund and van der
Merwe, 2023).

Encodings are aligned with the input: each token id is stored at the position of its first symbol,
and its remaining positions hold ``INSIDE``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from labloom.llm.arrays import lengths_to_offsets, parent_indices, spread

INSIDE = -1
LEAF_SYMBOLS = 16
# Sentinels above every merge rank: a pair with no merge rule, and the last token of a piece.
_NO_MERGE, _LAST = 2**31 - 2, 2**31 - 1


@dataclass(frozen=True)
class Merges:
    """BPE merge table: token id pairs in rank order and the token each pair produces."""

    pairs: pd.Index
    products: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[Sequence[str]], vocab: Mapping[str, int]) -> "Merges":
        """Build the table from merges in training order. None may use a later merge's output."""
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left_ids, right_ids, merged_ids = np.array(rules, np.int64).reshape(-1, 3).T
        pairs = pd.Index(left_ids << 32 | right_ids)
        ranks = np.arange(len(rules))
        token_ranks = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(token_ranks, merged_ids, ranks)
        if (
            not pairs.is_unique
            or (
                np.maximum(token_ranks[left_ids], token_ranks[right_ids]) >= ranks
            ).any()
        ):
            raise ValueError("The merges repeat, or are not in the order of training")
        return cls(pairs, merged_ids.astype(np.int32))

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray, leaf_size: int = LEAF_SYMBOLS
    ) -> np.ndarray:
        """Encode the pieces concatenated in ``symbols``, given their ``lengths``."""
        offsets = lengths_to_offsets(lengths)
        leaf_counts = -(-lengths // leaf_size)
        leaf_starts = offsets[parent_indices(leaf_counts)] + leaf_size * spread(
            0, leaf_counts
        )
        tokens = self.merge(symbols, np.diff(leaf_starts, append=len(symbols)))
        half_size = leaf_size
        while len(long_pieces := np.flatnonzero(lengths > half_size)):
            join_counts = (lengths[long_pieces] + half_size - 1) // (2 * half_size)
            piece_idx = long_pieces[parent_indices(join_counts)]
            midpoints = offsets[piece_idx] + half_size * (
                2 * spread(0, join_counts) + 1
            )
            ends = np.minimum(midpoints + half_size, offsets[piece_idx + 1])
            self._join(symbols, tokens, midpoints - half_size, midpoints, ends)
            half_size *= 2
        return tokens

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode non-empty pieces directly, applying each piece's lowest-rank merge per pass."""
        result, positions = np.full(len(symbols), INSIDE, np.int32), np.arange(
            len(symbols)
        )
        tokens, ranks = symbols.astype(np.int32), self._ranks(
            symbols, np.roll(symbols, -1)
        )
        ranks[lengths_to_offsets(lengths)[1:] - 1] = _LAST
        while len(tokens):
            offsets = np.append(0, np.flatnonzero(ranks == _LAST) + 1)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1]).repeat(
                np.diff(offsets)
            )
            active = min_ranks < _NO_MERGE
            result[positions[~active]] = tokens[~active]
            matches = np.flatnonzero(active & (ranks == min_ranks))
            # When pairs overlap, as in "aaaaa", merge every other one.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(matches, prepend=-2) > 1, matches, 0)
            )
            matches = matches[(matches - run_starts) & 1 == 0]
            tokens[matches], ranks[matches] = (
                self.products[ranks[matches]],
                ranks[matches + 1],
            )
            changed = np.zeros(len(tokens), bool)
            changed[matches], active[matches + 1] = True, False
            tokens, ranks, positions, changed = (
                x[active] for x in (tokens, ranks, positions, changed)
            )
            stale = np.flatnonzero((changed | np.roll(changed, -1)) & (ranks != _LAST))
            ranks[stale] = self._ranks(tokens[stale], tokens[stale + 1])
        return result

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left_ids.astype(np.int64) << 32 | right_ids)
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)

    def _join(
        self,
        symbols: np.ndarray,
        tokens: np.ndarray,
        starts: np.ndarray,
        midpoints: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Join halves at ``midpoints`` in place, doubling each window until its end tokens match."""
        token_offsets = np.append(np.flatnonzero(tokens != INSIDE), len(tokens))
        starts, midpoints, ends = (
            np.searchsorted(token_offsets, pos) for pos in (starts, midpoints, ends)
        )
        radius = 1
        while len(midpoints):
            left = np.maximum(midpoints - radius, starts)
            right = np.minimum(midpoints + radius, ends)
            sizes = token_offsets[right] - token_offsets[left]
            window = spread(token_offsets[left], sizes)
            encoded = self.merge(symbols[window], sizes)
            positions = np.flatnonzero(encoded != INSIDE)
            bounds = np.searchsorted(positions, lengths_to_offsets(sizes))
            matched = (left == starts) | (
                encoded[positions[bounds[:-1]]] == tokens[token_offsets[left]]
            )
            matched &= (right == ends) | (
                encoded[positions[bounds[1:] - 1]] == tokens[token_offsets[right - 1]]
            )
            update_mask = matched.repeat(sizes)
            tokens[window[update_mask]] = encoded[update_mask]
            starts, midpoints, ends, radius = (
                starts[~matched],
                midpoints[~matched],
                ends[~matched],
                2 * radius,
            )
