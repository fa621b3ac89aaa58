"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LANE_STEPS = 256


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def spread(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges, given by their starts and lengths, into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose size exceeds ``chunk_size`` by at most their last item."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_size).tolist()
    ):
        yield slice(start, stop)


class RangeHashes:
    """Constant-time rolling hash of any range of an array, independent of the range's position."""

    def __init__(self, values: np.ndarray):
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        self._shifts = np.full(len(values) + 1, inverse).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.full(len(values), GOLDEN_GAMMA).cumprod() * values, out=self._sums[1:]
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def scan(
    step: Callable[..., np.ndarray], initial: np.generic, *inputs: np.ndarray
) -> np.ndarray:
    """Return every state of ``state = step(state, *inputs)``, exactly matching a sequential loop.

    The inputs are split into vectorized lanes that all start from ``initial``. Each lane is then
    recomputed from the previous lane's final state until it converges with its stored states. This
    is fast when the recurrence quickly becomes independent of its initial state.
    """
    count = len(inputs[0])
    columns = [
        np.pad(x, (0, -count % _LANE_STEPS)).reshape(-1, _LANE_STEPS).T.copy()
        for x in inputs
    ]
    states = np.empty(columns[0].shape, initial.dtype)
    start_states = state = np.full(states.shape[1], initial)
    for i in range(_LANE_STEPS):
        states[i] = state = step(state, *(column[i] for column in columns))
    while len(lanes := np.flatnonzero(start_states[1:] != states[-1, :-1]) + 1):
        start_states[lanes] = state = states[-1, lanes - 1]
        for i in range(_LANE_STEPS):
            state = step(state, *(column[i, lanes] for column in columns))
            changed = state != states[i, lanes]
            lanes, state = lanes[changed], state[changed]
            if not len(lanes):
                break
            states[i, lanes] = state
    return states.T.ravel()[:count]
