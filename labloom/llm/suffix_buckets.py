"""Suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from labloom.llm.arrays import run_offsets

GRAM_BYTES = 8


def byte_ngrams(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return every full 8-byte sliding window of ``data`` as a uint64."""
    return np.ndarray(
        len(data) - GRAM_BYTES + 1, f"{byte_order}u8", data, strides=1
    ).astype("=u8")


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted to ``depth`` bytes, and the bucket pointers.

    A suffix's pointer is the index at which its bucket starts, so two suffixes share a pointer if
    and only if their first ``depth`` bytes match. The data is treated as zero-padded at the end.

    Suffixes are first bucketed by their leading q-gram. A bucket with a common prefix of ``h``
    bytes is then sorted by the pointers of the suffixes ``h`` bytes later. The updated pointers
    become the next pass's sort keys, doubling the sorted depth. Singleton buckets are skipped.
    """
    if depth < GRAM_BYTES or len(data) + depth >= 2**31:
        raise ValueError(
            f"Can sort less than 2 GiB, to a depth of {GRAM_BYTES} bytes or more"
        )
    keys = byte_ngrams(np.pad(data, (0, depth + GRAM_BYTES - 1)), ">")
    positions = suffixes = np.arange(len(keys))
    suffix_array = np.empty_like(positions)
    pointers = np.empty_like(positions)
    sorted_depth = GRAM_BYTES
    while len(positions):
        key_order = keys.argsort()
        suffix_array[positions] = suffixes = suffixes[key_order]
        bucket_offsets = run_offsets(keys[key_order])
        sizes = np.diff(bucket_offsets)
        pointers[suffixes] = positions[bucket_offsets[:-1]].repeat(sizes)
        if sorted_depth == depth:
            break
        offset = min(sorted_depth, depth - sorted_depth)
        unsorted = np.flatnonzero((sizes > 1).repeat(sizes))
        positions = positions[unsorted]
        suffixes = suffixes[unsorted]
        sorted_depth = sorted_depth + offset
        keys = pointers[suffixes] << 32 | pointers.take(suffixes + offset, mode="clip")
    suffix_array = suffix_array[suffix_array < len(data)]
    bucket_offsets = run_offsets(pointers[suffix_array])
    pointers[suffix_array] = bucket_offsets[:-1].repeat(np.diff(bucket_offsets))
    return suffix_array, pointers[: len(data)]
