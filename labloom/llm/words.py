"""Vectorised character and word tokenisation for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from labloom.llm.arrays import RangeHashes, lengths_to_offsets
from labloom.llm.batches import to_python_strings


@dataclass(frozen=True)
class Characters:
    """The concatenated code points of a batch of texts, with a line feed after each text."""

    points: np.ndarray
    bounds: np.ndarray
    alphabet: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        lines = [text + "\n" for text in to_python_strings(texts)]
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        offsets = lengths_to_offsets([len(line) for line in lines])
        return cls(code_points, offsets, np.flatnonzero(np.bincount(code_points)))

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, calling it once per distinct character."""
        lookup_table = np.zeros(self.alphabet.max(initial=0) + 1, dtype)
        lookup_table[self.alphabet] = [
            func(chr(point)) for point in self.alphabet.tolist()
        ]
        return lookup_table[self.points]


def lowercase_code_point(character: str) -> int:
    """Return the first code point of the character's lowercase form, which may have several."""
    return ord(character.lower()[0])


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as index ranges into their :class:`Characters`.

    ``bounds`` holds the word offsets of the texts, ``text_starts`` holds the index of each text's
    first character, and ``hashes`` computes a case-insensitive hash of any character range.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray
    hashes: RangeHashes

    @classmethod
    def of(cls, texts: pa.Array, is_word_char: Callable[[str], bool]) -> "Words":
        """Tokenise ``texts`` into maximal runs of characters that satisfy ``is_word_char``."""
        characters = Characters.of(texts)
        codes = characters.map(
            lambda c: lowercase_code_point(c) + 1 if is_word_char(c) else 0, np.uint32
        )
        starts, ends = (
            np.flatnonzero(np.diff(codes > 0, prepend=False)).reshape(-1, 2).T
        )
        word_offsets = np.searchsorted(starts, characters.bounds)
        return cls(
            starts, ends, word_offsets, characters.bounds[:-1], RangeHashes(codes)
        )
