"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in Spark expressions.

Each n-gram of ``gram_words`` words gets a rolling hash. The minimum of every ``window`` consecutive
hashes (the minimizer) is kept with its position, taking the rightmost on ties. Texts that share
``gram_words + window - 1`` consecutive words are therefore guaranteed to share a minimizer, while
overlaps shorter than ``gram_words`` words never produce a match.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from labloom.llm.expressions import column, let, or_empty

# Thai, Lao, kana and Han are written without spaces, so treat each character as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E01}-\x{0EFF}\x{3041}-\x{9FFF}"
WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"
# Appending to an array copies it, so restart the rolling hash after this many n-grams.
_ROLLING_HASH_BLOCK_SIZE = 16


@dataclass(frozen=True)
class Winnowing:
    gram_words: int = 4
    window: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words < 64 or self.window < 1:
            raise ValueError("A gram has 1 to 63 words, and a window at least one gram")

    def fingerprint(self, text: Column) -> Column:
        """Return a text's minimizers in order, each a zero-based word ``position`` and a ``hash``.

        Case, punctuation and whitespace are ignored. A text shorter than an n-gram is treated as
        one n-gram, and a text shorter than a window as one window. Null texts and texts without
        words produce an empty array. Runtime is linear in the length of the text.
        """
        words = regexp_extract_all(lower(or_empty(text)), lit(WORD_PATTERN), 0)
        return let(
            transform(words, lambda word: xxhash64(word)),
            lambda word_hashes: when(
                size(word_hashes) > 0, let(self._gram_hashes(word_hashes), self._marks)
            ).otherwise(array()),
        )

    def add_fingerprints(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``fingerprint`` column, computed independently for each row."""
        return docs.withColumn("fingerprint", self.fingerprint(column(text)))

    def _gram_hashes(self, word_hashes: Column) -> Column:
        """Compute cyclic polynomial hashes: rotate, XOR out the oldest word, XOR in the newest."""
        ngram_size = self.gram_words

        def hash_ngram(position: Column) -> Column:
            terms = (
                coalesce(get(word_hashes, position + i), lit(0))
                for i in range(ngram_size)
            )
            rotated = (
                _rotate_left(term, ngram_size - 1 - i) for i, term in enumerate(terms)
            )
            return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

        def append_next_hash(hashes: Column, position: Column) -> Column:
            delta = _rotate_left(word_hashes[position], ngram_size).bitwiseXOR(
                word_hashes[position + ngram_size]
            )
            return array_append(
                hashes, _rotate_left(element_at(hashes, -1), 1).bitwiseXOR(delta)
            )

        def hash_block(block_start: Column) -> Column:
            num_steps = least(
                lit(_ROLLING_HASH_BLOCK_SIZE - 1),
                size(word_hashes) - ngram_size - block_start,
            )
            outgoing_positions = transform(
                array_repeat(block_start, num_steps), lambda start, i: start + i
            )
            return aggregate(
                outgoing_positions,
                array(hash_ngram(block_start)).cast("array<bigint>"),
                append_next_hash,
            )

        last_start = greatest(size(word_hashes) - ngram_size, lit(0))
        return flatten(
            transform(
                sequence(lit(0), last_start, lit(_ROLLING_HASH_BLOCK_SIZE)), hash_block
            )
        )

    def _marks(self, hashes: Column) -> Column:
        offsets = range(self.window)

        def find_min_hash(window_start: Column) -> Column:
            return least(*(get(hashes, window_start + i) for i in offsets), lit(None))

        def find_last_position(min_hash: Column, window_start: Column) -> Column:
            positions = (window_start + i for i in reversed(offsets))
            return coalesce(
                *(
                    when(get(hashes, position) == min_hash, position)
                    for position in positions
                )
            )

        window_starts = sequence(lit(0), greatest(size(hashes) - self.window, lit(0)))
        selected_positions = array_distinct(
            transform(transform(window_starts, find_min_hash), find_last_position)
        )
        return transform(
            selected_positions,
            lambda position: struct(
                position.alias("position"), hashes[position].alias("hash")
            ),
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    union_size = size(array_union(left["hash"], right["hash"]))
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """Return the first ``left`` and ``right`` position of each hash found in both fingerprints."""

    def tag_side(fingerprint: Column, sign: int) -> Column:
        return transform(
            fingerprint,
            lambda entry: struct(
                entry["hash"], (sign * (entry["position"] + 1)).alias("at")
            ),
        )

    def find_matches(entries: Column) -> Column:
        def match_with_next(entry: Column, index: Column) -> Column:
            next_entry = get(entries, index + 1)
            is_match = (
                (entry["hash"] == next_entry["hash"])
                & (entry["at"] < 0)
                & (next_entry["at"] > 0)
            )
            positions = struct(
                (-entry["at"] - 1).alias("left"), (next_entry["at"] - 1).alias("right")
            )
            return when(is_match, positions)

        return sort_array(array_compact(transform(entries, match_with_next)))

    # Negate the left positions so that a hash's first left and right occurrences sort adjacently.
    return let(sort_array(concat(tag_side(left, -1), tag_side(right, 1))), find_matches)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs, in decimal and hex."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(entries, " ")


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, -bits % 64))
