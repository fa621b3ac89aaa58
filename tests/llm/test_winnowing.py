"""Test winnowing fingerprints against a pure Python reference, and verify the match guarantee."""

import pytest
import xxhash
from pyspark.sql.functions import col

from labloom.llm.winnowing import (
    Winnowing,
    format_fingerprint,
    jaccard_similarity,
    matching_positions,
)
from tests.llm.support import DOC_SCHEMA, collect_by_id, generate_text, uses_python_udf
from tests.support import rows_of


def compute_reference_fingerprints(
    text: str, shingle_size: int, window_size: int
) -> list[tuple[int, int]]:
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), seed=42) for word in text.split()
    ]
    hashes = []
    for start in range(max(len(word_hashes) - shingle_size + 1, 1)):
        shingle_hash = 0
        for i, word_hash in enumerate(word_hashes[start : start + shingle_size]):
            shingle_hash ^= sum(divmod(word_hash << (shingle_size - 1 - i), 2**64))
        hashes.append(shingle_hash - 2**64 * (shingle_hash >= 2**63))
    positions = range(len(hashes))
    windows = [
        positions[start : start + window_size]
        for start in range(max(len(hashes) - window_size + 1, 1))
    ]
    selected_positions = {
        min(window, key=lambda i: (hashes[i], -i)) for window in windows
    }
    return [(i, hashes[i]) for i in sorted(selected_positions)]


def compare_text_pairs(frame, pairs):
    left, right = (Winnowing().fingerprint(col(name)) for name in "ab")
    return frame("a string, b string", pairs).select(
        jaccard_similarity(left, right), matching_positions(left, right)
    )


@pytest.mark.parametrize(("size", "window"), [(4, 6), (1, 1), (7, 3)])
def test_selects_rightmost_minimum_hash_in_each_window(frame, size, window):
    texts = [generate_text(word_count, word_count) for word_count in range(1, 60)]
    texts += ["ka " * 40, "ka lo " * 30, generate_text(1, 100_000)]
    result_df = Winnowing(size, window).add_fingerprints(
        frame(DOC_SCHEMA, enumerate(texts)).repartition(2)
    )
    for doc_id, row in collect_by_id(result_df).items():
        assert [
            tuple(entry) for entry in row.fingerprint
        ] == compute_reference_fingerprints(texts[doc_id], size, window)
    assert not uses_python_udf(result_df)


def test_nine_shared_words_always_match_and_three_never_do(frame):
    def make_text_pair(shared: str, seed: int) -> tuple[str, str]:
        left_vocab = ["ab", "ac", "ad"]
        right_vocab = ["xy", "xz", "xw"]
        left = f"{generate_text(seed, 20, left_vocab)} {shared} {generate_text(seed + 1, 9, left_vocab)}"
        return (
            left,
            f"{generate_text(seed, 31, right_vocab)} {shared} {generate_text(seed + 1, 9, right_vocab)}",
        )

    for _, matches in compare_text_pairs(
        frame, [make_text_pair(generate_text(n, 9), n) for n in range(100)]
    ).collect():
        assert matches and all(
            20 <= left <= 25 and right == left + 11 for left, right in matches
        )
    assert (
        rows_of(
            compare_text_pairs(
                frame, [make_text_pair(generate_text(n, 3), n) for n in range(100)]
            )
        )
        == [(0, [])] * 100
    )


def test_ignores_case_punctuation_and_whitespace_and_tokenizes_cjk(frame):
    han = "".join(map(chr, range(0x4E00, 0x4E40)))
    pairs = [
        ("Ka, lo! MI\nnu pé", "ka lo mi nu PÉ"),
        (None, " ?! "),
        ("", "ka"),
        (han, han[:40]),
    ]
    equivalent, both_empty, one_empty, partial_overlap = (
        row[0] for row in compare_text_pairs(frame, pairs).collect()
    )
    assert (equivalent, both_empty, one_empty) == (
        1,
        1,
        0,
    ) and 0.3 < partial_overlap < 0.9


def test_handles_edge_case_rows_and_column_name_collision(frame):
    rows = [(None, None, 1), (1, "", 1), (2, "ka", 1), (2, "ka", 1)]
    result_df = Winnowing().add_fingerprints(
        frame(f"{DOC_SCHEMA}, fingerprint int", rows)
    )
    expected = f"0:{compute_reference_fingerprints('ka', 4, 6)[0][1] % 2**64:X}"
    assert rows_of(result_df.select(format_fingerprint(result_df.fingerprint))) == [
        ("",),
        ("",),
        (expected,),
        (expected,),
    ]
    assert rows_of(Winnowing().add_fingerprints(frame(DOC_SCHEMA, []))) == []
