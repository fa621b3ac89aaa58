"""Test suffix sorting against Python's sort, and substring deduplication against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from labloom.llm import queries, repeats
from labloom.llm.repeats import remove_repeats
from labloom.llm.suffix_buckets import sort_suffixes
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    perturb_text,
    generate_text,
    mark_repeated_bytes,
)
from tests.support import get_executed_plan, rows_of


def compute_reference_result(rows, min_length: int = 50) -> list[tuple]:
    result = []
    for (doc_id, text), mask in zip(
        rows, mark_repeated_bytes(rows, min_length), strict=True
    ):
        spans = [(match.start(), len(match[0])) for match in re.finditer(b"\1+", mask)]
        retained = bytes(
            byte
            for byte, is_removed in zip((text or "").encode(), mask)
            if not is_removed
        )
        result.append((doc_id, len(mask), spans, retained))
    return result


def assert_matches_reference(frame, rows, min_length: int = 50, **options) -> None:
    deduped = remove_repeats(
        frame(DOC_SCHEMA, rows).repartition(3), min_length, **options
    ).collect()
    actual = [
        (doc_id, size, [tuple(span) for span in spans], retained)
        for doc_id, size, spans, retained in deduped
    ]
    assert sorted(actual, key=repr) == sorted(
        compute_reference_result(rows, min_length), key=repr
    )


@pytest.mark.parametrize("depth", [8, 13, 50, 400])
@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a" * 300,
        b"abc" * 99 + b"\0\0",
        bytes(random.Random(0).choices(b"\0\xff", k=3000)),
    ],
)
def test_suffixes_are_sorted_and_bucketed_to_given_depth(text, depth):
    order, pointers = sort_suffixes(np.frombuffer(text, np.uint8), depth)
    keys = [text[i : i + depth].ljust(depth, b"\0") for i in range(len(text))]
    sorted_keys = sorted(keys)
    assert (
        sorted(order) == list(range(len(text)))
        and [keys[i] for i in order] == sorted_keys
    )
    assert pointers.tolist() == [sorted_keys.index(key) for key in keys]


@pytest.mark.parametrize(
    ("length", "hot"), [(50, 10**6), (50, 5), (9, 40), (131, 10**6)]
)
def test_removed_bytes_match_brute_force(frame, monkeypatch, length, hot):
    monkeypatch.setattr(repeats, "HOT_STRETCHES", hot)
    monkeypatch.setattr(repeats, "_HASHED_AT_ONCE", 1000)
    monkeypatch.setattr(repeats, "_SENT_AT_ONCE", 40_000)
    rng = random.Random(0)
    base = generate_text(1, 200)
    line = generate_text(2, 12)
    texts = [perturb_text(base, seed, seed % 9) for seed in range(40)]
    texts += ["ab" * 900, "ba" * 70, "z" * 5000]
    texts += [
        f"{generate_text(seed, 20)}{line}{generate_text(-seed, seed % 9)}"
        for seed in range(10, 130)
    ]
    texts += ["".join(rng.choices("aaaaaaab", k=rng.randrange(400))) for _ in range(60)]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))
    assert_matches_reference(frame, rows, length, shard_bytes=20_000)


@pytest.mark.parametrize("hot", [3, 10**6])
def test_repeats_within_document_are_kept_or_removed_with_first_occurrence(
    frame, monkeypatch, hot
):
    monkeypatch.setattr(repeats, "HOT_STRETCHES", hot)
    line = generate_text(1, 40)
    rows = [
        (1, line[:90]),
        (2, line * 50),
        (3, "z" * 55),
        (4, "z" * 300_000 + "ab" * 9_000),
    ]
    assert_matches_reference(frame, [*rows, (5, "ba" * 26)], shard_bytes=20_000)


def test_matches_require_fifty_bytes_and_do_not_cross_document_boundaries(frame):
    text = "".join(map(chr, range(40, 120)))
    texts = [text[:40], text[40:], text, f"!{text[:49]}!", f"!{text[9:59]}!", "#" * 200]
    assert [
        len(spans) for _, _, spans, _ in compute_reference_result([*enumerate(texts)])
    ] == [0, 0, 0, 0, 1, 0]
    assert_matches_reference(frame, [*enumerate(texts)])


@pytest.mark.parametrize("shard_bytes", [50_000, 2**23])
def test_handles_null_ids_edge_case_texts_and_duplicate_rows(frame, shard_bytes):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text[-999:]),
        (None, short_text),
        (None, "a" * 60),
    ]
    assert_matches_reference(
        frame,
        [*rows, (30, short_text), (30, short_text), (30, short_text + "!")],
        shard_bytes=shard_bytes,
    )


def test_handles_empty_input_and_texts_shorter_than_window(frame):
    assert_matches_reference(frame, [])
    assert_matches_reference(frame, [(1, None), (2, "short")])


def test_removes_whole_characters_and_preserves_other_columns(frame):
    # On each side of the repeated passage, the two documents' characters share one UTF-8 byte.
    rows = [(1, f"é{'x' * 60}é", "a", 1), (2, f"<ɩ{'x' * 60}è>", "b", 2)]
    deduped_df = remove_repeats(
        frame(f"{DOC_SCHEMA}, shard string, kept int", rows), whole_characters=True
    )
    assert deduped_df.columns == ["doc_id", "shard", "n_bytes", "removed", "kept"]
    assert rows_of(deduped_df, "shard", "kept") == [
        ("a", rows[0][1].encode()),
        ("b", b"<>"),
    ]


def test_text_is_shuffled_once(spark, small_dir):
    plan = get_executed_plan(queries.repeated_passages(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


@pytest.mark.result_of(queries.repeated_passages, "small")
def test_corpus_digests_match_reference(result, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in compute_reference_result(
            [(doc["doc_id"], doc["text"]) for doc in docs]
        )
    ]
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == sorted(expected)
