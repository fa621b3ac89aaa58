"""Test MinHash against exact similarities, and duplicate clusters against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from labloom.llm import near_duplicates
from labloom.llm.bag_minhash import Bags, compute_signatures
from labloom.llm.components import connected_components
from labloom.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    count_shingles,
    cluster_by_brute_force,
    perturb_text,
    generate_text,
    find_connected_components,
    weighted_jaccard,
)
from tests.support import rows_of


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1] * 40, [1] * 30 + [0] * 10),
        ([1, 5, 100], [3, 6, 70]),
        ([1000], [1]),
        ([7, 2], [5, 9]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    texts = [
        " ".join(f"w{trial}x{word} " * count for word, count in enumerate(counts))
        for trial in range(300)
        for counts in (left, right)
    ]
    signatures = compute_signatures(Bags.of(pa.array(texts), shingle_words=1), 192)
    estimates = ((signatures[::2] == signatures[1::2]).mean(axis=1) - 1 / 256) / (
        1 - 1 / 256
    )
    exact = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert estimates.mean() == pytest.approx(exact, abs=0.007)
    assert estimates.std() < 1.2 * np.sqrt((exact + 1 / 256) * (1 - exact) / 192)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(
        [
            generate_text(1, 300),
            "one",
            generate_text(2, 7) * 50,
            None,
            generate_text(3, 20_000),
        ]
    )
    batch_signatures = compute_signatures(Bags.of(texts, 5), 192)
    for i in range(len(texts)):
        assert (
            compute_signatures(Bags.of(texts[i : i + 1], 5), 192) == batch_signatures[i]
        ).all()


def test_verification_counts_repeated_shingles():
    line = generate_text(1, 12) + " "
    texts = [
        line * 10,
        line * 9,
        line * 2,
        perturb_text(line * 10, 1, 3),
        line.upper() * 10,
        "",
        "ka lo",
    ]
    actual = Bags.of(pa.array(texts), 5).similarity(0, np.arange(len(texts)))
    assert actual.tolist() == [
        weighted_jaccard(count_shingles(texts[0]), count_shingles(text))
        for text in texts
    ]


def test_connected_components_on_shuffled_path_star_and_cycle(frame):
    path = random.Random(0).sample(range(1000, 21_000), 20_000)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(400, 600)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = rows_of(connected_components(frame("node long, root long", edges)))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("large", [False, True])
def test_duplicate_clusters_match_brute_force(frame, large, request, monkeypatch):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 40_000)
    base = generate_text(1, 150)
    passage = generate_text(2, 100)
    chain = [generate_text(3, 200)]
    for step in range(12):
        chain.append(perturb_text(chain[-1], step, 3))
    # Many of these pairs fall just above or below the similarity threshold.
    texts = (
        [perturb_text(base, seed, 1 + seed % 5) for seed in range(90)]
        + [generate_text(4, 40)] * 70
        + chain
    )
    texts += [
        f"{passage} {generate_text(seed, 8 + seed % 20)}" for seed in range(100, 140)
    ]
    texts += [generate_text(seed, 60) for seed in range(200, 220)]
    rows = list(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    actual = rows_of(duplicate_classes(frame(DOC_SCHEMA, rows).repartition(3)))
    assert actual == sorted(cluster_by_brute_force(rows).items())


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(frame):
    long_text = generate_text(1, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, perturb_text(long_text, 1, 500)),
        (None, "a"),
    ]
    rows += [(30, "a"), (30, "a"), (30, "?!")]
    docs = frame(f"{DOC_SCHEMA}, class_id string", [(*row, "mine") for row in rows])
    clusters = cluster_by_brute_force(rows)
    assert (clusters[2], clusters[21], clusters[4]) == (0, 20, 3)
    expected = [
        (doc_id, "mine") for doc_id, root in sorted(clusters.items()) if doc_id == root
    ]
    assert rows_of(drop_near_duplicates(docs), "doc_id", "class_id") == [
        (None, "mine"),
        *expected,
    ]


def test_empty_input_returns_no_clusters(frame):
    assert rows_of(duplicate_classes(frame(DOC_SCHEMA, []))) == []
