"""Synthetic test texts and simple reference implementations of the operators."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame

DOC_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "?!",
    "12 34",
    "İstanbul ΟΔΟΣ ẞ",
    "日本語のテキスト 😀",
    "\x00 \x00",
]
_SYLLABLES = "ka lo mi nu pe ra si to ve zu bé gö".split()


def generate_text(seed: int, num_words: int, syllables=_SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "InArrow", "InPandas"))


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection)


def find_connected_components(nodes, edges) -> dict:
    neighbors = {node: [] for node in nodes}
    component_ids = {}
    for a, b in edges:
        neighbors[a].append(b)
        neighbors[b].append(a)
    for start in sorted(neighbors):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return component_ids


def cluster_by_brute_force(rows, threshold: float = 0.8) -> dict:
    shingles = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    pairs = combinations(shingles, 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if weighted_jaccard(x, y) >= threshold]
    return find_connected_components([doc_id for doc_id, _ in shingles], edges)


def mark_repeated_bytes(rows, window_size: int = 50) -> list[bytearray]:
    """Return a byte mask per (id, text), with 1s over windows that also occur under a lower id."""
    docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window, masks = {}, []
    for doc_id, data in sorted(docs):
        for i in range(len(data) - window_size + 1):
            min_id_by_window.setdefault(data[i : i + window_size], doc_id)
    for doc_id, data in docs:
        masks.append(bytearray(len(data)))
        for i in range(len(data) - window_size + 1):
            if min_id_by_window[data[i : i + window_size]] < doc_id:
                masks[-1][i : i + window_size] = b"\1" * window_size
    return masks
