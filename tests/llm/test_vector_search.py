"""Test graph pruning, and approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from labloom.llm import queries, vector_search
from labloom.llm.pruned_graph import NO_NODE, Graph
from labloom.llm.vector_search import VectorIndex
from tests.support import rows_of

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_recall(results, vectors: np.ndarray, query_ids) -> None:
    """Assert that ranks and cosine scores are correct and recall@5 is at least 0.95.

    ``results`` holds sorted (query, rank, id, score) rows. Ids are row indices into ``vectors``.
    """
    similarities = normalize_vectors(vectors)[query_ids] @ normalize_vectors(vectors).T
    similarities[np.arange(len(query_ids)), query_ids] = -2
    top_k = np.array(results).reshape(len(query_ids), 5, 4)
    ids = top_k[:, :, 2].astype(int)
    scores = top_k[:, :, 3]
    assert (top_k[:, 0, 0] == query_ids).all() and (
        top_k[:, :, 1] == np.arange(1, 6)
    ).all()
    assert (np.diff(scores) <= 0).all()
    np.testing.assert_allclose(
        scores, np.take_along_axis(similarities, ids, 1), atol=1e-12
    )
    assert (scores >= np.sort(similarities)[:, [-5]] - 1e-14).mean() >= 0.95


def test_pruning_prefers_diverse_directions_over_nearer_candidates():
    angles = np.linspace(0, 2, 200)
    graph = Graph.build(
        np.column_stack([np.cos(angles), np.sin(angles)]), 8, 16, relaxation=1
    )
    graph._prune(
        np.array([100]), np.array([[101, 102, 103, 90, 80, NO_NODE]]), relaxation=1
    )
    assert graph.edges[100].tolist() == [101, 90, 102, 103, 80] + [NO_NODE] * 3


def test_search_converges_quickly_on_full_shard_with_dense_cluster():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8192, 64))
    vectors[::3] = vectors[0] + 1e-3 * vectors[::3]
    graph = Graph.build(normalize_vectors(vectors), degree=32, beam=64, relaxation=1.2)
    nearest, path = graph.search(graph.vectors[:200], beam=128)
    ground_truth = np.argsort(-graph.vectors[:200] @ graph.vectors.T)[:, :6]
    assert (nearest[:, :6, None] == ground_truth[:, None]).any(axis=2).mean() >= 0.95
    assert path.shape[1] < 300 and len(graph.entries) < 100


def test_recall_across_multiple_shards_and_query_blocks(frame, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 40)
    vectors = np.random.default_rng(1).normal(size=(3000, 32))
    df = frame(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.of(VectorIndex.build(df, shard_rows=800).nodes)
    assert index.shards == {32: 4} and index.nodes.count() == 3000
    actual = rows_of(index.search(df.filter("vec_id % 30 = 0")))
    assert_recall(actual, vectors, np.arange(0, 3000, 30))


@pytest.mark.result_of(queries.nearest_neighbours, "medium")
def test_recall_on_embeddings_table(result, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    actual = sorted(tuple(row.values()) for row in result.to_pylist())
    assert_recall(
        actual, np.array(table["embedding"].to_pylist()), np.arange(0, len(table), 50)
    )


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(frame):
    rows = [
        (vec_id, [1.0, 2.0] if vec_id % 2 else [-1.0, vec_id]) for vec_id in range(600)
    ]
    df = frame(VECTOR_SCHEMA, rows)
    result_df = VectorIndex.build(df, shard_rows=200).search(df.filter("vec_id = 3"))
    assert rows_of(result_df, "rank", "vec_id") == [
        (1, 1),
        (2, 5),
        (3, 7),
        (4, 9),
        (5, 11),
    ]


def test_ignores_invalid_vectors(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1e300, 0.0]), (1, [0.0, 1e-300]), (1, [0.0, 1e-300]), (2, [-1.0, 0.0])]
    rows += [
        (3, [1.0, 1.0, 1.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    df = frame(f"{VECTOR_SCHEMA}, score string", [(*row, "mine") for row in rows])
    result_df = VectorIndex.build(df).search(df.filter("vec_id NOT IN (1, 2)"))
    assert rows_of(result_df) == [(0, 1, 1, 0.0), (0, 2, 2, -1.0)]


def test_empty_index_or_queries_return_no_rows(frame):
    empty_df = frame(VECTOR_SCHEMA, [])
    single_row_df = frame(VECTOR_SCHEMA, [(1, [1.0])])
    assert rows_of(VectorIndex.build(empty_df).search(single_row_df)) == []
    assert rows_of(VectorIndex.build(single_row_df).search(empty_df)) == []
