"""Vamana-style nearest-neighbour graph over one shard of unit vectors (Subramanya et al., 2019).

Nodes are inserted in batches. A greedy search finds candidate neighbours for each new node, robust
pruning selects a diverse subset, and reverse edges are added. Searches are vectorized across the
batch. The metric is cosine distance.
"""

from dataclasses import dataclass

import numpy as np

from labloom.llm.arrays import parent_indices, chunk_slices, run_offsets, spread

# Padding for adjacency lists. It is also a valid index, so values read through it must be masked.
NO_NODE = -1
_BATCH_SIZE = 256
_NUM_SPREAD_ENTRY_POINTS = 8


@dataclass(frozen=True)
class Graph:
    """Unit vectors with their outgoing adjacency lists and the search entry points."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, relaxation: float
    ) -> "Graph":
        """Insert ``vectors`` in seeded random order. Each node is reachable from an entry point."""
        order = np.random.default_rng(0).permutation(len(vectors))
        medoid = np.argmax(vectors @ vectors.mean(axis=0))
        order = np.append(medoid, order[order != medoid])
        edges = np.full((len(vectors), degree), NO_NODE, np.int32)
        num_inserted = 1
        while num_inserted < len(order):
            graph = cls(
                vectors, edges, order[: min(num_inserted, _NUM_SPREAD_ENTRY_POINTS)]
            )
            batch = order[num_inserted : num_inserted + min(num_inserted, _BATCH_SIZE)]
            graph._prune(batch, graph.search(vectors[batch], beam)[1], relaxation)
            graph._link_back(batch, relaxation)
            num_inserted += len(batch)
        return cls(
            vectors,
            edges,
            _ensure_reachability(edges, order[:_NUM_SPREAD_ENTRY_POINTS]),
        )

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found and the nodes expanded for each query."""
        active = np.arange(len(queries))
        seen = np.zeros((len(active), len(self.vectors) + 1), bool)
        seen[:, NO_NODE] = True
        nodes = np.full((len(active), beam), NO_NODE)
        distances = np.full((len(active), beam), np.inf)
        unexpanded, path = np.zeros(nodes.shape, bool), []
        candidates = np.broadcast_to(self.entries, (len(active), len(self.entries)))
        while len(active):
            unseen = ~seen[active[:, None], candidates]
            seen[active[:, None], candidates] = True
            new_distances = np.full(candidates.shape, np.inf)
            query_vectors = queries[active.repeat(unseen.sum(axis=1))]
            new_distances[unseen] = 1 - np.einsum(
                "nd,nd->n", self.vectors[candidates[unseen]], query_vectors
            )

            all_distances = np.hstack([distances[active], new_distances])
            top_idx = all_distances.argsort(axis=1, kind="stable")[:, :beam]
            top_idx += np.arange(len(active))[:, None] * all_distances.shape[1]
            distances[active] = all_distances.take(top_idx)
            nodes[active] = np.hstack([nodes[active], candidates]).take(top_idx)
            unexpanded[active] = np.hstack([unexpanded[active], unseen]).take(top_idx)

            active = active[unexpanded[active].any(axis=1)]
            nearest = unexpanded[active].argmax(axis=1)
            unexpanded[active, nearest] = False
            path.append(np.full(len(queries), NO_NODE))
            path[-1][active] = nodes[active, nearest]
            candidates = self.edges[path[-1][active]]
        return nodes, np.stack(path, axis=1)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, relaxation: float
    ) -> None:
        """Select each node's neighbours, preferring the nearest unoccluded candidates.

        A candidate is occluded if it is closer to a selected neighbour than to the node. Remaining
        slots go to candidates that pass this test when relaxed by the factor ``relaxation``, then
        to the nearest of the rest: a cluster's centre occludes all its members but cannot link to
        all of them.
        """
        distances = 1 - np.einsum(
            "ncd,nd->nc", self.vectors[candidates], self.vectors[nodes]
        )
        order = distances.argsort(axis=1, kind="stable")
        candidates, distances = (
            np.take_along_axis(x, order, 1) for x in (candidates, distances)
        )
        candidate_vectors = self.vectors[candidates]
        pair_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        rows = np.arange(len(nodes))
        degree = self.edges.shape[1]
        available = candidates != NO_NODE
        min_distances = np.full(candidates.shape, np.inf)
        edges = np.full((len(nodes), degree), NO_NODE)
        edge_counts = np.zeros(len(nodes), int)
        for factor in (1, relaxation, np.inf):
            while (eligible := available & (min_distances > distances / factor)).any():
                active = rows[eligible.any(axis=1)]
                selected = eligible[active].argmax(axis=1)
                edges[active, edge_counts[active]] = candidates[active, selected]
                min_distances[active] = np.minimum(
                    min_distances[active], pair_distances[active, selected]
                )
                edge_counts[active] += 1
                available[active, selected] = available[edge_counts == degree] = False
        self.edges[nodes] = edges

    def _link_back(self, batch: np.ndarray, relaxation: float) -> None:
        """Add reverse edges for the batch and prune nodes that exceed the maximum degree."""
        degree = self.edges.shape[1]
        sources, slots = np.nonzero(self.edges[batch] != NO_NODE)
        targets = self.edges[batch[sources], slots]
        order = targets.argsort(kind="stable")
        offsets = run_offsets(targets[order])
        nodes = targets[order[offsets[:-1]]]
        added_counts = np.diff(offsets)
        old_degrees = (self.edges[nodes] != NO_NODE).sum(axis=1)
        candidates = np.pad(
            self.edges[nodes],
            ((0, 0), (0, added_counts.max())),
            constant_values=NO_NODE,
        )
        candidates[parent_indices(added_counts), spread(old_degrees, added_counts)] = (
            batch[sources[order]]
        )
        self.edges[nodes] = candidates[:, :degree]
        new_degrees = old_degrees + added_counts
        overflow_rows = np.argsort(-new_degrees, kind="stable")[
            : (new_degrees > degree).sum()
        ]
        for chunk in chunk_slices(
            new_degrees[overflow_rows] ** 2, _BATCH_SIZE * degree**2
        ):
            rows = overflow_rows[chunk]
            self._prune(
                nodes[rows], candidates[rows, : new_degrees[rows[0]]], relaxation
            )


def _ensure_reachability(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return ``entry_points`` extended to cover any nodes that pruning left unreachable."""
    visited = np.zeros(len(edges) + 1, bool)
    frontier = entry_points
    visited[NO_NODE] = True
    while not visited.all():
        if not len(frontier):
            frontier = visited.argmin(keepdims=True)
            entry_points = np.append(entry_points, frontier)
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
    return entry_points
