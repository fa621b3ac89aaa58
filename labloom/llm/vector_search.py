"""Approximate nearest neighbour search by cosine similarity, using one pruned graph per shard.

Rows are hash-partitioned by id, so shards stay balanced even if vectors are clustered or
duplicated. Queries are replicated to every shard in blocks, and a beam search visits a small
fraction of each shard's nodes. Overall recall equals per-shard recall, so it does not degrade as
the table grows.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    create_map,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from labloom.frames import collect_bounded, to_list_array, to_matrix
from labloom.llm.arrays import parent_indices, run_offsets, spread
from labloom.llm.batches import build_list_array
from labloom.llm.expressions import column
from labloom.llm.pruned_graph import NO_NODE, Graph
from labloom.workspace import checkpoint

MAX_DISTINCT_DIMENSIONS = 1000
QUERIES_PER_BLOCK = 32_768
_QUERIES_PER_BATCH = 256
_NODE_SCHEMA = """length int, shard long, node int, ids array<long>, unit array<double>,
            edges array<int>, entry boolean"""
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A table with one row per graph node, and the number of shards for each vector length."""

    nodes: DataFrame
    shards: Mapping[int, int]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 8192,
        degree: int = 32,
        beam: int = 64,
        relaxation: float = 1.2,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> "VectorIndex":
        """Build an index over all valid rows. Identical vectors in a shard share one node.

        Rows are skipped if the id is null, or if the vector is null, empty, all zeros or contains a
        null or non-finite component. Rows are deduplicated by id, keeping the greatest vector.
        """
        valid_df = _select_valid_vectors(vectors, key, vector)
        length_counts = collect_bounded(
            valid_df.groupBy("length").count(),
            MAX_DISTINCT_DIMENSIONS,
            "vector lengths",
        )
        shard_counts = {
            length: math.ceil(count / shard_rows) for length, count in length_counts
        }
        sharded_df = valid_df.withColumn(
            "shard", pmod(xxhash64("id"), _shard_count(shard_counts))
        )

        def build_graph(shard: pa.Table) -> pa.Table:
            return _build_shard_graph(shard, degree, beam, relaxation)

        # Shards are small but compute-heavy, so each should run in its own task.
        partitioned_df = sharded_df.repartition(
            2 * sum(shard_counts.values()) or 1, "length", "shard"
        )
        return cls(
            checkpoint(
                partitioned_df.groupBy("length", "shard").applyInArrow(
                    build_graph, _NODE_SCHEMA
                )
            ),
            shard_counts,
        )

    @classmethod
    def of(cls, nodes: DataFrame) -> "VectorIndex":
        """Restore an index from its saved ``nodes`` table."""
        return cls(
            nodes, dict(nodes.groupBy("length").agg(F.max("shard") + 1).collect())
        )

    def search(
        self,
        queries: DataFrame,
        top_k: int = 5,
        beam: int = 192,
        exclude_self: bool = True,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return the ``top_k`` approximate nearest neighbours of each query.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact cosine
        similarity in double precision. Ties are broken by the smaller id. Queries are validated and
        deduplicated as in :meth:`build`, and only match vectors of the same length. A query with
        fewer than ``top_k`` candidates returns all of them, and one with none returns no rows.
        """
        queries_df = _select_valid_vectors(queries, key, vector)
        num_blocks = max(1, math.ceil(queries_df.count() / QUERIES_PER_BLOCK))
        queries_df = queries_df.withColumn(
            "block", pmod(xxhash64("id"), lit(num_blocks))
        )
        queries_df = queries_df.withColumn(
            "shard", _explode_range(_shard_count(self.shards))
        )
        nodes_df = self.nodes.withColumn("block", _explode_range(lit(num_blocks)))

        def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(
                shard, block, top_k, max(beam, top_k + 1), exclude_self
            )

        group_cols = ("length", "shard", "block")
        num_partitions = 2 * num_blocks * sum(self.shards.values()) or 1
        node_groups, query_groups = (
            df.repartition(num_partitions, *group_cols).groupBy(*group_cols)
            for df in (nodes_df, queries_df)
        )
        candidates_df = node_groups.cogroup(query_groups).applyInArrow(
            search_block, "query_id long, vec_id long, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
        return ranked_df.filter(F.col("rank") <= top_k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``id``, ``vector`` and ``length`` for the valid rows, deduplicated by id."""
    vectors_df = df.select(
        column(key).cast("long").alias("id"), column(vector).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = vectors_df.filter(
        F.col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    deduplicated_df = valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    return deduplicated_df.withColumn("length", size("vector"))


def _shard_count(shard_counts: Mapping[int, int]) -> Column:
    count_map = create_map(
        *(lit(item) for pair in shard_counts.items() for item in pair)
    )
    return count_map.cast("map<int, bigint>")[F.col("length")]


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count.cast("long") - 1))


def _unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors.combine_chunks()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_shard_graph(
    rows: pa.Table, degree: int, beam: int, relaxation: float
) -> pa.Table:
    ids = rows["id"].to_numpy()
    unit_vectors, row_to_node = np.unique(
        _unit_vectors(rows["vector"]), axis=0, return_inverse=True
    )
    graph = Graph.build(unit_vectors, degree, beam, relaxation)
    node_ids = np.arange(len(unit_vectors))
    return pa.table(
        {
            "length": rows["length"][: len(node_ids)],
            "shard": rows["shard"][: len(node_ids)],
            "node": node_ids.astype(np.int32),
            "ids": build_list_array(
                ids[np.lexsort([ids, row_to_node])], np.bincount(row_to_node)
            ),
            "unit": to_list_array(unit_vectors),
            "edges": to_list_array(graph.edges),
            "entry": np.isin(node_ids, graph.entries),
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, top_k: int, beam: int, exclude_self: bool
) -> pa.Table:
    if not len(nodes) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    ids, unit_vectors, edges, is_entry = (
        col.combine_chunks()
        for col in nodes.sort_by("node")
        .select(["ids", "unit", "edges", "entry"])
        .columns
    )
    graph = Graph(to_matrix(unit_vectors), to_matrix(edges), np.flatnonzero(is_entry))
    id_offsets = ids.offsets.to_numpy()
    all_ids = ids.values.to_numpy()
    results = []
    for offset in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries[offset : offset + _QUERIES_PER_BATCH]
        query_ids = batch["id"].to_numpy()
        query_vectors = _unit_vectors(batch["vector"])
        neighbours, _ = graph.search(query_vectors, beam)
        query_idx = np.nonzero(neighbours != NO_NODE)[0]
        node_ids = neighbours[neighbours != NO_NODE]
        # A node's ids are sorted ascending, so only the first top_k + 1 can appear in the results.
        id_counts = np.minimum(np.diff(id_offsets)[node_ids], top_k + 1)
        scores = (
            (graph.vectors[node_ids] * query_vectors[query_idx])
            .sum(axis=1)
            .repeat(id_counts)
        )
        query_idx = query_idx[parent_indices(id_counts)]
        vec_ids = all_ids[spread(id_offsets[node_ids], id_counts)]
        order = np.lexsort([vec_ids, -scores, query_idx])
        if exclude_self:
            order = order[(vec_ids != query_ids[query_idx])[order]]
        top_idx = order[spread(0, np.diff(run_offsets(query_idx[order]))) < top_k]
        results.append(
            pa.table(
                [query_ids[query_idx[top_idx]], vec_ids[top_idx], scores[top_idx]],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)
