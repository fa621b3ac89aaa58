"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from labloom.workspace import checkpoint, checkpoint_to_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute connected components from a (``node``, ``root``) edge list.

    Returns one row per non-root node, where ``root`` is the smallest node in its component. In each
    iteration, every node takes its smallest neighbour as its parent. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints (Liu and
    Tarjan, 2019). The edge count never grows, and path lengths halve. Both joins read checkpointed
    data, so adaptive query execution can split partitions skewed by high-degree nodes.
    """
    edges = checkpoint(_canonicalise_edges(input_edges.withColumn("moved", lit(True))))
    while edges.agg(bool_or("moved")).first()[0]:
        parents = checkpoint(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        updated_edges = edges_with_parents.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("node"),
            coalesce("above", "root").alias("root"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        edges = checkpoint_to_parquet(_canonicalise_edges(updated_edges))
    return edges.select("node", "root")


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge to its smaller endpoint and deduplicate."""
    endpoints = [
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    ]
    return (
        edges.filter("node != root")
        .groupBy(*endpoints)
        .agg(bool_or("moved").alias("moved"))
    )
