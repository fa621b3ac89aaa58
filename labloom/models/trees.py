"""Node table representation and scoring of boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from labloom.functions.columns import double_sql, quoted, text_sql, snap_to_zero

# Above this node count, Spark takes longer to analyse the nested conditions than NumPy takes to
# traverse the trees.
MAX_EXPRESSION_NODES = 1_000


class Node(NamedTuple):
    """A tree node. Rows that meet its split condition go to ``left_id``, the rest to ``right_id``.

    A "below" node tests that the feature is less than ``threshold``, an "equals" node that it is
    exactly ``category``, and a "missing" node that it is null. A "leaf" points to itself.
    """

    node_id: int
    tree_no: int
    is_root: bool
    node_kind: str
    left_id: int
    right_id: int
    feature: str = ""
    threshold: float = 0.0
    category: str = ""
    leaf_value: float = 0.0


class SplitFeature(NamedTuple):
    """The numeric input to a split: a feature value, or 0 if a condition holds and 1 otherwise."""

    node_kind: str
    feature: str
    category: str = ""

    def sql(self) -> str:
        feature = quoted(self.feature)
        if self.node_kind == "below":
            return f"coalesce(double({feature}), double('nan'))"
        if self.node_kind == "equals":
            return f"if(string({feature}) = {text_sql(self.category)}, 0D, 1D)"
        if self.node_kind == "missing":
            return f"if({feature} IS NULL, 0D, 1D)"
        raise ValueError(f"Unknown kind of node {self.node_kind!r}")


@dataclass(frozen=True)
class Forest:
    """Trees stored as parallel node arrays. A row goes left if ``signals[signal] < threshold``."""

    signals: Sequence[SplitFeature]
    intercept: float
    roots: Sequence[int]
    signal: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def margins(self, signals: np.ndarray) -> np.ndarray:
        """Compute the margin of each sample. ``signals`` has shape (split features, samples)."""
        num_rows = signals.shape[1]
        row_indices = np.arange(num_rows)
        flat_values = signals.ravel()
        margins = np.full(num_rows, self.intercept)
        offsets = self.signal * num_rows
        children = np.column_stack([self.right, self.left]).ravel()
        for root, depth in zip(self.roots, self.depths, strict=True):
            goes_left = signals[self.signal[root]] < self.threshold[root]
            nodes = children.take(2 * root + goes_left)
            for _ in range(depth - 1):
                flat_indices = offsets.take(nodes)
                flat_indices += row_indices
                goes_left = flat_values.take(flat_indices) < self.threshold.take(nodes)
                nodes += nodes
                nodes += goes_left
                nodes = children.take(nodes)
            margins += self.value.take(nodes)
        return margins

    @cached_property
    def depths(self) -> np.ndarray:
        """The depth of each tree, as the number of splits on its longest path."""
        depths = np.zeros(len(self.roots), int)
        trees = np.arange(len(self.roots))
        nodes = np.array(self.roots, int)
        while (is_internal := self.left[nodes] != nodes).any():
            trees = trees[is_internal]
            nodes = nodes[is_internal]
            depths[np.unique(trees)] += 1
            trees = np.tile(trees, 2)
            nodes = np.append(self.left[nodes], self.right[nodes])
        return depths

    def margin_sql(self, signals: Sequence[str]) -> str:
        """Build the margin SQL. Aggregating over an array avoids one oversized generated method."""

        def subtree_sql(node: int) -> str:
            if self.left[node] == node:
                return double_sql(self.value[node])
            condition = (
                f"{signals[self.signal[node]]} < {double_sql(self.threshold[node])}"
            )
            return f"if({condition}, {subtree_sql(self.left[node])}, {subtree_sql(self.right[node])})"

        leaves = f"array({', '.join(map(subtree_sql, self.roots))})"
        return f"aggregate({leaves}, {double_sql(self.intercept)}, (margin, leaf) -> margin + leaf)"


@dataclass(frozen=True)
class BoostedModel:
    """A binary classifier whose margin is ``intercept`` plus the leaf value from each tree."""

    features: Sequence[str]
    classes: Sequence[str]
    intercept: float
    nodes: Sequence[Node]

    @property
    def tree_count(self) -> int:
        return sum(node.is_root for node in self.nodes)

    def forest(self) -> Forest:
        index_by_id = {node.node_id: index for index, node in enumerate(self.nodes)}
        # Leaves read split feature 0 and ignore it, so it must exist even if no tree has a split.
        split_features = {SplitFeature("missing", self.features[0]): 0}

        def register_split_feature(node: Node) -> int:
            if node.node_kind == "leaf":
                return 0
            split_feature = SplitFeature(node.node_kind, node.feature, node.category)
            return split_features.setdefault(split_feature, len(split_features))

        feature_indices = [register_split_feature(node) for node in self.nodes]
        thresholds = [
            node.threshold if node.node_kind == "below" else 0.5 for node in self.nodes
        ]
        return Forest(
            signals=list(split_features),
            intercept=float(self.intercept),
            roots=[index_by_id[node.node_id] for node in self.nodes if node.is_root],
            signal=np.array(feature_indices, dtype=int),
            threshold=np.array(thresholds),
            left=np.array(
                [index_by_id[node.left_id] for node in self.nodes], dtype=int
            ),
            right=np.array(
                [index_by_id[node.right_id] for node in self.nodes], dtype=int
            ),
            value=np.array([node.leaf_value for node in self.nodes]),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, the ``probability`` of the second class, and a 0/1 ``prediction``."""
        forest = self.forest()
        split_columns = {
            f"_s{i}": expr(feature.sql()) for i, feature in enumerate(forest.signals)
        }
        if len(self.nodes) <= MAX_EXPRESSION_NODES:
            margin = expr(forest.margin_sql(list(split_columns)))
        else:
            margin = _predict_margin_batched(forest, list(split_columns))
        return (
            df.withColumns(split_columns)
            .withColumn("_margin", margin)
            .withColumn("margin", snap_to_zero(col("_margin")))
            .withColumn("probability", expr("1 / (1 + exp(-margin))"))
            .withColumn("prediction", expr("int(margin > 0)"))
            .drop("_margin", *split_columns)
        )


def _predict_margin_batched(forest: Forest, signals: Sequence[str]) -> Column:
    @arrow_udf("double")
    def margin(*columns: pa.Array) -> pa.Array:
        return pa.array(
            forest.margins(np.vstack([column.to_numpy() for column in columns]))
        )

    return margin(*signals)
