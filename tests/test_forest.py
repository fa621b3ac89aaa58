"""Tests for the array representation of tree ensembles."""

import numpy as np

from labloom.models.trees import BoostedModel, Node


def test_each_tree_is_traversed_to_its_own_depth():
    nodes = [
        Node(0, 0, True, "leaf", 0, 0, leaf_value=100.0),
        Node(1, 1, True, "below", 2, 3, "x", 1.0),
        Node(2, 1, False, "leaf", 2, 2, leaf_value=1.0),
        Node(3, 1, False, "below", 4, 5, "x", 2.0),
        Node(4, 1, False, "leaf", 4, 4, leaf_value=2.0),
        Node(5, 1, False, "leaf", 5, 5, leaf_value=3.0),
    ]
    forest = BoostedModel(["x"], ["no", "yes"], 0.5, nodes).forest()
    assert forest.depths.tolist() == [0, 2]
    inputs = np.array([[1, 1, 1, 0], [0, 1, 2, np.nan]])
    assert forest.margins(inputs).tolist() == [101.5, 102.5, 103.5, 103.5]
