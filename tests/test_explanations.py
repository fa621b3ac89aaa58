import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from labloom.models.trees import BoostedModel, Node
from labloom.operators.sampling import sample_n
from labloom.queries import explanations, lab, serving
from labloom.workspace import checkpoint
from tests.support import to_pandas

FEATURES = ["a", "b", "c", "kind", "unused"]
SCHEMA = "a double, b double, c double, kind string, unused double"


def _make_random_model(rng: random.Random) -> BoostedModel:
    """Build an ensemble with repeated split features along its paths and one single-leaf tree."""
    nodes = []

    def build_subtree(tree_id: int, depth: int, is_root: bool = False) -> int:
        node_id = len(nodes)
        nodes.append(
            Node(
                node_id,
                tree_id,
                is_root,
                "leaf",
                node_id,
                node_id,
                leaf_value=rng.uniform(-1, 1),
            )
        )
        if depth:
            feature = rng.choice(FEATURES[:4])
            node_kind = (
                rng.choice(["equals", "missing"]) if feature == "kind" else "below"
            )
            child_ids = build_subtree(tree_id, depth - 1), build_subtree(
                tree_id, rng.randrange(depth)
            )
            split = (
                feature,
                float(rng.randint(1, 3)),
                rng.choice("xy") if node_kind == "equals" else "",
            )
            nodes[node_id] = Node(
                node_id, tree_id, is_root, node_kind, *child_ids, *split
            )
        return node_id

    for tree_id, depth in enumerate([0, 1, 3, 6, 6]):
        build_subtree(tree_id, depth, is_root=True)
    return BoostedModel(FEATURES, ["no", "yes"], 0.3, nodes)


def _predict_margin(model: BoostedModel, row: dict) -> float:
    margin = model.intercept
    for node in (node for node in model.nodes if node.is_root):
        while node.node_kind != "leaf":
            value = row[node.feature]
            if node.node_kind == "below":
                go_left = value is not None and value < node.threshold
            else:
                go_left = value == (
                    node.category if node.node_kind == "equals" else None
                )
            node = model.nodes[node.left_id if go_left else node.right_id]
        margin += node.leaf_value
    return margin


def _brute_force_shapley_value(
    model: BoostedModel, case: dict, baseline: dict, feature: str
) -> float:
    def evaluate_coalition(coalition) -> float:
        return _predict_margin(
            model, {**baseline, **{name: case[name] for name in coalition}}
        )

    other_features = [name for name in FEATURES if name != feature]
    shapley_value = sum(
        (evaluate_coalition([*coalition, feature]) - evaluate_coalition(coalition))
        / len(FEATURES)
        / math.comb(len(other_features), size)
        for size in range(len(FEATURES))
        for coalition in combinations(other_features, size)
    )
    case_margin = _predict_margin(model, case)
    baseline_margin = _predict_margin(model, baseline)
    p, q = (1 / (1 + math.exp(-margin)) for margin in (case_margin, baseline_margin))
    return shapley_value * (
        p * (1 - p)
        if abs(case_margin - baseline_margin) <= 1e-9
        else (p - q) / (case_margin - baseline_margin)
    )


@pytest.fixture(scope="module")
def explained(spark, medium_dir) -> pd.DataFrame:
    return to_pandas(explanations.shap_values(spark, medium_dir))


@pytest.fixture(scope="module")
def matrix(explained) -> pd.DataFrame:
    return explained.pivot(index="case_id", columns="feature", values="attribution")


def test_base_value_plus_attributions_equals_probability(
    spark, medium_dir, explained, matrix
):
    scored = (
        to_pandas(serving.score_boosted_trees(spark, medium_dir))
        .groupby("case_id")
        .first()
    )
    background_ids = to_pandas(
        lab.read_cases(spark, medium_dir, "train")
    ).case_id.nsmallest(100)
    base_value = scored.probability[background_ids].mean()
    assert matrix.shape == (lab.read_cases(spark, medium_dir, "test").count(), 16)
    np.testing.assert_allclose(explained.base_value, base_value)
    np.testing.assert_allclose(
        base_value + matrix.sum(axis=1), scored.probability[matrix.index]
    )


@pytest.mark.result_of(explanations.shap_importance, "medium")
def test_importance_is_mean_absolute_attribution(result, matrix):
    ranked = result.to_pandas().sort_values("position")
    expected = matrix.abs().mean().nlargest(10)
    assert ranked.feature.tolist() == expected.index.tolist()
    np.testing.assert_allclose(ranked.importance, expected)


@pytest.mark.result_of(explanations.shap_corrected_predict, "medium")
def test_correction_removes_sensitive_attributions(result, matrix):
    actual = result.to_pandas().sort_values("case_id")
    correction = actual.probability - actual.corrected
    np.testing.assert_allclose(correction, matrix.sex + matrix.age_band, atol=1e-8)


@pytest.mark.result_of(explanations.shap_projection, "medium")
def test_projection_matches_sign_normalized_pca(result, matrix):
    projection = result.to_pandas().sort_values("case_id")
    centred = (matrix - matrix.mean()).to_numpy()
    for name, axis in zip(
        ["axis_1", "axis_2"], np.linalg.svd(centred, full_matrices=False)[2]
    ):
        signed_axis = axis * np.sign(axis[np.abs(axis).argmax()])
        np.testing.assert_allclose(projection[name], centred @ signed_axis, atol=1e-8)


def _neighbour_preservation_rate(original: np.ndarray, embedding: np.ndarray) -> float:
    """Return the fraction of sampled rows' ten nearest neighbours preserved in the embedding."""
    sample_slice = slice(None, None, 1 + len(original) // 300)
    neighbour_indices = [
        [
            np.linalg.norm(points - point, axis=1).argsort()[1:11]
            for point in points[sample_slice]
        ]
        for points in (original, embedding)
    ]
    return np.mean(
        [len(set(a) & set(b)) / 10 for a, b in zip(*neighbour_indices, strict=True)]
    )


@pytest.mark.result_of(explanations.shap_neighbour_map, "medium")
def test_embedding_preserves_more_neighbours_than_pca(result, matrix):
    embedding = result.to_pandas()
    assert embedding.case_id.is_unique and 0.07 < len(embedding) / len(matrix) < 0.13
    vectors = matrix.loc[embedding.case_id].to_numpy()
    centred = vectors - vectors.mean(axis=0)
    pca_projection = centred @ np.linalg.svd(centred, full_matrices=False)[2][:2].T
    preservation_rate = _neighbour_preservation_rate(
        vectors, embedding[["map_x", "map_y"]].to_numpy()
    )
    assert (
        preservation_rate > _neighbour_preservation_rate(vectors, pca_projection) + 0.05
    )
