import numpy as np
import pytest
from pyspark.sql.functions import expr

from labloom.models import trees
from labloom.models.logistic import LogisticModel, LogisticParams, LogisticTrainer
from labloom.operators.metrics import binary_metrics, weighted_metrics
from labloom.queries import lab, serving, serving_sql, training
from labloom.workspace import checkpoint
from tests.support import assert_matches_sql, to_pandas


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _objective(
    weights: np.ndarray, inputs: np.ndarray, one_hot_labels: np.ndarray
) -> float:
    return (
        -np.log(_softmax(inputs @ weights.T)[one_hot_labels]).sum()
        + (weights[:, 1:] ** 2).sum() / 2
    )


def _minimize_objective(
    weights: np.ndarray, inputs: np.ndarray, one_hot_labels: np.ndarray
) -> float:
    """Return the minimum objective, taking damped Newton steps until the gradient is near zero."""
    penalty_mask = np.ones_like(weights)
    penalty_mask[:, 0] = 0
    for _ in range(60):
        probs = _softmax(inputs @ weights.T)
        gradient = (probs - one_hot_labels).T @ inputs + penalty_mask * weights
        softmax_jacobian = probs[:, :, None] * (
            np.eye(len(weights)) - probs[:, None, :]
        )
        hessian = np.einsum(
            "nkl,ni,nj->kilj", softmax_jacobian, inputs, inputs, optimize=True
        )
        hessian = hessian.reshape(weights.size, -1) + np.diag(
            penalty_mask.ravel() + 1e-9
        )
        weights = (
            weights
            - np.linalg.solve(hessian, gradient.ravel()).reshape(weights.shape) / 2
        )
        if np.abs(gradient).max() < 1e-3:
            return _objective(weights, inputs, one_hot_labels)
    raise AssertionError("Newton's method did not converge")


@pytest.mark.result_of(training.train_logistic, "small")
def test_logistic_objective_is_within_one_percent_of_minimum(result, spark, small_dir):
    fitted = result.to_pandas()
    coefficients = fitted.pivot(index="diagnosis", columns="term", values="weight")
    weights = coefficients[["intercept", *lab.FEATURES]].to_numpy()
    examples = to_pandas(lab.read_labeled_examples(spark, small_dir))
    inputs = np.column_stack([np.ones(len(examples)), examples[list(lab.FEATURES)]])
    one_hot_labels = (
        examples.diagnosis.to_numpy()[:, None] == coefficients.index.to_numpy()
    )
    assert set(coefficients.index) == set(examples.diagnosis)
    assert _objective(weights, inputs, one_hot_labels) <= 1.01 * _minimize_objective(
        weights, inputs, one_hot_labels
    )


def test_scoring_handles_ties_missing_values_and_extreme_values(frame):
    model = LogisticModel(
        ["x"], ["low", "also low", "high"], [0, 0, 0], [[-1.0], [-1.0], [2.0]]
    )
    df = frame("x double", [(0.0,), (-1e300,), (1e6,), (None,), (float("nan"),)])
    assert model.score(df).drop("x").collect() == [
        (0.0, "low", pytest.approx([1 / 3] * 3), pytest.approx(1 / 3)),
        (0.0, "low", [0.5, 0.5, 0.0], 0.5),
        (2.0, "high", [0.0, 0.0, 1.0], 1.0),
        (None,) * 4,
        (None,) * 4,
    ]


@pytest.mark.parametrize("codes", [[1], [0, 2]])
def test_class_without_training_rows_has_zero_probability(frame, codes):
    df = frame(
        "x double, code double", [(float(code), float(code)) for code in codes * 20]
    )
    model = LogisticTrainer(df, ["x"], "code", classes=["a", "b", "c", "d"]).fit()
    for row in model.score(df.distinct()).collect():
        assert row.prediction == row.code
        assert [code for code, prob in enumerate(row.probability) if prob > 0] == codes


def test_l1_penalty_zeroes_noise_feature_weight(spark):
    df = spark.range(200).selectExpr(
        "id / 20 AS signal", "sin(id) AS noise", "id >= 100 AS high"
    )
    model = LogisticTrainer(df, ["signal", "noise"], "high").fit(
        LogisticParams(0.1, "l1")
    )
    assert model.weights[1][0] > 0 and model.weights[1][1] == 0


def test_training_rejects_empty_input_and_unknown_penalty(frame):
    with pytest.raises(ValueError, match="no rows"):
        LogisticTrainer(frame("x double, y string", []), ["x"], "y")
    with pytest.raises(ValueError, match="penalty"):
        LogisticParams(penalty="l3")


def test_weighted_metrics_treat_undefined_ratios_as_zero(frame):
    df = frame("label int, prediction int", zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 0, 0]))
    assert weighted_metrics(df).first() == pytest.approx((6, 0.5, 5 / 12, 0.5, 19 / 42))
    assert binary_metrics(df.limit(2)).first() == (0, 0, 0, 2, 1.0, 0.0, 0.0, 0.0)


@pytest.fixture(scope="module")
def by_category(spark):
    """Build rows whose label depends on a numeric feature and a category, including null."""
    df = spark.range(600).selectExpr(
        "id",
        "if(id % 50 = 0, NULL, id % 10) AS x",
        "elt(int(id % 3) + 1, 'a', 'b', NULL) AS kind",
    )
    label_expr = (
        "int(CASE kind WHEN 'a' THEN x >= 3 WHEN 'b' THEN false ELSE x < 7 END IS TRUE)"
    )
    return checkpoint(df.withColumn("label", expr(label_expr)))


def _log_loss(model, df) -> float:
    scored = to_pandas(model.score(df))
    return -np.log(
        np.where(scored.label, scored.probability, 1 - scored.probability)
    ).mean()


def test_batch_scoring_of_large_ensembles_matches_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(trees, "MAX_EXPRESSION_NODES", 0)
    scored_df = serving.score_boosted_trees(spark, awkward_dir)
    assert_matches_sql(scored_df, serving_sql.BOOSTED_SCORES, awkward_dir)
