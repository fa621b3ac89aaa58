"""Logistic regression on large datasets converges to the full-data optimum in few passes."""

import numpy as np
import pytest

from labloom.models import logistic, newton
from labloom.models.logistic import LogisticParams, LogisticTrainer
from labloom.workspace import checkpoint, generate_unique_name
from tests.support import to_pandas

FEATURES = ["small", "large", "close", "total", "constant"]


@pytest.fixture(scope="module")
def examples(spark):
    """Build data with unscaled, collinear features, a rare class and an empty last partition."""
    ids_df = spark.range(160_000, numPartitions=4).where("id < 120000")
    features_df = ids_df.selectExpr(
        "id",
        "0.2 + sin(id) / 100 AS small",
        "250 + 90 * cos(id * 0.7) AS large",
        "large + sin(id * 1.9) AS close",
        "small + large AS total",
        "3D AS constant",
    )
    signal_expr = "sin(id) + cos(id * 0.7) + sin(id * 1.9) + sin(id * 2.3) / 2"
    label_expr = f"if(id % 30000 = 0, 3, int({signal_expr} > -0.5) + int({signal_expr} > 1)) AS code"
    return checkpoint(features_df.selectExpr(*FEATURES, label_expr))


def _relative_optimality_gap(model, examples, params: LogisticParams) -> float:
    """Estimate the relative decrease in the objective from an exact Newton step on all rows."""
    pdf = to_pandas(examples)
    inputs = np.column_stack(
        [np.full(len(pdf), float(params.fit_intercept)), pdf[FEATURES]]
    )
    weights = np.column_stack([model.intercepts, model.weights])
    one_hot_labels = np.eye(len(weights), dtype=bool)[pdf.code]
    logits = inputs @ weights.T
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    probs = np.exp(log_probs)
    penalty = np.tile([0, *[1 / params.c] * len(FEATURES)], len(weights))
    gradient = ((probs - one_hot_labels).T @ inputs).ravel() + penalty * weights.ravel()
    softmax_jacobian = probs[:, :, None] * (np.eye(len(weights)) - probs[:, None, :])
    hessian = np.einsum(
        "nkl,ni,nj->kilj", softmax_jacobian, inputs, inputs, optimize=True
    )
    hessian = hessian.reshape(weights.size, -1) + np.diag(penalty + 1e-6)
    objective = penalty @ weights.ravel() ** 2 / 2 - log_probs[one_hot_labels].sum()
    return gradient @ np.linalg.solve(hessian, gradient) / 2 / objective


@pytest.mark.parametrize(
    ("c", "fit_intercept"), [(0.01, True), (10.0, True), (0.1, False)]
)
def test_large_fit_converges_to_full_data_optimum(examples, c, fit_intercept):
    params = LogisticParams(c, fit_intercept=fit_intercept)
    model = LogisticTrainer(examples, FEATURES, "code").fit(params)
    assert _relative_optimality_gap(model, examples, params) < params.tol
    assert any(model.intercepts) == fit_intercept


def test_poor_initialization_converges_to_same_optimum(examples, monkeypatch):
    monkeypatch.setattr(newton, "GUESS_CELLS", 100)
    model = LogisticTrainer(examples, FEATURES, "code").fit()
    assert _relative_optimality_gap(model, examples, LogisticParams()) < 1e-4


def test_fits_share_data_passes_and_are_order_independent(spark, examples):
    sc = spark.sparkContext
    job_group = generate_unique_name()
    trainer = LogisticTrainer(examples, FEATURES, "code")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        *_, last_model = (trainer.fit(LogisticParams(c)) for c in (0.5, 1.0, 2.0))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) <= 40
    standalone_model = LogisticTrainer(examples, FEATURES, "code").fit(
        LogisticParams(2.0)
    )
    assert np.array(last_model.weights) == pytest.approx(
        np.array(standalone_model.weights), abs=1e-5
    )


@pytest.mark.parametrize("reading", [None, float("nan"), float("inf")])
def test_large_fit_rejects_null_and_non_finite_features(frame, monkeypatch, reading):
    monkeypatch.setattr(logistic, "MANY_ROWS", 0)
    df = frame("x double, y string", [(0.0, "a"), (1.0, "b"), (reading, "b")])
    with np.errstate(invalid="ignore"), pytest.raises(ValueError, match="finite"):
        LogisticTrainer(df, ["x"], "y").fit()
