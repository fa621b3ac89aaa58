"""Newton's method for L2 logistic regression, using Spark aggregations over the full dataset.

Each pass aggregates the loss, gradient and Hessian. With the Hessian and an initial estimate, a fit
converges in a few passes regardless of feature scaling or correlation. The aggregates do not depend
on the penalty, so fits that differ only in regularisation strength share all but their last passes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labloom.session import compute_iterative_task_count
from labloom.workspace import checkpoint

# The Hessian is quadratic in the coefficient count. Above this limit it costs more than it saves.
MAX_COEFFICIENTS = 600
# Approximate number of values (8 MB) sampled for the initial estimate.
GUESS_CELLS = 1_000_000
_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 2_000_000
# Small enough for a batch's pairwise products to fit in the CPU cache.
_ROWS_PER_BATCH = 1_024


@dataclass(frozen=True)
class _Point:
    """Coefficients with their unpenalised loss, gradient and Hessian (``curvature``).

    The coefficients have one row per class, with the intercept first.
    """

    coefficients: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, coefficients: np.ndarray, sums: np.ndarray) -> "_Point":
        (loss,), gradient, products = np.split(sums, [1, 1 + coefficients.size])
        hessian = _compute_hessian(products, *coefficients.shape)
        return cls(coefficients, loss, gradient.reshape(coefficients.shape), hessian)

    def objective(self, c: float) -> float:
        return self.loss + np.square(self.coefficients[:, 1:]).sum() / (2 * c)


class NewtonSolver:
    """A thread-safe solver that packs the training data once and reuses it across fits.

    The first column of ``df`` is an index into ``class_sizes``; the rest are the features.
    """

    def __init__(self, df: DataFrame, class_sizes: Sequence[int]):
        num_tasks = compute_iterative_task_count(
            df.sparkSession, sum(class_sizes), _MIN_TASK_ROWS, _MAX_TASK_ROWS
        )
        self._blocks = checkpoint(
            df.mapInArrow(_pack_batches, "block binary")
        ).coalesce(num_tasks)
        self._zeros = np.zeros((len(class_sizes), len(df.columns)))
        self._loss_at_zero = sum(class_sizes) * np.log(len(class_sizes))
        # Use a class-balanced sample so that rare classes contribute to the initial estimate.
        self._shares = np.minimum(
            GUESS_CELLS / self._zeros.size / np.array(class_sizes), 1
        )
        sample_df = df.sampleBy(
            df.columns[0], dict(enumerate(self._shares.tolist())), seed=0
        )
        self._drawn = _batch_to_matrix(sample_df.toArrow())
        self._starts: dict[tuple, tuple[_Point, int]] = {}
        self._lock = Lock()

    def solve(
        self, c: float, fit_intercept: bool, max_iter: int, tol: float
    ) -> np.ndarray:
        """Fit one row of coefficients per class, intercept first, in at most ``max_iter`` steps.

        Every fit warm-starts from the solution for ``c = 1``, so results are independent of the
        order in which fits run.
        """
        key = fit_intercept, max_iter // 2, tol
        with self._lock:
            if key not in self._starts:
                self._starts[key] = _minimise_objective(
                    self._measure, self._guess(*key), 1.0, *key
                )
        warm_start, steps = self._starts[key]
        best, _ = _minimise_objective(
            self._measure, warm_start, c, fit_intercept, max_iter - steps, tol
        )
        return best.coefficients

    def _guess(self, fit_intercept: bool, max_steps: int, tol: float) -> _Point:
        """Fit an initial estimate on the sample and evaluate it on the full dataset.

        A poor estimate only costs extra passes.
        """

        def evaluate_sample(coefficients: np.ndarray) -> _Point:
            return _Point.of(
                coefficients, _sums(coefficients, self._drawn, 1 / self._shares)
            )

        estimate, _ = _minimise_objective(
            evaluate_sample,
            evaluate_sample(self._zeros),
            1.0,
            fit_intercept,
            max_steps,
            tol,
        )
        point = self._measure(estimate.coefficients)
        return point if point.loss <= self._loss_at_zero else self._measure(self._zeros)

    def _measure(self, coefficients: np.ndarray) -> _Point:
        """Evaluate the loss, gradient and Hessian in one pass over the full dataset."""
        partial_sums = self._blocks.mapInArrow(
            partial(_aggregate_partition_sums, coefficients),
            "cell bigint, total double",
        )
        totals = (
            partial_sums.groupBy("cell")
            .agg(F.sum("total").alias("total"))
            .toArrow()
            .sort_by("cell")
        )
        return _Point.of(coefficients, totals["total"].to_numpy())


def _minimise_objective(
    measure: Callable[[np.ndarray], _Point],
    point: _Point,
    c: float,
    fit_intercept: bool,
    max_steps: int,
    tol: float,
) -> tuple[_Point, int]:
    """Run Newton's method with backtracking; return the best point and the iteration count."""
    if not np.isfinite(point.curvature).all():
        raise ValueError("The features and their squares must be finite")
    step_size = 1.0
    for iteration in range(1, max_steps + 1):
        step, predicted_decrease = _newton_step(point, c, fit_intercept)
        converged = predicted_decrease <= tol * point.objective(c)
        candidate = measure(point.coefficients + step_size * step)
        if candidate.objective(c) <= point.objective(c):
            point = candidate
            step_size = min(4 * step_size, 1.0)
        else:
            step_size /= 4
        if converged:
            return point, iteration
    return point, max_steps


def _batch_to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], float
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch as one binary matrix so that later passes avoid row conversion."""
    for batch in batches:
        yield pa.record_batch({"block": [_batch_to_matrix(batch).tobytes()]})


def _aggregate_partition_sums(
    coefficients: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate :func:`_sums` over all blocks in a partition."""
    num_classes, width = coefficients.shape
    blocks = (
        np.frombuffer(block.as_buffer())
        for batch in batches
        for block in batch["block"]
    )
    block_sums = (
        _sums(coefficients, block.reshape(width, -1), np.ones(num_classes))
        for block in blocks
    )
    totals = sum(block_sums, np.zeros(1))
    yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def _sums(
    coefficients: np.ndarray, block: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Return a block's loss, gradient and Hessian terms as one flat array.

    Each Hessian term sums the product of two class probabilities and two inputs.
    """
    inputs = block.copy()
    inputs[0] = 1.0
    label_indices = block[0].astype(int), np.arange(block.shape[1])
    sample_weights = class_weights[label_indices[0]]
    logits = coefficients @ inputs
    logits -= logits.max(axis=0)
    probs = np.exp(logits)
    exp_sums = probs.sum(axis=0)
    probs /= exp_sums
    loss = sample_weights @ (np.log(exp_sums) - logits[label_indices])
    weighted_probs = probs * sample_weights
    class_a, class_b = np.triu_indices(len(coefficients), 1)
    products = np.zeros((len(class_a), len(inputs) * (len(inputs) + 1) // 2))
    for start in range(0, len(exp_sums), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        products += (
            weighted_probs[class_a, rows] * probs[class_b, rows]
        ) @ _pairwise_products(inputs[:, rows]).T
    weighted_probs[label_indices] -= sample_weights
    return np.concatenate(
        [[loss], (weighted_probs @ inputs.T).ravel(), products.ravel()]
    )


def _pairwise_products(inputs: np.ndarray) -> np.ndarray:
    """Return ``inputs[i] * inputs[j]`` for all ``i <= j``."""
    width, stop = len(inputs), 0
    products = np.empty((width * (width + 1) // 2, inputs.shape[1]))
    for i in range(width):
        start, stop = stop, stop + width - i
        np.multiply(inputs[i], inputs[i:], out=products[start:stop])
    return products


def _compute_hessian(products: np.ndarray, classes: int, width: int) -> np.ndarray:
    """Assemble the Hessian of the loss.

    Probabilities sum to 1, so the diagonal blocks can be derived from the off-diagonal ones.
    """
    (class_a, class_b), (i, j) = np.triu_indices(classes, 1), np.triu_indices(width)
    off_diagonal = np.empty((len(class_a), width, width))
    off_diagonal[:, i, j] = off_diagonal[:, j, i] = -products.reshape(len(class_a), -1)
    blocks = np.zeros((classes, classes, width, width))
    blocks[class_a, class_b] = blocks[class_b, class_a] = off_diagonal
    blocks[np.diag_indices(classes)] = -blocks.sum(axis=1)
    return blocks.transpose(0, 2, 1, 3).reshape(classes * width, -1)


def _newton_step(
    point: _Point, c: float, fit_intercept: bool
) -> tuple[np.ndarray, float]:
    """Return the Newton step and the decrease predicted by the local quadratic approximation."""
    penalty = np.full(point.coefficients.shape, 1 / c)
    penalty[:, 0] = 0
    trainable = np.ones(penalty.shape, bool)
    trainable[:, 0] = fit_intercept
    gradient = (point.gradient + penalty * point.coefficients)[trainable]
    hessian = (point.curvature + np.diag(penalty.ravel()))[
        np.ix_(trainable.ravel(), trainable.ravel())
    ]
    scale = np.sqrt(hessian.diagonal() + np.finfo(float).eps)
    # Softmax is invariant to shifting all classes equally, so the system is singular.
    scaled_step = np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
    step = np.zeros(penalty.shape)
    step[trainable] = -scaled_step / scale
    return step - step.mean(axis=0), -gradient @ step[trainable] / 2
