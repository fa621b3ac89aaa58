"""Multinomial logistic regression on unscaled features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    expr,
    lit,
)

from labloom.frames import collect_bounded
from labloom.functions.columns import linear_sql, quoted, sum_sql, text_sql
from labloom.models.newton import MAX_COEFFICIENTS, NewtonSolver

MAX_CLASSES = 10_000
# At or above this row count, scans dominate training time, so a solver with fewer passes is faster.
MANY_ROWS = 100_000
# Below this many rows per task, task startup costs more than the task's work in an iteration.
_MIN_TASK_ROWS = 20_000
# Intercept for a class with no training rows: finite, but gives a probability of exactly 0.
_IMPOSSIBLE_CLASS_LOGIT = -1e9


@dataclass(frozen=True)
class LogisticParams:
    """Hyperparameters for minimising ``c`` times the summed log loss plus the weight penalty.

    Each iteration is a full pass over the data. Spark ML's solver stops when the improvement over
    twenty iterations is less than ``tol`` times the initial loss. L2 fits with many rows and few
    coefficients use Newton's method instead, which stops when a step's predicted decrease is less
    than ``tol`` times the current objective.
    """

    c: float = 1.0
    penalty: str = "l2"
    l1_ratio: float = 0.5
    fit_intercept: bool = True
    max_iter: int = 100
    tol: float = 1e-4

    def __post_init__(self):
        if self.penalty not in ("l2", "l1", "elasticnet", "none"):
            raise ValueError(f"Unknown penalty {self.penalty!r}")
        if self.c <= 0:
            raise ValueError("The inverse penalty c must be positive")

    @property
    def l1_share(self) -> float:
        return {"l1": 1.0, "elasticnet": self.l1_ratio}.get(self.penalty, 0.0)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model where the logit of class ``k`` is ``intercepts[k] + weights[k] @ x``."""

    features: Sequence[str]
    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Sequence[Sequence[float]]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``predicted_class``, ``probability`` and ``top_probability``.

        The prediction is the class code with the highest logit; ties go to the lowest code.
        Probabilities are ordered by class code. All four columns are null for rows with a missing
        feature. Supports streaming DataFrames.
        """
        inputs = [f"double({quoted(name)})" for name in self.features]
        class_terms = enumerate(zip(self.intercepts, self.weights, strict=True))
        logits = {
            f"_score{code}": expr(linear_sql(w, inputs, b))
            for code, (b, w) in class_terms
        }
        # The lambda keeps the long sums out of whole-stage code generation, where they would become
        # one method too large for the JVM to compile. Outside it, Spark splits them up.
        is_complete = expr(
            f"forall(array({', '.join(inputs)}), x -> x != double('nan'))"
        )
        # Subtract the maximum logit so the softmax cannot overflow on extreme feature values.
        exp_logits = {
            f"{name}_odds": expr(f"if({name} = _top, 1D, exp({name} - _top))")
            for name in logits
        }
        outputs = {
            "prediction": "double(_place - 1)",
            "predicted_class": f"elt(int(_place), {', '.join(map(text_sql, self.classes))})",
            "probability": f"array({', '.join(f'{name} / _total' for name in exp_logits)})",
            "top_probability": "1 / _total",
        }
        return (
            df.withColumns({**logits, "_complete": is_complete})
            .withColumn("_top", array_max(array(*logits)))
            .withColumns(
                {**exp_logits, "_place": array_position(array(*logits), col("_top"))}
            )
            .withColumn("_total", expr(sum_sql(list(exp_logits))))
            .withColumns(
                {k: expr(f"if(_complete, {sql}, NULL)") for k, sql in outputs.items()}
            )
            .drop(*logits, *exp_logits, "_complete", "_top", "_place", "_total")
        )


def predicted_classes(models: Sequence[LogisticModel]) -> Column:
    """Return an array column of each model's predicted class name. Features must not be missing.

    Uses matrix multiplication in an Arrow UDF because the SQL expressions for many models are too
    large for the JVM to compile.
    """
    features = sorted({name for model in models for name in model.features})

    @arrow_udf("array<string>")
    def predict(*columns: pa.Array) -> pa.Array:
        values = dict(
            zip(features, (column.to_numpy() for column in columns), strict=True)
        )
        class_names, class_indices = [], []
        for model in models:
            inputs = np.column_stack([values[name] for name in model.features])
            logits = inputs @ np.transpose(model.weights) + np.array(model.intercepts)
            class_indices.append(len(class_names) + logits.argmax(axis=1))
            class_names += model.classes
        predictions = pa.array(class_names).take(np.column_stack(class_indices).ravel())
        return pa.FixedSizeListArray.from_arrays(predictions, len(models)).cast(
            pa.list_(pa.string())
        )

    return predict(*(col(quoted(name)).cast("double") for name in features))


class LogisticTrainer:
    """A thread-safe trainer that prepares its data once and reuses it across fits.

    ``train_df`` must have no missing values. It is scanned several times, so it is best
    checkpointed. ``label`` holds class names, or indices into ``classes`` if that is given.
    """

    def __init__(
        self,
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
        classes: Sequence[str] | None = None,
    ):
        target = col(label).cast("string" if classes is None else "int")
        counts = dict(
            collect_bounded(train_df.groupBy(target).count(), MAX_CLASSES, "classes")
        )
        if not counts:
            raise ValueError("There are no rows to learn from")
        seen_labels = sorted(counts)
        self.features = list(features)
        self.classes = list(seen_labels if classes is None else classes)
        self.row_count = sum(counts.values())
        self._seen_codes = (
            list(range(len(seen_labels))) if classes is None else seen_labels
        )
        self._class_sizes = [counts[name] for name in seen_labels]
        self._design = train_df.select(
            (array_position(lit(seen_labels), target) - 1).cast("int").alias("label"),
            *(
                expr(f"double({quoted(name)}) AS x{i}")
                for i, name in enumerate(features)
            ),
        )
        self._newton: NewtonSolver | None = None
        self._lock = Lock()

    def fit(self, params: LogisticParams = LogisticParams()) -> LogisticModel:
        intercepts = np.full(len(self.classes), _IMPOSSIBLE_CLASS_LOGIT)
        weights = np.zeros((len(self.classes), len(self.features)))
        intercepts[self._seen_codes] = 0.0
        if len(self._seen_codes) > 1:
            is_small_model = (
                len(self._seen_codes) * (len(self.features) + 1) <= MAX_COEFFICIENTS
            )
            use_newton = (
                params.penalty == "l2"
                and is_small_model
                and self.row_count >= MANY_ROWS
            )
            solve = self._by_newton if use_newton else self._by_spark_ml
            intercepts[self._seen_codes], weights[self._seen_codes] = solve(params)
        return LogisticModel(
            self.features, self.classes, intercepts.tolist(), weights.tolist()
        )

    def _by_newton(self, params: LogisticParams) -> tuple[np.ndarray, np.ndarray]:
        with self._lock:
            if self._newton is None:
                self._newton = NewtonSolver(self._design, self._class_sizes)
        solution = self._newton.solve(
            params.c, params.fit_intercept, params.max_iter, params.tol
        )
        return solution[:, 0], solution[:, 1:]

    def _by_spark_ml(self, params: LogisticParams) -> tuple[np.ndarray, np.ndarray]:
        label, *inputs = self._design.columns
        vector_df = self._design.select(
            array_to_vector(array(*inputs)).alias("features"), label
        )
        # Spark ML averages the loss while our objective sums it, so divide by the row count.
        reg_param = 0.0 if params.penalty == "none" else 1 / (params.c * self.row_count)
        model = LogisticRegression(
            family="multinomial",
            regParam=reg_param,
            elasticNetParam=params.l1_share,
            standardization=False,
            fitIntercept=params.fit_intercept,
            maxIter=params.max_iter,
            tol=params.tol,
        ).fit(vector_df.coalesce(math.ceil(self.row_count / _MIN_TASK_ROWS)))
        return model.interceptVector.toArray(), model.coefficientMatrix.toArray()
