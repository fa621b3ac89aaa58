"""Convert targets and predictions to the binary outcomes required by fairness metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from labloom.functions.columns import quoted
from labloom.operators.quantiles import at_least, medians

CLASSIFICATION = "classification"
REGRESSION = "regression"


def is_positive(name: str, positive_classes: Sequence) -> Column:
    """Return 1 if the column value is in ``positive_classes``, otherwise 0."""
    return when(col(quoted(name)).isin(list(positive_classes)), 1).otherwise(0)


def binary_outcomes(
    df: DataFrame,
    columns: Sequence[str],
    task: str = CLASSIFICATION,
    positive_classes: Sequence | None = None,
) -> list[Column]:
    """Build a 0/1 expression for each of ``columns``. Missing values map to 0.

    For regression, each column is thresholded at its own median. For classification,
    ``positive_classes`` defaults to the higher of two classes and is required if there are more.
    """
    if task.lower() == REGRESSION:
        return [at_least(name, median) for name, median in medians(df, columns).items()]
    if task.lower() != CLASSIFICATION:
        raise ValueError(f"The task must be {CLASSIFICATION!r} or {REGRESSION!r}")
    if positive_classes is None:
        classes_df = (
            df.select(explode(array(*map(quoted, columns)))).dropna().distinct()
        )
        classes = sorted(row[0] for row in classes_df.take(3))
        if len(classes) > 2:
            raise ValueError(
                f"{list(columns)} hold more than two classes; name the positive ones"
            )
        positive_classes = [] if classes == [0] else classes[-1:]
    return [is_positive(name, positive_classes) for name in columns]
