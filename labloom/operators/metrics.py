"""Classification metrics. A ratio with a zero denominator counts as 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from labloom.functions.columns import quoted, explode_rows_sql

METRICS = ("accuracy", "precision", "recall", "f1")
# Maps each confusion matrix cell to its (label, prediction) pair.
CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(
    label: str = "label", prediction: str = "prediction"
) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for two 0/1 columns."""
    return [
        expr(
            f"count_if({quoted(label)} = {y_true} AND {quoted(prediction)} = {y_pred}) AS {cell}"
        )
        for cell, (y_true, y_pred) in CELLS.items()
    ]


def _safe_ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def binary_metrics(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts, accuracy, and class 1 precision, recall and F1 per group."""
    return _with_binary_metrics(
        df.groupBy(*by).agg(*confusion_counts(label, prediction))
    )


def _with_binary_metrics(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        "*",
        _safe_ratio_sql("tp + tn", "tp + fp + fn + tn") + " AS accuracy",
        _safe_ratio_sql("tp", "tp + fp") + " AS precision",
        _safe_ratio_sql("tp", "tp + fn") + " AS recall",
        _safe_ratio_sql("2 * tp", "2 * tp + fp + fn") + " AS f1",
    )


def binary_scores(
    predictions_df: DataFrame, focus_group: str | None = None
) -> dict[str, float | None]:
    """Return a dict of accuracy, precision, recall and F1 for a 0/1 ``label`` and ``prediction``.

    ``focus_group`` is an optional SQL predicate. If set, the same pass also computes the false
    positive and false negative rates for matching rows and for all other rows.
    """
    rate_exprs = []
    if focus_group:
        for segment, membership in {"group": "IS TRUE", "rest": "IS NOT TRUE"}.items():
            for rate, label in {"fpr": 0, "fnr": 1}.items():
                filter_clause = (
                    f"FILTER (WHERE label = {label} AND ({focus_group}) {membership})"
                )
                rate_exprs.append(
                    expr(
                        f"avg(int(prediction != label)) {filter_clause} AS {segment}_{rate}"
                    )
                )
    counts_df = predictions_df.agg(*confusion_counts(), *rate_exprs)
    return _with_binary_metrics(counts_df).drop(*CELLS).first().asDict()


def weighted_metrics(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Compute ``row_count``, accuracy, and support-weighted precision, recall and F1.

    Classes may be of any type. If ``df`` is pre-aggregated, ``copies`` is its count column.
    """
    count_expr = F.sum(copies) if copies else count("*")
    grouped = df.groupBy(*by, col(label).alias("_true"), col(prediction).alias("_said"))
    correct_count = "if(_true = _said, n, 0)"
    actual_row = {
        "_class": "_true",
        "actual": "n",
        "predicted": "0L",
        "hits": correct_count,
    }
    predicted_row = {"_class": "_said", "actual": "0L", "predicted": "n", "hits": "0L"}
    per_class_df = (
        grouped.agg(count_expr.alias("n"))
        .select(*by, expr(explode_rows_sql([actual_row, predicted_row])))
        .groupBy(*by, "_class")
        .agg(*(F.sum(name).alias(name) for name in ("actual", "predicted", "hits")))
    )

    def weighted_average(metric_sql: str) -> Column:
        return expr(f"try_divide(sum(actual * {metric_sql}), sum(actual))")

    accuracy = expr("try_divide(sum(hits), sum(actual))")
    return per_class_df.groupBy(*by).agg(
        expr("coalesce(sum(actual), 0)").alias("row_count"),
        accuracy.alias("accuracy"),
        weighted_average(_safe_ratio_sql("hits", "predicted")).alias("precision"),
        accuracy.alias("recall"),
        weighted_average(_safe_ratio_sql("2 * hits", "actual + predicted")).alias("f1"),
    )
