"""Error rates by sensitive group, their disparities, and parity checks.

:func:`group_confusion` is the only scan of the input. Everything else uses its result, which has
one row per attribute and group. Groups are compared by joining a per-attribute summary rather
than with a window, so high-cardinality attributes are supported.

``by`` lists additional low-cardinality grouping columns, such as a model variant, within which
the groups are compared. A ratio with a null operand or a zero denominator is null.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    forall,
    lit,
    when,
)
from pyspark.sql.types import DataType, FractionalType

from labloom.frames import collect_bounded
from labloom.functions.columns import (
    double_sql,
    quoted,
    explode_rows_sql,
    struct_sql,
    text_sql,
    value_sql,
)
from labloom.operators.metrics import CELLS, confusion_counts

MISSING_GROUP = "(missing)"
MAX_AUDITED_CLASSES = 1_000

_ALL_CELLS = tuple(CELLS)
# Maps each rate to its (numerator, denominator) confusion matrix cells.
RATE_CELLS = {
    "tpr": (("tp",), ("tp", "fn")),
    "fnr": (("fn",), ("tp", "fn")),
    "tnr": (("tn",), ("tn", "fp")),
    "fpr": (("fp",), ("tn", "fp")),
    "precision": (("tp",), ("tp", "fp")),
    "fdr": (("fp",), ("tp", "fp")),
    "npv": (("tn",), ("tn", "fn")),
    "for": (("fn",), ("tn", "fn")),
    "pprev": (("tp", "fp"), _ALL_CELLS),
    "prev": (("tp", "fn"), _ALL_CELLS),
    "accuracy": (("tp", "tn"), _ALL_CELLS),
}
# "ppr" is a group's share of all predicted positives.
AUDITED_RATES = (
    "tpr",
    "fnr",
    "tnr",
    "fpr",
    "precision",
    "fdr",
    "npv",
    "for",
    "pprev",
    "ppr",
)
TESTED_RATES = ("fpr", "fnr", "fdr", "for", "pprev")
# Maps each verdict to the rates that must satisfy parity.
VERDICT_RATES = {
    "type_1": ("fdr", "fpr"),
    "type_2": ("for", "fnr"),
    "equalized_odds": ("tpr", "fpr"),
    "unsupervised": ("ppr", "pprev"),
    "supervised": ("fdr", "fpr", "for", "fnr"),
}
GROUP_METRICS = {
    "accuracy": "accuracy",
    "recall": "tpr",
    "fpr": "fpr",
    "fnr": "fnr",
    "selection_rate": "pprev",
}
GROUP_COLUMNS = ("attribute", "group_value")


def group_value_sql(name: str, data_type: DataType) -> str:
    """Build SQL that casts a sensitive attribute to its string group value.

    Whole numbers are formatted without decimals, and missing values form their own group.
    """
    value = value_sql(name, data_type)
    candidates = [f"string({value})", text_sql(MISSING_GROUP)]
    if isinstance(data_type, FractionalType):
        integer_string = f"string(try_cast({value} AS DECIMAL(38, 0)))"
        candidates.insert(0, f"if({value} = rint({value}), {integer_string}, NULL)")
    return f"coalesce({', '.join(candidates)})"


def to_group_values(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Replace each sensitive column with its string group value."""
    group_exprs = {
        name: expr(group_value_sql(name, df.schema[name].dataType))
        for name in attributes
    }
    return df.withColumns(group_exprs)


def _unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and attribute."""
    if not attributes:
        return df.limit(0).selectExpr(
            *map(quoted, id_columns), "'' AS attribute", "'' AS group_value"
        )
    values = {
        name: group_value_sql(name, df.schema[name].dataType) for name in attributes
    }
    groups = (
        {"attribute": text_sql(name), "group_value": value}
        for name, value in values.items()
    )
    return df.selectExpr(*map(quoted, id_columns), explode_rows_sql(groups))


def group_confusion(
    df: DataFrame,
    attributes: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per ``attribute`` and ``group_value``.

    Expects 0/1 labels and predictions. Also supports streaming DataFrames.
    """
    unpivoted_df = _unpivot_attributes(df, attributes, [*by, label, prediction])
    return unpivoted_df.groupBy(*by, *GROUP_COLUMNS).agg(
        *confusion_counts(label, prediction)
    )


def class_confusion(
    df: DataFrame, attributes: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """Compute one-vs-rest :func:`group_confusion` counts for each integer ``class_code``.

    The input is aggregated once, and only the counts are exploded per class.
    """
    codes_df = (
        df.select(explode(array(label, prediction).cast("array<int>")))
        .dropna()
        .distinct()
    )
    classes = [
        row[0] for row in collect_bounded(codes_df, MAX_AUDITED_CLASSES, "classes")
    ]
    grouped = _unpivot_attributes(df, attributes, [label, prediction]).groupBy(
        *GROUP_COLUMNS, label, prediction
    )
    class_code = explode(lit(classes).cast("array<int>"))
    per_class_df = grouped.count().withColumn("class_code", class_code)
    actual, predicted = (
        (col(name) == col("class_code")).cast("int") for name in (label, prediction)
    )
    return per_class_df.groupBy("class_code", *GROUP_COLUMNS).agg(
        *(
            F.sum(
                when(
                    (actual == y_true) & (predicted == y_pred), col("count")
                ).otherwise(0)
            ).alias(cell)
            for cell, (y_true, y_pred) in CELLS.items()
        )
    )


def _count_sql(cells: Sequence[str], prefix: str = "") -> str:
    return "(" + " + ".join(prefix + cell for cell in cells) + ")"


def _rate_sql(rate: str, prefix: str = "") -> str:
    """Build SQL for the current group's rate, or the base group's with ``prefix="base."``."""
    if rate == "ppr":
        return f"try_divide({_count_sql(('tp', 'fp'), prefix)}, {_count_sql(('tp', 'fp'), 'total.')})"
    numerator, denominator = RATE_CELLS[rate]
    return f"try_divide({_count_sql(numerator, prefix)}, {_count_sql(denominator, prefix)})"


def add_rates(confusion_df: DataFrame, rates: Sequence[str]) -> DataFrame:
    """Add the given ``RATE_CELLS`` rates, which depend only on each group's own counts."""
    return confusion_df.withColumns({rate: expr(_rate_sql(rate)) for rate in rates})


def _add_reference_stats(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each attribute's ``base`` group, ``total`` counts and ``lowest`` rates.

    The base group is the attribute's largest, with ties broken by ascending group value.
    """
    group_size = _count_sql(_ALL_CELLS)
    min_rates = {rate: f"min({_rate_sql(rate)})" for rate in RATE_CELLS}
    min_rates["ppr"] = "try_divide(min(tp + fp), sum(tp + fp))"
    summary_df = confusion_df.groupBy(*by, "attribute").agg(
        expr(
            f"min(struct(-{group_size} AS smallness, group_value, {', '.join(_ALL_CELLS)}))"
        ).alias("base"),
        expr(struct_sql({cell: f"sum({cell})" for cell in _ALL_CELLS})).alias("total"),
        expr(struct_sql(min_rates)).alias("lowest"),
    )
    return confusion_df.join(broadcast(summary_df), [*by, "attribute"])


def group_counts(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each group's confusion matrix marginals, size and prevalence, and the total count."""
    return _add_reference_stats(confusion_df, by).selectExpr(
        *map(quoted, confusion_df.columns),
        "tp + fp AS pp",
        "tn + fn AS pn",
        "tp + fn AS label_positives",
        "tn + fp AS label_negatives",
        f"{_count_sql(_ALL_CELLS)} AS group_size",
        f"{_count_sql(_ALL_CELLS, 'total.')} AS total",
        f"{_rate_sql('prev')} AS prevalence",
    )


def group_rates(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``group_size``, a column for each audited rate, and the prevalence ``prev``."""
    return _add_reference_stats(confusion_df, by).selectExpr(
        *map(quoted, confusion_df.columns),
        f"{_count_sql(_ALL_CELLS)} AS group_size",
        *(f"{_rate_sql(rate)} AS {quoted(rate)}" for rate in (*AUDITED_RATES, "prev")),
    )


def _vs_majority_sql(rate: str) -> str:
    return f"try_divide({_rate_sql(rate)}, {_rate_sql(rate, 'base.')})"


def _parity_sql(disparity: str, tau: float) -> str:
    """Build the parity predicate, rounding to avoid floating-point errors at the thresholds."""
    return (
        f"(round({disparity}, 9) BETWEEN {double_sql(tau)} AND {double_sql(1 / tau)})"
    )


def rates_vs_majority(
    confusion_df: DataFrame,
    rates: Sequence[str] = AUDITED_RATES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``group_size``, ``base_group``, the rates, and their ``<rate>_vs_majority`` ratios."""
    return _add_reference_stats(confusion_df, by).selectExpr(
        *map(quoted, confusion_df.columns),
        f"{_count_sql(_ALL_CELLS)} AS group_size",
        "base.group_value AS base_group",
        *(f"{_rate_sql(rate)} AS {quoted(rate)}" for rate in rates),
        *(f"{_vs_majority_sql(rate)} AS {rate}_vs_majority" for rate in rates),
    )


def compute_disparities(
    confusion_df: DataFrame, tau: float = 0.8, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``rate`` and its ratios to the base and minimum rates, per group and ``metric``.

    ``parity`` indicates whether the ratio to the base group is between ``tau`` and ``1 / tau``.
    """
    metrics = explode_rows_sql(
        {
            "metric": text_sql(rate),
            "rate": _rate_sql(rate),
            "base_rate": _rate_sql(rate, "base."),
            "lowest_rate": f"lowest.{quoted(rate)}",
        }
        for rate in AUDITED_RATES
    )
    vs_majority = "try_divide(rate, base_rate)"
    return (
        _add_reference_stats(confusion_df, by)
        .selectExpr("*", metrics)
        .selectExpr(
            *by,
            *GROUP_COLUMNS,
            "metric",
            f"{_count_sql(_ALL_CELLS)} AS group_size",
            "rate",
            "base.group_value AS base_group",
            f"{vs_majority} AS vs_majority",
            "try_divide(rate, lowest_rate) AS vs_minimum",
            f"{_parity_sql(vs_majority, tau)} AS parity",
        )
    )


def parity_verdicts(
    disparities_df: DataFrame,
    verdicts: Mapping[str, Sequence[str]] = VERDICT_RATES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Combine the parity flags from :func:`compute_disparities` into verdicts.

    A verdict is false if any of its flags is false, otherwise null if any is null.
    """
    verdict_exprs = []
    for verdict, rates in verdicts.items():
        parity_flags = [
            F.max(when(col("metric") == rate, col("parity"))) for rate in rates
        ]
        verdict_exprs.append(
            forall(array(*parity_flags), lambda parity: parity).alias(verdict)
        )
    return disparities_df.groupBy(*by, *GROUP_COLUMNS).agg(*verdict_exprs)


def disparity_significance(
    confusion_df: DataFrame, alpha: float = 0.05, by: Sequence[str] = ()
) -> DataFrame:
    """Run a pooled two-proportion z-test of each group's rates against the base group's."""
    metrics = explode_rows_sql(
        {
            "metric": text_sql(rate),
            "hits": _count_sql(RATE_CELLS[rate][0]),
            "trials": _count_sql(RATE_CELLS[rate][1]),
            "base_hits": _count_sql(RATE_CELLS[rate][0], "base."),
            "base_trials": _count_sql(RATE_CELLS[rate][1], "base."),
        }
        for rate in TESTED_RATES
    )
    pooled = "try_divide(hits + base_hits, trials + base_trials)"
    variance = f"{pooled} * (1 - {pooled}) * (try_divide(1, trials) + try_divide(1, base_trials))"
    rate_diff = "try_divide(hits, trials) - try_divide(base_hits, base_trials)"
    return (
        _add_reference_stats(confusion_df, by)
        .selectExpr(*by, *GROUP_COLUMNS, "base.group_value AS base_group", metrics)
        .withColumn("z", expr(f"try_divide({rate_diff}, sqrt({variance}))"))
        .withColumn("significant", F.abs("z") > NormalDist().inv_cdf(1 - alpha / 2))
        .select(
            *by,
            *GROUP_COLUMNS,
            "metric",
            "base_group",
            "hits",
            "trials",
            "z",
            "significant",
        )
    )


def _group_share_sql(cell: str) -> str:
    return f"try_divide({cell}, {_count_sql(_ALL_CELLS)})"


def _rest_share_sql(cell: str) -> str:
    return f"try_divide(total.{cell} - {cell}, {_count_sql(_ALL_CELLS, 'total.')} - {_count_sql(_ALL_CELLS)})"


def confusion_difference(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each confusion cell's share within and outside each group, and the difference."""
    cells = explode_rows_sql(
        {
            "label": str(label),
            "prediction": str(prediction),
            "group_share": _group_share_sql(cell),
            "rest_share": _rest_share_sql(cell),
        }
        for cell, (label, prediction) in CELLS.items()
    )
    shares_df = _add_reference_stats(confusion_df, by).selectExpr(
        *by, *GROUP_COLUMNS, cells
    )
    return shares_df.withColumn("difference", col("group_share") - col("rest_share"))


def _group_metrics_sql() -> list[str]:
    return [f"{_rate_sql(rate)} AS {name}" for name, rate in GROUP_METRICS.items()]


def metrics_by_group(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, error rates and selection rate per group and ``control``.

    ``control`` is "all" for the whole group, and "positive" or "negative" for its rows with that
    true label. To control for another column, group the confusion counts by it using ``by``.
    """
    controls = {"all": _ALL_CELLS, "positive": ("tp", "fn"), "negative": ("fp", "tn")}
    control_rows = explode_rows_sql(
        {
            "control": text_sql(control),
            **{cell: cell if cell in cells else "0L" for cell in _ALL_CELLS},
        }
        for control, cells in controls.items()
    )
    return (
        confusion_df.selectExpr(*by, *GROUP_COLUMNS, control_rows)
        .withColumn("row_count", expr(_count_sql(_ALL_CELLS)))
        .filter("row_count > 0")
        .selectExpr(*by, *GROUP_COLUMNS, "control", "row_count", *_group_metrics_sql())
    )


def group_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's counts, metrics and :func:`confusion_difference` values.

    ``confusion_gap`` lists the differences for tp, fp, fn and tn. It is null if the group covers
    the entire population.
    """
    group_size = _count_sql(_ALL_CELLS)
    share_diffs = ", ".join(
        f"{_group_share_sql(cell)} - {_rest_share_sql(cell)}" for cell in _ALL_CELLS
    )
    return _add_reference_stats(confusion_df, by).selectExpr(
        *by,
        *GROUP_COLUMNS,
        f"{group_size} AS group_size",
        "tp + fn AS positives",
        *_ALL_CELLS,
        *_group_metrics_sql(),
        f"if({_count_sql(_ALL_CELLS, 'total.')} > {group_size}, array({share_diffs}), NULL) AS confusion_gap",
    )
