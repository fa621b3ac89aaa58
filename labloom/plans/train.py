"""Training pipeline: fit on prepared data, write predictions and publish the model."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import SparkSession

from labloom.frames import collect_bounded
from labloom.models.logistic import MAX_CLASSES, LogisticParams, LogisticTrainer
from labloom.models.search import Search
from labloom.operators.encoding import code_column
from labloom.operators.examples import training_examples
from labloom.operators.metrics import METRICS, weighted_metrics
from labloom.operators.ordering import assign_row_id
from labloom.operators.rows import (
    SPLIT_COLUMN,
    TimeWindow,
    drop_incomplete_rows,
    stamp_load_time,
)
from labloom.plans.prepare import load_class_codes
from labloom.plans.tune import Holdout, read_search, report_search, search_logistic
from labloom.session import run_concurrently
from labloom.sources.files import Report, require_columns
from labloom.sources.lineage import Lineage
from labloom.sources.registry import ModelVersion, Provenance, ModelRegistry
from labloom.sources.tables import Table

TRAIN_OUTPUT_ROLE = "train_output"
_INPUT_EXAMPLE_ROWS = 5


@dataclass(frozen=True)
class TrainingSpec:
    """Training configuration. The label table must have ``<label>_code`` from the prepare step.

    If labels can be revised, ``label_time`` is the column used to select the latest one. ``keep``
    lists non-feature columns to pass through to the output, such as audit attributes.
    """

    keys: Sequence[str]
    features: Sequence[str]
    label: str
    label_time: str | None = None
    keep: Sequence[str] = ()
    feature_window: TimeWindow = TimeWindow()
    label_window: TimeWindow = TimeWindow()
    test_size: float = 0.2
    seed: int = 0
    params: LogisticParams = LogisticParams()


def train(
    spark: SparkSession,
    features: str,
    labels: str,
    output: str,
    registry: str,
    model_name: str,
    spec: TrainingSpec,
    at: datetime | None = None,
    *,
    search: Search | None = None,
    tuned: str | None = None,
    lineage: Lineage | None = None,
) -> ModelVersion:
    """Fit the classifier, write train and test predictions, and publish the model.

    If ``search`` is given, it runs on the train split only and the best trial's hyperparameters
    override those in ``spec.params``. Alternatively, set ``tuned`` to the report of an earlier
    ``tune`` run. The model version records the trials, each split's size and metrics, the input
    tables, their extents and a few example rows.
    """
    if search and tuned:
        raise ValueError("Give either a search or the report of one")
    feature_table, label_table, output_table = (
        Table(spark, n) for n in (features, labels, output)
    )
    lineage = lineage or Lineage.beside(output_table)
    holdout, classes = _build_holdout_split(feature_table, label_table, spec)
    label_col = code_column(spec.label)
    params = spec.params
    trials = []
    if tuned:
        best_params, trials = read_search(spark, tuned)
        params = replace(params, **best_params)
    elif search:
        tuning_holdout = Holdout.of(holdout.train, spec.keys, spec.test_size, spec.seed)
        result = search_logistic(
            tuning_holdout, spec.features, label_col, classes, search, params
        )
        params = replace(params, **result.best.params)
        trials = [{**trial.params, **trial.metrics} for trial in result.trials]

    model = LogisticTrainer(holdout.train, spec.features, label_col, classes).fit(
        params
    )
    predictions_df = model.score(assign_row_id(holdout.tagged, spec.keys))
    output_table.replace(stamp_load_time(predictions_df, at))

    split_stats = weighted_metrics(
        output_table.read(), label_col, by=[SPLIT_COLUMN]
    ).collect()
    metrics = {
        f"{row[SPLIT_COLUMN]}_{name}": row[name]
        for row in split_stats
        for name in METRICS
    }
    inputs = [feature_table.name, label_table.name]
    details = {
        "label": spec.label,
        "params": asdict(params),
        "trials": trials,
        "split_rows": {row[SPLIT_COLUMN]: row["row_count"] for row in split_stats},
        "output_table": output_table.name,
        **_describe_inputs(feature_table, label_table, holdout, spec),
    }
    provenance = Provenance(lineage.run_id, metrics, inputs, details)
    version = ModelRegistry(spark, registry).publish(model_name, model, provenance)
    model_info = {"model_name": version.name, "model_version": version.number}
    lineage.record(
        output_table, TRAIN_OUTPUT_ROLE, spec.keys, inputs=inputs, details=model_info
    )
    return version


def tune(
    spark: SparkSession,
    features: str,
    labels: str,
    report_folder: str,
    spec: TrainingSpec,
    search: Search,
) -> tuple[LogisticParams, Report]:
    """Return the best hyperparameters for ``train`` and the search report, without publishing."""
    holdout, classes = _build_holdout_split(
        Table(spark, features), Table(spark, labels), spec
    )
    label_col = code_column(spec.label)
    result = search_logistic(
        holdout, spec.features, label_col, classes, search, spec.params
    )
    return replace(spec.params, **result.best.params), report_search(
        spark, result, report_folder
    )


def _build_holdout_split(
    features: Table, labels: Table, spec: TrainingSpec
) -> tuple[Holdout, list[str]]:
    """Return the train/test split and the class names ordered by class code."""
    features_df = features.read()
    labels_df = labels.read()
    label_col = code_column(spec.label)
    require_columns(
        features_df, [*spec.keys, *spec.features, spec.feature_window.column]
    )
    require_columns(labels_df, [*spec.keys, label_col, spec.label_window.column])
    id_columns = ["id"] if "id" in features_df.columns else []
    columns = dict.fromkeys([*spec.keys, *id_columns, *spec.features, *spec.keep])
    window_features_df = spec.feature_window.apply(features_df).select(*columns)
    complete_df = drop_incomplete_rows(window_features_df, spec.features)
    window_labels_df = spec.label_window.apply(labels_df)
    examples_df = training_examples(
        complete_df, window_labels_df, spec.keys, label_col, spec.label_time
    )
    codes_df = load_class_codes(labels).select("code", "class_name")
    classes = [
        name for _, name in sorted(collect_bounded(codes_df, MAX_CLASSES, "classes"))
    ]
    return Holdout.of(examples_df, spec.keys, spec.test_size, spec.seed), classes


def _describe_inputs(
    features: Table, labels: Table, holdout: Holdout, spec: TrainingSpec
) -> dict:
    """Return each input table's extent within its time window, plus example model input rows."""
    summary_dfs = [
        spec.feature_window.extent(features.read()),
        spec.label_window.extent(labels.read()),
        holdout.train.orderBy(*spec.keys)
        .select(*spec.features)
        .limit(_INPUT_EXAMPLE_ROWS),
    ]
    results = run_concurrently(features.spark, [df.collect for df in summary_dfs])
    (feature_extent,), (label_extent,), example_rows = results
    return {
        "feature_extent": feature_extent.asDict(),
        "label_extent": label_extent.asDict(),
        "example_rows": [row.asDict() for row in example_rows],
    }
