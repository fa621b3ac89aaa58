"""Training, tuning and evaluating the diagnosis classifier."""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labloom.frames import create_dataframe
from labloom.models.logistic import LogisticParams, LogisticTrainer
from labloom.models.search import LogRange, Search
from labloom.operators import encoding, metrics
from labloom.operators.examples import add_row_statistics, current_labels
from labloom.operators.rows import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    TimeWindow,
    drop_incomplete_rows,
)
from labloom.plans import chains
from labloom.plans.prepare import CLASSES
from labloom.plans.train import TrainingSpec, train, tune
from labloom.queries import lab
from labloom.sources.registry import Provenance, ModelRegistry
from labloom.workspace import Workspace, checkpoint

TRAINING_SPEC = TrainingSpec(
    keys=lab.SAMPLE_KEY,
    features=lab.FEATURES,
    label="diagnosis",
    label_time="diagnosed_at",
    feature_window=TimeWindow("received_at"),
    label_window=TimeWindow("diagnosed_at"),
)
SEARCH = Search({"c": LogRange(0.01, 10.0), "fit_intercept": (True, False)}, trials=8)
# Allow enough iterations to converge when the query returns the coefficients themselves.
CONVERGENCE_PARAMS = LogisticParams(max_iter=1_000)
_PREPARATION_LAYERS = (
    "ingested_features",
    "ingested_labels",
    "prepared_features",
    "prepared_labels",
)


def _create_prepared_views(workspace: Workspace, data_dir: str) -> tuple[str, str]:
    """Create feature and encoded label views on the raw tables, bypassing the pipeline layers."""
    blood_counts = lab.read(workspace.spark, data_dir, "blood_counts").drop("id")
    diagnoses = lab.read(workspace.spark, data_dir, "diagnoses")
    class_codes = checkpoint(
        encoding.fit_class_codes(diagnoses.distinct(), "diagnosis")
    )
    workspace.view(f"labels_{CLASSES}", class_codes)
    return (
        workspace.view("features", add_row_statistics(blood_counts, lab.CELL_COUNTS)),
        workspace.view(
            "labels", encoding.apply_class_codes(diagnoses, "diagnosis", class_codes)
        ),
    )


def training_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a classifier, and return its train and test predictions."""
    workspace = Workspace.create(spark, "train")
    output_table = workspace.table("train_output")
    registry_table = workspace.table("models")
    features, labels = _create_prepared_views(workspace, data_dir)
    train(
        spark,
        features,
        labels,
        output_table,
        registry_table,
        lab.CLASSIFIER_NAME,
        TRAINING_SPEC,
        lab.LOAD_TIMESTAMP,
    )
    return spark.table(output_table).selectExpr(
        *lab.SAMPLE_KEY,
        "diagnosis_code AS label",
        SPLIT_COLUMN,
        "prediction",
        "probability",
    )


def holdout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diagnosis classifier's weighted metrics on the train and test splits."""
    return metrics.weighted_metrics(training_output(spark, data_dir), by=[SPLIT_COLUMN])


def logistic_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularization and intercept settings and return the trials from the report."""
    workspace = Workspace.create(spark, "tune")
    _, report = tune(
        spark,
        *_create_prepared_views(workspace, data_dir),
        workspace.root,
        TRAINING_SPEC,
        SEARCH,
    )
    return report.read("summary").withColumnRenamed("holdout_rows", "test_rows")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on all labeled examples and return its coefficients."""
    examples = checkpoint(lab.read_labeled_examples(spark, data_dir))
    model = LogisticTrainer(examples, lab.FEATURES, "diagnosis").fit(CONVERGENCE_PARAMS)
    rows = [
        {"diagnosis": class_name, "term": term, "weight": weight}
        for class_name, intercept, weights in zip(
            model.classes, model.intercepts, model.weights
        )
        for term, weight in zip(["intercept", *model.features], [intercept, *weights])
    ]
    return create_dataframe(spark, rows, "diagnosis string, term string, weight double")


def retrain_publish_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model, publish it to a registry copy, reload it and score complete samples."""
    registry = ModelRegistry(spark, Workspace.create(spark, "retrain").table("models"))
    registry.import_versions(lab.read(spark, data_dir, "model_versions"))

    complete_df = drop_incomplete_rows(lab.read_samples(spark, data_dir, *lab.MEASURES))
    diagnoses = lab.read(spark, data_dir, "diagnoses")
    labels = current_labels(diagnoses, lab.SAMPLE_KEY, "diagnosis", "diagnosed_at")
    joined_df = complete_df.join(labels, lab.SAMPLE_KEY, "left")
    samples = checkpoint(add_row_statistics(joined_df, lab.CELL_COUNTS))
    examples = samples.dropna(subset=["diagnosis"])

    model = LogisticTrainer(examples, lab.FEATURES, "diagnosis").fit()
    metrics_df = metrics.weighted_metrics(
        model.score(examples), "diagnosis", "predicted_class"
    )
    provenance = Provenance(
        metrics=metrics_df.select(*metrics.METRICS).first().asDict(),
        input_tables=[
            lab.location(data_dir, name) for name in ("blood_counts", "diagnoses")
        ],
    )
    registry.publish(lab.CLASSIFIER_NAME, model, provenance)

    latest_version = registry.latest(lab.CLASSIFIER_NAME)
    return latest_version.model.score(samples).select(
        *lab.SAMPLE_KEY,
        lit(latest_version.number).alias("model_version"),
        *("diagnosis", "predicted_class", "top_probability"),
    )


def _run_pipeline_with_restart(
    spark: SparkSession, data_dir: str, search: Search | None = None
) -> chains.TrainingTables:
    workspace = Workspace.create(spark, "chain")
    output_names = (*_PREPARATION_LAYERS, "train_output", "registry", "lineage")
    tables = chains.TrainingTables(
        raw_features=lab.register_table(workspace, data_dir, "blood_counts"),
        raw_labels=lab.register_table(workspace, data_dir, "diagnoses"),
        **{name: workspace.table(name) for name in output_names},
    )
    pipeline_args = (
        lab.CLASSIFIER_NAME,
        TRAINING_SPEC,
        lab.CELL_COUNTS,
        workspace.folder("reports"),
        workspace.database,
    )
    for stop_early in (True, False):
        chains.raw_to_model(
            spark,
            tables,
            *pipeline_args,
            lab.LOAD_TIMESTAMP,
            search=search,
            stop_before_training=stop_early,
        )
    return tables


def tuned_and_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pipeline after tuning, resume it, and return the published model and its trials."""
    tables = _run_pipeline_with_restart(spark, data_dir, SEARCH)
    (version,) = spark.table(tables.registry).collect()
    details = json.loads(version.details)
    trial_rows = [
        {
            **trial,
            "model": f"trial_{trial['trial']}",
            "test_rows": trial["holdout_rows"],
        }
        for trial in details["trials"]
    ]
    published_row = {
        **version.asDict(),
        **details["params"],
        **{f"{split}_rows": count for split, count in details["split_rows"].items()},
        "model": "published",
        "f1": version.metrics["test_f1"],
        "correct": spark.table(tables.train_output)
        .filter("prediction = diagnosis_code")
        .count(),
    }
    schema = """
        model string, train_rows bigint, test_rows bigint, c double, fit_intercept boolean,
        f1 double, classes array<string>, feature_names array<string>, intercepts array<double>,
        weights array<array<double>>, correct bigint
    """
    return create_dataframe(spark, [*trial_rows, published_row], schema)


def raw_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the training pipeline after preparation, resume it, and return counts per layer."""
    tables = _run_pipeline_with_restart(spark, data_dir)

    def summarize_layer(
        layer: str, df: DataFrame, accuracy_expr: str = "NULL"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{layer}' AS layer",
            "count(*) AS row_count",
            "count(DISTINCT sample_id) AS sample_count",
            f"double({accuracy_expr}) AS accuracy",
        )

    output_df = spark.table(tables.train_output)
    accuracy_sql = "avg(int(prediction = diagnosis_code))"
    summaries = [
        summarize_layer(name, spark.table(getattr(tables, name)))
        for name in _PREPARATION_LAYERS
    ]
    summaries += [
        summarize_layer(
            split, output_df.filter(col(SPLIT_COLUMN) == split), accuracy_sql
        )
        for split in (TRAIN, TEST)
    ]
    return reduce(DataFrame.unionByName, summaries)


def metrics_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted multiclass metrics per split for the scored cases."""
    cases = lab.read(spark, data_dir, "scored_cases")
    return metrics.weighted_metrics(
        cases, "true_code", "predicted_code", by=[SPLIT_COLUMN]
    )


def metrics_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary metrics per split for the scored cases, treating any finding as positive."""
    return metrics.binary_metrics(
        lab.read_binary_outcomes(spark, data_dir), by=[SPLIT_COLUMN]
    )
