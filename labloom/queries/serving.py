"""Queries for scoring with published models and monitoring their performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    element_at,
    lit,
    posexplode,
    when,
)

from labloom.frames import create_dataframe
from labloom.functions.columns import all_present
from labloom.functions.dates import month_start
from labloom.models.logistic import predicted_classes
from labloom.operators import joins
from labloom.operators.examples import (
    add_row_statistics,
    current_labels,
    row_statistic_names,
)
from labloom.operators.metrics import weighted_metrics
from labloom.operators.rows import REVIEW_COLUMNS, drop_incomplete_rows
from labloom.plans.score import score
from labloom.queries import lab
from labloom.queries.features import ingested
from labloom.sources.registry import load_all_versions, load_latest_versions
from labloom.workspace import Workspace, checkpoint


def _read_complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    samples_df = drop_incomplete_rows(lab.read_samples(spark, data_dir, *lab.MEASURES))
    return add_row_statistics(samples_df, lab.CELL_COUNTS)


def predict_with_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for each complete sample using the latest classifier."""
    scored_df = lab.load_classifier(spark, data_dir).score(
        _read_complete_samples(spark, data_dir)
    )
    return scored_df.select(
        *lab.SAMPLE_KEY, "prediction", "predicted_class", "probability"
    )


def latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per predicted class for the latest version of each logistic model."""
    registry_df = lab.read(spark, data_dir, "model_versions")
    versions = load_latest_versions(registry_df.filter("kind = 'logistic'"))
    predictions_col = predicted_classes([version.model for version in versions])
    predictions_df = _read_complete_samples(spark, data_dir).select(
        posexplode(predictions_col)
    )
    return predictions_df.groupBy(
        lit([version.name for version in versions])[col("pos")].alias("model_name"),
        lit([version.number for version in versions])[col("pos")].alias("version_no"),
        col("col").alias("predicted_class"),
    ).agg(count("*").alias("samples"))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's measures, latest diagnosis and predicted class, where available."""
    samples_df = add_row_statistics(
        lab.read_samples(spark, data_dir, *lab.MEASURES), lab.CELL_COUNTS
    )
    diagnoses_df = lab.read(spark, data_dir, "diagnoses")
    labels_df = current_labels(
        diagnoses_df, lab.SAMPLE_KEY, "diagnosis", "diagnosed_at"
    )
    scored_df = lab.load_classifier(spark, data_dir).score(
        joins.left_join_by_key(samples_df, labels_df, lab.SAMPLE_KEY)
    )
    # The prediction is null if any measure is missing, even one this model version does not use.
    prediction_col = when(all_present(lab.MEASURES), col("predicted_class"))
    return scored_df.select(
        *(*lab.SAMPLE_KEY, *lab.MEASURES, "diagnosis"),
        prediction_col.alias("predicted_class"),
        (prediction_col == col("diagnosis")).alias("agrees"),
    )


def score_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's margin, probability and prediction using the latest screening model."""
    scored_df = lab.load_screening_model(spark, data_dir).score(
        lab.read(spark, data_dir, "scored_cases")
    )
    return scored_df.select(*lab.CASE_KEY, "margin", "probability", "prediction")


def serving_metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest classifier against the latest diagnoses, by month of sample receipt."""
    scored_df = lab.load_classifier(spark, data_dir).score(
        lab.read_labeled_examples(spark, data_dir, "received_at")
    )
    monthly_df = scored_df.withColumn("month_start", month_start("received_at"))
    metrics_df = weighted_metrics(
        monthly_df, "diagnosis", "predicted_class", by=["month_start"]
    )
    return metrics_df.withColumnRenamed("row_count", "examples")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each version on all examples and count disagreements with the latest version."""
    versions = load_all_versions(
        lab.read(spark, data_dir, "model_versions"), lab.CLASSIFIER_NAME
    )
    version_numbers = [version.number for version in versions]
    predictions_col = predicted_classes([version.model for version in versions])
    predictions_df = lab.read_labeled_examples(spark, data_dir).select(
        "diagnosis", predictions_col.alias("said")
    )
    confusion_df = checkpoint(
        predictions_df.select("*", posexplode("said").alias("index", "predicted"))
        .groupBy(
            lit(version_numbers)[col("index")].alias("version_no"),
            "diagnosis",
            "predicted",
        )
        .agg(
            count("*").alias("copies"),
            count_if(col("predicted") != element_at("said", -1)).alias("changed"),
        )
    )
    metrics_df = weighted_metrics(
        confusion_df, "diagnosis", "predicted", ["version_no"], copies="copies"
    )
    changes_df = confusion_df.groupBy("version_no").agg(
        F.sum("changed").alias("changed")
    )
    return (
        create_dataframe(
            spark,
            [{"version_no": number} for number in version_numbers],
            "version_no int",
        )
        .join(metrics_df.join(changes_df, "version_no"), "version_no", "left")
        .selectExpr("version_no", "row_count AS examples", "accuracy", "f1", "changed")
        .fillna(0, ["examples", "changed"])
    )


def scored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ingested samples in batches and return the scores table."""
    workspace = Workspace.create(spark, "score")
    samples_table, row_count = ingested(
        workspace, data_dir, "blood_counts", lab.SAMPLE_KEY
    )
    features_df = add_row_statistics(spark.table(samples_table), lab.CELL_COUNTS)
    score(
        spark,
        workspace.view(
            "prepared", features_df.select(*lab.SAMPLE_KEY, "id", *lab.FEATURES)
        ),
        workspace.table("scores"),
        lab.SAMPLE_KEY,
        lab.register_table(workspace, data_dir, "model_versions"),
        lab.CLASSIFIER_NAME,
        lab.LOAD_TIMESTAMP,
        required=lab.MEASURES,
        batch_size=lab.compute_batch_size(row_count),
        max_batches=None,
    )
    return spark.table(workspace.table("scores")).select(
        *(*lab.SAMPLE_KEY, "id", "batch_start"),
        *row_statistic_names(lab.CELL_COUNTS),
        *("model_version", "prediction", "top_probability"),
        *REVIEW_COLUMNS,
        *("load_ms", "load_date"),
    )
