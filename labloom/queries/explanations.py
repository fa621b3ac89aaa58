"""SHAP explanations of the published screening model's predictions on the test split."""

from pyspark.sql import DataFrame, SparkSession

from labloom.models import shapley
from labloom.operators import attributions
from labloom.operators.rows import TEST, TRAIN, filter_split
from labloom.operators.sampling import first_rows, sample_fraction
from labloom.queries import lab
from labloom.workspace import checkpoint


def _compute_attributions(
    cases_df: DataFrame, data_dir: str, only: list[str] | None = None
) -> DataFrame:
    """Compute SHAP values, using the training cases with the lowest keys as background data."""
    spark = cases_df.sparkSession
    model = lab.load_screening_model(spark, data_dir)
    train_df = filter_split(lab.read(spark, data_dir, "scored_cases"), TRAIN)
    candidates_df = train_df.select(*lab.CASE_KEY, *model.features)
    background = first_rows(candidates_df, lab.CASE_KEY, shapley.BACKGROUND_ROWS)
    shap_df = shapley.shap_values(cases_df, model, background, only)
    return shap_df.select(*lab.CASE_KEY, "probability", "base_value", "attributions")


def _explain_test_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _compute_attributions(lab.read_cases(spark, data_dir, TEST), data_dir)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHAP values in long format, with one row per test case and feature."""
    long_df = attributions.by_feature(_explain_test_cases(spark, data_dir))
    return long_df.select(
        *lab.CASE_KEY, "feature", "attribution", "probability", "base_value"
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features by SHAP importance."""
    return attributions.importance(_explain_test_cases(spark, data_dir))


def shap_corrected_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions with the SHAP values of sensitive features subtracted."""
    shap_df = _compute_attributions(
        lab.read_cases(spark, data_dir, TEST), data_dir, only=lab.SENSITIVE_ATTRIBUTES
    )
    corrected_df = attributions.corrected_predictions(shap_df, lab.SENSITIVE_ATTRIBUTES)
    return corrected_df.drop("base_value", "attributions")


def shap_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each test case's SHAP values onto the first two principal components."""
    projected_df = attributions.principal_projection(
        checkpoint(_explain_test_cases(spark, data_dir))
    )
    sensitive_columns = attributions.attribution_columns(lab.SENSITIVE_ATTRIBUTES)
    return projected_df.select(*lab.CASE_KEY, "axis_1", "axis_2", *sensitive_columns)


def shap_neighbour_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed a 10% sample of test cases so that those with similar SHAP values are neighbours."""
    sample_df = sample_fraction(lab.read_cases(spark, data_dir, TEST), lab.CASE_KEY)
    shap_df = checkpoint(_compute_attributions(sample_df, data_dir))
    return attributions.attribution_map(shap_df, lab.CASE_KEY, lab.SENSITIVE_ATTRIBUTES)
