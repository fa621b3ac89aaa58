"""Fairness audit queries on the scored cases."""

from pyspark.sql import DataFrame, SparkSession

from labloom.operators import fairness
from labloom.operators.fairness import GROUP_COLUMNS
from labloom.operators.metrics import CELLS
from labloom.operators.outcomes import REGRESSION
from labloom.operators.rows import TEST, filter_split
from labloom.plans.audit import audit_fairness, sensitive_columns
from labloom.queries import lab
from labloom.workspace import Workspace


def _compute_group_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.group_confusion(
        lab.read_binary_outcomes(spark, data_dir), lab.AUDITED_ATTRIBUTES
    )


def _compute_test_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    test_df = filter_split(lab.read_binary_outcomes(spark, data_dir), TEST)
    return fairness.group_confusion(test_df, lab.AUDITED_ATTRIBUTES)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct groups of each sensitive attribute."""
    return _compute_group_confusion(spark, data_dir).select(*GROUP_COLUMNS)


def group_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts for each group."""
    return fairness.group_counts(_compute_group_confusion(spark, data_dir))


def group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates for each group, with one column per rate."""
    return fairness.group_rates(_compute_group_confusion(spark, data_dir)).drop(*CELLS)


def disparity_vs_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each group's rates to those of its attribute's largest group."""
    return fairness.compute_disparities(_compute_group_confusion(spark, data_dir)).drop(
        "vs_minimum", "parity"
    )


def disparity_vs_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each group's rates to the lowest rates within its attribute."""
    disparities_df = fairness.compute_disparities(
        _compute_group_confusion(spark, data_dir)
    )
    return disparities_df.drop("base_group", "vs_majority", "parity")


def disparity_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's rates with the largest group's using a two-proportion z-test."""
    return fairness.disparity_significance(_compute_group_confusion(spark, data_dir))


def parity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall parity check results for each group."""
    return fairness.parity_verdicts(
        fairness.compute_disparities(_compute_group_confusion(spark, data_dir))
    )


def confusion_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's normalised confusion matrix with that of the rest of the test split."""
    return fairness.confusion_difference(_compute_test_confusion(spark, data_dir))


def metrics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's metrics on the test split, overall and by true label."""
    return fairness.metrics_by_group(_compute_test_confusion(spark, data_dir))


def audit_detected_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates and disparities for each feature detected as categorical."""
    outcomes_df = lab.read_binary_outcomes(spark, data_dir)
    attributes = sensitive_columns(
        outcomes_df, [], [*lab.AUDITED_ATTRIBUTES, *lab.MEASURES]
    )
    confusion_df = fairness.group_confusion(outcomes_df, attributes)
    return fairness.rates_vs_majority(confusion_df, ["fpr", "fnr"]).drop(
        *CELLS, "base_group"
    )


def audit_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest TPR, FPR and their disparities for each diagnosis class and group."""
    cases_df = lab.read(spark, data_dir, "scored_cases")
    confusion_df = fairness.class_confusion(
        cases_df, lab.AUDITED_ATTRIBUTES, label="true_code", prediction="predicted_code"
    )
    disparities_df = fairness.rates_vs_majority(
        confusion_df, ["tpr", "fpr"], by=["class_code"]
    )
    return disparities_df.drop("group_size", "base_group")


def _run_audit(spark: SparkSession, data_dir: str, target: str, **options) -> DataFrame:
    source = lab.location(data_dir, "scored_cases")
    report_dir = Workspace.create(spark, "audit").root
    attributes = lab.AUDITED_ATTRIBUTES
    report = audit_fairness(
        spark, source, report_dir, target, sensitive=attributes, **options
    )
    return report.read("disparities")


def classification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the predicted diagnoses and return the disparities."""
    options = {"prediction": "predicted_code", "positive_classes": lab.FINDING_CODES}
    return _run_audit(spark, data_dir, "true_code", **options)


def regression_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ferritin estimates and return the disparities."""
    return _run_audit(
        spark, data_dir, "ferritin", prediction="ferritin_estimate", task=REGRESSION
    )
