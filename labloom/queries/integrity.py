"""Profiling queries and data integrity checks for the raw tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labloom.operators import association, integrity, outliers, profiling
from labloom.plans.integrity import check_integrity
from labloom.queries import lab
from labloom.session import run_concurrently
from labloom.workspace import Workspace

RAW_TABLES = ("blood_counts", "diagnoses")
CATEGORY_COLUMNS = (
    "age_years",
    "analyzer",
    "lab_id",
    "panel",
    "sex",
    "tube_ml",
    "ward",
)


def _read_blood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.read(spark, data_dir, "blood_counts")


def _union_raw_table_results(
    spark: SparkSession, query_fn: Callable[[str], DataFrame]
) -> DataFrame:
    results = run_concurrently(spark, [partial(query_fn, name) for name in RAW_TABLES])
    tagged_results = (
        result_df.select(lit(name).alias("table_name"), "*")
        for name, result_df in zip(RAW_TABLES, results, strict=True)
    )
    return reduce(DataFrame.unionByName, tagged_results)


def detect_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect categorical columns in the raw tables using exact distinct counts."""
    return _union_raw_table_results(
        spark,
        lambda name: profiling.detect_categorical(lab.read(spark, data_dir, name)),
    )


def detect_categorical_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect categorical columns in the raw tables using approximate distinct counts."""
    return _union_raw_table_results(
        spark,
        lambda name: profiling.detect_categorical_approx(
            lab.read(spark, data_dir, name)
        ),
    )


def check_single_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for columns with at most one distinct non-missing value."""
    return integrity.single_value().run(_read_blood_counts(spark, data_dir))


def check_special_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check string columns for values containing only special characters or whitespace."""
    return integrity.special_characters().run(_read_blood_counts(spark, data_dir))


def check_mixed_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for columns with multiple representations of missing values."""
    return integrity.mixed_nulls().run(_read_blood_counts(spark, data_dir))


def check_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check string columns for a small fraction of numeric values among text, or vice versa."""
    return integrity.mixed_types().run(_read_blood_counts(spark, data_dir))


def check_string_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that differ only in case, whitespace or punctuation."""
    blood_counts_df = _read_blood_counts(spark, data_dir)
    return integrity.string_variants(
        blood_counts_df, profiling.string_columns(blood_counts_df)
    )


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the duplicate rate across all columns and across the measure columns only."""
    blood_counts_df = _read_blood_counts(spark, data_dir)
    row_check_df = integrity.duplicate_rows(blood_counts_df).selectExpr(
        "'all_columns' AS scope", "*"
    )
    measure_check_df = integrity.duplicate_rows(
        blood_counts_df, lab.MEASURES
    ).selectExpr("'measures' AS scope", "*")
    return row_check_df.unionByName(measure_check_df)


def check_string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check free-text columns for string length outliers."""
    blood_counts_df = _read_blood_counts(spark, data_dir)
    strings_df = blood_counts_df.select(*profiling.string_columns(blood_counts_df))
    free_text_df = strings_df.drop(*profiling.categorical_columns(strings_df))
    return integrity.string_length(free_text_df, free_text_df.columns)


def check_numeric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nearly redundant pairs of measures using rank correlation."""
    return association.numeric_correlation(
        _read_blood_counts(spark, data_dir), lab.MEASURES
    )


def check_categorical_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for strongly associated pairs of categorical columns."""
    return association.categorical_association(
        _read_blood_counts(spark, data_dir), CATEGORY_COLUMNS
    )


def check_mixed_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for measures that are strongly associated with a categorical column."""
    return association.mixed_association(
        _read_blood_counts(spark, data_dir), CATEGORY_COLUMNS, lab.MEASURES
    )


def check_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all feature pairs in the scored cases to find proxies for sensitive attributes."""
    cases_df = lab.read(spark, data_dir, "scored_cases")
    return association.feature_associations(
        cases_df, lab.AUDITED_ATTRIBUTES, lab.MEASURES
    )


def check_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complete sample's outlier probability from its ten nearest neighbours."""
    return outliers.compute_outlier_probabilities(
        _read_blood_counts(spark, data_dir), "sample_id", lab.MEASURES
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the integrity suite on both raw tables and read the check results from the reports."""
    workspace = Workspace.create(spark, "integrity")

    def run_checks(name: str) -> DataFrame:
        report = check_integrity(
            spark, lab.register_table(workspace, data_dir, name), workspace.root
        )
        return report.read("verdicts").select("check_name", "subject", "passed")

    return _union_raw_table_results(spark, run_checks)
