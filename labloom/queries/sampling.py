"""Queries for sampling, train/test splits and class weights."""

from pyspark.sql import DataFrame, SparkSession

from labloom.operators import sampling
from labloom.operators.rows import TEST, TRAIN, filter_split
from labloom.queries import lab
from labloom.workspace import checkpoint

VALIDATION_ROWS = 500


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the test cases with the lowest keys as a deterministic validation set."""
    test_df = filter_split(lab.read(spark, data_dir, "scored_cases"), TEST)
    columns = [*lab.MEASURES, "true_code"]
    validation_df = sampling.first_rows(
        test_df.select(*lab.CASE_KEY, *columns), lab.CASE_KEY, VALIDATION_ROWS
    )
    return validation_df.select(*lab.CASE_KEY, "position", *columns)


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a reproducible 10% subset of the samples."""
    return sampling.sample_fraction(
        lab.read_samples(spark, data_dir, "lab_id", "hgb"), lab.SAMPLE_KEY
    )


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample test cases for model explanations."""
    test_df = filter_split(lab.read(spark, data_dir, "scored_cases"), TEST)
    cases_df = test_df.select(*lab.CASE_KEY, *lab.SENSITIVE_ATTRIBUTES, "true_code")
    return sampling.sample_n(cases_df, lab.CASE_KEY, VALIDATION_ROWS)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the samples in an approximate 80/20 ratio."""
    return sampling.split_random(
        lab.read_samples(spark, data_dir, "lab_id"), lab.SAMPLE_KEY
    )


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the samples, assigning exactly 20% to the test set."""
    return sampling.split_exact(
        checkpoint(lab.read_samples(spark, data_dir, "lab_id")), lab.SAMPLE_KEY
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights that balance training cases with and without a finding."""
    train_df = filter_split(lab.read_binary_outcomes(spark, data_dir), TRAIN)
    return sampling.add_class_weights(train_df.select(*lab.CASE_KEY, "label"))
