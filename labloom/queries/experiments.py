"""Queries on hyperparameter searches, experiment runs and job resource usage."""

from pyspark.sql import DataFrame, SparkSession

from labloom.operators import experiments, usage
from labloom.queries import lab


def flatten_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested trial fields and number the trials within each search."""
    return experiments.flatten_trials(lab.read(spark, data_dir, "tuning_trials"))


def early_stop_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trial at which early stopping would have ended each search."""
    return experiments.early_stop_point(lab.read(spark, data_dir, "tuning_trials"))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial and its hyperparameters for each search."""
    return experiments.best_trial(lab.read(spark, data_dir, "tuning_trials"))


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the highest F1 score for each experiment and variant."""
    return experiments.best_run(lab.read(spark, data_dir, "experiment_runs"))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each experiment's runs by start time, with in-group and out-of-group error rates."""
    return experiments.compare_runs(lab.read(spark, data_dir, "experiment_runs"))


def compute_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU time, peak memory and spilled bytes per job run."""
    return usage.compute_usage(lab.read(spark, data_dir, "task_logs"))
