"""Queries that read, write, summarize, filter and join the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labloom.operators import examples, joins, ordering, rows
from labloom.operators.rows import TEST, TRAIN, TimeWindow
from labloom.queries import lab
from labloom.sources import files, lineage
from labloom.sources.tables import Table, table_name
from labloom.workspace import Workspace, checkpoint

# Samples from March to October 2024, and diagnoses made up to a month after that.
FEATURE_PERIOD = TimeWindow("received_at", 1709251200000, 1730419200000)
LABEL_PERIOD = TimeWindow("diagnosed_at", 1709251200000, 1733011200000)
# Leaving the start at its default of "0" disables the time filter.
OPEN_LABEL_PERIOD = TimeWindow("diagnosed_at", "0", 1719792000000)

# Each input table's role and declared key.
INPUT_ROLES = {
    "blood_counts": ("source", lab.SAMPLE_KEY),
    "diagnoses": ("ground_truth", lab.SAMPLE_KEY),
    "scored_cases": ("train_output", lab.CASE_KEY),
}


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the diagnoses by table name, with the catalog set to the string "None"."""
    workspace = Workspace.create(spark, "scan")
    lab.register_table(workspace, data_dir, "diagnoses")
    return Table(
        spark, table_name(workspace.database, "diagnoses", catalog="None")
    ).read()


def scan_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored cases by path and format, selecting the columns needed for an audit."""
    columns = [*lab.CASE_KEY, *lab.AUDITED_ATTRIBUTES, "true_code", "predicted_code"]
    return files.scan_path(
        spark, lab.location(data_dir, "scored_cases"), "parquet", columns
    )


def write_create_or_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the train split and append the test split, matching columns by name."""
    table = Table(spark, Workspace.create(spark, "write").table("case_codes"))
    columns = [*lab.CASE_KEY, "dataset_type", "true_code", "predicted_code"]
    cases_df = lab.read(spark, data_dir, "scored_cases")
    table.append(cases_df.filter(col("dataset_type") == TRAIN).select(*columns))
    table.append(cases_df.filter(col("dataset_type") == TEST).select(*sorted(columns)))
    return table.read()


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each input table's columns, key, role and size in a lineage table and read it back."""
    lineage_log = lineage.Lineage(
        spark, Workspace.create(spark, "summary").table("lineage")
    )
    summaries = []
    for name, (role, key) in INPUT_ROLES.items():
        df = lab.read(spark, data_dir, name)
        path = lab.location(data_dir, name)
        summaries.append(
            lineage.summarize(df, name, role, key, location=path, count_keys=True)
        )
    lineage_log.append(*summaries)
    return lineage.by_column(lineage_log.table.read())


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the case key, sensitive attributes and codes (as ``label`` and ``prediction``)."""
    columns = [*lab.CASE_KEY, *lab.SENSITIVE_ATTRIBUTES, "true_code", "predicted_code"]
    aliases = {"true_code": "label", "predicted_code": "prediction"}
    return rows.project_columns(
        lab.read(spark, data_dir, "scored_cases"), columns, aliases
    )


def drop_system_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the source system's row ids from the blood counts."""
    return rows.drop_system_columns(lab.read(spark, data_dir, "blood_counts"))


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a fixed load timestamp to the diagnoses, as epoch milliseconds and as a date."""
    return rows.stamp_load_time(
        lab.read(spark, data_dir, "diagnoses"), lab.LOAD_TIMESTAMP
    )


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row ids to the samples in order of receipt."""
    samples_df = checkpoint(lab.read_samples(spark, data_dir, "received_at"))
    return ordering.assign_row_id(samples_df, ["received_at", *lab.SAMPLE_KEY])


def add_review_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add null review columns to the scored cases' predictions."""
    cases_df = lab.read(spark, data_dir, "scored_cases")
    return rows.add_review_columns(cases_df.select(*lab.CASE_KEY, "predicted_code"))


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blood count records received during the training period."""
    blood_counts_df = lab.read(spark, data_dir, "blood_counts")
    return FEATURE_PERIOD.apply(blood_counts_df).select(
        *lab.SAMPLE_KEY, "lab_id", "received_at"
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blood count records with any missing measure."""
    blood_counts_df = lab.read(spark, data_dir, "blood_counts")
    return rows.drop_incomplete_rows(
        blood_counts_df.select(*lab.SAMPLE_KEY, *lab.MEASURES)
    )


def _read_codes_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    cases_df = lab.read(spark, data_dir, "scored_cases")
    return cases_df.select(*lab.CASE_KEY, "true_code", "predicted_code", "dataset_type")


def filter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true and predicted codes for the test split."""
    return rows.filter_split(_read_codes_with_split(spark, data_dir), TEST)


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test codes, tagging each row with its split."""
    codes_df = _read_codes_with_split(spark, data_dir)
    return rows.union_splits(
        rows.filter_split(codes_df, TRAIN), rows.filter_split(codes_df, TEST)
    )


def join_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join complete blood count records to all matching diagnoses on the sample key.

    Each input is first filtered to its own time window.
    """
    blood_counts_df = FEATURE_PERIOD.apply(lab.read(spark, data_dir, "blood_counts"))
    diagnoses_df = LABEL_PERIOD.apply(lab.read(spark, data_dir, "diagnoses"))
    return joins.join_features_labels(
        rows.drop_incomplete_rows(
            blood_counts_df.select(*lab.SAMPLE_KEY, *lab.MEASURES)
        ),
        rows.drop_incomplete_rows(diagnoses_df.select(*lab.SAMPLE_KEY, "diagnosis")),
        lab.SAMPLE_KEY,
    )


def input_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each training input after filtering."""
    feature_extent_df = FEATURE_PERIOD.extent(lab.read(spark, data_dir, "blood_counts"))
    label_extent_df = OPEN_LABEL_PERIOD.extent(lab.read(spark, data_dir, "diagnoses"))
    return feature_extent_df.selectExpr("'features' AS input_name", "*").unionByName(
        label_extent_df.selectExpr("'labels' AS input_name", "*")
    )


def training_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, unlabeled and incomplete rows excluded from training, per laboratory."""
    blood_counts_df, diagnoses_df = (
        lab.read(spark, data_dir, name) for name in ("blood_counts", "diagnoses")
    )
    return examples.count_row_attrition(
        blood_counts_df,
        diagnoses_df,
        lab.SAMPLE_KEY,
        lab.MEASURES,
        "diagnosis",
        by=["lab_id"],
    )
