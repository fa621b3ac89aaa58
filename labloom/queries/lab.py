"""Laboratory table schemas, column roles and readers shared across queries."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labloom.models.logistic import LogisticModel
from labloom.models.trees import BoostedModel
from labloom.operators.examples import (
    add_row_statistics,
    row_statistic_names,
    training_examples,
)
from labloom.operators.outcomes import is_positive
from labloom.operators.rows import SPLIT_COLUMN, drop_incomplete_rows
from labloom.sources.files import scan_path
from labloom.sources.registry import load_latest_version
from labloom.workspace import Workspace

# White cell count; lymphocyte and neutrophil percentages, then absolute counts; red cell count,
# hemoglobin, hematocrit and three red cell indices; platelet count, distribution width and
# plateletcrit.
MEASURES = tuple(
    "wbc lymp neutp lymn neutn rbc hgb hct mcv mch mchc plt pdw pct".split()
)
CELL_COUNTS = ("wbc", "rbc")
FEATURES = (*MEASURES, *row_statistic_names(CELL_COUNTS))

SAMPLE_KEY = ["sample_id"]
DIAGNOSIS_KEY = ["sample_id", "diagnosed_at"]
CASE_KEY = ["case_id"]

SENSITIVE_ATTRIBUTES = ["sex", "age_band"]
AUDITED_ATTRIBUTES = [*SENSITIVE_ATTRIBUTES, "payer", "lab_id"]
# Code 0 means no finding.
FINDING_CODES = (1, 2, 3, 4, 5, 6)

CLASSIFIER_NAME = "count_classifier"
SCREENING_MODEL_NAME = "finding_screen"

# A fixed load timestamp keeps job results reproducible.
LOAD_TIMESTAMP = datetime(2025, 6, 1, tzinfo=UTC)

_MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURES)
# Streaming sources require explicit schemas.
SCHEMAS = {
    "blood_counts": f"""
        sample_id bigint, patient_id bigint, lab_id bigint, received_at timestamp, drawn_on string,
        sex string, age_years double, ward string, analyzer string, panel string, tube_ml string,
        remark string, {_MEASURE_FIELDS}, id bigint
    """,
    "diagnoses": "sample_id bigint, diagnosis string, diagnosed_at timestamp",
    "scored_cases": f"""
        case_id bigint, lab_id bigint, sex string, age_band string, payer string, {_MEASURE_FIELDS},
        dataset_type string, true_code double, predicted_code double, probability array<double>,
        ferritin double, ferritin_estimate double, scored_at timestamp
    """,
}


def location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_path(spark, location(data_dir, name))


def register_table(workspace: Workspace, data_dir: str, name: str) -> str:
    """Register an external table in the workspace's catalog and return its qualified name."""
    workspace.spark.catalog.createTable(
        workspace.table(name), location(data_dir, name), "parquet"
    )
    return workspace.table(name)


def compute_batch_size(row_count: int) -> int:
    """Return a batch size of at least 5,000 ids that covers ``row_count`` within three batches."""
    return max(5_000, math.ceil(row_count / 3))


def read_samples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the sample key and ``columns``, deduplicated by sample key."""
    samples_df = read(spark, data_dir, "blood_counts").select(*SAMPLE_KEY, *columns)
    return samples_df.dropDuplicates(SAMPLE_KEY)


def read_labeled_examples(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the features, latest diagnosis and ``columns`` of each complete, labeled sample."""
    blood_counts_df = read(spark, data_dir, "blood_counts").select(
        *SAMPLE_KEY, *MEASURES, *columns
    )
    complete_df = drop_incomplete_rows(blood_counts_df, MEASURES)
    diagnoses_df = read(spark, data_dir, "diagnoses")
    examples_df = training_examples(
        complete_df, diagnoses_df, SAMPLE_KEY, "diagnosis", "diagnosed_at"
    )
    return add_row_statistics(examples_df, CELL_COUNTS)


def read_binary_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all scored cases with a binary ``label`` and ``prediction`` (1 means any finding)."""
    return read(spark, data_dir, "scored_cases").withColumns(
        {
            "label": is_positive("true_code", FINDING_CODES),
            "prediction": is_positive("predicted_code", FINDING_CODES),
        }
    )


def read_cases(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read a split's distinct cases with their measures, sensitive attributes and ``label``."""
    cases_df = read_binary_outcomes(spark, data_dir).filter(col(SPLIT_COLUMN) == split)
    return cases_df.select(
        *CASE_KEY, *MEASURES, *SENSITIVE_ATTRIBUTES, "label"
    ).distinct()


def load_classifier(spark: SparkSession, data_dir: str) -> LogisticModel:
    """Load the latest published diagnosis classifier."""
    return load_latest_version(
        read(spark, data_dir, "model_versions"), CLASSIFIER_NAME
    ).model


def load_screening_model(spark: SparkSession, data_dir: str) -> BoostedModel:
    """Load the latest published screening model, which predicts whether there is any finding."""
    versions_df = read(spark, data_dir, "model_versions")
    nodes_df = read(spark, data_dir, "tree_nodes")
    return load_latest_version(versions_df, SCREENING_MODEL_NAME, nodes_df).model
