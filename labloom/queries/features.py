"""Queries that derive, clean and prepare features and labels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labloom.functions import dates, rowwise
from labloom.operators import cleaning, encoding, quantiles
from labloom.plans import clean, prepare
from labloom.plans.ingest import ingest_rows
from labloom.queries import lab
from labloom.sources.files import write_report
from labloom.sources.tables import Table
from labloom.workspace import Workspace

SEX_SPELLINGS = {"f": "F", "Female": "F", "m": "M", "Male": "M"}
WARD_SPELLINGS = {"outpatient": "Outpatient", "Out-patient": "Outpatient"}
# Readings above these limits are caused by unit-of-measure errors.
PLAUSIBLE_MAXIMA = {"wbc": 50.0, "hgb": 25.0, "plt": 1000.0}
TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)

CLEANING_SPEC = clean.CleaningSpec(
    calendar={"received_at": "received"},
    spellings={"sex": SEX_SPELLINGS},
    totals={"white_total": ("lymn", "neutn")},
    limits={"hgb": PLAUSIBLE_MAXIMA["hgb"]},
    caps={name: PLAUSIBLE_MAXIMA[name] for name in ("wbc", "plt")},
    coded=("sex", "ward"),
    keep=(
        *lab.SAMPLE_KEY,
        *("received_year", "received_month", "received_week"),
        *("white_total", "wbc", "hgb", "plt", "sex_code", "ward_code"),
    ),
)


def _read_blood_counts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return lab.read(spark, data_dir, "blood_counts").select(*lab.SAMPLE_KEY, *columns)


def parse_date_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each blood draw date from any of the supported source formats."""
    counts_df = _read_blood_counts(spark, data_dir, "drawn_on")
    return counts_df.withColumn("drawn_date", dates.parse_date(col("drawn_on")))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar features from the UTC date of ``received_at``."""
    parts = dates.date_parts(dates.utc_date("received_at"), "received")
    return (
        _read_blood_counts(spark, data_dir, "received_at")
        .withColumns(parts)
        .drop("received_at")
    )


def row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-wise count, sum, mean and standard deviation of the measures."""
    base_stats = {
        "present": rowwise.row_present(lab.MEASURES),
        "row_sum": rowwise.row_sum(lab.MEASURES),
        "row_mean": rowwise.row_mean(lab.MEASURES),
    }
    return (
        _read_blood_counts(spark, data_dir, *lab.MEASURES)
        .withColumns(base_stats)
        .withColumn(
            "row_stddev", rowwise.row_stddev(lab.MEASURES, mean_column="row_mean")
        )
        .drop(*lab.MEASURES)
    )


def row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-wise mean of the white and red cell counts."""
    mean = rowwise.row_mean(lab.CELL_COUNTS).alias("mean_wbc_rbc")
    return lab.read(spark, data_dir, "blood_counts").select(*lab.SAMPLE_KEY, mean)


def row_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-wise sample standard deviation of the white and red cell counts."""
    stddev = rowwise.row_stddev(lab.CELL_COUNTS).alias("std_wbc_rbc")
    return lab.read(spark, data_dir, "blood_counts").select(*lab.SAMPLE_KEY, stddev)


def row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-wise sum of the lymphocyte and neutrophil counts."""
    total = rowwise.row_sum(CLEANING_SPEC.totals["white_total"]).alias("white_total")
    return lab.read(spark, data_dir, "blood_counts").select(*lab.SAMPLE_KEY, total)


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map known spelling variants of sex and ward to canonical values."""
    mappings = {"sex": SEX_SPELLINGS, "ward": WARD_SPELLINGS}
    return encoding.recode_values(
        _read_blood_counts(spark, data_dir, *mappings), mappings
    )


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out rows with implausibly high hemoglobin and write them to a report for review."""
    counts_df = _read_blood_counts(spark, data_dir, "lab_id", "hgb")
    valid_df, rejected_df = cleaning.split_at_threshold(
        counts_df, "hgb", PLAUSIBLE_MAXIMA["hgb"]
    )
    write_report(
        spark, Workspace.create(spark, "threshold").root, {"above_limit": rejected_df}
    )
    return valid_df


def top_n_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest readings per measure, to help choose clipping thresholds."""
    counts_df = lab.read(spark, data_dir, "blood_counts")
    return cleaning.top_n_values(counts_df, lab.MEASURES, lab.SAMPLE_KEY)


def clip_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip readings to their plausible maxima and count the clipped values in each row."""
    counts_df = _read_blood_counts(spark, data_dir, *PLAUSIBLE_MAXIMA)
    return cleaning.clip_upper(counts_df, PLAUSIBLE_MAXIMA, count_as="clipped")


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode sex, ward and analyzer in sorted value order."""
    columns = ["sex", "ward", "analyzer"]
    return encoding.encode_ordinal(
        _read_blood_counts(spark, data_dir, *columns), columns
    ).drop(*columns)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a class code to each diagnosis, with 0 for the most frequent class."""
    diagnoses_df = lab.read(spark, data_dir, "diagnoses")
    class_codes = encoding.fit_class_codes(diagnoses_df, "diagnosis")
    return encoding.apply_class_codes(diagnoses_df, "diagnosis", class_codes)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with their means over the training period."""
    counts_df = lab.read(spark, data_dir, "blood_counts").select(
        *lab.SAMPLE_KEY,
        (col("received_at") < TRAINING_CUTOFF).alias("is_train"),
        *lab.MEASURES,
        (len(lab.MEASURES) - rowwise.row_present(lab.MEASURES)).alias("gaps"),
    )
    return cleaning.impute_mean(counts_df.filter("is_train"), counts_df, lab.MEASURES)


def _binarize_ferritin(
    cases_df: DataFrame, suffix: str, rank_error: float
) -> DataFrame:
    thresholds = quantiles.medians(
        cases_df, ["ferritin", "ferritin_estimate"], rank_error
    )
    label, prediction = (
        quantiles.at_least(name, value) for name, value in thresholds.items()
    )
    return cases_df.select(
        *lab.CASE_KEY,
        label.alias("label"),
        prediction.alias("prediction"),
        lit(thresholds["ferritin"]).cast("double").alias(f"target_{suffix}"),
        lit(thresholds["ferritin_estimate"]).cast("double").alias(f"estimate_{suffix}"),
    )


def binarize_at_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize ferritin and its estimate at their respective exact medians."""
    return _binarize_ferritin(
        lab.read(spark, data_dir, "scored_cases"), "median", rank_error=0
    )


def binarize_at_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`binarize_at_median`, but deduplicate by case key and use approximate medians."""
    cases_df = lab.read(spark, data_dir, "scored_cases").dropDuplicates(lab.CASE_KEY)
    return _binarize_ferritin(cases_df, "cut", rank_error=0.0001)


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the blood counts and return the resulting feature table."""
    workspace = Workspace.create(spark, "clean")
    source = lab.register_table(workspace, data_dir, "blood_counts")
    target = workspace.table("cleaned")
    clean.clean_features(spark, source, target, lab.SAMPLE_KEY, CLEANING_SPEC)
    return spark.table(target)


def ingested(
    workspace: Workspace, data_dir: str, name: str, keys: list[str]
) -> tuple[str, int]:
    """Ingest a raw table into the workspace and return the new table's name and row count."""
    table = Table(workspace.spark, workspace.table(f"ingested_{name}"))
    raw_df = lab.read(workspace.spark, data_dir, name)
    return table.name, ingest_rows(raw_df, table, keys, lab.LOAD_TIMESTAMP)


def prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training feature table after an initial run and a rerun that overwrites it."""
    workspace = Workspace.create(spark, "prepare")
    source, _ = ingested(workspace, data_dir, "blood_counts", lab.SAMPLE_KEY)
    target = workspace.table("features")
    for _ in range(2):
        prepare.prepare_features(
            spark, source, target, lab.SAMPLE_KEY, lab.CELL_COUNTS, lab.LOAD_TIMESTAMP
        )
    return spark.table(target).select(
        *lab.SAMPLE_KEY, "id", *lab.FEATURES, "load_ms", "load_date"
    )


def prepared_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training label table after an initial run and a rerun that overwrites it."""
    workspace = Workspace.create(spark, "prepare")
    source, _ = ingested(workspace, data_dir, "diagnoses", lab.DIAGNOSIS_KEY)
    target = workspace.table("labels")
    for _ in range(2):
        prepare.prepare_labels(
            spark, source, target, lab.DIAGNOSIS_KEY, "diagnosis", lab.LOAD_TIMESTAMP
        )
    return spark.table(target)


def prepared_label_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving label table, encoded in batches with one persisted class mapping."""
    workspace = Workspace.create(spark, "prepare")
    source, row_count = ingested(workspace, data_dir, "diagnoses", lab.DIAGNOSIS_KEY)
    target = workspace.table("labels")
    batch_options = {
        "batch_size": lab.compute_batch_size(row_count),
        "max_batches": None,
    }
    prepare.prepare_labels(
        spark,
        source,
        target,
        lab.DIAGNOSIS_KEY,
        "diagnosis",
        lab.LOAD_TIMESTAMP,
        **batch_options,
    )
    return spark.table(target).select(
        *lab.DIAGNOSIS_KEY,
        "id",
        "batch_start",
        "diagnosis_code",
        "load_ms",
        "load_date",
    )
