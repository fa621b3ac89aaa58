"""Run all data integrity checks on a table and write the results to one report."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, to_json
from pyspark.sql.types import NumericType

from labloom.frames import create_dataframe
from labloom.functions.columns import quoted, text_sql
from labloom.operators import association, integrity
from labloom.operators.outliers import compute_outlier_probabilities
from labloom.operators.profiling import (
    categorical_columns,
    fractional_columns,
    profile,
    string_columns,
)
from labloom.operators.sampling import sample_fraction
from labloom.session import run_concurrently
from labloom.sources.files import Report, open_source, write_report
from labloom.workspace import checkpoint

_CHECK_RESULT_SCHEMA = (
    "check_name string, subject string, passed boolean, figures map<string, double>"
)


def check_integrity(
    spark: SparkSession,
    table: str,
    report_folder: str,
    *,
    keys: Sequence[str] | None = None,
    share: float | None = None,
    seed: int = 42,
    score_outliers: bool = False,
) -> Report:
    """Check a table and write the ``verdicts`` report section. Failed checks do not fail the job.

    If ``share`` is set (e.g. 0.8), only a seeded sample of that fraction is checked, sampled by
    ``keys`` or otherwise by whole rows. Categorical columns are always detected on the full table.
    ``score_outliers`` adds the ``outliers`` section and requires exactly one column in ``keys``.
    """
    if score_outliers and len(keys or []) != 1:
        raise ValueError("Scoring outliers needs a key of one column")
    source = open_source(spark, table)
    df = source.read()
    categorical = categorical_columns(df)
    if share is not None:
        df = _drawn(df, keys, share, seed)
    results_df = integrity_verdicts(df, categorical)
    sections = {
        "verdicts": results_df.select(lit(source.name).alias("table_name"), "*")
    }
    if score_outliers:
        numeric = [name for name in fractional_columns(df) if name not in categorical]
        sections["outliers"] = compute_outlier_probabilities(df, keys[0], numeric)
    return write_report(spark, report_folder, sections)


def integrity_verdicts(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Run all checks and return ``check_name``, ``subject``, ``passed`` and ``figures`` (metrics).

    A subject is a column, a pair of columns written "a|b", or "*" for whole rows. The checks run
    concurrently, and the result size depends only on the number of columns.
    """
    numeric = [name for name in fractional_columns(df) if name not in categorical]
    free_text = [name for name in string_columns(df) if name not in categorical]
    column = col("column_name")

    def check_associations() -> DataFrame:
        pairs_df = association.feature_associations(df, categorical, numeric)
        return _format_check_results(
            col("method"), concat_ws("|", "column_a", "column_b"), pairs_df
        )

    checks = [
        lambda: _run_column_checks(df),
        lambda: _format_check_results(
            "string_variants", column, _count_variant_sets(df)
        ),
        lambda: _format_check_results(
            "string_length", column, integrity.string_length(df, free_text)
        ),
        lambda: _format_check_results(
            "duplicate_rows", lit("*"), integrity.duplicate_rows(df)
        ),
        check_associations,
    ]
    results = run_concurrently(
        df.sparkSession, [lambda c=check: c().collect() for check in checks]
    )
    rows = [row.asDict() for check_rows in results for row in check_rows]
    return create_dataframe(df.sparkSession, rows, _CHECK_RESULT_SCHEMA)


def _drawn(
    df: DataFrame, keys: Sequence[str] | None, share: float, seed: int
) -> DataFrame:
    """Return a seeded sample. Without keys, sample by each row's JSON and checkpoint the result.

    Spark's JSON writer is stateful, so checks that are planned concurrently must not share it.
    """
    if keys:
        return sample_fraction(df, keys, share, seed)
    keyed_df = df.withColumn("_row", to_json(struct("*")))
    return checkpoint(sample_fraction(keyed_df, ["_row"], share, seed).drop("_row"))


def _run_column_checks(df: DataFrame) -> DataFrame:
    """Run the checks that need only per-column aggregates, sharing one profiling pass."""
    checks = [
        integrity.single_value(),
        integrity.mixed_nulls(),
        integrity.special_characters(),
        integrity.mixed_types(),
    ]
    profile_df = profile(df, None, *(check.figures for check in checks))
    metrics_df = df.sparkSession.createDataFrame(profile_df.toArrow())
    column = col("column_name")
    results = []
    for check in checks:
        check_metrics_df = metrics_df.filter(column.isin(check.columns_of(df)))
        results.append(
            _format_check_results(check.name, column, check.conclude(check_metrics_df))
        )
    return reduce(DataFrame.unionByName, results)


def _count_variant_sets(df: DataFrame) -> DataFrame:
    """Count the variant sets in each string column, including columns with none."""
    columns = string_columns(df)
    zero_counts = [{"column_name": name, "sets": 0} for name in columns]
    sets_df = create_dataframe(
        df.sparkSession, zero_counts, "column_name string, sets int"
    )
    if columns:
        sets_df = sets_df.union(
            integrity.string_variants(df, columns).select("column_name", lit(1))
        )
    counts_df = sets_df.groupBy("column_name").agg(F.sum("sets").alias("variant_sets"))
    return counts_df.withColumn("passed", col("variant_sets") == 0)


def _format_check_results(
    check_name: str | Column, subject: Column, result_df: DataFrame
) -> DataFrame:
    metrics = [
        field.name
        for field in result_df.schema
        if isinstance(field.dataType, NumericType)
    ]
    entries_sql = ", ".join(
        f"{text_sql(name)}, double({quoted(name)})" for name in metrics
    )
    return result_df.select(
        lit(check_name).alias("check_name"),
        subject.alias("subject"),
        "passed",
        expr(f"map({entries_sql})").alias("figures"),
    )
