"""Column-level and row-level data integrity checks.

Each check returns its metrics and a ``passed`` flag. An undefined metric counts as a pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    collect_list,
    count,
    explode,
    expr,
    lower,
    regexp_replace,
    sort_array,
)
from pyspark.sql.types import DataType, NumericType, StringType

from labloom.frames import create_dataframe
from labloom.functions.columns import (
    double_sql,
    is_floating,
    quoted,
    text_sql,
    value_sql,
)
from labloom.operators.profiling import AggregateBuilder, profile, string_columns
from labloom.operators.quantiles import cumulative, histograms, quantile

# Strings treated as missing values after trimming and lowercasing.
NULL_MARKERS = ("", "null", "none", "nan", "n/a")

_LETTER_OR_NUMBER = r"[\p{L}\p{N}]"
_NEITHER_LETTER_NOR_NUMBER = r"[^\p{L}\p{N}]+"
_DECIMAL_NUMBER = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


@dataclass(frozen=True)
class ColumnCheck:
    """A check based only on single-column aggregates, so multiple checks can share a scan.

    ``figures`` builds the aggregates, and ``results`` holds SQL expressions over them.
    """

    name: str
    figures: AggregateBuilder = field(repr=False)
    results: tuple[str, ...]
    strings_only: bool = False

    def columns_of(self, df: DataFrame) -> list[str]:
        return string_columns(df) if self.strings_only else df.columns

    def conclude(self, profile_df: DataFrame) -> DataFrame:
        return profile_df.selectExpr("column_name", *self.results)

    def run(self, df: DataFrame) -> DataFrame:
        return self.conclude(profile(df, self.columns_of(df), self.figures))


def single_value() -> ColumnCheck:
    """Build a check that requires at least two distinct non-missing values per column."""

    def build_aggregates(name: str, data_type: DataType) -> dict[str, str]:
        value = value_sql(name, data_type)
        # Compare 64-bit hashes to keep the aggregates fixed-width and eligible for Spark codegen.
        comparable = f"if({value} IS NULL, NULL, xxhash64({value}))"
        comparable = value if isinstance(data_type, NumericType) else comparable
        return {
            "present_rows": f"count({value})",
            "varies": f"min({comparable}) != max({comparable})",
        }

    return ColumnCheck(
        "single_value", build_aggregates, ("present_rows", "varies IS TRUE AS passed")
    )


def mixed_nulls(null_markers: Sequence[str] = NULL_MARKERS) -> ColumnCheck:
    """Build a check that fails on mixed null representations: null, NaN or ``null_markers``."""

    def build_aggregates(name: str, data_type: DataType) -> dict[str, str]:
        value, marker_code = quoted(name), "NULL"
        if is_floating(data_type):
            marker_code = f"if(isnan({value}), 1, NULL)"
        elif isinstance(data_type, StringType):
            map_entries = ", ".join(
                f"{text_sql(marker)}, {i}" for i, marker in enumerate(null_markers, 1)
            )
            is_short = f"length(trim({value})) <= {max(map(len, null_markers))}"
            marker_code = (
                f"if({is_short}, map({map_entries})[lower(trim({value}))], NULL)"
            )
        null_code = f"if({value} IS NULL, 0, {marker_code})"
        return {
            "spellings": f"coalesce(bit_count(bit_or(shiftleft(1L, {null_code}))), 0)",
            "missing_rows": f"count({null_code})",
        }

    results = ("spellings", "missing_rows", "spellings <= 1 AS passed")
    return ColumnCheck("mixed_nulls", build_aggregates, results)


def special_characters(max_share: float = 0.001) -> ColumnCheck:
    """Build a check that limits the share of non-empty strings with no alphanumeric characters."""

    def build_aggregates(name: str, data_type: DataType) -> dict[str, str]:
        text = _text_or_null(name, data_type)
        has_alphanumeric = f"{text} RLIKE {text_sql(_LETTER_OR_NUMBER)}"
        return {
            "filled_rows": f"count_if({text} != '')",
            "special_rows": f"count_if({text} != '' AND NOT {has_alphanumeric})",
        }

    share = "try_divide(special_rows, filled_rows)"
    results = (
        "filled_rows AS text_rows",
        "special_rows",
        f"{share} AS share",
        f"({share} > {double_sql(max_share)}) IS NOT TRUE AS passed",
    )
    return ColumnCheck(
        "special_characters", build_aggregates, results, strings_only=True
    )


def mixed_types(failure_range: tuple[float, float] = (0.01, 0.1)) -> ColumnCheck:
    """Build a check for string columns that mix numeric and non-numeric values.

    A column fails if the minority type's share is within ``failure_range``. A lower share is
    treated as noise, and a higher one as intentional.
    """

    def build_aggregates(name: str, data_type: DataType) -> dict[str, str]:
        text = _text_or_null(name, data_type)
        return {
            "written_rows": f"count({text})",
            "number_rows": f"count_if({text} RLIKE {text_sql(_DECIMAL_NUMBER)})",
        }

    share = "try_divide(least(number_rows, written_rows - number_rows), written_rows)"
    low, high = map(double_sql, failure_range)
    results = (
        "number_rows",
        "written_rows - number_rows AS text_rows",
        f"{share} AS rare_share",
        f"({share} BETWEEN {low} AND {high}) IS NOT TRUE AS passed",
    )
    return ColumnCheck("mixed_types", build_aggregates, results, strings_only=True)


def _text_or_null(name: str, data_type: DataType) -> str:
    return quoted(name) if isinstance(data_type, StringType) else "string(NULL)"


def string_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find distinct values that match after lowercasing and removing non-alphanumeric characters.

    Returns one row per set of variants, with ``base_form``, sorted ``variants`` and ``row_count``.
    A column with any variants fails. Values are counted first, so each is normalised only once.
    """
    unpivoted_df = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "value"
    ).dropna()
    value_counts_df = unpivoted_df.groupBy("column_name", "value").count()
    base_form = regexp_replace(lower("value"), _NEITHER_LETTER_NOR_NUMBER, "")
    # Use a generator: a filter would be pushed below the aggregation and run on every input row.
    non_empty_base_form = explode(array_remove(array(base_form), ""))
    variants_df = (
        value_counts_df.withColumn("base_form", non_empty_base_form)
        .groupBy("column_name", "base_form")
        .agg(
            sort_array(collect_list("value")).alias("variants"),
            F.sum("count").alias("row_count"),
            count("*").alias("spellings"),
        )
    )
    return variants_df.filter("spellings > 1").drop("spellings")


def string_length(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = 4.0
) -> DataFrame:
    """Fail columns with a string length more than ``iqr_multiplier`` IQRs below Q1 or above Q3."""
    schema = (
        "column_name string, q1 double, q3 double, outlier_rows bigint, share double"
    )
    if not columns:
        return create_dataframe(df.sparkSession, [], f"{schema}, passed boolean")
    lengths_df = df.selectExpr(
        *(f"length({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    histogram_df = cumulative(histograms(lengths_df, columns))
    quartiles_df = histogram_df.groupBy("column_name").agg(
        quantile(0.25).alias("q1"), quantile(0.75).alias("q3")
    )
    margin = f"{double_sql(iqr_multiplier)} * (q3 - q1)"
    is_outlier = f"value < q1 - {margin} OR value > q3 + {margin}"
    counts_df = (
        histogram_df.join(broadcast(quartiles_df), "column_name")
        .groupBy("column_name", "q1", "q3")
        .agg(
            expr(f"sum(`rows`) FILTER (WHERE {is_outlier}) AS far"),
            F.sum("rows").alias("texts"),
        )
    )
    column_rows = [{"column_name": name} for name in columns]
    return (
        create_dataframe(df.sparkSession, column_rows, "column_name string")
        .join(broadcast(counts_df), "column_name", "left")
        .selectExpr(
            "column_name",
            "q1",
            "q3",
            "coalesce(far, 0) AS outlier_rows",
            "coalesce(far, 0) / texts AS share",
            "far IS NULL AS passed",
        )
    )


def duplicate_rows(
    df: DataFrame, columns: Sequence[str] | None = None, max_share: float = 0.05
) -> DataFrame:
    """Return a one-row summary of the duplicate rate over ``columns`` (default: all columns)."""
    key_exprs = [
        expr(value_sql(name, df.schema[name].dataType)).alias(f"value_{position}")
        for position, name in enumerate(columns or df.columns)
    ]
    counts_df = (
        df.groupBy(*key_exprs)
        .count()
        .selectExpr("coalesce(sum(count), 0) AS row_count", "count(*) AS distinct_rows")
    )
    share = "try_divide(row_count - distinct_rows, row_count)"
    return counts_df.selectExpr(
        "*",
        f"{share} AS share",
        f"({share} > {double_sql(max_share)}) IS NOT TRUE AS passed",
    )
