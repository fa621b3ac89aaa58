"""Column profiling and categorical column detection based on cardinality ratio."""

from collections.abc import Callable, Mapping, Sequence
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, inline
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from labloom.frames import create_dataframe
from labloom.functions.columns import (
    is_floating,
    number_sql,
    quoted,
    struct_sql,
    text_sql,
    value_sql,
)
from labloom.operators.stacking import map_column_batches, unpivot_columns

# Maps a column's name and type to named SQL aggregates.
AggregateBuilder = Callable[[str, DataType], Mapping[str, str]]

# 2 ** 14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def fractional_columns(df: DataFrame) -> list[str]:
    """Return the names of the float, double and decimal columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]


def profile(
    df: DataFrame, columns: Sequence[str] | None, *builders: AggregateBuilder
) -> DataFrame:
    """Return one row per column with ``column_name`` and its metrics, scanning each column once."""
    columns = df.columns if columns is None else columns
    if not columns:
        return profile(df.selectExpr("'' AS nothing"), ["nothing"], *builders).limit(0)

    def profile_batch(names: Sequence[str]) -> DataFrame:
        structs = []
        for name in names:
            fields = {"column_name": text_sql(name)}
            for builder in builders:
                fields |= builder(name, df.schema[name].dataType)
            structs.append(struct_sql(fields))
        return df.selectExpr(f"array({', '.join(structs)}) AS columns").select(
            inline("columns")
        )

    return map_column_batches(columns, profile_batch)


def detect_categorical(df: DataFrame, percent: float = 5) -> DataFrame:
    """Detect categorical columns using exact distinct counts.

    Returns ``row_count``, ``distinct_values``, ``eligible`` and ``is_categorical`` per column.
    Missing values count as one distinct value. Timestamps and columns with non-integer numbers are
    not eligible. An eligible column is categorical if its distinct count is at most ``percent``
    per cent of the row count.
    """
    projections = [
        {"position": str(position), **_typed_slots(field.name, field.dataType)}
        for position, field in enumerate(df.schema)
    ]
    value_counts_df = (
        unpivot_columns(df, projections)
        .groupBy("position", "whole", "number", "text")
        .count()
    )
    stats_df = value_counts_df.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_values"),
        expr("bool_or(number != rint(number))").alias("has_fraction"),
    )
    columns_df = create_dataframe(
        df.sparkSession,
        [
            {
                "position": position,
                "column_name": field.name,
                "is_time": _is_time(field.dataType),
            }
            for position, field in enumerate(df.schema)
        ],
        "position int, column_name string, is_time boolean",
    )
    profile_df = columns_df.join(broadcast(stats_df), "position", "left").selectExpr(
        "column_name",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(distinct_values, 0) AS distinct_values",
        "NOT is_time AND has_fraction IS NOT TRUE AS eligible",
    )
    return _add_categorical_flag(profile_df, "distinct_values", percent)


def detect_categorical_approx(df: DataFrame, percent: float = 5) -> DataFrame:
    """Approximate :func:`detect_categorical` without shuffling the values.

    Returns a HyperLogLog ``distinct_estimate`` in place of the exact distinct count.
    """

    def build_aggregates(name: str, data_type: DataType) -> dict[str, str]:
        value = value_sql(name, data_type)
        sketch = f"hll_sketch_agg(xxhash64({value}), {_SKETCH_BITS})"
        eligible = str(not _is_time(data_type))
        if isinstance(data_type, FractionalType):
            eligible = f"bool_or({value} != rint({value})) IS NOT TRUE"
        return {
            "row_count": "count(*)",
            "distinct_estimate": f"hll_sketch_estimate({sketch})",
            "eligible": eligible,
        }

    return _add_categorical_flag(
        profile(df, None, build_aggregates), "distinct_estimate", percent
    )


def categorical_columns(df: DataFrame, percent: float = 5) -> list[str]:
    """Return the names of the columns flagged by :func:`detect_categorical`, in schema order."""
    # One non-integer value excludes a column, and finding one is far cheaper than a distinct count.
    excluded = _columns_with_a_fraction(df)
    non_timestamp_columns = (
        field.name for field in df.schema if not _is_time(field.dataType)
    )
    candidates = [name for name in non_timestamp_columns if name not in excluded]
    if not candidates:
        return []
    results = detect_categorical(df.select(*map(quoted, candidates)), percent).collect()
    categorical = {row.column_name for row in results if row.is_categorical}
    return [name for name in candidates if name in categorical]


def _columns_with_a_fraction(df: DataFrame) -> set[str]:
    names = fractional_columns(df)
    has_fraction_exprs = [
        "bool_or({0} != rint({0}))".format(number_sql(name)) for name in names
    ]
    return (
        set(compress(names, df.selectExpr(*has_fraction_exprs).first()))
        if names
        else set()
    )


def _is_time(data_type: DataType) -> bool:
    return isinstance(data_type, TimestampType | TimestampNTZType)


def _typed_slots(name: str, data_type: DataType) -> dict[str, str]:
    """Map a column to typed SQL fields, so unpivoting need not cast every value to a string."""
    fields = {"whole": "bigint(NULL)", "number": "double(NULL)", "text": "string(NULL)"}
    if isinstance(data_type, IntegralType):
        fields["whole"] = f"bigint({quoted(name)})"
    elif isinstance(data_type, TimestampType):
        fields["whole"] = f"unix_micros({quoted(name)})"
    elif not is_floating(data_type):
        fields["text"] = f"string({value_sql(name, data_type)})"
    if isinstance(data_type, FractionalType):
        fields["number"] = number_sql(name)
    return fields


def _add_categorical_flag(
    profile_df: DataFrame, distinct_column: str, percent: float
) -> DataFrame:
    is_low_cardinality = 100 * col(distinct_column) <= percent * col("row_count")
    return profile_df.withColumn("is_categorical", col("eligible") & is_low_cardinality)
