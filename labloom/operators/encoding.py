"""Categorical encoding of string columns.

Lookup tables are DataFrames, so column cardinality is unbounded. Strings are compared exactly and
sorted by code point.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from labloom.functions.columns import quoted, text_sql
from labloom.operators.joins import lookup, find_broadcastable_values
from labloom.operators.ordering import ROW_NUMBER, add_running_aggregates
from labloom.operators.stacking import unpivot_columns
from labloom.workspace import checkpoint


def code_column(name: str) -> str:
    """Return the name of the encoded column for ``name``."""
    return f"{name}_code"


def fit_class_codes(df: DataFrame, label: str) -> DataFrame:
    """Build a label lookup table with ``class_name``, ``code`` and ``rows``.

    Codes start at 0 and follow descending frequency, with ties broken by name.
    """
    labels_df = df.select(col(label).cast("string").alias("class_name")).dropna()
    counts = checkpoint(labels_df.groupBy("class_name").agg(count("*").alias("rows")))
    ranked_df = add_running_aggregates(
        counts.withColumn("rarity", -col("rows")),
        {"rank": ROW_NUMBER},
        ["rarity", "class_name"],
    )
    return ranked_df.select(
        "class_name", (col("rank") - 1).cast("double").alias("code"), "rows"
    )


def apply_class_codes(
    df: DataFrame, label: str, classes_df: DataFrame, broadcast: bool | None = None
) -> DataFrame:
    """Add ``<label>_code``, which is null for null or unseen labels."""
    codes_df = classes_df.select(
        col("class_name").alias("_class"),
        col("code").alias(code_column(label)),
        col("rows").alias("_rows"),
    )
    keyed_df = df.withColumn("_class", col(label).cast("string"))
    return lookup(keyed_df, codes_df, ["_class"], "_rows", broadcast).drop("_class")


def encode_ordinal(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_code``, each value's zero-based index in the column's sorted distinct values.

    The columns must share a type. Nulls stay null. One scan finds the distinct values of all
    columns and a second encodes them. Rows are shuffled only for columns whose lookup table is too
    large to broadcast.
    """
    unpivot_exprs = [
        {"column_name": text_sql(name), "value": quoted(name)} for name in columns
    ]
    values_df = unpivot_columns(df, unpivot_exprs).filter("value IS NOT NULL")
    counts = checkpoint(
        values_df.groupBy("column_name", "value").agg(count("*").alias("_rows"))
    )
    broadcast_columns = find_broadcastable_values(counts, "column_name")
    ranked_df = add_running_aggregates(
        counts, {"rank": ROW_NUMBER}, ["value"], ["column_name"]
    )
    if len(broadcast_columns) < len(columns):
        ranked_df = checkpoint(ranked_df)
    encoded_df = df
    for name in columns:
        codes_df = ranked_df.filter(col("column_name") == name).select(
            col("value").alias(name),
            (col("rank") - 1).cast("int").alias(code_column(name)),
            "_rows",
        )
        encoded_df = lookup(
            encoded_df, codes_df, [name], "_rows", name in broadcast_columns
        )
    return encoded_df.select(*df.columns, *map(code_column, columns))


def recode_values(
    df: DataFrame, mappings: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Replace exact matches using each column's mapping, leaving other values unchanged."""
    for name, replacements in mappings.items():
        df = df.replace(dict(replacements), subset=[name])
    return df
