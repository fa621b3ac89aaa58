"""Helpers for SQL identifiers, literals and missing values.

A number is *missing* when it is null or NaN. Spark sorts NaN above every number and propagates it
through sums, so values pass through :func:`number` before they are compared or aggregated.

Expressions over many columns are built as SQL strings (the ``*_sql`` helpers), which takes one
JVM call instead of one call per operator.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

ZERO_TOLERANCE = 1e-9


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(value: str) -> str:
    """Format ``value`` as a SQL string literal, escaped to prevent variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def double_sql(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def sum_sql(terms: Sequence[str]) -> str:
    """Return SQL that sums ``terms`` as a balanced tree, to limit expression depth."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({sum_sql(terms[:middle])} + {sum_sql(terms[middle:])})"


def linear_sql(
    weights: Iterable[float], terms: Iterable[str], intercept: float = 0.0
) -> str:
    """Return SQL for ``intercept`` plus the weighted sum of ``terms``."""
    products = [
        f"{double_sql(w)} * {term}" for w, term in zip(weights, terms, strict=True)
    ]
    return sum_sql([double_sql(intercept), *products])


def struct_sql(fields: Mapping[str, str]) -> str:
    """Return SQL for a struct of named expressions."""
    return (
        "named_struct("
        + ", ".join(f"{text_sql(k)}, {v}" for k, v in fields.items())
        + ")"
    )


def explode_rows_sql(rows: Iterable[Mapping[str, str]]) -> str:
    """Return SQL that explodes each input row into ``rows``, given as named SQL expressions."""
    return "inline(array(" + ", ".join(struct_sql(row) for row in rows) + "))"


def is_floating(data_type: DataType) -> bool:
    """Return whether this is a floating-point type, whose values can be NaN."""
    return isinstance(data_type, DoubleType | FloatType)


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def number(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return expr(number_sql(name))


def value_sql(name: str, data_type: DataType) -> str:
    """Return SQL that normalizes any column for comparison: NaN to null, nested types to JSON."""
    if is_floating(data_type):
        return f"({number_sql(name)} + 0D)"
    is_nested = isinstance(data_type, ArrayType | MapType | StructType)
    return f"to_json({quoted(name)})" if is_nested else quoted(name)


def all_present(names: Sequence[str]) -> Column:
    """Return a predicate that is true when none of these numeric columns is null or NaN."""
    return expr(
        " AND ".join(f"{number_sql(name)} IS NOT NULL" for name in names) or "true"
    )


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with 0, since they may be floating-point cancellation error."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
