"""Row-wise statistics across columns. Missing values (null or NaN) are skipped."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from labloom.functions.columns import number_sql, quoted, sum_sql


def _count_sql(names: Sequence[str]) -> str:
    return sum_sql([f"int({number_sql(name)} IS NOT NULL)" for name in names])


def _total_sql(names: Sequence[str]) -> str:
    return sum_sql([f"coalesce({number_sql(name)}, 0D)" for name in names])


def _mean_sql(names: Sequence[str]) -> str:
    return f"try_divide({_total_sql(names)}, {_count_sql(names)})"


def row_present(names: Sequence[str]) -> Column:
    """Count the non-missing values across the given columns."""
    return expr(_count_sql(names))


def row_sum(names: Sequence[str]) -> Column:
    """Return the row-wise sum, or 0 if all values are missing."""
    return expr(_total_sql(names))


def row_mean(names: Sequence[str]) -> Column:
    """Return the row-wise mean, or null if all values are missing."""
    return expr(_mean_sql(names))


def row_stddev(names: Sequence[str], mean_column: str | None = None) -> Column:
    """Return the row-wise sample standard deviation, or null with fewer than two values.

    Pass a precomputed :func:`row_mean` as ``mean_column`` to shorten the expression for wide rows.
    """
    mean = quoted(mean_column) if mean_column else _mean_sql(names)
    sum_squares = sum_sql(
        [f"coalesce(pow({number_sql(name)} - {mean}, 2), 0D)" for name in names]
    )
    return expr(
        f"sqrt(try_divide({sum_squares}, greatest({_count_sql(names)} - 1, 0)))"
    )
