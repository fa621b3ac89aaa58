"""Helpers for operators implemented as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, transform

from labloom.functions.columns import quoted


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return col(quoted(name))


def or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``body`` to the result.

    Spark would otherwise re-evaluate an expression referenced in a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
