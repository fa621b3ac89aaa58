"""Serialize a computed value of any type for reuse as a literal in later queries.

Spark both writes and parses the JSON, so timestamps, decimals and NaN are never altered by
conversion to Python types.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, to_json
from pyspark.sql.types import DataType

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def serialize_value(value: Column) -> Column:
    """Serialize a struct or array to a JSON string."""
    return to_json(value, _LOSSLESS_JSON_OPTIONS)


def deserialize_value(serialized: str | None, data_type: DataType) -> Column:
    """Parse JSON produced by :func:`serialize_value`. Spark constant-folds the result."""
    return from_json(lit(serialized), data_type, _LOSSLESS_JSON_OPTIONS)
