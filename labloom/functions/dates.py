"""Date parsing and date part extraction, always in UTC regardless of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    quarter,
    trunc,
    try_to_date,
    unix_seconds,
    when,
    year,
)

# Date formats used by upstream sources, in order of precedence.
DATE_FORMATS = (
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "MM/dd/yyyy",
    "yyyy-MM-dd",
    "M/d/yyyy",
    "M/dd/yyyy",
    "MM/dd/yy",
    "MM.dd.yyyy",
    "dd.MM.yyyy",
    "yyyy-dd-MM",
)

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MM": "(?:0[1-9]|1[0-2])",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": "[0-3][0-9]",
    "d": "[0-3]?[0-9]",
}
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse ``text`` with the first format that matches the whole string and gives a valid date.

    Return null if none does. Input is not trimmed, and two-digit years map to 2000-2099. Each
    format is checked with a regex first, because a failed parse throws a costly JVM exception.
    """
    return coalesce(
        *(when(text.rlike(_format_to_regex(f)), try_to_date(text, f)) for f in formats)
    )


def _format_to_regex(date_format: str) -> str:
    parts = re.findall(r"[A-Za-z]+|[^A-Za-z]+", date_format)
    unsupported = [
        part for part in parts if part.isalpha() and part not in _FIELD_PATTERNS
    ]
    if unsupported:
        raise ValueError(
            f"Date format {date_format!r} has unsupported fields {unsupported}"
        )
    return (
        r"\A"
        + "".join(_FIELD_PATTERNS.get(part, re.escape(part)) for part in parts)
        + r"\z"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def date_parts(date_col: Column, prefix: str) -> dict[str, Column]:
    """Extract the year, quarter, month and week of a date, named ``<prefix>_year`` and so on.

    The week is the week of the month: the day of the month divided by 7, rounded down (0 to 4).
    """
    return {
        f"{prefix}_year": year(date_col),
        f"{prefix}_quarter": quarter(date_col),
        f"{prefix}_month": month(date_col),
        f"{prefix}_week": floor(dayofmonth(date_col) / 7).cast("int"),
    }
