"""Optional cleaning job for a feature table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from labloom.functions.dates import date_parts, utc_date
from labloom.functions.rowwise import row_sum
from labloom.operators.cleaning import clip_upper, split_at_threshold
from labloom.operators.encoding import encode_ordinal, recode_values
from labloom.sources.files import open_source
from labloom.sources.lineage import Lineage
from labloom.sources.tables import Table


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning steps, in the order they are applied. Each step is optional."""

    # Maps a timestamp column to the prefix of its date part columns.
    calendar: Mapping[str, str] = field(default_factory=dict)
    # Maps a column to its value replacements.
    spellings: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    # Maps a new column to the columns it sums.
    totals: Mapping[str, Sequence[str]] = field(default_factory=dict)
    # Maps a column to the threshold above which rows are dropped.
    limits: Mapping[str, float] = field(default_factory=dict)
    # Maps a column to the upper bound its values are clipped to.
    caps: Mapping[str, float] = field(default_factory=dict)
    # Columns to ordinal-encode.
    coded: Sequence[str] = ()
    # Output columns (all by default).
    keep: Sequence[str] | None = None


def apply_cleaning(df: DataFrame, keys: Sequence[str], spec: CleaningSpec) -> DataFrame:
    """Apply ``spec`` and deduplicate by key. Deduplication runs last, when rows are narrowest."""
    for name, prefix in spec.calendar.items():
        df = df.withColumns(date_parts(utc_date(name), prefix))
    df = recode_values(df, spec.spellings)
    df = df.withColumns(
        {name: row_sum(columns) for name, columns in spec.totals.items()}
    )
    for name, threshold in spec.limits.items():
        df, _ = split_at_threshold(df, name, threshold)
    df = clip_upper(df, spec.caps)
    if spec.coded:
        df = encode_ordinal(df, spec.coded)
    return df.select(*(spec.keep or df.columns)).dropDuplicates(list(keys))


def clean_features(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str],
    spec: CleaningSpec,
    *,
    lineage: Lineage | None = None,
) -> None:
    """Clean ``source`` and overwrite ``target`` with the result."""
    source_table = open_source(spark, source)
    target_table = Table(spark, target)
    target_table.replace(apply_cleaning(source_table.read(), keys, spec))
    lineage = lineage or Lineage.beside(target_table)
    lineage.record(target_table, "cleaned_features", keys, inputs=[source_table.name])
