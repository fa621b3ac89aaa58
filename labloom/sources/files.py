"""Reading data from file paths and writing Parquet reports."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StructType

from labloom.functions.columns import quoted
from labloom.session import run_concurrently
from labloom.sources.tables import Table
from labloom.workspace import generate_unique_name


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any ``columns`` missing from ``df``."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"Columns {missing_columns} are not among {df.columns}")


def scan_path(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    columns: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files in any format Spark supports, optionally selecting only ``columns``."""
    df = spark.read.load(path, format=file_format, **(options or {}))
    if columns is None:
        return df
    require_columns(df, columns)
    return df.select(*map(quoted, dict.fromkeys(columns)))


@dataclass(frozen=True)
class ParquetFiles:
    """A Parquet file source that a job can read in place of a catalog table."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return scan_path(self.spark, self.name)


def open_source(spark: SparkSession, source: str) -> Table | ParquetFiles:
    """Resolve ``source`` as a Parquet path if it contains a slash, otherwise as a table name."""
    return ParquetFiles(spark, source) if "/" in source else Table(spark, source)


def scan_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed Spark event logs under ``path`` as ``application`` and ``log_line``."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    application = regexp_replace(
        "_metadata.file_name", r"^events_\d+_|\.inprogress$", ""
    )
    return lines.select(
        application.alias("application"), col("value").alias("log_line")
    )


@dataclass(frozen=True)
class Report:
    """A saved report, with one directory of Parquet files per section."""

    spark: SparkSession
    location: str
    sections: Mapping[str, StructType]

    def read(self, section: str) -> DataFrame:
        return self.spark.read.schema(self.sections[section]).parquet(
            f"{self.location}/{section}"
        )


def write_report(
    spark: SparkSession, output_dir: str, sections: Mapping[str, DataFrame]
) -> Report:
    """Write each section as Parquet in a unique subdirectory, to avoid overwriting other runs."""
    path = f"{output_dir.rstrip('/')}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{generate_unique_name()}"
    writes = [
        partial(df.write.parquet, f"{path}/{name}") for name, df in sections.items()
    ]
    run_concurrently(spark, writes)
    return Report(spark, path, {name: df.schema for name, df in sections.items()})
