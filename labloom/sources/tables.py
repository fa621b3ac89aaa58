"""Catalog tables with atomic publishing.

Jobs write data to a new directory, then publish it with a single catalog statement that sets the
table or partition location. Readers never see partial writes, a failed run leaves the table
unchanged, and no data is ever deleted. Only schema changes are not atomic: the table is dropped and
recreated, so it briefly does not exist.
"""

import json
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from labloom.functions.columns import quoted, text_sql
from labloom.workspace import generate_unique_name

Partition = Mapping[str, int | str]


def table_name(schema: str, table: str, catalog: str | None = None) -> str:
    """Return ``[catalog.]schema.table``, omitting a catalog that is ``None``, blank or "none"."""
    if catalog is None or catalog.strip().lower() in ("", "none"):
        return f"{schema}.{table}"
    return f"{catalog}.{schema}.{table}"


class Table:
    """A reference to a table or view ``[[catalog.]schema.]table``, which may not exist yet."""

    def __init__(self, spark: SparkSession, name: str):
        parts = name.split(".")
        if len(parts) > 3 or not all(parts[-2:]):
            raise ValueError(f"{name!r} is not of the form [[catalog.]schema.]table")
        self.spark = spark
        self.name = (
            table_name(parts[1], parts[2], parts[0]) if len(parts) == 3 else name
        )
        *self._namespace, self._short_name = self.name.split(".")
        self.identifier = ".".join(map(quoted, self.name.split(".")))

    def sibling(self, short_name: str) -> "Table":
        """Return the table named ``short_name`` in the same database."""
        return Table(self.spark, ".".join([*self._namespace, short_name]))

    def companion(self, suffix: str) -> "Table":
        """Return the table named ``<table>_<suffix>`` in the same database."""
        return self.sibling(f"{self._short_name}_{suffix}")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up data published by other sessions."""
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def location(self) -> str | None:
        """Return the table's storage location, or ``None`` for a view."""
        return self._description().get("location")

    def version(self) -> str | None:
        """Return the table's directory name, which changes if and only if the table is replaced."""
        location = self.location()
        return location and location.rstrip("/").rpartition("/")[2]

    def partition_columns(self) -> list[str]:
        return self._description().get("partition_columns", [])

    def partitions(self) -> list[dict[str, str]]:
        """List the published partitions using only catalog metadata."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return [
            dict(
                map(unquote, field.split("=", 1)) for field in row.partition.split("/")
            )
            for row in partition_rows
        ]

    def has_partition(self, partition: Partition) -> bool:
        """Check whether a partition exists in the catalog without listing all partitions."""
        return bool(
            self.spark.sql(
                f"SHOW PARTITIONS {self.identifier} {_format_partition_clause(partition)}"
            ).take(1)
        )

    def note(self, key: str) -> str | None:
        """Return a table property set by :meth:`set_note`, or ``None`` if it is unset."""
        return self._description().get("table_properties", {}).get(key)

    def set_note(self, key: str, value: str) -> None:
        alter_clause = f"SET TBLPROPERTIES ({text_sql(key)} = {text_sql(value)})"
        self.spark.sql(f"ALTER TABLE {self.identifier} {alter_clause}")

    def define_view(self, query: str) -> None:
        """Create or redefine this view from a SQL query in a single statement."""
        self.spark.sql(
            f"{'ALTER' if self.exists() else 'CREATE'} VIEW {self.identifier} AS {query}"
        )

    def create_database(self) -> None:
        """Create the table's database if it does not exist."""
        if not self.spark.catalog.databaseExists(self._database()):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database()}")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` by column name in the catalog's format, creating the table if needed.

        Uses Spark's standard append mode, for tables shared with other tools.
        """
        self.create_database()
        df.write.saveAsTable(self.identifier, mode="append")

    def replace(self, df: DataFrame, version: str | None = None) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself.

        The table is external, so dropping it for a schema change does not delete any files.
        ``version`` is an optional new, unique name that other tables can use to refer to this data.
        """
        exists = self.exists()
        if exists and self._parquet_layout([]).get("type") != "EXTERNAL":
            raise ValueError(f"{self.name} exists and is not an external table")
        path = self._new_folder(version)
        df.write.parquet(path)
        if exists and self.read().dtypes == df.dtypes:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} SET LOCATION {text_sql(path)}"
            )
            return
        if exists:
            self.spark.sql(f"DROP TABLE {self.identifier}")
        self.spark.catalog.createTable(self.identifier, path, "parquet", df.schema)

    def prepare_partitioned(
        self, df: DataFrame, partition_types: Mapping[str, str]
    ) -> None:
        """Create the table, or validate ``df`` against its schema, ignoring column order.

        Spark refuses to create the table over existing files, so a lost catalog entry raises an
        error instead of silently restarting from an empty table.
        """
        if self.exists():
            self._parquet_layout(list(partition_types))
            existing_df = self.spark.table(self.identifier).drop(*partition_types)
            if schema_diff := set(existing_df.dtypes) ^ set(df.dtypes):
                raise ValueError(
                    f"The rows and {self.name} differ in {sorted(schema_diff)}"
                )
            return
        column_defs = [df.schema.toNullable().toDDL()]
        column_defs += [
            f"{quoted(name)} {data_type}" for name, data_type in partition_types.items()
        ]
        self.create_database()
        try:
            self.spark.sql(
                f"CREATE TABLE {self.identifier} ({', '.join(column_defs)}) USING parquet "
                f"PARTITIONED BY ({', '.join(map(quoted, partition_types))})"
            )
        except PySparkException:
            # A concurrent job may have created the table. Even IF NOT EXISTS can fail in this race.
            if not self.exists():
                raise

    def add_partition(
        self, df: DataFrame, partition: Partition, expected_rows: int | None = None
    ) -> None:
        """Publish ``df`` as a new partition.

        Fails if another writer published it first, or if ``expected_rows`` is set and does not
        match the number of rows written.
        """
        path = self._write_partition(df, partition)
        if expected_rows is not None:
            written_rows = self.spark.read.schema(df.schema).parquet(path).count()
            if written_rows != expected_rows:
                raise RuntimeError(
                    f"Wrote {written_rows} rows for {self.name} instead of {expected_rows}, so the "
                    "source has changed during the run. Nothing was published."
                )
        self._add(partition, path)

    def put_partition(self, df: DataFrame, partition: Partition) -> None:
        """Publish ``df`` as a partition, replacing the partition if it already exists."""
        path = self._write_partition(df, partition)
        if self.has_partition(partition):
            alter_clause = (
                f"{_format_partition_clause(partition)} SET LOCATION {text_sql(path)}"
            )
            self.spark.sql(f"ALTER TABLE {self.identifier} {alter_clause}")
        else:
            self._add(partition, path)

    def _description(self) -> dict:
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier} AS JSON"
        )
        return json.loads(metadata_df.collect()[0][0])

    def _database(self) -> str:
        return ".".join(
            map(quoted, self._namespace or [self.spark.catalog.currentDatabase()])
        )

    def _new_folder(self, name: str | None = None) -> str:
        self.create_database()
        root = self.spark.catalog.getDatabase(self._database()).locationUri.rstrip("/")
        return f"{root}/{self._short_name.lower()}/{name or generate_unique_name()}"

    def _parquet_layout(self, partition_columns: list[str]) -> dict:
        """Validate that the table is Parquet with ``partition_columns`` and return its metadata."""
        metadata = self._description()
        if metadata.get("provider", "").lower() != "parquet":
            raise ValueError(f"{self.name} exists and is not a Parquet table")
        if metadata.get("partition_columns", []) != partition_columns:
            raise ValueError(
                f"{self.name} exists and is not partitioned by {partition_columns}"
            )
        return metadata

    def _write_partition(self, df: DataFrame, partition: Partition) -> str:
        partition_types = {
            k: "STRING" if isinstance(v, str) else "BIGINT"
            for k, v in partition.items()
        }
        self.prepare_partitioned(df, partition_types)
        path = self._new_folder()
        df.write.parquet(path)
        return path

    def _add(self, partition: Partition, path: str) -> None:
        alter_clause = (
            f"ADD {_format_partition_clause(partition)} LOCATION {text_sql(path)}"
        )
        self.spark.sql(f"ALTER TABLE {self.identifier} {alter_clause}")


def _format_partition_clause(partition: Partition) -> str:
    partition_spec = ", ".join(
        f"{quoted(k)} = {text_sql(str(v))}" for k, v in partition.items()
    )
    return f"PARTITION ({partition_spec})"
