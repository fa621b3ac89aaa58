"""Predefined queries on a laboratory network's tables: blood counts, diagnoses and model records.

Each query takes a SparkSession and a directory of ``<name>.parquet`` tables. Queries that write
output use a new :class:`labloom.workspace.Workspace`. Each module has a ``*_sql`` counterpart with
equivalent DuckDB SQL, and the tests compare their results.
"""
