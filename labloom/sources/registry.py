"""A registry of named, versioned models, stored in tables that any Spark job can read.

Each version is a row in the versions table. Boosted models also store their trees in a nodes table.
"""

import json
import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labloom.frames import collect_bounded, create_dataframe
from labloom.models.logistic import LogisticModel
from labloom.models.trees import BoostedModel, Node
from labloom.sources.files import write_report
from labloom.sources.tables import Table

Model = LogisticModel | BoostedModel
# Each kind declares its fields in this order: trees, a table, then scalar settings.
_MITIGATED_KINDS = {}

MAX_VERSIONS = 10_000
MAX_NODES = 5_000_000

VERSION_SCHEMA = """
    version_id bigint, model_name string, version_no int, kind string, created_at timestamp,
    feature_names array<string>, classes array<string>,
    intercepts array<double>, weights array<array<double>>,
    run_id string, metrics map<string, double>, input_tables array<string>, details string
"""
NODE_SCHEMA = """
    node_id bigint, version_id bigint, tree_no int, is_root boolean, node_kind string,
    feature string, threshold double, category string,
    left_id bigint, right_id bigint, leaf_value double
"""


@dataclass(frozen=True)
class ModelVersion:
    name: str
    number: int
    model: Model


@dataclass(frozen=True)
class Provenance:
    """Metadata about the run that produced a model. ``details`` is stored as JSON."""

    run_id: str | None = None
    metrics: Mapping[str, float] = field(default_factory=dict)
    input_tables: Sequence[str] = ()
    details: Mapping[str, Any] = field(default_factory=dict)


def load_latest_version(
    versions: DataFrame, name: str, nodes: DataFrame | None = None
) -> ModelVersion:
    """Load the latest version of the model with this exact name. Boosted models need ``nodes``."""
    row = versions.where(col("model_name") == name).orderBy(desc("version_no")).first()
    if row is None:
        raise LookupError(f"No model is called {name!r}")
    return _load_version(row, nodes)


def load_latest_versions(
    versions: DataFrame, nodes: DataFrame | None = None
) -> list[ModelVersion]:
    """Load the latest version of each model."""
    latest_expr = max_by(struct("*"), "version_no").alias("latest")
    latest_df = versions.groupBy("model_name").agg(latest_expr).select("latest.*")
    return [
        _load_version(row, nodes)
        for row in collect_bounded(latest_df, MAX_VERSIONS, "models")
    ]


def load_all_versions(
    versions: DataFrame, name: str, nodes: DataFrame | None = None
) -> list[ModelVersion]:
    """Load all versions of the model with this exact name, oldest first."""
    rows = collect_bounded(
        versions.where(col("model_name") == name), MAX_VERSIONS, "versions"
    )
    return [
        _load_version(row, nodes)
        for row in sorted(rows, key=lambda row: row.version_no)
    ]


class ModelRegistry:
    """A catalog-backed model registry. The nodes table defaults to ``<versions_table>_nodes``."""

    def __init__(
        self, spark: SparkSession, versions_table: str, nodes_table: str | None = None
    ):
        self.spark = spark
        self.versions = Table(spark, versions_table)
        self.nodes = (
            Table(spark, nodes_table)
            if nodes_table
            else self.versions.companion("nodes")
        )

    def latest(self, name: str) -> ModelVersion:
        return load_latest_version(self.versions.read(), name, self._node_rows())

    def import_versions(
        self, versions: DataFrame, nodes: DataFrame | None = None
    ) -> None:
        """Initialize an empty registry by copying another registry's tables."""
        if self._next_publication() > 0:
            raise ValueError(f"{self.versions.name} already holds versions")
        if nodes is not None:
            self.nodes.put_partition(
                nodes.to(StructType.fromDDL(NODE_SCHEMA)), {"upload": 0}
            )
        conformed_df = versions.to(StructType.fromDDL(VERSION_SCHEMA))
        self.versions.add_partition(conformed_df, {"publication": 0})

    def publish(
        self, name: str, model: Model, provenance: Provenance = Provenance()
    ) -> ModelVersion:
        """Publish the next version of ``name``, or return the one this run already published.

        The version row is committed last and atomically, so readers never see a partial version.
        If two publishers race, one fails and can retry.
        """
        if not isinstance(model, Model):
            raise ValueError(
                "The registry holds no corrections; serve this model from its run"
            )
        publication_id = self._next_publication()
        last_version_no = None
        if publication_id > 0:
            existing_df = self.versions.read().where(col("model_name") == name)
            is_same_run = col("run_id") == provenance.run_id
            last_version_no, already_published = existing_df.agg(
                F.max("version_no"), bool_or(is_same_run)
            ).first()
            if already_published:
                return load_latest_version(
                    existing_df.where(is_same_run), name, self._node_rows()
                )
        version = ModelVersion(name, (last_version_no or 0) + 1, model)
        # Use a random id so this version does not pick up nodes orphaned by a crash or lost race.
        version_id = secrets.randbits(63)
        if isinstance(model, BoostedModel):
            existing_nodes = self._node_rows()
            max_node_id = (
                None
                if existing_nodes is None
                else existing_nodes.agg(F.max("node_id")).first()[0]
            )
            nodes_df = _build_nodes_df(
                self.spark, model, version_id, first_id=(max_node_id or 0) + 1
            )
            self.nodes.add_partition(nodes_df, {"upload": version_id})
        version_df = _build_version_df(self.spark, version, version_id, provenance)
        self.versions.add_partition(version_df, {"publication": publication_id})
        return version

    def _node_rows(self) -> DataFrame | None:
        return self.nodes.read() if self.nodes.exists() else None

    def _next_publication(self) -> int:
        return len(self.versions.partitions()) if self.versions.exists() else 0


def _load_version(row: Row, nodes: DataFrame | None) -> ModelVersion:
    if row.kind == "logistic":
        model = LogisticModel(
            row.feature_names, row.classes, row.intercepts, row.weights
        )
    elif row.kind == "boosted" and nodes is not None:
        model = _load_trees(row, nodes)
    else:
        raise ValueError(
            f"Cannot load a model of kind {row.kind!r} from the tables given"
        )
    return ModelVersion(row.model_name, row.version_no, model)


def _load_trees(row: Row, nodes: DataFrame) -> BoostedModel:
    version_nodes = nodes.where(col("version_id") == row.version_id).select(
        *Node._fields
    )
    arrow_table = version_nodes.limit(MAX_NODES + 1).toArrow()
    if len(arrow_table) > MAX_NODES:
        raise ValueError(f"Found more than {MAX_NODES} tree nodes")
    columns = _reassign_node_ids(arrow_table.sort_by("node_id").to_pydict(), 0)
    tree_nodes = list(map(Node, *columns.values()))
    return BoostedModel(row.feature_names, row.classes, row.intercepts[0], tree_nodes)


def _reassign_node_ids(columns: Mapping[str, list], first_id: int) -> dict[str, list]:
    """Renumber nodes sequentially from ``first_id`` and update their child references."""
    id_map = {
        node_id: new_id for new_id, node_id in enumerate(columns["node_id"], first_id)
    }
    id_columns = ("node_id", "left_id", "right_id")
    return {
        **columns,
        **{name: [id_map[node_id] for node_id in columns[name]] for name in id_columns},
    }


def _build_version_df(
    spark: SparkSession, version: ModelVersion, version_id: int, provenance: Provenance
) -> DataFrame:
    model = version.model
    is_boosted = isinstance(model, BoostedModel)
    row = {
        "version_id": version_id,
        "model_name": version.name,
        "version_no": version.number,
        "kind": "boosted" if is_boosted else "logistic",
        "created_at": datetime.now(UTC),
        "feature_names": model.features,
        "classes": model.classes,
        "intercepts": [model.intercept] if is_boosted else model.intercepts,
        "weights": [] if is_boosted else model.weights,
        "run_id": provenance.run_id,
        "metrics": list(provenance.metrics.items()),
        "input_tables": provenance.input_tables,
        "details": json.dumps(provenance.details, default=str),
    }
    return create_dataframe(spark, [row], VERSION_SCHEMA)


def _build_nodes_df(
    spark: SparkSession, model: BoostedModel, version_id: int, first_id: int = 0
) -> DataFrame:
    columns = {
        name: [node[i] for node in model.nodes] for i, name in enumerate(Node._fields)
    }
    columns = _reassign_node_ids(columns, first_id) | {
        "version_id": [version_id] * len(model.nodes)
    }
    schema = StructType.fromDDL(NODE_SCHEMA)
    return spark.createDataFrame(
        pa.Table.from_pydict(columns, to_arrow_schema(schema)), schema
    )
