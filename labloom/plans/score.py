"""Scoring pipeline: generate predictions on newly prepared rows for manual review."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labloom.models.logistic import LogisticModel
from labloom.operators.rows import (
    add_review_columns,
    drop_incomplete_rows,
    drop_system_columns,
    stamp_load_time,
)
from labloom.sources.batches import DEFAULT_BATCH_SIZE, process_batches
from labloom.sources.lineage import Lineage
from labloom.sources.registry import ModelVersion, ModelRegistry
from labloom.sources.tables import Table


def score_for_review(df: DataFrame, version: ModelVersion) -> DataFrame:
    """Score a batch or streaming DataFrame, adding ``model_version`` and empty review columns.

    Logistic models cannot score rows with missing features, so those rows are dropped.
    """
    if isinstance(version.model, LogisticModel):
        df = drop_incomplete_rows(df, version.model.features)
    scored_df = version.model.score(df).withColumn("model_version", lit(version.number))
    return add_review_columns(scored_df)


def score(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str],
    registry: str,
    model_name: str,
    at: datetime | None = None,
    *,
    required: Sequence[str] = (),
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_batches: int | None = 1,
    lineage: Lineage | None = None,
) -> bool:
    """Incrementally score ``source`` with the latest model version.

    The model is loaded once per run. Rows with a missing value in a ``required`` column count
    towards the batch size but are not scored. Set ``max_batches=None`` to process all pending
    batches. Returns whether any batch was processed.
    """
    source_table = Table(spark, source)
    target_table = Table(spark, target)
    model_registry = ModelRegistry(spark, registry)
    version = model_registry.latest(model_name)
    at = at or datetime.now(UTC)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        batch_df = drop_incomplete_rows(
            drop_system_columns(batch_df, keep_id=True), required
        )
        return stamp_load_time(score_for_review(batch_df, version), at)

    if not process_batches(
        source_table.read(), target_table, score_batch, batch_size, max_batches
    ):
        return False
    (lineage or Lineage.beside(target_table)).record(
        target_table,
        "scores",
        keys,
        inputs=[source_table.name, model_registry.versions.name],
        details={"model_name": version.name, "model_version": version.number},
    )
    return True
