"""Streaming model inference."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labloom.operators.examples import add_row_statistics
from labloom.operators.rows import drop_incomplete_rows, drop_system_columns
from labloom.plans.score import score_for_review
from labloom.sources.registry import ModelRegistry
from labloom.sources.tables import Table
from labloom.streaming.arrivals import LandingZone, StreamConfig


@dataclass(frozen=True)
class ServingModel:
    """A registered model and its preprocessing configuration.

    Rows with a missing value in a ``required`` column are dropped.
    """

    registry: str
    name: str
    statistics_of: Sequence[str]
    required: Sequence[str] = ()

    def predictions(self, raw_df: DataFrame) -> DataFrame:
        """Preprocess and score with the latest version at call time. Needs no state or shuffle."""
        version = ModelRegistry(raw_df.sparkSession, self.registry).latest(self.name)
        complete_df = drop_incomplete_rows(drop_system_columns(raw_df), self.required)
        return score_for_review(
            add_row_statistics(complete_df, self.statistics_of), version
        )


def stream_scores(
    spark: SparkSession,
    inbox: LandingZone,
    target: str,
    model: ServingModel,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Append predictions pending review to ``target``, processing each input row exactly once."""
    table = Table(spark, target)
    table.create_database()
    scored_df = model.predictions(inbox.read(spark))
    return schedule.writer(scored_df).toTable(table.identifier, format="parquet")
