"""Streaming file sources, and checkpoint and trigger configuration for streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming files with a declared schema.

    ``options`` are passed to the reader, e.g. ``maxBytesPerTrigger`` to limit micro-batch size.
    """

    location: str
    schema: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.load(
            self.location, self.file_format, self.schema, **self.options
        )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` such as "30 minutes", the query runs until stopped. Without one, it
    processes the available data and terminates. Either way it resumes from ``checkpoint``, a
    directory that must be accessible to all executors.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. ``batch_fn`` must be idempotent, as a restart can replay a batch."""
        return self.writer(stream_df).outputMode(mode).foreachBatch(batch_fn).start()
