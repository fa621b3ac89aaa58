"""Streaming accuracy and fairness monitoring for a deployed model."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from labloom.functions.dates import month_start
from labloom.operators.fairness import add_rates, group_confusion
from labloom.operators.joins import KeySet, lookup
from labloom.operators.outcomes import is_positive
from labloom.session import setting, run_concurrently
from labloom.sources.merge import KeyedTable
from labloom.sources.tables import Table
from labloom.streaming.arrivals import LandingZone, StreamConfig
from labloom.streaming.scoring import ServingModel
from labloom.workspace import checkpoint


def stream_scores_with_labels(
    spark: SparkSession,
    feature_inbox: LandingZone,
    label_inbox: LandingZone,
    target: str,
    model: ServingModel,
    keys: Sequence[str],
    label: str,
    time: str,
    schedule: StreamConfig,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Join each label to its ``predicted_class`` and append the row with an ``agrees`` flag.

    Either side may arrive first, with no limit on the delay. Duplicates are ignored, and a label
    revised at a different ``time`` adds a row. ``keep`` lists feature columns to pass through.
    Both sides are persisted in ``<target>_predictions`` and ``<target>_labels``. Each micro-batch
    looks up only its own keys and reads each table once.
    """
    scored_df = model.predictions(feature_inbox.read(spark))
    predictions_df = scored_df.select(*keys, *keep, "predicted_class")
    labels_df = label_inbox.read(spark)
    label_keys = [*keys, time]
    union_df = predictions_df.withColumn("_is_label", lit(False)).unionByName(
        labels_df.dropna(subset=[*label_keys, label]).withColumn(
            "_is_label", lit(True)
        ),
        allowMissingColumns=True,
    )
    prediction_columns = predictions_df.columns
    label_columns = labels_df.columns

    def join_batch(batch_df: DataFrame, _: int) -> None:
        table = Table(batch_df.sparkSession, target)
        batch_df = checkpoint(batch_df)
        batch_keys = KeySet.of(batch_df, keys)

        def update_join_state(
            side: str, row_keys: Sequence[str], new_df: DataFrame
        ) -> DataFrame:
            return KeyedTable(table.companion(side), row_keys).insert_new(
                new_df, batch_keys
            )

        new_labels_df = batch_df.filter("_is_label").select(*label_columns)
        new_predictions_df = batch_df.filter("NOT _is_label").select(
            *prediction_columns
        )
        updates = [
            partial(update_join_state, "labels", label_keys, new_labels_df),
            partial(update_join_state, "predictions", keys, new_predictions_df),
        ]
        matched_df = _join_labels_to_predictions(
            *run_concurrently(batch_df.sparkSession, updates), keys
        )
        compared_df = matched_df.withColumn(
            "agrees", col(label) == col("predicted_class")
        )
        KeyedTable(table, label_keys).insert_new(compared_df, batch_keys)

    return schedule.for_each_batch(union_df, join_batch)


def _join_labels_to_predictions(
    labels_df: DataFrame, predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join labels to predictions and drop unmatched labels. Handles skewed join keys."""
    counts_df = labels_df.groupBy(*keys).agg(count("*").alias("_labels"))
    lookup_df = checkpoint(predictions_df.join(counts_df, list(keys)))
    return lookup(labels_df, lookup_df, keys, "_labels").dropna(
        subset=["predicted_class"]
    )


def stream_group_rates(
    spark: SparkSession,
    inbox: LandingZone,
    target: str,
    sensitive: Sequence[str],
    label: str,
    prediction: str,
    time: str,
    schedule: StreamConfig,
    positive_classes: Sequence = (1,),
    state_partitions: int = 4,
) -> StreamingQuery:
    """Maintain confusion counts, ``fpr`` and ``fnr`` per group and UTC month in ``target``.

    The state is four counts per month and group, regardless of input size. Rows are pre-aggregated
    before the shuffle, so a few ``state_partitions`` are enough; each costs a commit per batch.
    """
    outcomes_df = inbox.read(spark).withColumns(
        {
            "month_start": month_start(time),
            "_truth": is_positive(label, positive_classes),
            "_said": is_positive(prediction, positive_classes),
        }
    )
    counts_df = group_confusion(
        outcomes_df, sensitive, "_truth", "_said", by=["month_start"]
    )

    def overwrite_rates(batch_df: DataFrame, _: int) -> None:
        Table(batch_df.sparkSession, target).replace(
            add_rates(batch_df, ["fpr", "fnr"])
        )

    with setting(spark, "spark.sql.shuffle.partitions", state_partitions):
        return schedule.for_each_batch(counts_df, overwrite_rates, mode="complete")
