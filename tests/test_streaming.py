from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from labloom.models.logistic import LogisticModel
from labloom.sources.registry import ModelRegistry
from labloom.sources.tables import Table
from labloom.streaming.arrivals import LandingZone, StreamConfig
from labloom.streaming.ingest import stream_ingest, stream_upsert_labels
from labloom.streaming.monitoring import stream_group_rates, stream_scores_with_labels
from labloom.streaming.scoring import ServingModel, stream_scores
from tests.support import rows_of

JANUARY, JUNE, DECEMBER = (datetime(2024, month, 1, tzinfo=UTC) for month in (1, 6, 12))


class CrashBeforeCommitHandler(StreamConfig):
    """Process a micro-batch, then fail before Spark commits it so it is replayed on restart."""

    def for_each_batch(self, stream_df, process_batch, mode="append"):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("This stream was made to fail")

        return super().for_each_batch(stream_df, process_then_fail, mode)


@pytest.fixture
def inbox(space):
    def create_landing_zone(name: str, schema: str) -> LandingZone:
        Path(space.folder(name)).mkdir()
        return LandingZone(space.folder(name), schema)

    return create_landing_zone


@pytest.fixture
def deliver(frame):
    return lambda zone, rows: frame(zone.schema, rows).write.parquet(
        zone.location, mode="append"
    )


@pytest.fixture
def run(spark, space):
    """Run a stream on all available input, optionally replaying a batch, and read its output."""

    def run_stream(start_query, replay: bool = False):
        if replay:
            with pytest.raises(StreamingQueryException, match="made to fail"):
                start_query(
                    schedule=CrashBeforeCommitHandler(space.folder("progress"))
                ).awaitTermination()
        start_query(schedule=StreamConfig(space.folder("progress"))).awaitTermination()
        return Table(spark, space.table("result")).read()

    return run_stream


@pytest.fixture
def model(spark, space) -> ServingModel:
    sign_classifier = LogisticModel(
        ["mean_a_b"], ["low", "high"], [0.0, 0.0], [[0.0], [1.0]]
    )
    ModelRegistry(spark, space.table("models")).publish("sign", sign_classifier)
    return ServingModel(space.table("models"), "sign", ["a", "b"], required=["a", "b"])


def test_ingest_assigns_sequential_ids_across_batches(
    spark, space, inbox, deliver, run
):
    source = inbox("raw", "key int, id int")
    start_query = partial(stream_ingest, spark, source, space.table("result"), ["key"])
    deliver(source, [(9, 0), (5, 0), (9, 0)])
    run(start_query)
    deliver(source, [(9, 0), (1, 0)])
    ingested_df = run(start_query, replay=True)
    assert rows_of(ingested_df, "id", "key") == [(1, 5), (2, 9), (3, 1)]
    load_timestamps = [load_ms for _, load_ms in rows_of(ingested_df, "id", "load_ms")]
    assert load_timestamps == sorted(load_timestamps)


def test_upsert_keeps_latest_label_regardless_of_arrival_order(
    spark, space, inbox, deliver, run
):
    source = inbox("labels", "key int, grade string, at timestamp")
    target = space.table("result")
    start_query = partial(
        stream_upsert_labels, spark, source, target, ["key"], "grade", "at", ["a", "b"]
    )
    deliver(source, [(1, "a", JUNE), (2, "a", JUNE), (3, "a", JUNE)])
    run(start_query)
    deliver(
        source,
        [(1, "b", JANUARY), (2, "b", DECEMBER), (3, None, DECEMBER), (4, "B", JUNE)],
    )
    latest_labels = rows_of(run(start_query, replay=True), "key", "grade", "grade_code")
    assert latest_labels == [
        (1, "a", 0.0),
        (2, "b", 1.0),
        (3, "a", 0.0),
        (4, "B", None),
    ]
    assert rows_of(spark.table(f"{target}_quarantine"), "key") == [(3,)]


def test_scoring_with_processing_time_trigger_resumes_from_checkpoint(
    spark, space, inbox, deliver, run, model
):
    source = inbox("raw", "key int, a double, b double")
    start_query = partial(stream_scores, spark, source, space.table("result"), model)
    deliver(source, [(1, 1.0, 2.0), (2, None, 2.0)])
    query = start_query(
        StreamConfig(space.folder("progress"), interval="100 milliseconds")
    )
    query.processAllAvailable()
    query.stop()
    deliver(source, [(1, 1.0, 2.0), (3, -3.0, 2.0)])
    scored_rows = rows_of(
        run(start_query), "key", "predicted_class", "model_version", "acceptance_status"
    )
    assert scored_rows == [
        (1, "high", 1, None),
        (1, "high", 1, None),
        (3, "low", 1, None),
    ]


def test_joins_predictions_to_labels_regardless_of_arrival_order(
    spark, space, inbox, deliver, run, model
):
    features = inbox("raw", "key int, a double, b double")
    labels = inbox("labels", "key int, grade string, at timestamp")
    query_args = space.table("result"), model, ["key"], "grade", "at"
    start_query = partial(
        stream_scores_with_labels, spark, features, labels, *query_args
    )
    deliver(features, [(1, 1.0, 1.0)])
    deliver(labels, [(2, "low", JANUARY), (9, "low", JANUARY)])
    assert run(start_query).count() == 0
    deliver(features, [(1, 1.0, 1.0), (2, -1.0, -1.0)])
    deliver(
        labels,
        [(1, "low", JUNE), (1, "high", DECEMBER), (2, "low", JANUARY), (2, None, JUNE)],
    )
    joined_rows = rows_of(run(start_query, replay=True), "key", "grade", "agrees")
    assert joined_rows == [(1, "high", True), (1, "low", False), (2, "low", True)]


def test_late_rows_update_rates_for_their_event_month(
    spark, space, inbox, deliver, run
):
    source = inbox("scored", "site string, ill int, said int, at timestamp")
    columns = ["site"], "ill", "said", "at"
    start_query = partial(
        stream_group_rates, spark, source, space.table("result"), *columns
    )
    deliver(source, [("x", 0, 1, JANUARY), (None, 1, 0, DECEMBER)])
    run(start_query)
    deliver(source, [("x", 0, 0, JANUARY)])
    assert rows_of(
        run(start_query, replay=True), "month_start", "group_value", "fp", "fpr", "fnr"
    ) == [
        (date(2024, 1, 1), "x", 1, 0.5, None),
        (date(2024, 12, 1), "(missing)", 0, None, 1.0),
    ]
