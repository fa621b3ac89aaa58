import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

import numpy as np
import pytest

from labloom.models.logistic import LogisticModel
from labloom.plans import chains
from labloom.plans.ingest import ingest
from labloom.plans.prepare import load_class_codes, prepare_features, prepare_labels
from labloom.plans.score import score
from labloom.plans.train import TrainingSpec, train
from labloom.queries import lab, training
from labloom.sources.batches import CursorError, read_cursor
from labloom.sources.registry import ModelRegistry
from labloom.sources.tables import Table
from labloom.workspace import checkpoint
from tests.support import rows_of, to_pandas

COLUMN_PAIR = ["a", "b"]
SPEC = TrainingSpec(["key"], ["a", "mean_a_b"], "grade", label_time="at")


@contextmanager
def stopping_before_publishing(table: str):
    """Simulate a crash after files are written for ``table`` but before the catalog is updated."""
    original_add = Table._add

    def failing_add(self, partition, folder):
        if self.name == table:
            raise KeyboardInterrupt
        original_add(self, partition, folder)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_add", failing_add)
        yield


@pytest.fixture
def with_ids(spark, space):
    """Return a function that creates the source view with ids 1 through ``last_id``."""

    def create_source(last_id: int) -> str:
        columns = "id", "10 * id AS key", "id - 4D AS a", "1D AS b"
        return space.view("source", spark.range(1, last_id + 1).selectExpr(*columns))

    return create_source


@pytest.mark.parametrize("large", [False, True])
def test_ingestion_loads_each_key_once_across_crashes_and_reruns(
    spark, space, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    raw_df = spark.range(400).selectExpr(
        "id DIV 2 AS key", "7 AS id", "'x' AS date", "string(key) AS text"
    )
    target = space.table("ingested")
    load_time = datetime(2024, 7, 1, tzinfo=UTC)
    assert (
        ingest(
            spark,
            space.view("raw", raw_df.where("key % 2 = 1")),
            target,
            ["key"],
            load_time,
        )
        == 100
    )
    full_view = space.view("raw", raw_df)
    with stopping_before_publishing(target):
        ingest(spark, full_view, target, ["key"])
    assert [ingest(spark, full_view, target, ["key"]) for _ in range(2)] == [100, 0]

    loaded_df = spark.table(target)
    expected_keys = [*range(1, 200, 2), *range(0, 200, 2)]
    assert rows_of(loaded_df, "id", "text") == [
        (i, str(key)) for i, key in enumerate(expected_keys, 1)
    ]
    assert (
        loaded_df.where("load_ms = 1719792000000").count() == 100
        and "date" not in loaded_df.columns
    )
    lineage_df = spark.table(space.table("lineage"))
    assert rows_of(lineage_df, "row_count", "keys", "inputs")[-1] == (
        200,
        ["key"],
        [full_view],
    )


def test_ingestion_rejects_null_keys_and_accepts_empty_input(spark, space, frame):
    target = space.table("ingested")
    with pytest.raises(ValueError, match="null"):
        ingest(
            spark, space.view("raw", frame("key int", [(1,), (None,)])), target, ["key"]
        )
    assert ingest(spark, space.view("raw", frame("key int", [])), target, ["key"]) == 0
    assert spark.table(target).count() == 0


def test_ingestion_publishes_nothing_if_source_changes_concurrently(
    spark, space, monkeypatch
):
    raw = Table(spark, space.table("raw"))
    target = Table(spark, space.table("ingested"))
    raw.add_partition(spark.range(5).toDF("key"), {"day": 1})

    def checkpoint_then_add_partition(keys_df):
        checkpointed_df = checkpoint(keys_df)
        raw.add_partition(spark.range(5, 8).toDF("key"), {"day": 2})
        return checkpointed_df

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="has changed"
    ):
        patch.setattr("labloom.plans.ingest.checkpoint", checkpoint_then_add_partition)
        ingest(spark, raw.name, target.name, ["key"])
    assert read_cursor(target) == 0
    assert ingest(spark, raw.name, target.name, ["key"]) == 8


def test_partial_batch_advances_cursor_to_last_id_read(spark, space, with_ids):
    target = Table(spark, space.table("prepared"))

    def run(last_id: int) -> tuple[bool, int]:
        wrote_batch = prepare_features(
            spark, with_ids(last_id), target.name, ["key"], COLUMN_PAIR, batch_size=5
        )
        return wrote_batch, read_cursor(target)

    assert run(0) == (False, 0) and target.read().inputFiles() == []
    assert [run(7), run(7), run(7), run(9)] == [
        (True, 5),
        (True, 7),
        (False, 7),
        (True, 9),
    ]
    batches = target.read().groupBy("batch_start", "batch_end").count()
    assert rows_of(batches) == [(1, 5, 5), (6, 7, 2), (8, 9, 2)]
    assert spark.table(space.table("lineage")).count() == 3


def test_raises_if_table_has_no_readable_cursor(spark, space, with_ids):
    run = partial(
        prepare_features,
        spark,
        with_ids(3),
        space.table("prepared"),
        ["key"],
        COLUMN_PAIR,
    )
    run()
    with pytest.raises(CursorError):
        run(batch_size=5)


def test_cursor_is_read_without_listing_partitions(spark, space, with_ids, monkeypatch):
    target = Table(spark, space.table("prepared"))
    run = partial(
        prepare_features,
        spark,
        with_ids(9),
        target.name,
        ["key"],
        COLUMN_PAIR,
        batch_size=3,
    )
    run()
    monkeypatch.delattr(Table, "partitions")
    with stopping_before_publishing(target.name):
        run()
    assert read_cursor(target) == 3
    assert run(max_batches=None) and read_cursor(target) == target.read().count() == 9
    # Deliberately corrupt the table's cursor metadata.
    target.set_note("labloom.latest_batch", "6 7")
    with pytest.raises(CursorError):
        run()


def test_raises_if_table_location_exists_without_catalog_entry(spark, space, with_ids):
    prepare_features(
        spark, with_ids(3), space.table("prepared"), ["key"], COLUMN_PAIR, batch_size=5
    )
    new_database = f"{space.database}_again"
    spark.sql(f"CREATE DATABASE {new_database} LOCATION '{space.root}'")
    with pytest.raises(Exception, match="LOCATION_ALREADY_EXISTS"):
        prepare_features(
            spark,
            with_ids(3),
            f"{new_database}.prepared",
            ["key"],
            COLUMN_PAIR,
            batch_size=5,
        )


def test_label_batches_resume_after_crash_with_stable_codes_and_no_duplicates(
    spark, space, frame
):
    def create_source(grades: list) -> str:
        rows = [(i, i, grade) for i, grade in enumerate(grades, 1)]
        return space.view("source", frame("id bigint, key int, grade string", rows))

    target = space.table("labels")
    initial_grades = ["b", "b", None, "a"]
    run = partial(
        prepare_labels, spark, target=target, keys=["key"], label="grade", batch_size=5
    )
    with stopping_before_publishing(target):
        run(create_source(initial_grades))
    run(create_source([*initial_grades, "a", "a", "unseen"]), max_batches=None)
    codes = rows_of(spark.table(target), "id", "grade_code")
    assert codes == [(1, 0), (2, 0), (4, 1), (5, 1), (6, 1)]
    assert rows_of(spark.table(f"{target}_quarantine"), "id", "grade") == [
        (3, None),
        (7, "unseen"),
    ]


def test_class_codes_stay_consistent_per_table_when_frequencies_change(
    spark, space, frame, monkeypatch
):
    def run(grades: str, target: Table, **options) -> None:
        source_df = frame(
            "id bigint, key string, grade string",
            [(i, g, g) for i, g in enumerate(grades, 1)],
        )
        prepare_labels(
            spark,
            space.view("source", source_df),
            target.name,
            ["key"],
            "grade",
            **options,
        )

    def read_verified_codes(table: Table) -> list[tuple]:
        codes = rows_of(table.read().select("key", "grade_code").distinct())
        assert codes == rows_of(load_class_codes(table), "class_name", "code")
        return codes

    training_table = Table(spark, space.table("training"))
    serving_table = Table(spark, space.table("serving"))
    run("AAB", training_table)
    run("AAB", serving_table, classes_of=training_table.name, batch_size=9)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda *_: 1 / 0)
        run("AABBB", training_table)
    assert spark.table(f"{training_table.name}_classes").count() == 4
    assert read_verified_codes(training_table) == [("A", 0), ("B", 1)]
    run("AABBB", training_table)
    run("AABBB", serving_table, classes_of=training_table.name, batch_size=9)
    assert read_verified_codes(training_table) == [("A", 1), ("B", 0)]
    assert (
        read_verified_codes(serving_table) == [("A", 0), ("B", 1)]
        and serving_table.read().count() == 5
    )


def test_new_model_version_scores_only_new_rows(spark, space, with_ids):
    registry = ModelRegistry(spark, space.table("models"))
    target = space.table("scores")
    initial_model = LogisticModel(["a"], ["low", "high"], [0.0, 0.0], [[0.0], [1.0]])

    def run(last_id: int) -> bool:
        return score(
            spark, with_ids(last_id), target, ["key"], registry.versions.name, "model"
        )

    registry.publish("model", initial_model)
    with stopping_before_publishing(target):
        run(1)
    assert run(2)
    registry.publish("model", replace(initial_model, weights=[[0.0], [-1.0]]))
    assert run(3) and not run(3)
    scored = rows_of(
        spark.table(target), "id", "model_version", "predicted_class", "accepted_time"
    )
    assert scored == [(1, 1, "low", None), (2, 1, "low", None), (3, 2, "high", None)]
    lineage_df = spark.table(space.table("lineage"))
    assert rows_of(lineage_df, "details.model_version", "row_count") == [
        ("1", 2),
        ("2", 3),
    ]


@pytest.fixture
def layers(spark, space) -> chains.TrainingTables:
    features = spark.range(120).selectExpr(
        "id % 100 AS key", "double(key) AS a", "sin(key) AS b"
    )
    grade_expr = "if(id < 60, 'low', 'high') AS grade"
    labels = spark.range(90).selectExpr("id AS key", grade_expr, "id AS at")
    table_names = {
        name: space.table(name) for name in chains.TrainingTables.__annotations__
    }
    table_names["raw_features"] = space.view("features", features)
    table_names["raw_labels"] = space.view("labels", labels)
    return chains.TrainingTables(**table_names)


def test_restarted_pipeline_skips_completed_stages_and_publishes_once(
    spark, space, layers
):
    run = partial(
        chains.raw_to_model,
        spark,
        layers,
        "model",
        SPEC,
        COLUMN_PAIR,
        space.root,
        "june",
    )
    run(stop_before_training=True)
    assert not Table(spark, layers.registry).exists()
    with stopping_before_publishing(layers.lineage):
        run()
    run()
    run()
    assert rows_of(spark.table(layers.registry), "model_name", "version_no") == [
        ("model", 1)
    ]
    lineage_df = spark.table(layers.lineage).where("role NOT LIKE '%integrity'")
    assert spark.table(layers.lineage).count() == 8
    assert rows_of(lineage_df, "role", "row_count") == [
        ("ingested_features", 100),
        ("ingested_labels", 90),
        ("prepared_features", 100),
        ("prepared_labels", 90),
        ("quarantined_labels", 0),
        ("train_output", 90),
    ]


@pytest.mark.result_of(training.training_output, "small")
def test_classifier_predicts_held_out_diagnoses(result, spark, small_dir):
    output = result.to_pandas()
    test_set = output[output.dataset_type == "test"]
    probabilities = np.stack(output.probability)
    assert (
        output.sample_id.nunique()
        == len(output)
        == lab.read_labeled_examples(spark, small_dir).count()
    )
    assert (
        len(test_set) == -(-len(output) // 5)
        and (test_set.prediction == test_set.label).mean() > 0.8
    )
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == output.prediction).all()


@pytest.mark.result_of(training.retrain_publish_score, "small")
def test_retrained_model_scores_labeled_and_unlabeled_samples(result, spark, small_dir):
    scored = result.to_pandas()
    versions = to_pandas(lab.read(spark, small_dir, "model_versions")).set_index(
        "model_name"
    )
    assert set(scored.model_version) == {
        versions.version_no[lab.CLASSIFIER_NAME].max() + 1
    }
    assert (
        len(scored)
        == lab.read_samples(spark, small_dir, *lab.MEASURES).dropna().count()
    )
    labeled = scored.dropna()
    assert len(labeled) < len(scored)
    assert (labeled.predicted_class == labeled.diagnosis).mean() > 0.8


@pytest.mark.result_of(training.raw_to_model, "small")
def test_lab_pipeline_row_counts_reconcile_with_source(result, spark, small_dir):
    layer_stats = result.to_pandas().set_index("layer")
    diagnoses = lab.read(spark, small_dir, "diagnoses").distinct()
    sample_count = lab.read_samples(spark, small_dir).count()
    example_count = lab.read_labeled_examples(spark, small_dir).count()
    assert layer_stats.row_count.to_dict() == {
        "ingested_features": sample_count,
        "prepared_features": sample_count,
        "ingested_labels": diagnoses.count(),
        "prepared_labels": diagnoses.dropna().count(),
        "train": example_count * 4 // 5,
        "test": -(-example_count // 5),
    }
    assert (
        layer_stats.accuracy[["train", "test"]] > 0.8
    ).all() and layer_stats.accuracy.count() == 2


@pytest.mark.result_of(training.tuned_and_published, "small")
def test_published_model_uses_best_trial_hyperparameters(result, spark, small_dir):
    rows = {row["model"]: row for row in result.to_pylist()}
    published = rows.pop("published")
    best_trial = max(rows.values(), key=lambda trial: trial["f1"])
    assert (
        list(rows) == [f"trial_{number}" for number in range(1, 9)]
        and best_trial["weights"] is None
    )
    assert all(
        published[k] == best_trial[k]
        for k in ("c", "fit_intercept", "train_rows", "test_rows")
    )
    assert published["f1"] == pytest.approx(best_trial["f1"], abs=0.01)
    examples = to_pandas(lab.read_labeled_examples(spark, small_dir))
    scores = examples[published["feature_names"]].to_numpy() @ np.transpose(
        published["weights"]
    )
    predictions = np.array(published["classes"])[
        (scores + published["intercepts"]).argmax(axis=1)
    ]
    assert (predictions == examples.diagnosis).sum() == published["correct"]
