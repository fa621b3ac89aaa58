import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import assert_true, col

from labloom.models.logistic import LogisticModel
from labloom.plans.usage import report_usage
from labloom.queries import lab
from labloom.sources import merge
from labloom.sources.merge import KeyedTable
from labloom.sources.registry import Provenance, ModelRegistry
from labloom.sources.tables import Table, table_name
from labloom.workspace import get_checkpoint_dir, generate_unique_name
from tests.support import rows_of

LOGISTIC_MODEL = LogisticModel(["x"], ["low", "high"], [0.1, -0.1], [[-1 / 3], [1 / 3]])


def inject_failure(df):
    """Return a DataFrame with the same schema that fails during execution when a key is >= 2."""
    return df.filter(assert_true(col("key") < 2).isNull())


@pytest.mark.parametrize("catalog", [None, "", "none", "NONE"])
def test_table_name_omits_unset_catalog(spark, catalog):
    assert (
        table_name("db", "t", catalog) == Table(spark, f"{catalog}.db.t").name == "db.t"
    )


def test_append_creates_database_and_matches_columns_by_name(spark, frame):
    table = Table(
        spark, table_name(f"db_{generate_unique_name()}", "t", "spark_catalog")
    )
    table.append(frame("a int, b int", [(1, 2)]))
    table.append(frame("b int, a int", [(4, 3)]))
    assert rows_of(table.read()) == [(1, 2), (3, 4)]


def test_failed_replace_leaves_table_unchanged(spark, space, frame):
    table = Table(spark, space.table("t"))
    table.replace(frame("key int", [(1,), (2,)]))
    with pytest.raises(Exception, match="not true"):
        table.replace(inject_failure(table.read()))
    assert rows_of(table.read()) == [(1,), (2,)]
    table.replace(table.read().withColumn("twice", col("key") * 2))
    assert rows_of(table.read()) == [(1, 2), (2, 4)]


def test_replace_rejects_managed_table(spark, space, frame):
    table = Table(spark, space.table("t"))
    table.append(frame("key int", [(1,)]))
    with pytest.raises(ValueError, match="not an external"):
        table.replace(frame("other int", [(2,)]))
    assert rows_of(table.read()) == [(1,)]


def test_add_partition_is_atomic_write_once_and_matches_columns_by_name(
    spark, space, frame
):
    table = Table(spark, space.table("t"))
    df = frame("key int, x int", [(1, 10), (2, 20)])
    with pytest.raises(Exception, match="not true"):
        table.add_partition(inject_failure(df), {"part": 1})
    table.add_partition(df.select("x", "key"), {"part": 1})
    with pytest.raises(AnalysisException, match="already exist"):
        table.add_partition(df, {"part": 1})
    with pytest.raises(ValueError, match="differ"):
        table.add_partition(df.drop("x"), {"part": 2})
    assert rows_of(table.read()) == [(1, 10, 1), (2, 20, 1)]


def test_upsert_writes_only_updated_rows(spark, space):
    table = KeyedTable(Table(spark, space.table("t")), ["key"], "at")
    table.upsert(
        spark.range(100_000).selectExpr("'first' AS value", "id AS key", "5 AS at")
    )
    sparse_keys_df = spark.range(0, 100_000, 1_000)
    updates_df = sparse_keys_df.selectExpr(
        "'revised' AS value", "id AS key", "if(id % 2000 = 0, 9, 1) AS at"
    )
    for _ in range(2):
        table.upsert(updates_df)
    current_counts = rows_of(table.view.read().groupBy("value", "at").count())
    assert current_counts == [("first", 5, 99_950), ("revised", 9, 50)]
    assert table.parts.read().count() == 100_050


def test_compaction_skips_large_partition_and_failed_upsert_loses_no_data(
    spark, space, frame, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_LIVE_PARTS", 3)
    table = KeyedTable(Table(spark, space.table("t")), ["key"], "at")
    table.upsert(frame("key int, at int", [(key, 0) for key in range(100)]))
    large_partition_files = set(table.view.read().inputFiles())
    for version, failing_method in enumerate(
        ["set_note", "define_view", "set_note"], start=1
    ):
        updates_df = frame("key int, at int", [(0, version), (100 + version, version)])
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(Table, failing_method, lambda *_: 1 / 0)
            table.upsert(updates_df)
        assert table.view.read().count() == 99 + version
        table.upsert(updates_df)
    assert rows_of(table.view.read().filter("at > 0")) == [
        (0, 3),
        (101, 1),
        (102, 2),
        (103, 3),
    ]
    assert list(table._live_parts().values()) == [100, 4]
    assert large_partition_files <= set(table.view.read().inputFiles())


def test_checkpoint_dir_must_be_configured_on_cluster(spark):
    class FakeClusterSession:
        conf = {}
        sparkContext = type(
            "Context", (), {"master": "yarn", "getCheckpointDir": lambda: None}
        )

    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(FakeClusterSession)


def test_published_versions_follow_imported_versions_and_round_trip(
    spark, space, small_dir
):
    registry = ModelRegistry(spark, space.table("models"))
    screening_model = lab.load_screening_model(spark, small_dir)
    imported_df = lab.read(spark, small_dir, "model_versions")
    registry.import_versions(imported_df, lab.read(spark, small_dir, "tree_nodes"))
    latest_version = registry.latest(lab.CLASSIFIER_NAME).number
    assert (
        registry.publish(lab.CLASSIFIER_NAME, LOGISTIC_MODEL).number
        == latest_version + 1
    )
    assert registry.publish("new screen", screening_model).number == 1
    assert registry.latest(lab.CLASSIFIER_NAME).model == LOGISTIC_MODEL
    assert (
        registry.latest("new screen").model
        == registry.latest(lab.SCREENING_MODEL_NAME).model
        == screening_model
    )
    assert imported_df.exceptAll(
        registry.versions.read().select(*imported_df.columns)
    ).isEmpty()
    with pytest.raises(LookupError):
        registry.latest("NEW SCREEN")


def test_latest_ignores_partially_published_version(
    spark, space, small_dir, monkeypatch
):
    registry = ModelRegistry(spark, space.table("models"))
    screening_model = lab.load_screening_model(spark, small_dir)
    registry.publish("model", LOGISTIC_MODEL)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(registry.versions, "add_partition", lambda *_, **__: 1 / 0)
        registry.publish("model", screening_model)
    assert registry.latest("model").model == LOGISTIC_MODEL
    registry.publish("model", screening_model)
    assert registry.latest("model").model == screening_model


def test_publish_is_idempotent_per_run(spark, space):
    registry = ModelRegistry(spark, space.table("models"))
    versions = [
        registry.publish("model", LOGISTIC_MODEL, Provenance(run_id)).number
        for run_id in "aba"
    ]
    assert versions == [1, 2, 1]


def test_report_usage_aggregates_event_logs(spark, space, tmp_path):
    # Synthetic event logs in both Spark layouts: a single file and a rolling log directory.
    metrics = {"Executor CPU Time": 1_500_000_000, "Peak Execution Memory": 2**21}
    task_event = (
        json.dumps({"Event": "SparkListenerTaskEnd", "Task Metrics": metrics}) + "\n"
    )
    (tmp_path / "app-1.inprogress").write_text(task_event + task_event[:20])
    (tmp_path / "eventlog_v2_app-2").mkdir()
    for file_index in (1, 2):
        (tmp_path / "eventlog_v2_app-2" / f"events_{file_index}_app-2").write_text(
            task_event
        )
    usage_df = report_usage(spark, str(tmp_path), space.folder("reports")).read("usage")
    assert rows_of(usage_df) == [
        ("app-1", 1, 1, 1.5, 2.0, 0, 0),
        ("app-2", 2, 0, 3.0, 2.0, 0, 0),
    ]
