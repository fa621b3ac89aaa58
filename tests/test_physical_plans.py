"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from labloom.operators import association, joins
from labloom.plans.ingest import ingest_rows
from labloom.queries import fairness, features, integrity, sampling, serving, tables
from labloom.session import setting
from labloom.sources.batches import Batch
from labloom.sources.tables import Table
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_scans(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", 5_000):
        yield


@pytest.mark.parametrize(
    "query",
    [
        features.parse_date_multi,
        features.row_statistics,
        features.impute_mean,
        features.binarize_at_median,
        sampling.class_weights,
        sampling.split_exact,
        serving.score_boosted_trees,
    ],
)
def test_row_transforms_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", get_executed_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        fairness.group_confusion,
        fairness.disparity_significance,
        fairness.parity_verdicts,
        fairness.confusion_difference,
        fairness.audit_per_class,
    ],
)
def test_group_comparisons_use_one_scan_and_no_window(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Window|NestedLoop|Cartesian", plan)


def test_time_range_filter_is_pushed_down(spark, small_dir):
    plan = get_executed_plan(tables.filter_time_range(spark, small_dir))
    assert "GreaterThanOrEqual(received_at" in plan and "LessThan(received_at" in plan
    assert (
        "ReadSchema: struct<sample_id:bigint,lab_id:bigint,received_at:timestamp>"
        in plan
    )


def test_each_side_of_the_label_join_is_shuffled_once(spark, small_dir):
    plan = get_executed_plan(serving.attach_predictions(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2 and "remark:string" not in plan


def test_profiling_reads_each_column_once(spark, small_dir):
    plan = get_executed_plan(integrity.check_mixed_nulls(spark, small_dir))
    scanned_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    )
    assert len(scanned_columns) == len(set(scanned_columns)) == 27


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(features.top_n_values(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_batch_read_prunes_partitions_by_id_range(spark, space):
    table = Table(spark, space.table("source"))
    for start in (1, 11):
        Batch(start, start + 9).publish(spark.range(start, start + 10), table)
    plan = get_executed_plan(Batch(12, 14).rows_of(table.read()))
    assert re.search(r"PartitionFilters: \[.*batch_end.* >= 12", plan)
    assert "GreaterThanOrEqual(id,12)" in plan


@pytest.mark.parametrize(("hot_copies", "shuffles"), [(2, 1), (500, 2)])
def test_ingestion_shuffles_full_rows_once_unless_keys_are_skewed(
    spark, space, monkeypatch, hot_copies, shuffles
):
    plans = []
    monkeypatch.setattr(
        Batch,
        "publish",
        lambda _, df, *args, **kwargs: plans.append(get_executed_plan(df)),
    )
    raw_df = spark.range(1_000).selectExpr(
        f"greatest(id, {hot_copies}) AS key", "'x' AS text"
    )
    ingest_rows(raw_df, Table(spark, space.table("ingested")), ["key"], None)
    assert len(re.findall(r"\bExchange", plans[0])) == shuffles


def test_large_incremental_load_shuffles_full_rows_once(
    spark, space, monkeypatch, as_if_large
):
    raw_df = spark.range(1_000).selectExpr("id AS key", "'x' AS text")
    published_dfs = []
    target = Table(spark, space.table("ingested"))
    ingest_rows(raw_df.where("key % 2 = 0"), target, ["key"], None)
    monkeypatch.setattr(
        Batch, "publish", lambda _, df, *args, **kwargs: published_dfs.append(df)
    )
    ingest_rows(raw_df, target, ["key"], None)
    formatted_plan = published_dfs[0]._sc._jvm.PythonSQLUtils.explainString(
        published_dfs[0]._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", formatted_plan)
    assert (
        sum(bool(re.search("_row#|text#", columns)) for columns in exchange_inputs) == 1
    )


def test_ordinal_encoding_with_large_lookup_tables_scans_once(
    spark, small_dir, as_if_large
):
    assert (
        get_executed_plan(features.encode_ordinal(spark, small_dir)).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(("chunk", "shuffles"), [(joins.COPIES_PER_CHUNK, 2), (1, 5)])
def test_features_and_labels_are_joined_once(
    spark, small_dir, monkeypatch, chunk, shuffles
):
    monkeypatch.setattr(joins, "COPIES_PER_CHUNK", chunk)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_executed_plan(tables.join_features_labels(spark, small_dir))
    assert (plan.count("SortMergeJoin"), plan.count("Exchange hashpartitioning")) == (
        1,
        shuffles,
    )


def test_only_high_cardinality_column_is_ranked_via_join(spark, monkeypatch):
    input_df = spark.range(500).selectExpr("id % 7 AS a", "id AS b", "id DIV 50 AS c")
    join_keys = []
    expected = [
        row.correlation
        for row in association.numeric_correlation(input_df, "abc").collect()
    ]

    def lookup_spy(df, table, keys, *args, **kwargs):
        join_keys.extend(keys)
        return joins.lookup(df, table, keys, *args, **kwargs)

    monkeypatch.setattr(association, "MAX_SHARED_RANKS", 100)
    monkeypatch.setattr(association, "lookup", lookup_spy)
    actual = [
        row.correlation
        for row in association.numeric_correlation(input_df, "abc").collect()
    ]
    assert join_keys == ["1"] and actual == pytest.approx(expected)
