from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, spark_partition_id

from labloom.operators import joins, rows
from labloom.operators.examples import current_labels
from labloom.operators.rows import TimeWindow
from labloom.session import setting
from tests.support import rows_of


@pytest.mark.parametrize("bounds", [("0", 1), (5, ""), (None, 1), (5, 0)])
def test_time_window_with_unset_bound_keeps_all_rows(frame, bounds):
    df = frame("load_ms bigint", [(1,), (9,), (None,)])
    assert TimeWindow("load_ms", *bounds).apply(df).count() == 3


def test_time_window_bounds_are_inclusive(frame):
    df = frame("load_ms bigint", [(n,) for n in range(1, 6)])
    assert TimeWindow("load_ms", "2", "4").extent(df).first() == (3, 2, 4)
    assert TimeWindow("load_ms", 7, 8).extent(df).first() == (0, None, None)


def test_stamp_load_time_uses_utc_date(frame):
    load_time = datetime(2024, 7, 1, 1, 0, 0, 1999, tzinfo=timezone(timedelta(hours=2)))
    stamped_df = rows.stamp_load_time(frame("key int", [(1,)]), load_time)
    assert stamped_df.first() == (1, 1719788400001, date(2024, 6, 30))


def test_drops_system_columns_if_present(frame):
    df = frame("key int, id int, date string, load_ms bigint", [])
    assert rows.drop_system_columns(df).columns == ["key"]
    assert rows.drop_system_columns(df, keep_id=True).columns == ["key", "id"]


def test_drop_incomplete_rows_removes_only_null_and_nan(frame):
    df = frame("x double", [(float("nan"),), (None,), (1.0,), (float("inf"),)])
    assert rows_of(rows.drop_incomplete_rows(df)) == [(1.0,), (float("inf"),)]
    assert rows.drop_incomplete_rows(df, []).count() == 4


def test_filter_split_resolves_column_by_prefix(frame):
    df = frame("key int, dataset_type_7f string", [(1, "train"), (2, "test")])
    assert rows.filter_split(df, "test").collect() == [(2,)]
    with pytest.raises(ValueError, match="dataset_type"):
        rows.filter_split(df.select("key"), "test")


def test_current_labels_returns_latest_non_null_label(frame):
    timestamps = [datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2, 3)]
    history = [
        (1, "b", timestamps[0]),
        (1, "a", timestamps[1]),
        (1, None, timestamps[2]),
        (2, None, timestamps[0]),
    ]
    labels_df = frame("key int, label string, at timestamp", history)
    assert current_labels(labels_df, ["key"], "label", "at").collect() == [(1, "a")]


def test_feature_label_join_matches_inner_join_on_duplicate_and_null_keys(
    frame, as_if_large
):
    features_df = frame(
        "key int, x int", [(1, 0)] * 10 + [(1, 5), (2, None), (None, 0), (3, 0)]
    )
    labels_df = frame("key int, y int", [(1, 7)] * 3 + [(2, 8), (None, 9)])
    joined_df = joins.join_features_labels(features_df, labels_df, ["key"])
    assert rows_of(joined_df) == rows_of(features_df.join(labels_df, "key"))


def test_feature_label_join_distributes_skewed_key_across_partitions(
    frame, as_if_large
):
    features_df = frame("key int", [(1,)] * 40)
    labels_df = frame("key int, y int", [(1, 7)] * 20)
    joined_df = joins.join_features_labels(features_df, labels_df, ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 400


def test_large_lookup_distributes_skewed_and_null_keys_across_partitions(
    spark, frame, as_if_large
):
    keys = [1] * 200 + [None] * 200 + [2, 2, 3, 4, 99]
    df = frame("key int", [(key,) for key in keys]).repartition(20)
    lookup_df = frame(
        "key long, code int, n int", [(k, 10 * k, keys.count(k)) for k in range(1, 6)]
    )
    joined_df = joins.lookup(df, lookup_df, ["key"], "n")
    assert rows_of(joined_df) == rows_of(df.join(lookup_df.drop("n"), "key", "left"))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        partition_counts = (
            joined_df.groupBy("key", spark_partition_id()).count().collect()
        )
    assert max(row["count"] for row in partition_counts) <= 100


def test_late_arriving_key_does_not_cause_full_scan(spark, as_if_large):
    batch_df = spark.range(99_000, 100_000).union(spark.range(17, 18))
    pruned_df = joins.KeySet.of(batch_df, ["id"]).narrow(spark.range(100_000))
    assert pruned_df.count() == 1_001


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_key_set_selects_matching_rows_regardless_of_broadcast_threshold(
    spark, frame, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    key_set = joins.KeySet.of(frame("id bigint", [(3,), (3,), (7,)]), ["id"])
    existing_df = spark.range(10).union(spark.range(10)).withColumn("x", col("id") * 2)
    assert rows_of(key_set.select(existing_df), "id") == [(3,), (3,), (7,), (7,)]
