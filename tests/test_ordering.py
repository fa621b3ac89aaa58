import random
import statistics

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number, spark_partition_id
from labloom.operators.ordering import (
    ROW_NUMBER,
    RunningAggregate,
    assign_row_id,
    add_running_aggregates,
)
from tests.support import rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(frame):
    """Build 600 rows, about half in one group, with null groups, tied times and missing values."""
    rng = random.Random(0)
    groups = ["hot"] * 5 + [None, "", "a", "it's", "\U0001f9ea"]
    times = [None, float("nan"), -0.0, 1.5, 1.5, 1.5, float("inf")]
    rows = [
        (
            rng.choice(groups),
            rng.choice(times),
            key,
            rng.choice([None, *range(-50, 50)]),
        )
        for key in range(600)
    ]
    return frame("grp string, time double, key int, value bigint", rows)


def test_running_aggregates_match_native_window_functions(skewed):
    window = Window.partitionBy("grp").orderBy("time", "key")
    expected_columns = {
        "number": row_number().over(window),
        "total": F.sum("value").over(window),
        "lowest_before": F.min("value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "highest": F.max("value").over(Window.partitionBy("grp")),
    }
    aggregates = {
        "number": ROW_NUMBER,
        "total": RunningAggregate("sum", "value"),
        "lowest_before": RunningAggregate("min", "value", "before"),
        "highest": RunningAggregate("max", "value", "all"),
    }
    result_df = add_running_aggregates(skewed, aggregates, ["time", "key"], ["grp"])
    assert repr(rows_of(result_df)) == repr(
        rows_of(skewed.withColumns(expected_columns))
    )


def test_skewed_group_is_split_across_partitions(skewed):
    numbered_df = add_running_aggregates(
        skewed, {"number": ROW_NUMBER}, ["time", "key"], ["grp"]
    )
    partition_sizes_df = numbered_df.groupBy(spark_partition_id()).agg(count("number"))
    assert max(size for _, size in partition_sizes_df.collect()) <= 100


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_ids_are_contiguous_regardless_of_partitioning(skewed, partitions):
    numbered_df = assign_row_id(skewed.repartition(partitions), ["key"], offset=1_000)
    assert rows_of(numbered_df, "key", "id") == [
        (key, key + 1_001) for key in range(600)
    ]


@pytest.mark.parametrize(
    "key",
    [
        "lpad(id, 3, '0') || '\\'${x}'",
        "binary(lpad(id, 3, '0'))",
        "CAST(id / 8 AS DECIMAL(20, 3))",
        "float(id / 3)",
        "date_add(DATE '1500-01-01', int(id * 999))",
        "timestamp_micros(id * 400)",
        "CAST(timestamp_micros(id * 400) AS TIMESTAMP_NTZ)",
    ],
)
def test_row_ids_follow_sort_order_for_any_key_type(spark, key):
    numbered_df = assign_row_id(
        spark.range(300).selectExpr(f"{key} AS key", "id AS n"), ["key"]
    )
    assert rows_of(numbered_df, "n", "id") == [(n, n + 1) for n in range(300)]


def test_row_ids_are_stable_across_task_retries(skewed):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task was made to fail")

    flaky_df = skewed.mapInArrow(fail_first_attempt, skewed.schema)
    assert rows_of(assign_row_id(flaky_df, ["key"]), "key", "id") == [
        (k, k + 1) for k in range(600)
    ]


def test_assign_row_id_preserves_existing_ids_and_handles_empty_input(frame):
    assert assign_row_id(frame("key int, id int", [(1, 9)]), ["key"]).collect() == [
        (1, 9)
    ]
    assert assign_row_id(frame("key int", []), ["key"]).collect() == []
