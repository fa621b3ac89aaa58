"""Pre-training steps produce exact results with low per-row overhead."""

import pytest

from labloom.operators import profiling
from labloom.operators.ordering import assign_row_id
from tests.support import get_executed_plan


def test_row_id_window_also_drops_duplicates(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "nullif(id % 400, 0) AS key", "string(id % 400) AS text"
    )
    keys_df = df.select("key").distinct()
    numbered_df = assign_row_id(df, ["key"], 10, outline=keys_df, drop_copies=True)
    assert "SortAggregate" not in get_executed_plan(numbered_df)
    assert numbered_df.dtypes == [
        ("key", "bigint"),
        ("text", "string"),
        ("id", "bigint"),
    ]
    assert numbered_df.orderBy("id").collect() == [
        (k or None, str(k), k + 11) for k in range(400)
    ]


@pytest.mark.parametrize("gap", ["NULL", "double('nan')"])
def test_distinct_count_skips_columns_with_fractional_values(spark, monkeypatch, gap):
    original_detect = profiling.detect_categorical
    counted_columns = []
    monkeypatch.setattr(
        profiling,
        "detect_categorical",
        lambda df, p: counted_columns.extend(df.columns) or original_detect(df, p),
    )
    input_df = spark.range(200).selectExpr(
        "id",
        "if(id = 199, 0.5D, 1D) AS late",
        f"if(id = 0, {gap}, double(id % 3)) AS whole",
    )
    assert profiling.categorical_columns(input_df) == ["whole"]
    assert counted_columns == ["id", "whole"]
