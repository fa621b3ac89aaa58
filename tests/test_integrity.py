import math
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pytest

from labloom.operators import association, integrity, profiling
from labloom.operators.outliers import compute_outlier_probabilities
from labloom.plans.integrity import check_integrity
from labloom.queries import integrity as queries
from labloom.queries import integrity_sql, lab
from tests.support import rows_of, run_sql, to_pandas


def test_column_is_categorical_up_to_five_percent_distinct_values(frame):
    timestamp = datetime(2024, 1, 1, tzinfo=UTC)
    day = date(2024, 1, 1)
    rows = [
        (
            str(i % 5),
            str(i % 5) if i else None,
            float(odd),
            odd / 2,
            Decimal(odd) / 2,
            timestamp,
            day,
        )
        for i, odd in enumerate([0, 1] * 50)
    ]
    schema = """five string, six string, whole double, halves double, cents decimal(3, 2),
        at timestamp, day date"""
    assert profiling.categorical_columns(frame(schema, rows)) == [
        "five",
        "whole",
        "day",
    ]


@pytest.mark.result_of(queries.detect_categorical_approx, "medium")
def test_approx_distinct_counts_are_within_tolerance(result, medium_dir):
    exact = run_sql(integrity_sql.CATEGORICAL_COLUMNS, medium_dir).to_pandas()
    approx = result.to_pandas()
    merged = exact.merge(
        approx, on=["table_name", "column_name", "row_count", "eligible"]
    )
    assert len(merged) == len(exact) == len(approx)
    tolerance = np.maximum(2, 0.05 * merged.distinct_values)
    assert (
        (merged.distinct_estimate - merged.distinct_values).abs() <= tolerance
    ).all()


def test_constant_and_all_null_columns_have_no_association(frame):
    rows = [(float(i), float(-(i**3)), 1.0, None, "same", "same") for i in range(9)]
    df = frame(
        "x double, cubed double, one double, gaps double, a string, b string", rows
    )
    assert rows_of(association.numeric_correlation(df, ["x", "cubed", "one"])) == [
        ("cubed", "one", 9, None, True),
        ("cubed", "x", 9, pytest.approx(-1), False),
        ("one", "x", 9, None, True),
    ]
    null_correlation_df = association.numeric_correlation(df, ["x", "gaps"])
    assert rows_of(null_correlation_df) == [("gaps", "x", 0, None, True)]
    assert rows_of(association.categorical_association(df, ["b", "a"])) == [
        ("a", "b", None, True)
    ]
    assert rows_of(association.mixed_association(df, ["a"], ["x", "one", "gaps"])) == [
        ("a", "gaps", 0, None, True),
        ("a", "one", 9, None, True),
        ("a", "x", 9, 0.0, True),
    ]


def test_all_null_string_column_has_no_length_outliers(frame):
    result_df = integrity.string_length(frame("note string", [(None,)]), ["note"])
    assert result_df.collect() == [("note", None, None, 0, None, True)]


@pytest.fixture
def flawed(frame):
    """Build a synthetic table with one injected defect per check and unusual names and types."""
    region_values = [None, "N/A", "?!", "north", *["North"] * 46]
    rows = [
        (
            i,
            "x",
            region_values[i % 50],
            "unknown" if i % 20 == 1 else str(i % 2),
            ["even", "odd"][i % 2],
            f"name {i:04}" * (10 if i == 7 else 1),
            i % 2 * 100 + i / 1_000,
            i % 2 * 200 + i / 700,
            [i],
        )
        for i in [*range(400), *range(40)]
    ]
    schema = """key int, constant string, region string, mixed string, parity string,
        `full.name` string, `amount (eur)` double, twin double, parts array<int>"""
    return frame(schema, rows)


def test_suite_detects_all_injected_defects(spark, space, flawed):
    table = space.view("flawed", flawed)
    verdicts_df = check_integrity(spark, table, space.folder("reports")).read(
        "verdicts"
    )
    assert rows_of(verdicts_df.where("NOT passed"), "check_name", "subject") == [
        ("duplicate_rows", "*"),
        ("mixed_association", "amount (eur)|mixed"),
        ("mixed_association", "amount (eur)|parity"),
        ("mixed_association", "mixed|twin"),
        ("mixed_association", "parity|twin"),
        ("mixed_nulls", "region"),
        ("mixed_types", "mixed"),
        ("numeric_correlation", "amount (eur)|twin"),
        ("single_value", "constant"),
        ("special_characters", "region"),
        ("string_length", "full.name"),
        ("string_variants", "region"),
    ]
    metrics = verdicts_df.where("check_name = 'duplicate_rows'").first().figures
    assert metrics == {
        "row_count": 440,
        "distinct_rows": 400,
        "share": pytest.approx(40 / 440),
    }


def test_suite_supports_seeded_sampling_and_outlier_scoring(spark, space, flawed):
    table = space.view("flawed", flawed.select("key", "twin"))
    settings = {"keys": ["key"], "share": 0.8, "score_outliers": True}
    report = check_integrity(spark, table, space.folder("reports"), **settings)
    metrics = (
        report.read("verdicts").where("check_name = 'duplicate_rows'").first().figures
    )
    assert 290 < metrics["distinct_rows"] < 350
    assert report.read("outliers").count() == metrics["distinct_rows"]


def test_suite_samples_files_with_nested_columns_and_no_key(spark, space, small_dir):
    location = lab.location(small_dir, "experiment_runs")
    verdicts_df = check_integrity(spark, location, space.root, share=0.5).read(
        "verdicts"
    )
    sampled_count = (
        verdicts_df.where("check_name = 'duplicate_rows'").first().figures["row_count"]
    )
    assert 0 < sampled_count < spark.read.parquet(location).count()


@pytest.mark.parametrize("keys", [["key"], None])
def test_concurrent_checks_do_not_share_json_writer(
    spark, space, flawed, monkeypatch, keys
):
    plans = []

    def capture_plan(df, _):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return df

    monkeypatch.setattr("labloom.plans.integrity.integrity_verdicts", capture_plan)
    table = space.view("flawed", flawed.select("key", "twin"))
    check_integrity(spark, table, space.folder("reports"), keys=keys, share=0.8)
    assert len(plans) == 1 and "to_json" not in plans[0]


def test_suite_runs_on_empty_table(spark, space, flawed):
    report = check_integrity(
        spark, space.view("empty", flawed.limit(0)), space.folder("reports")
    )
    failed_df = report.read("verdicts").where("NOT passed")
    assert set(rows_of(failed_df, "check_name")) == {("single_value",)}


def test_outlier_scores_use_approximate_nearest_neighbours(
    spark, medium_dir, as_if_large
):
    actual = to_pandas(queries.check_outlier_rows(spark, medium_dir)).set_index(
        "sample_id"
    )
    complete_df = lab.read_samples(spark, medium_dir, *lab.MEASURES).dropna()
    samples = to_pandas(complete_df).set_index("sample_id")
    assert sorted(actual.index) == sorted(samples.index)
    points = (samples.loc[actual.index] / (samples.max() - samples.min())).to_numpy()
    neighbour_indices = actual.index.get_indexer(
        np.concatenate(actual.neighbours.tolist())
    ).reshape(-1, 10)
    assert all(
        len({i, *neighbours}) == 11 for i, neighbours in enumerate(neighbour_indices)
    )

    distances = np.abs(points[neighbour_indices] - points[:, None]).mean(axis=2)
    assert (np.diff(distances) >= -1e-15).all()
    query_indices = range(0, len(points), 20)
    exact_distance_sums = [
        np.sort(np.abs(points - points[i]).mean(axis=1))[1:11].sum()
        for i in query_indices
    ]
    assert distances[query_indices].sum() <= 1.15 * sum(exact_distance_sums)

    rms_distances = np.sqrt((distances**2).mean(axis=1))
    outlier_factors = rms_distances / rms_distances[neighbour_indices].mean(axis=1) - 1
    scale = 3 * math.sqrt(2 * (outlier_factors**2).mean())
    np.testing.assert_allclose(actual.spread, rms_distances)
    expected = [max(0, math.erf(value / scale)) for value in outlier_factors]
    np.testing.assert_allclose(actual.outlier_probability, expected, atol=1e-6)


def test_injected_outlier_scores_highest_among_many_identical_rows(frame, as_if_large):
    rng = np.random.default_rng(0)
    rows = [(f"same {i}", 0.5, 0.5, 1.0) for i in range(200)]
    rows += [(f"near {i}", *rng.random(2).tolist(), 1.0) for i in range(200)]
    rows += [("far", 9.0, 9.0, 1.0)]
    df = frame("name string, x double, y double, constant double", rows)
    actual = to_pandas(
        compute_outlier_probabilities(df, "name", ["x", "y", "constant"])
    ).set_index("name")
    assert actual.outlier_probability.idxmax() == "far"
    assert (actual.spread[actual.index.str.startswith("same")] == 0).mean() > 0.95


@pytest.mark.parametrize(("rows", "scored"), [(0, 0), (10, 0), (11, 11)])
def test_outlier_scoring_requires_more_rows_than_neighbours(spark, rows, scored):
    df = spark.range(rows).selectExpr("id", "double(id) AS x")
    assert compute_outlier_probabilities(df, "id", ["x"]).count() == scored
