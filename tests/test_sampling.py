import math

import pytest
from pyspark.sql.functions import desc

from labloom.operators import sampling
from labloom.queries import features, lab
from labloom.queries import sampling as queries
from tests.support import rows_of, to_pandas

SAMPLERS = {
    "sample_fraction": lambda df, seed: sampling.sample_fraction(df, ["id"], seed=seed),
    "sample_n": lambda df, seed: sampling.sample_n(df, ["id"], 50, seed),
    "split_random": lambda df, seed: sampling.split_random(df, ["id"], seed=seed),
    "split_exact": lambda df, seed: sampling.split_exact(df, ["id"], seed=seed),
}


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, draw):
    df = spark.range(500)
    baseline_rows = rows_of(draw(df, 1))
    assert baseline_rows == rows_of(draw(df.orderBy(desc("id")).repartition(3), 1))
    assert baseline_rows != rows_of(draw(df, 2))


@pytest.mark.parametrize(
    ("rows", "test_size", "test_rows"),
    [(0, 0.2, 0), (1, 0.2, 1), (11, 0.2, 3), (100, 0.07, 7), (2_001, 0.2, 401)],
)
def test_split_exact_produces_exact_row_counts(
    spark, as_if_large, rows, test_size, test_rows
):
    df = spark.range(rows).selectExpr(
        "string(id DIV 2) AS name", "timestamp_micros(id) AS at"
    )
    split_df = sampling.split_exact(df, ["name", "at"], test_size)
    counts_df = split_df.selectExpr("count(*)", "count_if(dataset_type = 'test')")
    assert counts_df.first() == (rows, test_rows)


def test_split_random_accepts_unnormalized_weights(spark):
    split_df = sampling.split_random(
        spark.range(10_000), ["id"], {"a": 1, "b": 2, "c": 7}
    )
    split_counts = dict(split_df.groupBy("dataset_type").count().collect())
    assert split_counts == pytest.approx({"a": 1_000, "b": 2_000, "c": 7_000}, abs=150)


def test_sample_n_rejects_size_above_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        sampling.sample_n(spark.range(5), ["id"], 10**9)


def test_sample_fraction_keeps_about_ten_percent_per_lab(spark, medium_dir):
    sampled_pdf = to_pandas(queries.sample_fraction(spark, medium_dir))
    lab_counts = to_pandas(
        lab.read_samples(spark, medium_dir, "lab_id")
    ).lab_id.value_counts()
    assert sampled_pdf.sample_id.is_unique
    assert abs(len(sampled_pdf) - lab_counts.sum() / 10) <= 1.5 * math.sqrt(
        lab_counts.sum()
    )
    deviations = lab_counts / 10 - sampled_pdf.lab_id.value_counts().reindex(
        lab_counts.index, fill_value=0
    )
    assert (deviations.abs() <= 1.5 * lab_counts**0.5 + 3).all()


def test_sample_n_returns_distinct_test_cases_across_id_range(
    spark, medium_dir, awkward_dir
):
    sampled_ids = to_pandas(queries.sample_n(spark, medium_dir)).case_id
    test_ids = to_pandas(lab.read_cases(spark, medium_dir, "test")).case_id
    assert (
        sampled_ids.nunique() == len(sampled_ids) == 500
        and sampled_ids.isin(test_ids).all()
    )
    assert abs((sampled_ids < test_ids.median()).sum() - 250) < 50
    available_count = lab.read_cases(spark, awkward_dir, "test").count()
    assert queries.sample_n(spark, awkward_dir).count() == available_count < 500


def test_random_and_exact_splits_assign_each_sample_once(spark, awkward_dir):
    count = lab.read_samples(spark, awkward_dir).count()
    random_pdf = to_pandas(queries.split_random(spark, awkward_dir))
    exact_pdf = to_pandas(queries.split_exact(spark, awkward_dir))
    for split_pdf in (random_pdf, exact_pdf):
        assert split_pdf.sample_id.nunique() == len(split_pdf) == count
    assert abs((random_pdf.dataset_type == "test").sum() - count / 5) <= 2 * math.sqrt(
        count
    )
    assert (exact_pdf.dataset_type == "test").sum() == math.ceil(count / 5)


def test_class_weights_balance_classes(frame):
    weighted_df = sampling.add_class_weights(
        frame("label int", [(1,)] * 2 + [(0,)] * 8)
    )
    assert set(rows_of(weighted_df)) == {(0, 1.0), (1, 4.0)}
    assert sampling.add_class_weights(frame("label int", [(0,)])).collect() == [
        (0, 1.0)
    ]


def test_binarize_at_approximate_median_splits_values_evenly(spark, awkward_dir):
    binarized_pdf = to_pandas(features.binarize_at_median_approx(spark, awkward_dir))
    cases_pdf = to_pandas(lab.read(spark, awkward_dir, "scored_cases")).drop_duplicates(
        "case_id"
    )
    joined_pdf = cases_pdf.merge(binarized_pdf, on="case_id", validate="1:1")
    assert len(joined_pdf) == len(cases_pdf)
    for values, threshold, flags in [
        (joined_pdf.ferritin, joined_pdf.target_cut, joined_pdf.label),
        (joined_pdf.ferritin_estimate, joined_pdf.estimate_cut, joined_pdf.prediction),
    ]:
        assert (
            max((values < threshold).sum(), (values > threshold).sum())
            <= 0.501 * values.count()
        )
        assert (flags == (values >= threshold)).all()
