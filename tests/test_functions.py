from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from labloom.functions import dates, rowwise
from labloom.functions.columns import double_sql, quoted, text_sql
from labloom.functions.draws import uniform

NAN = float("nan")


def test_parse_date_uses_first_matching_format_or_returns_null(frame):
    expected = {
        "03-04-2024": date(2024, 3, 4),
        "25-06-2024": date(2024, 6, 25),
        "2024-25-06": date(2024, 6, 25),
        "25.06.2024": date(2024, 6, 25),
        "6/5/2024": date(2024, 6, 5),
        "06/25/99": date(2099, 6, 25),
        **dict.fromkeys(["02-30-2024", "6-5-2024", "2024-06-25 10:00", "junk", None]),
    }
    df = frame("text string", [(text,) for text in expected])
    assert dict(df.select("text", dates.parse_date(col("text"))).collect()) == expected


def test_parse_date_rejects_unsupported_format_fields(spark):
    with pytest.raises(ValueError, match="MMM"):
        dates.parse_date(col("text"), ["dd MMM yyyy"])


def test_date_parts_use_utc_date(frame):
    timestamps = [
        datetime(2024, 3, 31, 23, tzinfo=UTC),
        datetime(1969, 12, 6, 23, 59, tzinfo=UTC),
    ]
    parts = dates.date_parts(dates.utc_date("at"), "at")
    rows = (
        frame("at timestamp", [(ts,) for ts in timestamps])
        .select(*parts.values())
        .collect()
    )
    assert rows == [(2024, 1, 3, 4), (1969, 4, 12, 0)]


def test_row_statistics_skip_missing_values(frame):
    columns = ["a", "odd.name"]
    df = frame("a double, b double", [(7.0, 4.0), (7.0, NAN), (None, NAN)]).toDF(
        *columns
    )
    stat_funcs = (
        rowwise.row_present,
        rowwise.row_sum,
        rowwise.row_mean,
        rowwise.row_stddev,
    )
    assert df.select(*(stat_func(columns) for stat_func in stat_funcs)).collect() == [
        (2, 11.0, 5.5, pytest.approx(2.1213203)),
        (1, 7.0, 7.0, None),
        (0, 0.0, None, None),
    ]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${env:HOME}", "a`b", "line\nbreak", ""]
)
def test_string_literals_round_trip_through_sql(spark, text):
    assert spark.sql(f"SELECT {text_sql(text)}").first()[0] == text


def test_doubles_and_identifiers_round_trip_through_sql(spark):
    row = spark.sql(f"SELECT {double_sql(-1e-300)} AS {quoted('a `b`.c')}").first()
    assert row.asDict() == {"a `b`.c": -1e-300}


def test_draws_are_uniform_and_independent_between_seeds(spark):
    draws_df = spark.range(20_000).select(
        uniform(["id"], 1).alias("a"), uniform(["id"], 2).alias("b")
    )
    minimum, maximum, mean = draws_df.selectExpr("min(a)", "max(a)", "avg(a)").first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(draws_df.corr("a", "b")) < 0.03
