"""Shared fixtures: a session-scoped SparkSession and the test tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from labloom import session
from labloom.frames import create_dataframe
from labloom.operators import association, joins, ordering, sampling
from labloom.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    root = tmp_path_factory.mktemp("spark")
    settings = {
        # Allow one retry per task so that tests can inject task failures.
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(root / "shared"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    spark = session.build_session("tests", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def query_runs(
    request, spark, small_dir, medium_dir, awkward_dir
) -> dict[tuple, Future]:
    """Run the queries needed by the selected tests, concurrently since the tables are small."""
    data_dirs = {"small": small_dir, "medium": medium_dir, "awkward": awkward_dir}
    marks = (
        mark
        for item in request.session.items
        for mark in item.iter_markers("result_of")
    )

    def run_query(query, dataset: str) -> pa.Table:
        return query(spark, data_dirs[dataset]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            args: pool.submit(run_query, *args)
            for args in dict.fromkeys(m.args for m in marks)
        }


@pytest.fixture
def result(request, query_runs) -> pa.Table:
    """Return the result of the query specified by the test's ``result_of`` marker."""
    return query_runs[request.node.get_closest_marker("result_of").args].result()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and row tuples."""

    def build_df(schema: str, rows):
        columns = create_dataframe(spark, [], schema).columns
        return create_dataframe(
            spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
        )

    return build_df


@pytest.fixture
def space(spark) -> Workspace:
    return Workspace.create(spark, "test")


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    """Lower size thresholds so that a few hundred rows exercise the billion-row code paths."""
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 60)
    monkeypatch.setattr(session, "slot_count", lambda _: 12)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(association, "MAX_SHARED_RANKS", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(joins, "COPIES_PER_CHUNK", 7)
    monkeypatch.setattr(sampling, "CELL_BITS", 3)
    monkeypatch.setattr(sampling, "SORTED_ROWS", 20)
