"""SparkSession defaults and helpers for running independent Spark jobs concurrently."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect query results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "labloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``settings`` or spark-submit."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting. Streams started in the block keep the override."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def slot_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster, allowing for it to scale up."""
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def compute_task_count(
    spark: SparkSession, rows: int, min_task_rows: int, max_task_rows: int
) -> int:
    """Return a task count of one per slot, adjusted to limit per-task overhead and memory use."""
    target_tasks = max(slot_count(spark), math.ceil(rows / max_task_rows))
    return max(1, min(target_tasks, math.ceil(rows / min_task_rows)))


def compute_iterative_task_count(
    spark: SparkSession, rows: int, min_task_rows: int, max_task_rows: int
) -> int:
    """Like :func:`compute_task_count`, for iterative jobs that scan the data hundreds of times.

    Task overhead recurs on every iteration, so use the fewest full waves of tasks that satisfy
    the task size limits.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(rows / (cores * max_task_rows))
    return max(1, min(cores * waves, math.ceil(rows / min_task_rows)))


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], T]], at_once: int | None = None
) -> list[T]:
    """Run independent steps concurrently and return their results in input order.

    Steps inherit the caller's job group and scheduler pool. Exceptions propagate only after all
    steps have finished.
    """
    with ThreadPoolExecutor(at_once or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
