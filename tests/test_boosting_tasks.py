"""Tests for the boosting task count.

Each task builds full histograms on every pass, so the number of tasks must stay low.
"""

from labloom import session


def test_task_count_rounds_up_to_multiple_of_cores_for_large_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    assert session.compute_iterative_task_count(spark, 100 * cores, 10, 100) == cores
    assert (
        session.compute_iterative_task_count(spark, 100 * cores + 1, 10, 100)
        == 2 * cores
    )
    assert session.compute_iterative_task_count(spark, 0, 10, 100) == 1
