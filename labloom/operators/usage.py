"""Resource usage per job run, computed from Spark event logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    from_json,
    lit,
    when,
    xxhash64,
)

# The subset of event fields to parse, using Spark's field names.
_EVENT_SCHEMA = """
    `Event`: string,
    `Task Metrics`: struct<
        `Executor CPU Time`: bigint,
        `Peak Execution Memory`: bigint,
        `Memory Bytes Spilled`: bigint,
        `Disk Bytes Spilled`: bigint>
"""
_TASK_END = "SparkListenerTaskEnd"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def compute_usage(
    logs_df: DataFrame, run: str = "job_run_id", line: str | None = "line_no"
) -> DataFrame:
    """Compute task count, CPU seconds, peak memory and spilled bytes per run from ``log_line``.

    Lines that are not exactly one JSON object are counted as ``bad_lines``. Missing or non-integer
    metrics count as 0. If ``line`` names a line number column, lines are deduplicated by run and
    line number; they are projected to their metrics before that shuffle.
    """
    parsed_df = logs_df.withColumn("parsed", _parse_with_checksum(col("log_line")))
    is_valid_sql = "size(parsed) = 2 AND get(parsed, 1).seal = xxhash64(log_line)"
    events_df = parsed_df.withColumn(
        "event", expr(f"if({is_valid_sql}, get(parsed, 0), NULL)")
    )
    is_task = col("event.Event") == _TASK_END
    key_columns = [run, line] if line else [run]
    metrics_df = events_df.select(
        *key_columns,
        col("event").isNull().alias("is_bad"),
        is_task.alias("is_task"),
        when(is_task, col("event.Task Metrics")).alias("task"),
    ).select(*key_columns, "is_bad", "is_task", "task.*")
    if line:
        metrics_df = metrics_df.dropDuplicates(key_columns)

    def zero_if_null(aggregate_sql: str) -> Column:
        return expr(f"coalesce({aggregate_sql}, 0)")

    # Sum as a decimal: CPU nanoseconds can overflow 64 bits for a long run on a large cluster.
    cpu_ns = zero_if_null("sum(CAST(`Executor CPU Time` AS DECIMAL(28, 0)))").cast(
        "double"
    )
    peak_bytes = zero_if_null(
        "max(coalesce(`Peak Execution Memory`, 0)) FILTER (WHERE is_task)"
    )
    return metrics_df.groupBy(run).agg(
        count_if("is_task").alias("tasks"),
        count_if("is_bad").alias("bad_lines"),
        (cpu_ns / 1e9).alias("cpu_seconds"),
        (peak_bytes / 2**20).alias("peak_memory_mib"),
        zero_if_null("sum(`Memory Bytes Spilled`)").alias("memory_spilled"),
        zero_if_null("sum(`Disk Bytes Spilled`)").alias("disk_spilled"),
    )


def _parse_with_checksum(text: Column) -> Column:
    """Parse ``[<text>, {"seal": <hash of text>}]``.

    Spark's parser stops after the first JSON value and ignores trailing content. With this wrapper,
    the checksum is the second of two elements only if the text is exactly one value.
    """
    wrapped = concat(lit("["), text, lit(',{"seal":'), xxhash64(text), lit("}]"))
    return from_json(
        wrapped, f"array<struct<{_EVENT_SCHEMA}, seal: bigint>>", _STRICT_JSON
    )
