"""Resource usage reporting from Spark event logs."""

from pyspark.sql import SparkSession

from labloom.operators.usage import compute_usage
from labloom.sources.files import Report, scan_event_logs, write_report


def report_usage(spark: SparkSession, event_logs: str, report_folder: str) -> Report:
    """Write the ``usage`` report section with CPU time, peak memory and spill per application."""
    usage_df = compute_usage(
        scan_event_logs(spark, event_logs), run="application", line=None
    )
    return write_report(spark, report_folder, {"usage": usage_df})
