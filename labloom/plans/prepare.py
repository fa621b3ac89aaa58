"""Feature and label preparation, as a full refresh for training or incrementally for serving.

Without a ``batch_size``, a job prepares all rows and overwrites its previous output. With one, it
appends the next ``max_batches`` batches of row ids, or all pending batches if that is ``None``.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labloom.operators.encoding import apply_class_codes, code_column, fit_class_codes
from labloom.operators.examples import add_row_statistics
from labloom.operators.joins import fits_broadcast
from labloom.operators.rows import drop_system_columns, stamp_load_time
from labloom.sources.batches import Batch, process_batches
from labloom.sources.files import require_columns
from labloom.sources.lineage import Lineage, summarize_table
from labloom.sources.tables import Table
from labloom.workspace import generate_unique_name

CLASSES, QUARANTINE = "classes", "quarantine"
_ALL_BATCHES = "batches"


def prepare_features(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str],
    statistics_of: Sequence[str],
    at: datetime | None = None,
    *,
    batch_size: int | None = None,
    max_batches: int | None = 1,
    lineage: Lineage | None = None,
) -> bool:
    """Add the row-wise mean and standard deviation of the ``statistics_of`` columns.

    Returns whether any output was written.
    """
    source_table = Table(spark, source)
    target_table = Table(spark, target)
    at = at or datetime.now(UTC)
    source_df = source_table.read()
    require_columns(source_df, [*keys, *statistics_of, "id"])

    def transform(df: DataFrame) -> DataFrame:
        df = drop_system_columns(df, keep_id=True)
        return stamp_load_time(add_row_statistics(df, statistics_of), at)

    if batch_size is None:
        target_table.replace(transform(source_df))
    elif not process_batches(
        source_df, target_table, transform, batch_size, max_batches
    ):
        return False
    lineage = lineage or Lineage.beside(target_table)
    lineage.record(target_table, "prepared_features", keys, inputs=[source_table.name])
    return True


def prepare_labels(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str],
    label: str,
    at: datetime | None = None,
    *,
    classes_of: str | None = None,
    batch_size: int | None = None,
    max_batches: int | None = 1,
    lineage: Lineage | None = None,
) -> bool:
    """Encode class names as ``<label>_code``, with 0 for the most frequent class.

    A full refresh refits the codes. Incremental runs fit them once and reuse them, so a class has
    the same code in every batch. If ``classes_of`` names another label table, such as the training
    labels, its codes are copied instead. Either way, they are saved as an immutable version of
    ``<target>_classes``; :func:`load_class_codes` loads the version that a table uses.
    Rows with a missing or unmapped label are written to ``<target>_quarantine``.

    Returns whether any output was written.
    """
    source_table = Table(spark, source)
    target_table = Table(spark, target)
    class_table = target_table.companion(CLASSES)
    quarantine = target_table.companion(QUARANTINE)
    at = at or datetime.now(UTC)
    source_df = source_table.read()
    require_columns(source_df, [*keys, label, "id"])

    version = generate_unique_name() if batch_size is None else _ALL_BATCHES
    codes_df = _get_or_create_class_codes(
        source_df, label, class_table, version, classes_of
    )
    can_broadcast = fits_broadcast(codes_df)
    encoded_column = code_column(label)

    def encode_labels(df: DataFrame) -> DataFrame:
        df = df.select(*keys, "id", label)
        return stamp_load_time(
            apply_class_codes(df, label, codes_df, can_broadcast), at
        )

    def select_valid(df: DataFrame) -> DataFrame:
        return encode_labels(df).filter(col(encoded_column).isNotNull()).drop(label)

    def select_invalid(df: DataFrame) -> DataFrame:
        return (
            encode_labels(df).filter(col(encoded_column).isNull()).drop(encoded_column)
        )

    def write_quarantine(batch: Batch) -> None:
        quarantine.put_partition(
            select_invalid(batch.rows_of(source_df)), {"batch_start": batch.start}
        )

    if batch_size is None:
        quarantine.replace(select_invalid(source_df))
        target_table.replace(select_valid(source_df), version)
    elif not process_batches(
        source_df, target_table, select_valid, batch_size, max_batches, write_quarantine
    ):
        return False
    inputs = [source_table.name, class_table.name]
    (lineage or Lineage.beside(target_table)).append(
        summarize_table(target_table, "prepared_labels", keys, inputs=inputs),
        summarize_table(quarantine, "quarantined_labels", keys, inputs=inputs),
    )
    return True


def load_class_codes(label_table: Table) -> DataFrame:
    """Load the class names and codes used to encode a label table's current rows.

    The version comes from the table's directory name, so labels and codes switch atomically.
    Externally prepared labels may have unversioned codes.
    """
    codes_df = label_table.companion(CLASSES).read()
    if "version" not in codes_df.columns:
        return codes_df
    version = _ALL_BATCHES if label_table.partition_columns() else label_table.version()
    return codes_df.filter(col("version") == version).drop("version")


def _get_or_create_class_codes(
    labels_df: DataFrame,
    label: str,
    class_table: Table,
    version: str,
    classes_of: str | None,
) -> DataFrame:
    """Return the class codes for ``version``, creating and saving them if needed.

    Incremental runs do not save an empty mapping, since all later batches would reuse it.
    """
    if not (class_table.exists() and class_table.has_partition({"version": version})):
        if classes_of:
            codes_df = load_class_codes(Table(class_table.spark, classes_of))
        else:
            codes_df = fit_class_codes(labels_df, label)
        if version == _ALL_BATCHES and codes_df.isEmpty():
            return codes_df
        class_table.add_partition(codes_df, {"version": version})
    return class_table.read().filter(col("version") == version).drop("version")
