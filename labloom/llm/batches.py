"""Apply vectorized functions to a DataFrame in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labloom.llm.arrays import lengths_to_offsets, chunk_slices, run_offsets
from labloom.sources.files import require_columns

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 * 2**20


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [(text or b"").decode(errors="replace") for text in encoded]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def row_chunk_slices(
    column: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split rows into slices of about ``chunk_size`` bytes (for texts) or elements (for lists)."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return chunk_slices(
        length_fn(column).fill_null(0).to_numpy() + ROW_BYTES, chunk_size
    )


@dataclass(frozen=True)
class Passage:
    """Passes columns through Python workers under positional aliases to avoid name collisions.

    ``rows`` is the aliased input, ``kept`` holds the indices of the passthrough columns, and
    ``schema`` describes those columns followed by the new ones.
    """

    rows: DataFrame
    kept: list[int]
    schema: StructType
    names: list[str]

    @classmethod
    def of(
        cls, df: DataFrame, added_ddl: str, dropped: Sequence[str] = ()
    ) -> "Passage":
        """Build the column mapping. New columns in ``added_ddl`` replace any with the same name."""
        added_schema = StructType.fromDDL(added_ddl)
        excluded = {name.lower() for name in (*added_schema.names, *dropped)}
        indices = [
            i for i, name in enumerate(df.columns) if name.lower() not in excluded
        ]
        aliased_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
        schema = StructType([*(aliased_df.schema[i] for i in indices), *added_schema])
        return cls(
            aliased_df,
            indices,
            schema,
            [*(df.columns[i] for i in indices), *added_schema.names],
        )


def append_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    added_ddl: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns that ``func`` derives from ``input_col``, without a shuffle.

    They replace columns of the same name. Memory scales with ``chunk_size`` plus the longest value.
    """
    require_columns(df, [input_col])
    _limit_arrow_batch_size(df.sparkSession)
    mapping = Passage.of(df, added_ddl)
    input_idx = df.columns.index(input_col)
    passthrough = mapping.kept
    names = mapping.schema.names

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunk_slices(batch[input_idx], chunk_size):
                chunk = batch[rows]
                yield pa.record_batch(
                    [*chunk.select(passthrough).columns, *func(chunk[input_idx])], names
                )

    return mapping.rows.mapInArrow(process_partition, mapping.schema).toDF(
        *mapping.names
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to several groups per call. Like ``applyInArrow``, for many small groups.

    ``func`` receives complete groups and their offsets. ``key`` must be a non-null numeric column.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            offsets = run_offsets(batch[key].to_numpy())[:-1]
            if len(offsets) > 1:
                yield func(batch[: offsets[-1]], offsets)
            pending_group = batch[offsets[-1] :]
        if pending_group is not None:
            yield func(pending_group, np.array([0, len(pending_group)]))

    _limit_arrow_batch_size(df.sparkSession)
    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session already sets one. Results are unaffected.

    By default a batch of texts can reach 64 MiB, and several copies of it are held off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
