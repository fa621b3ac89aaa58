"""Pack many small records into a few compressed rows to reduce shuffle overhead.

Shuffling a Spark row costs about 40 bytes and a microsecond. That adds up when there is a record
for every few bytes of text, so records with the same origin and target are sent as one message.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from labloom.llm.arrays import run_offsets
from labloom.llm.batches import to_utf8_buffer

MESSAGE_SCHEMA = "target int, origin int, records binary, payload binary"
_ARROW_SCHEMA = pa.schema(
    {
        "target": pa.int32(),
        "origin": pa.int32(),
        "records": pa.binary(),
        "payload": pa.binary(),
    }
)


def pack_messages(
    origin: int,
    targets: np.ndarray,
    records: np.ndarray,
    payloads: pa.Array | None = None,
) -> pa.Table:
    """Compress each target's records and concatenated payloads into a single row."""
    compress = zstandard.ZstdCompressor(level=1).compress
    order = targets.argsort(kind="stable")
    # Byte planes compress better because most byte positions barely vary across records.
    byte_planes = records[order].view(np.uint8).reshape(-1, records.itemsize).T
    rows = []
    for start, stop in pairwise(run_offsets(targets[order])):
        payload = (
            None
            if payloads is None
            else compress(to_utf8_buffer(payloads.take(order[start:stop]))[0])
        )
        row = [
            int(targets[order[start]]),
            origin,
            compress(byte_planes[:, start:stop].tobytes()),
            payload,
        ]
        rows.append(dict(zip(_ARROW_SCHEMA.names, row, strict=True)))
    return pa.Table.from_pylist(rows, _ARROW_SCHEMA)


def concat_messages(tables: Iterable[pa.Table]) -> pa.Table:
    return pa.concat_tables(
        [_ARROW_SCHEMA.empty_table(), *(table.cast(_ARROW_SCHEMA) for table in tables)]
    )


def unpack_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decompressed records and the origin of each."""
    chunks = [
        planes.reshape(dtype.itemsize, -1).T
        for planes in _decompress_column(messages["records"])
    ]
    record_bytes = np.concatenate([np.empty((0, dtype.itemsize), np.uint8), *chunks])
    origins = messages["origin"].to_numpy().repeat([len(chunk) for chunk in chunks])
    return np.ascontiguousarray(record_bytes).view(dtype).ravel(), origins


def unpack_payloads(messages: pa.Table) -> np.ndarray:
    """Return the decompressed payload bytes, concatenated in record order."""
    return np.concatenate(
        [np.empty(0, np.uint8), *_decompress_column(messages["payload"])]
    )


def _decompress_column(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (np.frombuffer(decompress(value.as_buffer()), np.uint8) for value in column)
