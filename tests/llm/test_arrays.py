"""Tests for the array and batch helpers shared by the operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from labloom.llm.arrays import RangeHashes, chunk_slices, scan
from labloom.llm.batches import append_columns, map_groups, to_python_strings
from labloom.session import setting
from tests.support import rows_of


@pytest.mark.parametrize("count", [0, 1, 256, 3000])
def test_scan_matches_accumulate_when_state_depends_on_full_history(count):
    values = np.random.default_rng(0).integers(0, 100, count)
    states = scan(lambda state, value: (3 * state + value) % 1009, np.int64(5), values)
    expected = accumulate(
        values, lambda state, value: (3 * state + value) % 1009, initial=5
    )
    assert states.tolist() == list(expected)[1:]


def test_range_hashes_depend_on_content_not_offset():
    hashes = RangeHashes(np.array([1, 2, 3, 9, 1, 2, 3, 2, 1], np.uint32))
    original, duplicate, reverse, prefix = hashes(
        np.array([0, 4, 6, 0]), np.array([3, 7, 9, 2])
    )
    assert original == duplicate and len({original, reverse, prefix}) == 3


def test_chunk_slices_cover_all_items_in_order():
    sizes = np.array([3, 3, 3, 50, 0, 1, 1])
    chunks = [sizes[chunk_slice].tolist() for chunk_slice in chunk_slices(sizes, 5)]
    assert sum(chunks, []) == sizes.tolist() and all(
        sum(chunk[:-1]) < 5 for chunk in chunks
    )


def test_invalid_utf8_decodes_to_replacement_characters():
    assert to_python_strings(pa.array([b"a\xffb", None])) == ["a�b", ""]


def test_append_columns_replaces_existing_columns_and_preserves_unusual_names(frame):
    df = frame("a string, b int, c int, d int, e int", [("xy", 1, 2, 3, 4)])
    df = df.toDF("te.xt", "SIZE", "_0", "twice", "twice")
    result_df = append_columns(
        df, "te.xt", lambda texts: [np.full(len(texts), 7)], "size long"
    )
    assert result_df.columns == ["te.xt", "_0", "twice", "twice", "size"]
    assert rows_of(result_df) == [("xy", 2, 3, 4, 7)]


def test_append_columns_limits_batch_size_for_long_texts(spark):
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    result_df = append_columns(
        texts_df,
        "text",
        lambda batch: [np.full(len(batch), len(batch))],
        "n long",
        2**30,
    )
    assert max(rows_of(result_df, "n")) < (100,)


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_group_rows(batch, bounds):
        return pa.record_batch(
            [batch["key"].take(bounds[:-1]), np.diff(bounds)], ["key", "size"]
        )

    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        df = spark.range(100).selectExpr("floor(sqrt(id)) AS key")
        counts = rows_of(map_groups(df, "key", count_group_rows, "key long, size long"))
    assert counts == [(key, 2 * key + 1) for key in range(10)]
