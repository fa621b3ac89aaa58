import math
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from labloom.operators import association
from tests.support import get_executed_plan

TEXTS = [None, "", "a", "A", "\U0001f9ea"]
ROWS = [(TEXTS[i % 5], TEXTS[i * i % 5], str(i % 35), None) for i in range(300)]


def _entropy(*column_indices: int) -> float:
    counts = Counter(tuple(row[i] for i in column_indices) for row in ROWS).values()
    return -sum(n / len(ROWS) * math.log(n / len(ROWS)) for n in counts)


def test_associations_are_exact_without_exploding_input_rows(frame):
    df = frame("a string, b string, c string, d string", ROWS).repartition(3)
    result_df = association.categorical_association(df, "abcd")
    expected = {
        ("abcd"[a], "abcd"[b]): 2 - 2 * _entropy(a, b) / (_entropy(a) + _entropy(b))
        for a, b in combinations(range(4), 2)
    }
    assert {row[:2]: row.association for row in result_df.collect()} == pytest.approx(
        expected
    )
    # The only Generate node explodes the aggregated entropies into column pairs.
    assert get_executed_plan(result_df).count("Generate") == 1


@pytest.mark.parametrize("stretch_bytes", [1, 2_000, 10**6])
def test_per_chunk_pair_counts_sum_to_total_counts(monkeypatch, stretch_bytes):
    monkeypatch.setattr(association, "COUNTED_BYTES", stretch_bytes)
    table = pa.table(
        [pa.array(column, pa.string()) for column in zip(*ROWS)], list("abcd")
    )
    counts = Counter()
    for batch in association._pair_counts({(0, 2): 7}, table.to_batches(11)):
        counts.update(
            {(row["pair"], row["a"], row["b"]): row["n"] for row in batch.to_pylist()}
        )
    assert counts == Counter((7, row[0], row[2]) for row in ROWS)
