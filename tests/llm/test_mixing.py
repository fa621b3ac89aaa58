"""Tests for corpus mixing: per-source targets, even interleaving and document sampling."""

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from labloom.llm import queries
from labloom.llm.mixing import Corpus, capped_targets, golden_stride
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import rows_of, to_pandas

SOURCE_DOC_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"hot": 5, "b": 2, "c": 1, None: 1}


@pytest.fixture
def docs(frame):
    sources = ["hot", "hot", "b", "hot", "c", None]
    return frame(
        SOURCE_DOC_SCHEMA,
        [(i, generate_text(i, 1 + i % 70), sources[i % 6]) for i in range(600)],
    )


def test_capped_targets_redistributes_excess_to_sources_below_cap():
    sizes = {"a": 10, "b": 50, "c": 140, "d": 0, "e": 9}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 100,
        "c": 180,
        "d": 0,
        "e": 0,
    }
    assert capped_targets(sizes, weights, 16, 2) == {
        "a": 10,
        "b": 4,
        "c": 2,
        "d": 0,
        "e": 0,
    }
    assert sum(capped_targets(sizes, weights, 10**6, 2).values()) == 400
    with pytest.raises(ValueError, match="negative"):
        capped_targets(sizes, {"a": -1}, 1, 2)


@pytest.mark.parametrize("count", [1, 2, 6, 987, 30_030, 10**11])
def test_stride_is_coprime_with_count_and_near_golden_ratio(count):
    stride = golden_stride(count)
    assert (
        math.gcd(stride, count) == 1 and abs(stride - count * 0.6180339887498949) <= 33
    )


def test_mix_interleaves_full_blocks_in_proportion_to_weights(docs, as_if_large):
    mix = Corpus.measure(docs).mix(WEIGHTS, total_words=27_000, block_words=20)
    pieces = (
        to_pandas(mix.pieces())
        .fillna({"source": "none"})
        .sort_values(["slot", "offset"])
    )
    slots = pieces.groupby("slot").agg(
        source=("source", "first"), words=("word_count", "sum")
    )
    assert slots.index.tolist() == list(range(1350)) and (slots.words == 20).all()
    assert (
        pieces.offset == pieces.groupby("slot").word_count.cumsum() - pieces.word_count
    ).all()
    for source, weight in WEIGHTS.items():
        deviation = np.cumsum((slots.source == (source or "none")) - weight / 9)
        assert deviation.max() - deviation.min() < 5
    pieces = pieces.sort_values("first_word")
    cumulative_words = pieces.groupby(["doc_id", "epoch"]).word_count.cumsum()
    assert (cumulative_words == pieces.first_word + pieces.word_count).all()


def test_mix_depends_on_seed_but_not_on_partitioning(docs, request):
    def collect_usage(df, seed):
        return rows_of(
            Corpus.measure(df).mix(WEIGHTS, 9000, block_words=64, seed=seed).usage()
        )

    baseline = collect_usage(docs, 0)
    assert collect_usage(docs, 1) != baseline
    request.getfixturevalue("as_if_large")
    assert collect_usage(docs.repartition(5), 0) == baseline


@pytest.mark.result_of(queries.source_mix, "medium")
def test_each_corpus_source_meets_its_target(result, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pandas()
    rows = result.to_pandas().merge(docs, on="doc_id")
    assert len(rows) == len(docs) and rows.taken.between(0, 2 * rows["size"]).all()
    assert rows["size"].tolist() == [
        len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in rows.text
    ]
    sources = rows.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert ((sources.taken - sources.target).abs() <= 0.5).all()
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    weights = np.resize([5, 2, 1], len(sources))
    scale = (sources.target / weights).max()
    np.testing.assert_allclose(
        sources.target, np.minimum(scale * weights, 2 * sources["size"])
    )


def test_upsampling_repeats_documents_and_truncates_last_copy(frame):
    docs = frame(
        f"{SOURCE_DOC_SCHEMA}, size string",
        [(1, " one\ttwo\n three four ", "a", "mine")],
    )
    mixed_df = (
        Corpus.measure(docs).mix({"a": 1}, total_words=7, block_words=2).documents()
    )
    expected_texts = [" one\ttwo\n three", " one\ttwo\n three four "]
    assert rows_of(mixed_df) == [(1, text, "a", "mine") for text in expected_texts]


def test_counts_edge_case_and_duplicate_rows(frame):
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS * 2]
    rows += [(1, generate_text(1, 100_000), "a"), (2, "", "b")]
    corpus = Corpus.measure(frame(SOURCE_DOC_SCHEMA, rows))
    assert list(corpus.sizes.items()) == [("a", 100_000), ("b", 0), (None, 22)]
    mix = corpus.mix({"a": 1, "b": 1, None: 1}, total_words=150_044)
    usage = to_pandas(mix.usage())
    assert len(usage) == len(rows) and usage.taken.sum() == 150_044
    assert (usage.taken == 2 * usage["size"])[usage.doc_id != 1].all()
    assert (
        sum(len(text.split()) for (text,) in rows_of(mix.documents(), "text"))
        == 150_044
    )


def test_empty_input_returns_empty_mix(frame):
    mix = queries.build_weighted_mix(frame(SOURCE_DOC_SCHEMA, []))
    assert rows_of(mix.usage()) == rows_of(mix.documents()) == []
