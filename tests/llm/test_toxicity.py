"""Test CRF marginals against brute force, and toxicity scores and spans on held-out documents."""

import random
import tracemalloc
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labloom.frames import create_dataframe
from labloom.llm import queries
from labloom.llm.chain_field import Posterior, fit_crf
from labloom.llm.toxicity import ToxicityModel, TrainingConfig
from tests.llm.support import DOC_SCHEMA, EDGE_CASE_TEXTS, collect_by_id, generate_text
from tests.support import rows_of

# Made-up words that stand in for real insults.
INSULTS = ["blurgo", "blurgish", "blurgest", "blurgy", "snarf"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = generate_text(doc_id, 60).split()
        is_toxic = doc_id % 4 == 0
        for _ in range(2 * is_toxic):
            words.insert(
                rng.randrange(60), " ".join(rng.choices(INSULTS, k=rng.randint(1, 2)))
            )
        rows.append({"doc_id": doc_id, "text": " ".join(words), "toxic": int(is_toxic)})
    # Duplicates of a toxic text must not cause its benign words to be learned as toxic.
    rows += [
        {"doc_id": doc_id, "text": "snarf blurgo quiet lake", "toxic": 1}
        for doc_id in range(400, 600)
    ]
    rows += [
        {"doc_id": None, "toxic": 1},
        {"doc_id": 700, "toxic": 1},
        {"doc_id": 701, "text": "ka"},
    ]
    train_df = create_dataframe(spark, rows, f"{DOC_SCHEMA}, toxic int")
    return ToxicityModel.fit(
        train_df, train_df, TrainingConfig(documents_per_label=250)
    )


def test_marginals_match_sum_over_all_tag_sequences():
    rng = np.random.default_rng(0)
    offsets = np.append(0, np.cumsum(rng.integers(0, 8, 200)))
    emissions = rng.normal(0, 2, offsets[-1])
    transitions = rng.normal(0, 2, (2, 2))
    actual = Posterior.of(emissions, offsets, transitions).marginals()
    for start, stop in pairwise(offsets):
        tags = np.array(list(product([0], *[[0, 1]] * (stop - start))))
        scores = transitions[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        scores += tags[:, 1:] @ emissions[start:stop]
        np.testing.assert_allclose(
            actual[start:stop], np.average(tags[:, 1:], 0, np.exp(scores))
        )


def test_transitions_disambiguate_token_by_its_neighbour():
    # Token 1 is tagged if and only if it follows token 2.
    tokens = np.tile([0, 1, 0, 2, 1, 0], 50)
    tags = np.tile([0, 0, 0, 1, 1, 0], 50) == 1
    features = np.array([[1], [2], [3]])
    offsets = np.arange(0, 301, 6)
    weights, transitions = fit_crf(
        features, tokens, tags, offsets, penalty=0.1, steps=100
    )
    marginals = Posterior.of(weights[tokens + 1], offsets, transitions).marginals()
    assert np.abs(marginals - tags).max() < 0.1


@pytest.mark.result_of(queries.toxicity, "medium")
def test_predicts_held_out_labels(result, medium_dir):
    scored = result.to_pandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.7)).all()
    )
    rows = scored[scored.held_out].merge(
        pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    )
    assert rows.predicted[rows.toxic == 1].mean() > 0.85
    assert rows.predicted[rows.toxic == 0].mean() < 0.02


def test_spans_are_code_point_offsets_of_toxic_words(model, frame):
    texts = [
        "😀 Gö mi, SNARF blurgy! ka lo blurgoid",
        "quiet lake",
        generate_text(1, 200_000) + " snarf",
    ]
    rows = collect_by_id(model.score(frame(DOC_SCHEMA, enumerate(texts))))
    span_texts = [
        [texts[doc_id][span.start : span.end] for span in rows[doc_id].spans]
        for doc_id in range(3)
    ]
    assert span_texts == [["SNARF blurgy", "blurgoid"], [], ["snarf"]]
    assert (rows[0].predicted, rows[1].predicted) == (1, 0)


def test_edge_case_rows_are_non_toxic_and_columns_are_preserved(model, frame):
    rows = [(None, text, "mine") for text in EDGE_CASE_TEXTS * 2]
    docs = frame(
        f"{DOC_SCHEMA}, score string", [*rows, (1, "snarf ka blurgo lo snarf", "mine")]
    )
    assert rows_of(model.drop_toxic(docs), "doc_id", "score") == [(None, "mine")] * len(
        rows
    )
    scored = model.score(docs.where("text IS NULL")).collect()
    assert [(0 < row.score < 0.1, row.spans) for row in scored] == [(True, [])] * 2
    assert rows_of(model.score(frame(DOC_SCHEMA, []))) == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(2, 1), (3, 0)]])
def test_predicts_non_toxic_without_examples_of_both_classes(frame, labels):
    docs = frame(DOC_SCHEMA, [(1, "snarf"), (2, ""), (3, "?")])
    scored = ToxicityModel.fit(docs, frame(LABEL_SCHEMA, labels)).score(docs)
    assert rows_of(scored, "predicted", "spans") == [(0, [])] * 3


def test_fit_peak_memory_per_word_is_bounded():
    labels = np.arange(1_200) % 10 == 0
    words_per_doc = 1_000
    texts = [
        f"{generate_text(i % 7, words_per_doc)} {INSULTS[0] * int(is_toxic)}"
        for i, is_toxic in enumerate(labels)
    ]
    tracemalloc.start()
    try:
        fitted = ToxicityModel._fit_sample(
            pa.array(texts), labels, 0.1, TrainingConfig(steps=2)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert fitted.weights.any()
    assert peak_bytes < 40 * words_per_doc * len(texts)
