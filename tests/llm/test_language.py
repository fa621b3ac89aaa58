"""Test cross-parsing against naive substring search, and language ID on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from labloom.llm import queries
from labloom.llm.language import LanguageModel, SuffixAutomaton
from tests.llm.support import DOC_SCHEMA, collect_by_id, generate_text
from tests.support import rows_of

# Synthetic languages for testing.
SYLLABLES = {
    "north": "sk ja ör vi ll".split(),
    "south": "ma ri co ta la".split(),
    "east": "ка то ри".split(),
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture
def model(frame):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(9)
    ]
    rows += [rows[0]] * 50 + [(None, "west"), ("123", "west"), ("unlabelled", None)]
    return LanguageModel.fit(
        frame(LABELLED_SCHEMA, rows), example_documents=5, example_bytes=2000
    )


@pytest.mark.parametrize(
    "example", [b"a", b"ab" * 400, bytes(random.Random(0).choices(b"abc", k=900))]
)
def test_phrases_are_the_longest_matches(example):
    text = (
        bytes(random.Random(1).choices(b"aabbcz", k=1500)) + example * 2 + b"ab" * 900
    )
    expected_starts, offset = [], 0
    while offset < len(text):
        expected_starts.append(offset)
        offset += 1
        while offset < len(text) and text[expected_starts[-1] : offset + 1] in example:
            offset += 1
    start_mask = SuffixAutomaton.of(example).phrase_starts(
        np.frombuffer(text, np.uint8)
    )
    assert np.flatnonzero(start_mask).tolist() == expected_starts


@pytest.mark.result_of(queries.languages, "medium")
def test_identifies_language_of_held_out_documents(result, medium_dir):
    ground_truth = pq.read_table(f"{medium_dir}/documents.parquet").to_pandas()
    rows = result.to_pandas().merge(ground_truth, on="doc_id")
    assert len(rows) == len(ground_truth) and rows.score.between(0, 1).all()
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.97


def test_fit_limits_sample_size_and_ignores_rows_without_letters(model):
    assert model.languages == ["east", "north", "south"]
    assert all(1000 < automaton.text_bytes <= 2000 for automaton in model.automata)


def test_identify_handles_edge_cases_and_reads_past_prefix_of_long_text(model, frame):
    long_text = f"{generate_text(1, 20_000, SYLLABLES['north'])} {generate_text(2, 200_000, SYLLABLES['south'])}"
    texts = [None, "", " 12 ?! 😀", "КАТО РИКА", long_text, "日本語"]
    docs_df = frame(
        f"{DOC_SCHEMA}, score string", [(*row, "mine") for row in enumerate(texts)] * 2
    )
    predictions_df = model.identify(docs_df)
    rows = collect_by_id(predictions_df)
    assert predictions_df.count() == 12 and predictions_df.columns.count("score") == 1
    assert [(rows[doc_id].lang_pred, rows[doc_id].score) for doc_id in range(3)] == [
        ("und", 0)
    ] * 3
    assert (rows[3].lang_pred, rows[4].lang_pred) == ("east", "south")
    assert rows[5].lang_pred in model.languages and rows[5].score < 0.5 < rows[3].score


def test_predicts_undetermined_without_training_data(frame):
    model = LanguageModel.fit(frame(LABELLED_SCHEMA, []))
    assert rows_of(
        model.identify(frame(DOC_SCHEMA, [(1, "word")])), "lang_pred", "score"
    ) == [("und", 0)]
    assert rows_of(model.identify(frame(DOC_SCHEMA, []))) == []
