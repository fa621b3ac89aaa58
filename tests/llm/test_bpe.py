"""Compare tree concatenation with whole-piece BPE merging, and the codec with ``tokenizers``."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labloom.llm import bpe, queries
from tests.llm.support import DOC_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u2029",
    "\x1c",
    "'s",
    "'",
    "é",
    "e\u0301",
    "\u0301",
    "Σ",
    "İ",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "a",
    "aaaa",
    "the",
    "7",
    "!",
    "😀",
]
EDGE_CASE_FRAGMENTS += [",", ".", " Éßÿ", " ×", " The"]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return bpe.Codec.load(get_tokenizer_path(request.param)), Tokenizer.from_file(
        str(get_tokenizer_path(request.param))
    )


def assert_matches_reference(tokenizer_pair, texts) -> None:
    codec, reference = tokenizer_pair
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row, False) for row in expected
    ]


@pytest.mark.parametrize("leaf", [1, 2, 3, 16])
def test_tree_concatenation_matches_whole_piece_merge(both, leaf):
    codec, rng = both[0], random.Random(leaf)
    pieces = ["b" + "a" * 999, "a", "ab" * 70, "internationalisation" * 9]
    pieces += ["".join(rng.choices("etaoin", k=rng.randint(1, 90))) for _ in range(300)]
    symbols = codec.symbols[0][list("".join(pieces).encode())]
    lengths = np.array([len(piece) for piece in pieces])
    expected = codec.merges.merge(symbols, lengths)
    assert (codec.merges.encode(symbols, lengths, leaf) == expected).all()


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_codec_matches_reference_on_arbitrary_text(both, texts):
    assert_matches_reference(both, texts)


def test_codec_matches_reference_on_long_texts_without_whitespace(both):
    assert both[0].by_word and both[0].latin
    long_word = generate_text(1, 40_000).replace(" ", "")
    assert_matches_reference(
        both,
        [long_word, "b" + "a" * 100_000, "語" * 30_000, "=" * 50_001, *EDGE_CASE_TEXTS],
    )


def test_byte_level_codec_round_trips_edge_case_rows(frame):
    codec = bpe.Codec.load(get_tokenizer_path("byte_bpe_50k.json"))
    docs_df = frame(
        f"{DOC_SCHEMA}, ids string",
        [(None, text, "mine") for text in EDGE_CASE_TEXTS * 2],
    )
    rows = bpe.decode(bpe.encode(docs_df, codec), codec).collect()
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS * 2]
    assert all(row.n_tokens == len(row.ids) for row in rows)
    assert rows_of(bpe.decode(bpe.encode(frame(DOC_SCHEMA, []), codec), codec)) == []


def test_null_and_unknown_ids_are_skipped(both):
    codec, reference = both
    decoded = codec.decode(
        pa.array([None, [], [64, None, 10**6, -1, 65]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", "", reference.decode([64, 65])]


@pytest.mark.parametrize("change", [{"use_regex": False}, {"add_prefix_space": True}])
def test_skips_fast_path_for_incompatible_pre_tokenizer(tmp_path, change):
    config = json.loads(get_tokenizer_path("byte_bpe_50k.json").read_bytes())
    path = tmp_path / "altered.json"
    config["pre_tokenizer"] |= change
    path.write_text(json.dumps(config))
    codec = bpe.Codec.load(path)
    assert_matches_reference(
        (codec, Tokenizer.from_file(str(path))), ["a,b. The end.\nIt's e.g. 3 a"]
    )


def test_load_rejects_unsupported_settings(tmp_path):
    config = json.loads(
        get_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "altered.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec.load(tmp_path / "altered.json")


@pytest.mark.result_of(queries.token_digests, "medium")
def test_corpus_token_digests_match_reference(result, medium_dir):
    reference = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILE)))
    expected = []
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == sorted(expected)
