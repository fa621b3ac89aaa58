"""End-to-end pipeline tests on the corpus plus synthetic documents, and on edge-case tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    perturb_text,
    generate_text,
    mark_repeated_bytes,
)
from tests.support import to_pandas


def write_corpus(output_dir, docs: pa.Table, labels: pa.Table) -> str:
    pq.write_table(docs, output_dir / "documents.parquet")
    pq.write_table(labels, output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def tables(medium_dir):
    return [
        pq.read_table(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def stages(spark, tables, tmp_path_factory):
    """Add synthetic documents to the corpus and return the input and each stage's output."""
    docs, labels = tables
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    texts = [
        original,
        original,
        perturb_text(original, 1, 2),
        f"{generate_text(3, 200)} {passage}",
    ]
    texts += [f"{passage} {generate_text(4, 200)}", *EDGE_CASE_TEXTS]
    synthetic_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(texts, start=10_000)
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(synthetic_docs, docs.schema)])
    for name in ("score", "kept", "size", "class_id"):
        docs = docs.append_column(name, pa.repeat("mine", len(docs)))
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), docs, labels)
    df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {"input": docs.to_pandas()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        df = spark.read.parquet(f"{corpus_dir}/{name}")
        results[name] = to_pandas(df)
    return results


def test_stages_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].columns.tolist() == stages["input"].columns.tolist()
        assert (stages[name][["score", "kept", "size", "class_id"]] == "mine").all(
            axis=None
        )


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(stages, tables):
    labels = tables[1].to_pandas()
    is_retained = labels.doc_id.isin(stages["toxicity"].doc_id)
    assert (
        is_retained[labels.toxic == 1].mean() < 0.15
        and is_retained[labels.toxic == 0].mean() > 0.99
    )


def test_deduplication_keeps_one_document_per_cluster(stages):
    deduplicated = stages["near_duplicates"]
    assert deduplicated.text.is_unique
    assert set(deduplicated.doc_id) & set(range(10_000, 10_005)) == {
        10_000,
        10_003,
        10_004,
    }


def test_keeps_repeated_passages_only_in_first_document(stages):
    before = stages["near_duplicates"]
    after = stages["repeated_passages"].set_index("doc_id")
    assert generate_text(2, 60) in after.text[10_003] and after.text[
        10_004
    ].strip() == generate_text(4, 200)
    assert (after.n_chars == after.text.str.len()).all()
    rows = list(zip(before.doc_id, before.text, strict=True))
    for (doc_id, text), mask in zip(rows, mark_repeated_bytes(rows), strict=True):
        assert (after.text.get(doc_id) == (text or "")) == (not any(mask))


def test_upsamples_words_by_50_percent_and_encodes_all_documents(stages):
    input_words, mixed_words = (
        stages[name].text.str.split().str.len()
        for name in ("repeated_passages", "mixing")
    )
    assert mixed_words.sum() == pytest.approx(1.5 * input_words.sum(), abs=11)
    assert stages["mixing"].doc_id.value_counts().max() == 2
    encoded = stages["encoding"]
    assert sorted(encoded.doc_id) == sorted(stages["mixing"].doc_id)
    assert (
        encoded.ids.map(len) == encoded.n_tokens
    ).all() and encoded.n_tokens.sum() > mixed_words.sum()


def test_empty_corpus_returns_empty_result(spark, tables, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, *(table[:0] for table in tables))
    )
    assert result_df.count() == 0 and "ids" in result_df.columns
