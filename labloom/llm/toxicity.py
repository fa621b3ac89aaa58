"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF tags each word as clean or toxic using whole-word, prefix and suffix features. Training
needs word-level tags, but annotators label whole documents, so the tags are derived by weak
supervision: *cues* are the features that best explain the toxic labels, and a word in a toxic
document is tagged as toxic if it has a cue. There is no built-in word list.

Summing the per-word marginal probabilities gives a document's expected toxic word count. A logistic
calibration curve, fitted to the labels, maps that count and its density to the document's score.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from labloom.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from labloom.llm.bag_minhash import Bags
from labloom.llm.batches import append_columns, build_list_array, row_chunk_slices
from labloom.llm.chain_field import (
    Posterior,
    fit_crf,
    minimise_rprop,
    iter_sequence_batches,
)
from labloom.llm.expressions import column
from labloom.llm.samples import sample_bytes_per_label, sample_rows_per_label
from labloom.llm.words import Words

PREFIX_LENGTHS = (3, 4, 5, 6, 7)
SUFFIX_LENGTHS = (4, 6)
# Cue selection: a cue's frequency lift in toxic documents, the minimum log-likelihood ratio in
# nats, and the fraction of a document's weight left for further cues after each match.
_CUE_LIFT = 50
_CUE_EVIDENCE = 6.0
_UNEXPLAINED_SHARE = 0.9
# Prior calibration coefficients for the intercept, toxic word count and toxic word density.
_CALIBRATION_PRIOR = np.array([-3.0, 3.0, 2.0])
# Fitting needs many times the text size in working memory, so process texts in chunks of this size.
_FIT_CHUNK_BYTES = 2**18
_ADDED_COLUMNS_SCHEMA = """score double, predicted int, toxic_words double,
            spans array<struct<start: long, end: long, probability: double>>"""


@dataclass(frozen=True)
class TrainingConfig:
    """Per-label sample size limits and training hyperparameters."""

    documents_per_label: int = 3000
    bytes_per_label: int = 6 * 2**20
    penalty: float = 0.1
    steps: int = 30
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """CRF feature hashes, weights and tag transitions, plus score calibration coefficients."""

    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> "ToxicityModel":
        """Train on a seeded, bounded sample of the documents labelled 0 or 1 in ``labels``.

        Null ids, texts and labels are ignored, and exact and near duplicates count once. If either
        class is missing, or there are too few examples to select a cue, the model flags nothing.
        """
        labels_df = labels.select(
            column(key).alias("key"), column(label).cast("int").alias("label")
        )
        labels_df = labels_df.where("key IS NOT NULL AND label IN (0, 1)")
        label_counts = dict(labels_df.groupBy("label").count().collect())
        sampled_keys_df = sample_rows_per_label(
            labels_df,
            "label",
            "key",
            label_counts,
            config.documents_per_label,
            config.seed,
        )
        texts_df = docs.select(column(key).alias("key"), column(text).alias("text"))
        examples_df = texts_df.join(broadcast(sampled_keys_df), "key")
        sample_df = sample_bytes_per_label(
            examples_df, "label", "text", config.bytes_per_label, config.seed
        )
        table = _deduplicate_sample(sample_df.toArrow())
        is_toxic = table["label"].to_numpy() == 1
        if is_toxic.all() or not is_toxic.any():
            return cls._finding_nothing()
        toxic_rate = label_counts[1] / (label_counts[0] + label_counts[1])
        return cls._fit_sample(
            table["text"].combine_chunks(), is_toxic, toxic_rate, config
        )

    @classmethod
    def _finding_nothing(cls) -> "ToxicityModel":
        all_clean_transitions = np.array([[0.0, -50.0], [0.0, -50.0]])
        return cls(
            pd.Index([], np.uint64),
            np.zeros(1),
            all_clean_transitions,
            _CALIBRATION_PRIOR,
        )

    @classmethod
    def _fit_sample(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        toxic_rate: float,
        config: TrainingConfig,
    ) -> "ToxicityModel":
        hashes, token_ids, lengths = _build_vocabulary(texts)
        features = _recurring_features(hashes, token_ids)
        offsets = lengths_to_offsets(lengths)
        feature_ids = _lookup_feature_ids(features, hashes)
        del hashes
        tags = _has_cue(feature_ids, token_ids, offsets, is_toxic)[
            token_ids
        ] & is_toxic.repeat(lengths)
        if not tags.any():
            return cls._finding_nothing()
        weights, transitions = fit_crf(
            feature_ids, token_ids, tags, offsets, config.penalty, config.steps
        )
        emissions = weights[feature_ids].sum(axis=1)
        expected_counts = []
        for batch, batch_offsets in iter_sequence_batches(offsets):
            marginals = Posterior.of(
                emissions[token_ids[batch]], batch_offsets, transitions
            ).marginals()
            expected_counts.append(
                np.bincount(
                    parent_indices(np.diff(batch_offsets)),
                    marginals,
                    len(batch_offsets) - 1,
                )
            )
        design_matrix = _calibration_features(np.concatenate(expected_counts), lengths)
        # Reweight the sample, since its class balance differs from that of the corpus.
        sample_weights = np.where(
            is_toxic,
            toxic_rate / is_toxic.mean(),
            (1 - toxic_rate) / (1 - is_toxic.mean()),
        )

        def gradient(coefs: np.ndarray) -> np.ndarray:
            return (
                (sample_weights * (_calibrated_scores(design_matrix, coefs) - is_toxic))
                @ design_matrix
                + coefs
                - _CALIBRATION_PRIOR
            )

        return cls(
            features,
            weights,
            transitions,
            minimise_rprop(gradient, _CALIBRATION_PRIOR, steps=200),
        )

    def score(
        self, docs: DataFrame, threshold: float = 0.7, text: str = "text"
    ) -> DataFrame:
        """Add the ``score``, ``predicted``, ``toxic_words`` and ``spans`` columns.

        ``predicted`` is 1 if ``score >= threshold``, and ``toxic_words`` is the expected toxic word
        count. A span is a run of words with a toxic probability above 0.5, reported as code point
        offsets ``[start, end)`` and its maximum marginal. Null texts and texts without words have
        no spans and score as clean. Rows are scored independently and without truncation. Existing
        columns with these names are replaced.
        """
        return append_columns(
            docs,
            text,
            lambda texts: self._judge(texts, threshold),
            _ADDED_COLUMNS_SCHEMA,
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.7, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        temp_names = [f"_{i}" for i in range(len(docs.columns))]
        scored_df = self.score(
            docs.toDF(*temp_names), threshold, temp_names[docs.columns.index(text)]
        )
        return scored_df.where("predicted = 0").select(*temp_names).toDF(*docs.columns)

    def _judge(self, texts: pa.Array, threshold: float) -> list[pa.Array | np.ndarray]:
        words = Words.of(texts, _is_word_char)
        hashes, token_ids = _word_features(words)
        emissions = self.weights[_lookup_feature_ids(self.features, hashes)].sum(
            axis=1
        )[token_ids]
        marginals = Posterior.of(emissions, words.bounds, self.transitions).marginals()
        lengths = np.diff(words.bounds)
        expected_counts = np.bincount(
            parent_indices(lengths), marginals, len(texts)
        ).astype(float)
        scores = _calibrated_scores(
            _calibration_features(expected_counts, lengths), self.curve
        )
        return [
            scores,
            (scores >= threshold).astype(np.int32),
            expected_counts,
            _extract_toxic_spans(words, marginals),
        ]


def _is_word_char(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Keep one text per label and minimum shingle hash, so duplicates don't create false cues."""
    if not len(sample):
        return sample
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    texts = sample["text"].combine_chunks()
    min_shingles = []
    for chunk in row_chunk_slices(texts, _FIT_CHUNK_BYTES):
        bags = Bags.of(texts[chunk], shingle_words=5)
        min_shingles.append(bags.shingles[bags.bounds[:-1]])
    dedup_keys = (
        2 * np.concatenate(min_shingles).astype(np.int64) + sample["label"].to_numpy()
    )
    return sample.take(np.unique(dedup_keys, return_index=True)[1])


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative position for each distinct value, and each element's integer code."""
    codes, uniques = pd.factorize(values)
    positions = np.empty(len(uniques), np.intp)
    positions[codes] = np.arange(len(values))
    return positions, codes


def _word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of feature hashes per distinct word, and the row index of each token.

    The hash is 0 where the word is shorter than the prefix or suffix.
    """
    word_hashes = words.hashes(words.starts, words.ends)
    positions, token_ids = _factorize(word_hashes)
    starts = words.starts[positions]
    ends = words.ends[positions]
    affixes = [(size, starts) for size in PREFIX_LENGTHS]
    affixes += [(size, ends - size) for size in SUFFIX_LENGTHS]
    hashes = np.zeros((len(positions), 1 + len(affixes)), np.uint64)
    hashes[:, 0] = word_hashes[positions]
    for feature_idx, (size, affix_starts) in enumerate(affixes, start=1):
        eligible = np.flatnonzero(ends - starts >= size)
        hashes[eligible, feature_idx] = (
            words.hashes(affix_starts[eligible], affix_starts[eligible] + size)
            + feature_idx
        )
    return hashes, token_ids


def _build_vocabulary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run :func:`_word_features` in chunks; return hashes, token ids and per-text word counts."""
    chunk_results, vocab = [], np.zeros(0, np.uint64)
    for chunk in row_chunk_slices(texts, _FIT_CHUNK_BYTES):
        words = Words.of(texts[chunk], _is_word_char)
        hashes, token_ids = _word_features(words)
        previous_size = len(vocab)
        vocab_ids, vocab = pd.factorize(np.append(vocab, hashes[:, 0]))
        vocab_ids = vocab_ids[previous_size:].astype(np.int32)
        chunk_results.append(
            (
                hashes[vocab_ids >= previous_size],
                vocab_ids[token_ids],
                np.diff(words.bounds),
            )
        )
    return tuple(map(np.concatenate, zip(*chunk_results, strict=True)))


def _recurring_features(hashes: np.ndarray, token_ids: np.ndarray) -> pd.Index:
    """Return the features found in multiple distinct words, or in a word that occurs repeatedly."""
    word_counts = np.zeros(len(hashes), np.int64)
    np.add.at(word_counts, token_ids, 1)
    all_hashes = np.append(hashes, hashes[word_counts > 1])
    all_hashes.sort()
    duplicates = all_hashes[1:][all_hashes[1:] == all_hashes[:-1]]
    return pd.Index(duplicates[np.diff(duplicates, prepend=np.uint64(0)) > 0])


def _lookup_feature_ids(features: pd.Index, hashes: np.ndarray) -> np.ndarray:
    """Map feature hashes to one-based ids, using 0 for unknown features."""
    return features.get_indexer(hashes.ravel()).reshape(hashes.shape) + 1


def _has_cue(
    feature_ids: np.ndarray,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Select cues greedily and return a mask of the vocabulary words that have one.

    Each word is counted at most once per document.
    """
    vocab_size = max(len(feature_ids), 1)
    doc_word_pairs, doc_offset = [], 0
    for batch, batch_offsets in iter_sequence_batches(offsets):
        pair_keys = (
            doc_offset + parent_indices(np.diff(batch_offsets))
        ) * vocab_size + token_ids[batch]
        doc_word_pairs.append(
            np.array(np.divmod(np.sort(pd.unique(pair_keys)), vocab_size), np.int32)
        )
        doc_offset += len(batch_offsets) - 1
    doc_idx, word_ids = np.hstack(doc_word_pairs)
    del doc_word_pairs
    in_toxic_doc = is_toxic[doc_idx]
    has_cue = np.zeros(len(feature_ids), bool)
    if not in_toxic_doc.any():
        return has_cue
    occurrence_cost = np.log1p((_CUE_LIFT - 1) * in_toxic_doc.mean())
    clean_penalty = occurrence_cost * np.bincount(
        word_ids[~in_toxic_doc], minlength=vocab_size
    )
    doc_idx = doc_idx[in_toxic_doc]
    word_ids = word_ids[in_toxic_doc]
    doc_weights = np.full(len(is_toxic), np.log(_CUE_LIFT) - occurrence_cost)
    while True:
        word_scores = np.where(
            has_cue,
            0,
            np.bincount(word_ids, doc_weights[doc_idx], vocab_size) - clean_penalty,
        )
        feature_scores = np.bincount(
            feature_ids.ravel(), word_scores.repeat(feature_ids.shape[1])
        )
        feature_scores[0] = 0
        if feature_scores.max() < _CUE_EVIDENCE:
            return has_cue
        is_new_match = (feature_ids == feature_scores.argmax()).any(axis=1) & ~has_cue
        doc_weights[doc_idx[is_new_match[word_ids]]] *= _UNEXPLAINED_SHARE
        has_cue |= is_new_match


def _calibration_features(
    expected_counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    density_pct = 100 * expected_counts / np.maximum(lengths, 20)
    return np.stack(
        [np.ones(len(lengths)), np.log1p(expected_counts), np.log1p(density_pct)],
        axis=1,
    )


def _calibrated_scores(design_matrix: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((design_matrix * coefs).sum(axis=1) / 2)) / 2


def _extract_toxic_spans(words: Words, marginals: np.ndarray) -> pa.Array:
    toxic_idx = np.flatnonzero(marginals > 0.5)
    row_idx = np.searchsorted(words.bounds, toxic_idx, "right") - 1
    runs = run_offsets(toxic_idx - np.arange(len(toxic_idx)) + row_idx)
    first_words = toxic_idx[runs[:-1]]
    last_words = toxic_idx[runs[1:] - 1]
    row_idx = row_idx[runs[:-1]]
    fields = {
        "start": words.starts[first_words] - words.text_starts[row_idx],
        "end": words.ends[last_words] - words.text_starts[row_idx],
        "probability": np.maximum.reduceat(marginals[toxic_idx], runs[:-1]),
    }
    spans = pa.StructArray.from_arrays(fields.values(), list(fields))
    return build_list_array(
        spans, np.bincount(row_idx, minlength=len(words.text_starts))
    )
