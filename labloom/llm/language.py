"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed, left to right, into the longest phrases that occur in a language's
training text. A suffix automaton of the training text finds them in one step per byte. The phrase
count times the log of the training text's length estimates the cross-entropy, and the language
with the lowest estimate is predicted.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    lit,
    regexp_extract_all,
)

from labloom.frames import collect_bounded
from labloom.llm.arrays import scan
from labloom.llm.batches import append_columns, build_list_array
from labloom.llm.expressions import column
from labloom.llm.samples import sample_bytes_per_label, sample_rows_per_label
from labloom.llm.words import Characters, lowercase_code_point

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_PASSAGE_PATTERN = r"(?s).{1,256}"
_SPACE, _END_OF_TEXT = ord(" "), ord("\n")
_CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton that matches every substring of a text, stored as an edge list."""

    text_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton byte by byte (Blumer et al., 1985). State 0 is the initial state."""
        edges = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for symbol in text:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = edges[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and edges[state].get(symbol) == target:
                    edges[state][symbol] = clone
                    state = suffix_links[state]
        edge_list = [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        sources, symbols, targets = np.array(edge_list, np.int32).T.copy()
        return cls(len(text), sources, symbols.astype(np.int16), targets)

    def phrase_starts(self, text: np.ndarray) -> np.ndarray:
        """Flag the bytes that start a longest match. Each unseen byte forms its own phrase."""
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        width = len(alphabet) + 1
        byte_to_column = np.zeros(256, np.uint8)
        byte_to_column[alphabet] = np.arange(1, width)
        # Each cell holds the offset of the next state's row. Transitions that start a phrase use
        # a negative index, which resolves to the same row while its sign flags the new phrase.
        table = np.zeros((self.targets.max() + 1, width), np.int32)
        is_root_edge = self.sources == 0
        table[0, byte_to_column[self.symbols[is_root_edge]]] = (
            self.targets[is_root_edge] * width
        )
        table[:] = table[0] - table.size
        table[
            self.sources[~is_root_edge], byte_to_column[self.symbols[~is_root_edge]]
        ] = (self.targets[~is_root_edge] * width)
        flat_table = table.ravel()
        return (
            scan(
                lambda row_offset, symbol: flat_table.take(row_offset + symbol),
                np.int32(0),
                byte_to_column[text],
            )
            < 0
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language, sorted by language name."""

    languages: Sequence[str]
    automata: Sequence[SuffixAutomaton]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        example_documents: int = 1000,
        example_bytes: int = 2**16,
        seed: int = 0,
        text: str = "text",
        language: str = "lang",
    ) -> "LanguageModel":
        """Fit each language on ``example_bytes`` of passages from ``example_documents`` texts.

        Both samples are seeded and deduplicated. Rows with a null language or no letters are
        ignored. The model uses at most 30 bytes per training byte. Raises an error if there are
        more than ``MAX_LANGUAGES`` languages.
        """
        valid_df = labelled.select(
            column(language).cast("string").alias("language"),
            column(text).alias("text"),
        ).filter(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
        counts_df = valid_df.groupBy("language").agg(approx_count_distinct("text"))
        doc_counts = dict(collect_bounded(counts_df, MAX_LANGUAGES, "languages"))
        sampled_docs = sample_rows_per_label(
            valid_df, "language", "text", doc_counts, example_documents, seed
        )
        passage = explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0))
        passages = sampled_docs.select("language", passage.alias("text"))
        sampled_passages = sample_bytes_per_label(
            passages, "language", "text", example_bytes, seed
        )
        schema = """language string, text_bytes long,
                    sources array<int>, symbols array<short>, targets array<int>"""
        automata_table = (
            sampled_passages.groupBy("language")
            .applyInArrow(_build_automaton, schema)
            .toArrow()
        )
        names, lengths, *edge_columns = automata_table.sort_by("language").columns
        automata = [
            SuffixAutomaton(
                length.as_py(), *(array.values.to_numpy() for array in edge_arrays)
            )
            for length, *edge_arrays in zip(lengths, *edge_columns, strict=True)
        ]
        return cls(names.to_pylist(), automata)

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte``, using every letter of each text.

        ``score`` is the predicted language's normalised weight, where languages are weighted by how
        many standard errors their phrase counts are from the best. Ties are broken by language
        name. The result is ``und``, 0 and null if the text is null or has no letters, or if the
        model has no languages. Rows are classified independently, and existing columns with these
        names are overwritten.
        """
        added_schema = "lang_pred string, score double, bits_per_byte double"
        return append_columns(docs, text, self._judge, added_schema, _CHUNK_BYTES)

    def _judge(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        count = len(texts)
        if not self.automata:
            return [
                pa.repeat(UNDETERMINED, count),
                np.zeros(count),
                pa.nulls(count, pa.float64()),
            ]
        normalised, has_letter = _normalise_texts(texts)
        ends = np.flatnonzero(normalised == _END_OF_TEXT)
        starts = np.append(0, ends[:-1] + 1)
        phrase_counts = [
            np.add.reduceat(a.phrase_starts(normalised), starts) - 1
            for a in self.automata
        ]
        bits_per_phrase = np.log2(
            [automaton.text_bytes + 1 for automaton in self.automata]
        )
        bits = np.stack(phrase_counts, axis=1) * bits_per_phrase
        best_indices = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        std_errors = np.sqrt(np.maximum(min_bits, 1) * bits_per_phrase[best_indices])
        scores = 1 / np.exp((min_bits[:, None] - bits) / std_errors[:, None]).sum(
            axis=1
        )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            (best_indices + 1) * has_letter
        )
        return [
            predictions,
            scores * has_letter,
            pa.array(min_bits / np.maximum(ends - starts, 1), mask=~has_letter),
        ]


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased words as UTF-8, one text per line, and a mask of texts with letters."""

    def normalise_character(character: str) -> int:
        return (
            lowercase_code_point(character)
            if unicodedata.category(character)[0] in "LM"
            else _SPACE
        )

    characters = Characters.of(texts)
    has_letter = np.logical_or.reduceat(
        characters.map(str.isalpha, bool), characters.bounds[:-1]
    )
    code_points = characters.map(normalise_character, np.uint32)
    code_points[characters.bounds[1:] - 1] = _END_OF_TEXT
    code_points = code_points[
        (code_points != _SPACE) | np.append(False, code_points[:-1] > _SPACE)
    ]
    return (
        np.frombuffer(str(code_points.astype("<u4"), "utf-32-le").encode(), np.uint8),
        has_letter,
    )


def _build_automaton(passages: pa.Table) -> pa.Table:
    normalised, _ = _normalise_texts(passages["text"].combine_chunks().sort())
    automaton = SuffixAutomaton.of(normalised.tobytes().replace(b"\n", b" "))
    edges = {
        name: getattr(automaton, name) for name in ("sources", "symbols", "targets")
    }
    return pa.table(
        {"language": passages["language"][:1], "text_bytes": [automaton.text_bytes]}
        | {
            name: build_list_array(values, [len(values)])
            for name, values in edges.items()
        }
    )
