"""Detect licence notices by sentence matching (German, Manabe and Inoue, 2010).

Text is split into sentences, and each is normalised and replaced by the ids of the licence
patterns it matches. Ordered rules are then matched against the id sequence. Detection runs as a
single Spark expression per row, with no joins or shuffles.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from labloom.llm import licence_rules
from labloom.llm.expressions import column, let, or_empty

# Fallback ids for unmatched sentences: UNKNOWN if they mention a licence, otherwise PROSE.
UNKNOWN, PROSE = "unknown", "prose"
# A single line break does not end a sentence, since notices are often wrapped and commented out.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s+|\n[^\p{L}\p{N}\n]*\n"
_NORMALISATIONS = (
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}.]+", " "),
    ("licenc", "licens"),
    (r"(?:(?<=gpl)v?| v| version) ?(?=\d)", " "),
)


@dataclass(frozen=True)
class RuleBook:
    """Sentence patterns and rules, in the format described in :mod:`labloom.llm.licence_rules`."""

    sentences: Mapping[str, str] = field(
        default_factory=licence_rules.SENTENCE_PATTERNS.copy
    )
    rules: Sequence[tuple[str, str, str]] = licence_rules.RULES
    keywords: Sequence[str] = licence_rules.KEYWORDS
    precedence: Sequence[str] = licence_rules.PRECEDENCE

    def sentence_ids(self, text: Column) -> Column:
        """Return the text's sentence ids in order, or an empty array if it contains no keyword."""

        def classify_sentence(sentence: Column) -> Column:
            fallback = when(sentence.rlike(r"\p{L}{2}"), array(lit(PROSE))).otherwise(
                array()
            )
            matched_ids = let(_normalise_sentence(sentence), self._identify)
            return when(self._has_keyword(sentence), matched_ids).otherwise(fallback)

        def extract_ids(lower_text: Column) -> Column:
            sequence = flatten(
                transform(split(lower_text, _SENTENCE_END), classify_sentence)
            )
            return when(self._has_keyword(lower_text), sequence).otherwise(array())

        return let(lower(or_empty(text)), extract_ids)

    def licences(self, sentence_ids: Column) -> Column:
        """Return the distinct licences whose rules match, in order of first appearance."""
        sequence = concat(lit(" "), array_join(sentence_ids, " "), lit(" "))
        for licence, _, sentences in self.rules:
            pattern = f"(?: {UNKNOWN})*+ ".join(sentences.split())
            sequence = regexp_replace(sequence, f" {pattern}(?= )", f" <{licence}>")
        return array_distinct(regexp_extract_all(sequence, lit("<(.+?)>"), 1))

    def terms(self, licences: Column) -> Column:
        """Return the highest-precedence terms among ``licences``, or null if there are none."""

        def match_terms(terms: str) -> Column:
            names = [
                lit(licence)
                for licence, rule_terms, _ in self.rules
                if rule_terms == terms
            ]
            return when(arrays_overlap(licences, array(*names)), terms)

        return coalesce(*map(match_terms, self.precedence))

    def _has_keyword(self, lower_text: Column) -> Column:
        return reduce(or_, (lower_text.contains(keyword) for keyword in self.keywords))

    def _identify(self, sentence: Column) -> Column:
        """Return a sentence's ids. There may be several, as notices often omit full stops."""
        tagged = sentence
        for name, pattern in self.sentences.items():
            tagged = regexp_replace(tagged, f" (?:{pattern})(?= )", f" <{name}>")
        fallback = array(
            when(sentence.rlike(" licens(?:e|ed|es|ing) "), UNKNOWN).otherwise(PROSE)
        )
        matched_ids = regexp_extract_all(tagged, lit("<(.+?)>"), 1)
        return let(
            matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback)
        )


def scan_licences(
    docs: DataFrame, rule_book: RuleBook = RuleBook(), text: str = "text"
) -> DataFrame:
    """Add ``licences``, ``terms`` and ``sentence_ids``, overwriting them if they exist.

    ``sentence_ids`` lists the licence-related sentences. ``terms`` comes from the licence with the
    highest precedence. If no licence matches, it is ``unknown`` when an unrecognised sentence
    mentions a licence and ``none`` otherwise, including for null and empty texts. Each row is
    scanned independently and in full.
    """

    def build_result(ids: Column) -> Column:
        fallback = when(array_contains(ids, UNKNOWN), UNKNOWN).otherwise("none")
        return let(
            rule_book.licences(ids),
            lambda licences: struct(
                licences.alias("licences"),
                coalesce(rule_book.terms(licences), fallback).alias("terms"),
                array_remove(ids, PROSE).alias("sentence_ids"),
            ),
        )

    result_columns = inline(
        array(let(rule_book.sentence_ids(column(text)), build_result))
    )
    return docs.drop("licences", "terms", "sentence_ids").select("*", result_columns)


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise a lowercase sentence for pattern matching, padding both ends with a space."""
    sentence = concat(lit(" "), sentence, lit(" "))
    for pattern, replacement in _NORMALISATIONS:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence
