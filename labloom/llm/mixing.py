"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are randomly ordered into a word stream, which repeats until it reaches the
source's target and is split into fixed-size blocks. The mix is a sequence of slots. Looking up a
slot's golden-ratio point in the cumulative weights selects its source, and its rank among that
source's slots selects its block. Any contiguous range of the mix therefore approximates the target
proportions, and the full mix meets each target word count exactly.

Stream offsets and slot ranks come from range-partitioned running sums, so a source of any size is
distributed across all tasks. Only :meth:`Mix.documents` shuffles the text itself.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    regexp_count,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from labloom.frames import collect_bounded, create_dataframe
from labloom.functions.draws import random_sort_key
from labloom.llm.expressions import column, or_empty
from labloom.operators.joins import deduplicate_by_key
from labloom.operators.ordering import (
    RANGE_COLUMN,
    ROW_NUMBER,
    Ranges,
    RunningAggregate,
    add_running_aggregates,
)
from labloom.workspace import checkpoint

MAX_SOURCES = 100_000
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_SOURCES_SCHEMA = """source string, number int, source_size long, target double, words long, blocks long,
              stride long"""
_PLACEMENT_COLUMNS = (
    "identity",
    "number",
    "start",
    "size",
    "source_size",
    "target",
    "words",
)

Source = str | None


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return regexp_count(or_empty(text), lit(f"[^{_WHITESPACE_CHARS}]+")).cast("long")


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources. Sources without a weight get zero. If every
    weighted source is capped, the targets sum to less than ``total``.
    """
    if total < 0 or max_epochs < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "Weights, the total and the number of epochs cannot be negative"
        )
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction())
    budget = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        cap = sizes[source] * Fraction(max_epochs)
        targets[source] = min(cap, budget * active_weights[source] / remaining_weight)
        budget = budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def golden_stride(count: int) -> int:
    """Return a stride coprime to ``count`` and close to ``count`` divided by the golden ratio.

    The points ``i * stride mod count`` are the golden-ratio sequence on a finite grid. Their
    discrepancy is bounded by the sum of the terms of the continued fraction of ``stride / count``.
    """

    def sum_partial_quotients(numerator: int) -> float:
        denominator, total = count, 0
        while numerator:
            total += denominator // numerator
            denominator, numerator = numerator, denominator % numerator
        return total if denominator == 1 else math.inf

    ideal = round(count * _GOLDEN_SECTION)
    return min(
        range(max(ideal - 32, 1), ideal + 33),
        key=lambda s: (sum_partial_quotients(s), abs(s - ideal)),
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with precomputed word counts per document and per source.

    A null source forms its own group, null text has zero words, and duplicate rows each count.
    Exceeding ``MAX_SOURCES`` sources raises an error.
    """

    docs: DataFrame
    text: str
    identity: Column
    measured: DataFrame
    sizes: Mapping[Source, int]

    @classmethod
    def measure(
        cls,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ) -> "Corpus":
        source_name = column(source).cast("string")
        content_hash = xxhash64(source_name, isnull(source_name), column(text))
        identity = struct(column(key).alias("doc_id"), content_hash.alias("content"))
        fields = [
            identity.alias("identity"),
            source_name.alias("source"),
            word_count(column(text)),
        ]
        doc_sizes = checkpoint(docs.select(*fields).toDF("identity", "source", "size"))
        totals = collect_bounded(
            doc_sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources"
        )
        sorted_totals = sorted(totals, key=lambda row: (row.source is None, row.source))
        return cls(docs, text, identity, doc_sizes, dict(sorted_totals))

    def mix(
        self,
        weights: Mapping[Source, float],
        total_words: float,
        max_epochs: float = 2,
        block_words: int = 1024,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix of ``total_words``, determined by the rows and seed, not by partitioning."""
        targets = capped_targets(self.sizes, weights, total_words, max_epochs)
        plans = []
        for source_idx, (source, size) in enumerate(self.sizes.items()):
            num_words = min(
                round(targets[source]), math.floor(size * Fraction(max_epochs))
            )
            num_blocks = -(-num_words // block_words)
            plans.append(
                {
                    "source": source,
                    "number": source_idx,
                    "source_size": size,
                    "target": float(targets[source]),
                    "words": num_words,
                    "blocks": num_blocks,
                    "stride": golden_stride(num_blocks),
                }
            )
        sources = broadcast(
            create_dataframe(self.docs.sparkSession, plans, _SOURCES_SCHEMA)
        )
        joined = self.measured.join(
            sources, self.measured.source.eqNullSafe(sources.source)
        )
        with_sort_key = joined.drop(sources.source).withColumn(
            "ticket", random_sort_key(["identity"], seed)
        )
        with_offsets = add_running_aggregates(
            with_sort_key,
            {"end": RunningAggregate("sum", "size")},
            ["ticket", "identity"],
            ["number"],
        )
        placements = checkpoint(
            with_offsets.withColumn("start", expr("end - size")).select(
                *_PLACEMENT_COLUMNS
            )
        )
        return Mix(
            self, sources, placements, [plan["blocks"] for plan in plans], block_words
        )


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``placed`` holds each document's ``start`` offset in its source's stream."""

    corpus: Corpus
    sources: DataFrame
    placed: DataFrame
    block_counts: list[int]
    block_words: int

    def schedule(self) -> DataFrame:
        """Return each ``slot`` with its ``source``, source index (``number``) and ``block``."""
        *boundaries, num_slots = accumulate(self.block_counts or [0])
        slots = self.placed.sparkSession.range(num_slots).toDF("slot")
        point = _lattice_point(
            col("slot"), lit(golden_stride(num_slots)), lit(max(num_slots, 1))
        )
        source_ranges = Ranges(
            point, LongType(), [str(boundary) for boundary in boundaries]
        )
        assigned = source_ranges.number(slots).withColumnRenamed(RANGE_COLUMN, "number")
        ranked = add_running_aggregates(
            assigned, {"rank": ROW_NUMBER}, ["slot"], ["number"], row_count=num_slots
        )
        # Stride through the blocks to spread out a long document's segments and repetitions.
        block = _lattice_point(col("rank"), col("stride"), col("blocks")).alias("block")
        return ranked.join(self.sources, "number").select(
            "slot", "number", "source", block
        )

    def pieces(self) -> DataFrame:
        """Return the document segments assigned to each slot, with their offsets in the block.

        The columns are ``slot``, ``offset``, ``source``, ``doc_id``, ``epoch``, ``first_word`` and
        ``word_count``. Indices are zero-based. Only a source's last block may be partial.
        """
        columns = ("epoch", "first_word", "word_count")
        return self._scheduled().select(
            "slot", "offset", "source", "identity.doc_id", *columns
        )

    def usage(self) -> DataFrame:
        """Return the number of words used from each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.
        """
        fields = ["identity", "start", "size", "source_size", "target"]
        used = (
            self._scheduled().groupBy(*fields).agg(F.sum("word_count").alias("taken"))
        )
        unused = self.placed.filter("size = 0 OR start >= words").select(
            *fields, lit(0)
        )
        return used.union(unused).select("identity.doc_id", *fields[2:], "taken")

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that uses it, truncated to the words used."""
        docs, text = self.corpus.docs, self.corpus.text
        epoch_usage = self._scheduled().groupBy("identity", "start", "epoch", "size")
        epoch_usage = epoch_usage.agg(F.sum("word_count").alias("taken"))
        aliases = [f"_{i}" for i in range(len(docs.columns))]
        keyed_docs = docs.select("*", self.corpus.identity).toDF(*aliases, "identity")
        text_alias = aliases[docs.columns.index(text)]
        words = split(
            text_alias, f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"
        )
        prefix = array_join(F.slice(words, 1, col("taken").cast("int")), "")
        truncated = when(expr("taken < size"), prefix).otherwise(col(text_alias))
        joined = deduplicate_by_key(keyed_docs, ["identity"]).join(
            epoch_usage, "identity"
        )
        return (
            joined.withColumn(text_alias, truncated).select(aliases).toDF(*docs.columns)
        )

    def _scheduled(self) -> DataFrame:
        """Split documents at block boundaries in every epoch and join each block to its slot."""
        block_size = f"{int(self.block_words)}L"
        epochs = self.placed.filter("size > 0 AND start < words").selectExpr(
            "*", "posexplode(sequence(start, words - 1, source_size)) AS (epoch, begin)"
        )
        last_word = "(least(begin + size, words) - 1)"
        segments = epochs.selectExpr(
            "*",
            f"explode(sequence(begin DIV {block_size}, {last_word} DIV {block_size})) block",
        )
        segment_start = f"greatest(begin, block * {block_size})"
        return segments.selectExpr(
            "*",
            f"{segment_start} - block * {block_size} AS offset",
            f"{segment_start} - begin AS first_word",
            f"least({last_word} + 1, (block + 1) * {block_size}) - {segment_start} AS word_count",
        ).join(self.schedule(), ["number", "block"])


def _lattice_point(index: Column, stride: Column, count: Column) -> Column:
    """Compute ``index * stride mod count`` using decimals to avoid 64-bit overflow."""
    return (index.cast("decimal(18, 0)") * stride.cast("decimal(18, 0)") % count).cast(
        "long"
    )
