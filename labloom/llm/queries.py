"""Queries that apply the operators to a corpus. Each takes a SparkSession and a data directory."""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from labloom.llm.bpe import Codec, round_trip_digests
from labloom.llm.language import LanguageModel
from labloom.llm.licences import scan_licences
from labloom.llm.mixing import Corpus, Mix
from labloom.llm.near_duplicates import duplicate_classes
from labloom.llm.repeats import remove_repeats
from labloom.llm.toxicity import ToxicityModel
from labloom.llm.vector_search import VectorIndex
from labloom.queries.lab import read

TOKENIZER_FILE = "word_bpe_49k.json"
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE, MAX_EPOCHS = 1.5, 2
QUERY_SAMPLE_INTERVAL = 50


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate class."""
    return duplicate_classes(read(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, of=4))
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the terms they imply."""
    return scan_licences(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    docs = read(spark, data_dir, "documents")
    texts = docs.select("doc_id", _in_fold(1, of=3).alias("held_out"), "text")
    return train_toxicity_model(spark, data_dir).score(texts).drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, excluding self-matches."""
    vectors = read(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix."""
    return build_weighted_mix(read(spark, data_dir, "documents")).usage()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip_digests(docs, load_word_codec()).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats for passages of 50+ bytes found in an earlier document."""
    deduplicated = remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return ToxicityModel.fit(read(spark, data_dir, "documents"), train_labels)


def build_weighted_mix(docs: DataFrame) -> Mix:
    corpus = Corpus.measure(docs)
    weights = dict(zip(corpus.sizes, cycle(SOURCE_WEIGHTS)))
    return corpus.mix(weights, MIX_SHARE * sum(corpus.sizes.values()), MAX_EPOCHS)


def load_word_codec(tokenizer_dir: str | None = None) -> Codec:
    """Load the tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Codec.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
