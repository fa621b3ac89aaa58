"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. To run as a script, pass that directory and the output path:

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py CORPUS TARGET
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from labloom.llm import bpe
from labloom.llm.near_duplicates import drop_near_duplicates
from labloom.llm.queries import (
    train_toxicity_model,
    build_weighted_mix,
    load_word_codec,
)
from labloom.llm.repeats import remove_repeats
from labloom.queries.lab import read
from labloom.session import build_session
from labloom.workspace import get_checkpoint_dir, generate_unique_name


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents emptied as a result.

    Multi-byte characters are never split. Null texts become empty strings.
    """
    aliases = [
        name if name in ("doc_id", "text") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    deduped_df = remove_repeats(docs.toDF(*aliases), whole_characters=True)
    filtered_df = deduped_df.filter("n_bytes = 0 OR octet_length(kept) > 0")
    decoded_df = filtered_df.withColumn("text", col("kept").cast("string"))
    return _recompute_char_counts(decoded_df.select(aliases).toDF(*docs.columns))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Documents with no words are dropped."""
    return _recompute_char_counts(build_weighted_mix(docs).documents())


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ``ids`` and token count, ``n_tokens``."""
    return bpe.encode(docs, load_word_codec()).drop("text")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed_by_source),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    run_dir = f"{get_checkpoint_dir(spark)}/corpus_{generate_unique_name()}"
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.target)


if __name__ == "__main__":
    main()
