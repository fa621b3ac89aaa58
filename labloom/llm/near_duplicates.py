"""Group near-duplicate documents into classes by weighted Jaccard similarity of word shingles.

1. Compute a BagMinHash signature for each text. Link documents with identical shingle multisets
   immediately and keep one representative.
2. Split signatures into LSH bands. Documents that match in a band share a bucket.
3. Compare each document with the leaders (smallest ids) of its buckets. This takes linear time and
   merges a group of duplicates of any size.
4. Exhaustively compare cross-class pairs in buckets that still contain multiple classes, using
   tiles of bounded size. Step 3 is therefore only an optimization and never limits recall.

Every edge is verified on the exact multisets, and only edges that merge classes are emitted.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    row_number,
    struct,
    substring,
    xxhash64,
)

from labloom.llm.arrays import parent_indices, chunk_slices, spread
from labloom.llm.bag_minhash import Bags, compute_signatures
from labloom.llm.batches import (
    append_columns,
    to_binary_array,
    build_list_array,
    map_groups,
    to_utf8_buffer,
)
from labloom.llm.components import connected_components
from labloom.llm.expressions import column, or_empty
from labloom.operators.joins import KeySet, fits_broadcast
from labloom.workspace import checkpoint

# A tile holds two blocks. Counting each document as at least DOCUMENT_BYTES bounds their row count.
BLOCK_BYTES = 4 * 2**20
DOCUMENT_BYTES = 4096
MAX_INITIAL_LEADERS = 3
_COMPARISON_BATCH_SIZE = 2**22
_REQUEST_SCHEMA = "tile long, doc_id long, class_id long, partners array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no bucket is 1 in 17,000 at the threshold
    and 1 in 30 billion at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """Minimum matching slots: five standard deviations below the mean at the threshold."""
        expected = self.slots * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its connected component.

    ``key`` must be an integer column. Rows with a null id are skipped. Rows that share an id count
    as one document, which can match on any of its texts. Texts shorter than a shingle match only
    identical word sequences. Null, empty and blank texts are duplicates of each other. Other
    columns are ignored.
    """
    signatures, classes = _find_duplicate_members(docs, similarity, key, text)
    self_edges = signatures.selectExpr("doc_id AS node", "doc_id AS root")
    return (
        classes.union(self_edges)
        .groupBy("node")
        .agg(F.min("root"))
        .toDF("doc_id", "class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its class, preserving all columns."""
    duplicates = _find_duplicate_members(docs, similarity, key, text)[1].select("node")
    condition = docs[docs.columns.index(key)] == duplicates["node"]
    return docs.join(
        broadcast(duplicates) if fits_broadcast(duplicates) else duplicates,
        condition,
        "left_anti",
    )


def _find_duplicate_members(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return all signatures, and each non-root ``node`` with its class ``root`` (smallest id)."""
    texts = docs.select(
        column(key).cast("long").alias("doc_id"), or_empty(column(text)).alias("text")
    ).filter("doc_id IS NOT NULL")
    signatures = checkpoint(_add_signatures(texts, similarity))
    unique_docs = checkpoint(
        signatures.groupBy("digest", "signature").agg(
            F.min("doc_id").alias("doc_id"), F.max("weight").alias("weight")
        )
    )
    roots = unique_docs.select("digest", "signature", col("doc_id").alias("root"))
    exact_edges = signatures.join(roots, ["digest", "signature"]).selectExpr(
        "doc_id AS node", "root"
    )

    members = checkpoint(_find_shared_buckets(unique_docs, similarity))
    candidates = KeySet.of(checkpoint(members.select("doc_id").distinct()), ["doc_id"])
    verify = partial(
        _verify_candidate_pairs,
        checkpoint(candidates.select(texts).distinct()),
        similarity,
    )

    classes = connected_components(
        exact_edges.union(verify(_build_leader_requests(members)))
    )
    missed_edges = checkpoint(
        verify(_build_remaining_requests(members, classes, unique_docs, similarity))
    )
    if missed_edges.count():
        classes = connected_components(classes.union(missed_edges))
    return signatures, classes


def _add_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batch(batch: pa.Array) -> list[pa.Array | np.ndarray]:
        bags = Bags.of(batch, similarity.shingle_words)
        matrix = compute_signatures(bags, similarity.slots)
        offsets = np.arange(len(matrix) + 1) * similarity.slots
        return [
            bags.digests(),
            to_binary_array(matrix.ravel(), offsets).cast(pa.binary()),
        ]

    signatures = append_columns(
        texts, "text", hash_batch, "digest long, signature binary"
    )
    weight = octet_length("text").cast("long") + DOCUMENT_BYTES
    return signatures.withColumn("weight", weight).drop("text")


def _blocks(weight: Column, other_weight: Column) -> Column:
    """Return the block count for ``weight`` bytes compared against ``other_weight`` bytes.

    The other side is replicated to every block, so the smaller it is, the smaller blocks can be.
    """
    block_size = least(greatest(other_weight, lit(BLOCK_BYTES // 8)), lit(BLOCK_BYTES))
    return ceil(weight / block_size)


def _find_shared_buckets(
    unique_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per member of each multi-document bucket, with the bucket's ``leader``."""
    band_width = similarity.band_slots
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_width + 1, band_width))
        for band in range(similarity.bands)
    ]
    members = unique_docs.select(
        "doc_id", "weight", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        _blocks(F.sum("weight"), F.max("weight")).alias("blocks"),
        count("*").alias("size"),
    )
    shared_buckets = checkpoint(buckets.filter("size > 1").drop("size"))
    return (
        KeySet.of(shared_buckets, ["bucket"])
        .narrow(members)
        .join(shared_buckets, "bucket")
    )


def _build_leader_requests(members: DataFrame) -> DataFrame:
    """Build requests to compare each document with the leaders it shares the most buckets with."""
    by_pair = (
        members.filter("doc_id != leader")
        .repartition("doc_id")
        .groupBy("doc_id", "leader")
    )
    rank_window = Window.partitionBy("doc_id").orderBy(desc("meetings"), "leader")
    pairs = (
        by_pair.agg(count("*").alias("meetings"), F.max("blocks").alias("blocks"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= MAX_INITIAL_LEADERS)
    )
    endpoints = pairs.selectExpr(
        "xxhash64(leader, pmod(xxhash64(doc_id), blocks)) AS tile",
        "stack(2, leader, doc_id, doc_id, NULL) AS (doc_id, partner)",
    )
    grouped = endpoints.groupBy("tile", "doc_id").agg(
        collect_list("partner").alias("partners")
    )
    return grouped.selectExpr("tile", "doc_id", "doc_id AS class_id", "partners")


def _build_remaining_requests(
    members: DataFrame,
    classes: DataFrame,
    unique_docs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build requests to compare all cross-class pairs with a shared bucket and similar signatures.

    Documents outside a bucket's largest class go in the leading blocks, and that class fills the
    rest. Each tile pairs a leading block with itself or with a later block.
    """
    labelled = checkpoint(
        members.join(classes.toDF("doc_id", "root"), "doc_id", "left").selectExpr(
            "bucket", "band", "doc_id", "weight", "coalesce(root, doc_id) AS class_id"
        )
    )
    class_weights = labelled.groupBy("bucket", "class_id").agg(
        F.sum("weight").alias("weight")
    )
    other_weight = F.sum("weight") - F.max("weight")
    block_counts = class_weights.groupBy("bucket").agg(
        F.max(struct("weight", "class_id"))["class_id"].alias("largest"),
        _blocks(other_weight, F.sum("weight")).alias("outside"),
        _blocks(F.max("weight"), other_weight).alias("inside"),
    )
    block_expr = """CASE WHEN class_id = largest THEN outside + pmod(xxhash64(doc_id), inside)
                    ELSE pmod(xxhash64(doc_id), outside) END"""
    other_block_expr = (
        "explode(sequence(0, outside + if(class_id = largest, 0, inside) - 1))"
    )
    tiles = (
        labelled.join(checkpoint(block_counts.filter("outside > 0")), "bucket")
        .join(unique_docs.select("doc_id", "signature"), "doc_id")
        .selectExpr("*", f"{block_expr} AS block", f"{other_block_expr} AS facing")
        .selectExpr(
            "xxhash64(bucket, least(block, facing), greatest(block, facing)) AS tile",
            "block <= facing AS asks",
            "block >= facing AS answers",
            *("band", "doc_id", "class_id", "signature"),
        )
    )
    return map_groups(
        tiles, "tile", partial(_filter_candidate_pairs, similarity), _REQUEST_SCHEMA
    )


def _filter_candidate_pairs(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    """Keep pairs with enough matching signature slots, only in the first band they share."""
    signatures = to_utf8_buffer(rows["signature"])[0].reshape(len(rows), -1)
    is_left, is_right, bands, ids, classes = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("asks", "answers", "band", "doc_id", "class_id")
    )
    counts = np.zeros(len(rows), np.int64)
    is_paired = np.zeros(len(rows), bool)
    partners = [ids[:0]]
    for start, stop in pairwise(tiles):
        left_rows, right_rows = (
            start + np.flatnonzero(side[start:stop]) for side in (is_left, is_right)
        )
        batch_size = 1 + _COMPARISON_BATCH_SIZE // (
            1 + len(right_rows) * similarity.slots
        )
        for offset in range(0, len(left_rows), batch_size):
            left_batch = left_rows[offset : offset + batch_size]
            # A block compared with itself yields every pair twice, so keep only one ordering.
            class_predicate = np.not_equal if not is_right[left_batch[0]] else np.less
            left, right = np.nonzero(
                class_predicate(classes[left_batch, None], classes[right_rows])
            )
            left, right = left_batch[left], right_rows[right]
            slot_matches = signatures[left] == signatures[right]
            similar = np.flatnonzero(
                slot_matches.sum(axis=1, dtype=np.int16) >= similarity.least_agreement
            )
            band_matches = (
                slot_matches[similar]
                .reshape(-1, similarity.bands, similarity.band_slots)
                .all(axis=2)
            )
            selected = similar[band_matches.argmax(axis=1) == bands[start]]
            np.add.at(counts, left[selected], 1)
            is_paired[left[selected]] = is_paired[right[selected]] = True
            partners.append(ids[right[selected]])
    requests = rows.append_column(
        "partners", build_list_array(np.concatenate(partners), counts)
    )
    return requests.select(["tile", "doc_id", "class_id", "partners"]).filter(is_paired)


def _verify_candidate_pairs(
    texts: DataFrame, similarity: SimilarityConfig, requests: DataFrame
) -> DataFrame:
    """Join requests to their texts, one copy per tile, and return the verified edges."""
    verify = partial(_verify_tiles, similarity)
    return map_groups(
        requests.join(texts, "doc_id"), "tile", verify, "node long, root long"
    )


def _verify_tiles(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    """Link each class to the smallest connected class id in its tile, skipping merged pairs."""
    tile_sizes = np.diff(tiles)
    rows = rows.take(
        np.lexsort([rows["doc_id"].to_numpy(), parent_indices(tile_sizes)])
    )
    old_classes = rows["class_id"].to_numpy()
    new_classes = old_classes.copy()
    tile_bytes = np.diff(to_utf8_buffer(rows["text"])[1][tiles])
    for chunk in chunk_slices(tile_bytes, BLOCK_BYTES):
        span = slice(tiles[chunk.start], tiles[chunk.stop])
        _merge_classes(
            similarity,
            rows[span],
            tiles[chunk.start : chunk.stop + 1] - span.start,
            new_classes[span],
        )
    return pa.record_batch([old_classes, new_classes], ["node", "root"]).filter(
        old_classes != new_classes
    )


def _merge_classes(
    similarity: SimilarityConfig,
    rows: pa.RecordBatch,
    tiles: np.ndarray,
    classes: np.ndarray,
) -> None:
    bags = Bags.of(rows["text"], similarity.shingle_words)
    ids = rows["doc_id"].to_numpy()
    partners = rows["partners"].values.to_numpy()
    offsets = rows["partners"].offsets.to_numpy()
    for start, stop in pairwise(tiles):
        tile_ids, tile_classes = ids[start:stop], classes[start:stop]
        for row in start + np.flatnonzero(np.diff(offsets[start : stop + 1])):
            partner_ids = partners[offsets[row] : offsets[row + 1]]
            lower, upper = (
                np.searchsorted(tile_ids, partner_ids, side)
                for side in ("left", "right")
            )
            candidates = spread(start + lower, upper - lower)
            candidates = candidates[classes[candidates] != classes[row]]
            if len(candidates):
                matches = candidates[
                    bags.similarity(row, candidates) >= similarity.threshold
                ]
                merged_classes = classes[np.append(matches, row)]
                tile_classes[np.isin(tile_classes, merged_classes)] = (
                    merged_classes.min()
                )
