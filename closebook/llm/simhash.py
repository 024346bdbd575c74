"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

For a Hamming radius r there are 2^(r+1) - 1 bit masks such that any r bits are all excluded by at least one mask.
Fingerprints within the radius therefore match under some mask, so comparing within buckets has no false negatives.

Exact duplicates share a fingerprint and are deduplicated before the search. An oversized bucket is split with a second
set of covering masks over the bits its mask excluded, which loses no matches; at radius 4, each resulting bucket holds
at most 65,536 fingerprints. Buckets emit spanning stars instead of all pairs, so within a bucket a cluster of near
duplicates yields fewer edges than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import rebatch_by_key
from closebook.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from closebook.llm.frames import map_text_batches, row_key, unused_column_name
from closebook.operators.relational import lookup_join
from closebook.session import stage_as_parquet

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000
_BLOCK_ROWS = 200_000


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, max_bucket: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a bigint) and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest doc_id in the
    connected component, or null if all its doc_ids are null. Null texts and texts with no words have fingerprint 0 and
    are matched like any other. Rows that share a doc_id are fingerprinted independently. ``max_bucket`` affects only
    how the work is partitioned. Texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    grouped = _with_canonical_rows(
        docs.select("doc_id", "text"), shingle_words, radius, max_bucket
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, max_bucket: int = 2048
) -> DataFrame:
    """Keep only the row with the smallest doc_id in each :func:`find_near_duplicates` component, with all its columns.

    Null doc_ids sort last, ties are broken by a row hash, and identical rows are reduced to one.
    """
    key_col = unused_column_name(docs)
    grouped = _with_canonical_rows(docs, shingle_words, radius, max_bucket)
    canonical_keys = (
        grouped.filter("key = keeper.key")
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    # Spark would push a semi join below dropDuplicates. An inner join reuses the deduplication's shuffle instead.
    return (
        docs.withColumn(key_col, row_key(docs))
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col)
        .drop(key_col)
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed 64-bit integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words is a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(block := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(block)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def build_covering_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Build masks over ``bits`` such that any ``radius`` of those bits are all excluded by at least one mask.

    Each bit is assigned a nonzero binary vector of length radius + 1. The mask for a vector v contains the bits whose
    vector has an odd dot product with v. Any ``radius`` vectors are all orthogonal (mod 2) to some nonzero v.
    """
    vectors = range(1, 2 ** (radius + 1))
    assignments = [
        (bit, vectors[index % len(vectors)]) for index, bit in enumerate(bits)
    ]
    return [
        sum(
            1 << bit
            for bit, bit_vector in assignments
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values, giving the same components as all pairs within ``radius``."""
    masks = build_covering_masks(range(64), radius)
    excluded_bits = [
        [bit for bit in range(64) if not mask >> bit & 1] for mask in masks
    ]
    refined_masks = [
        [mask | submask for submask in build_covering_masks(bits, radius)]
        for mask, bits in zip(masks, excluded_bits)
    ]
    refined_masks_col = F.array(*map(_mask_array, refined_masks))[F.col("table")]
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )

    entries = fingerprints.select(
        "fingerprint", F.posexplode(_mask_array(masks)).alias("table", "mask")
    )
    oversized_buckets = stage_as_parquet(
        entries.groupBy(bucket).count().filter(F.col("count") > max_bucket),
        "crowded-buckets",
    )
    with_counts = entries.select("*", bucket).join(oversized_buckets, "bucket", "left")
    final_masks = F.when(F.col("count").isNull(), F.array("mask")).otherwise(
        refined_masks_col
    )
    members = with_counts.select(
        "fingerprint", F.explode(final_masks).alias("mask")
    ).select(bucket, "fingerprint")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "bucket", _BLOCK_ROWS):
            yield _find_bucket_edges(
                block["bucket"].to_numpy(), block["fingerprint"].to_numpy(), radius
            )

    return (
        members.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(generate_edges, EDGE_SCHEMA)
    )


def _mask_array(masks: Sequence[int]) -> Column:
    signed = np.array(masks, np.uint64).view(np.int64)
    return F.expr("array(" + ", ".join(f"{mask}L" for mask in signed) + ")")


def _find_bucket_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return spanning star edges by comparing all pairs in each bucket, one offset at a time. ``buckets`` must be sorted."""
    union_find = UnionFind(fingerprints)
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    indices = np.arange(len(buckets))
    for offset in count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        if not len(indices):
            return union_find.stars()
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
        ]
        union_find.unite(matches, matches + offset)


def _with_canonical_rows(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key`` and ``fingerprint``, with its component's canonical row as ``keeper``."""

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoded = texts.cast(pa.large_binary()).to_pylist()
            yield pa.array(
                [compute_fingerprint(text, shingle_words) for text in encoded],
                pa.int64(),
            )

    fingerprint_col = map_text_batches(
        docs.sparkSession, fingerprint_batches, "bigint"
    ).alias("fingerprint")
    fingerprinted = stage_as_parquet(
        docs.select("doc_id", row_key(docs).alias("key"), fingerprint_col),
        "fingerprints",
    )
    nulls_last = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    distinct_fingerprints = stage_as_parquet(
        fingerprinted.groupBy("fingerprint").agg(F.min(nulls_last).alias("first")),
        "distinct-fingerprints",
    )
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, radius, max_bucket)
    )
    joined = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = joined.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_rows = with_roots.groupBy("root").agg(F.min("first").alias("keeper"))
    return fingerprinted.join(
        lookup_join(with_roots, canonical_rows, ["root"], "inner").select(
            "fingerprint", "keeper"
        ),
        "fingerprint",
    )
