"""Return comovement: first principal component loadings and similarity search for highly correlated pairs.

Both use *profiles*: an instrument's mean-centred, L2-normalised return vector, with one entry per date and zeros for
missing returns. Instruments far outnumber dates, so neither builds an instrument-by-instrument matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.numbers import EPSILON
from closebook.operators.relational import (
    broadcast_if_small,
    lookup_join,
    semi_join_keys,
    hint_shuffle_join,
)
from closebook.research.series import filter_returns_within_limit
from closebook.session import materialize

MIN_RETURNS = 60
# Maximum number of profiles converted to a dense matrix at a time.
PROFILES_PER_BLOCK = 1000
# Random hyperplanes per signature, and the number of 64-bit signature words used to prefilter pairs within a bucket.
NUM_HYPERPLANES = 1024
SCREEN_WORDS = 4


@dataclass(frozen=True)
class ReturnProfiles:
    """Sparse return profiles, with their count and the sorted epoch days that index their entries."""

    rows: DataFrame
    count: int
    days: np.ndarray

    @classmethod
    def of(cls, adjusted: DataFrame) -> ReturnProfiles:
        """Build profiles for instruments with at least ``MIN_RETURNS`` within-limit returns and non-zero variance."""
        rows = materialize(
            filter_returns_within_limit(adjusted)
            .groupBy("instrument_id")
            .agg(
                F.expr(
                    "collect_list(struct(unix_date(trade_date) AS day, daily_return)) AS returns"
                ),
                F.expr("stddev_samp(daily_return) AS deviation"),
            )
            .filter(f"size(returns) >= {MIN_RETURNS} AND deviation > {EPSILON}")
            .drop("deviation")
        )
        counts_by_day = (
            rows.selectExpr("posexplode(returns.day)")
            .groupBy("col")
            .agg(F.expr("count_if(pos = 0)"))
            .collect()
        )
        return cls(
            rows,
            sum(profile_count for _, profile_count in counts_by_day),
            np.array(sorted(day for day, _ in counts_by_day)),
        )

    def map_matrices(
        self,
        func: Callable[
            [Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]], Iterator[dict]
        ],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each partition's batches of instrument ids, return counts and dense profile matrices.

        ``func`` must yield dicts that map column names to arrays. Two-dimensional arrays become array columns.
        """
        days = self.days

        def to_dense_matrices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            blocks = (
                batch.slice(offset, PROFILES_PER_BLOCK)
                for batch in batches
                for offset in range(0, len(batch), PROFILES_PER_BLOCK)
            )
            for block in blocks:
                counts = block["returns"].value_lengths().to_numpy().astype(np.int64)
                return_days, returns = (
                    column.to_numpy() for column in block["returns"].flatten().flatten()
                )
                row_indices = np.repeat(np.arange(len(counts)), counts)
                matrix = np.zeros((len(counts), len(days)))
                matrix[row_indices, np.searchsorted(days, return_days)] = (
                    returns - (np.bincount(row_indices, returns) / counts)[row_indices]
                )
                yield block[
                    "instrument_id"
                ].to_numpy(), counts, matrix / np.linalg.norm(
                    matrix, axis=1, keepdims=True
                )

        def to_arrow_array(values: np.ndarray) -> pa.Array:
            if values.ndim == 1:
                return pa.array(values)
            return pa.ListArray.from_arrays(
                np.arange(len(values) + 1, dtype=np.int32) * values.shape[1],
                values.ravel(),
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in func(to_dense_matrices(batches)):
                yield pa.record_batch(
                    {name: to_arrow_array(values) for name, values in columns.items()}
                )

        return self.rows.mapInArrow(process_partition, schema)


def _compute_gram_matrix(profiles: ReturnProfiles) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X'X`` and the column sums of X blockwise in a single pass, where each row of X is a profile."""

    def compute_partial_sums(matrices):
        total = sum(
            matrix.T @ np.column_stack([matrix, np.ones(len(matrix))])
            for _, _, matrix in matrices
        )
        if np.ndim(total):
            yield {"row_no": np.arange(len(total)), "cells": total}

    partial_sums = profiles.map_matrices(
        compute_partial_sums, "row_no bigint, cells array<double>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("cells")))).alias(
        "cells"
    )
    total = np.stack(
        partial_sums.groupBy("row_no")
        .agg(vector_sum)
        .toArrow()
        .sort_by("row_no")["cells"]
        .to_numpy()
    )
    return total[:, :-1], total[:, -1]


def compute_leading_factor(profiles: ReturnProfiles) -> DataFrame:
    """Compute each instrument's ``loading`` on the first principal component, and its explained variance ratio.

    The eigendecomposition uses the date-by-date Gram matrix, which is bounded by the calendar: 50 MB for ten years.
    """
    schema = "instrument_id bigint, observations bigint, loading double"
    if not profiles.count:
        return profiles.rows.sparkSession.createDataFrame(
            [], f"{schema}, variance_share double"
        )
    gram, column_sums = _compute_gram_matrix(profiles)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    variance = eigenvalues[-1]
    component = eigenvectors[:, -1]
    weights = component / sqrt(variance) * (1 if column_sums @ component >= 0 else -1)

    def compute_loadings(matrices):
        for ids, counts, matrix in matrices:
            yield {
                "instrument_id": ids,
                "observations": counts,
                "loading": matrix @ weights,
            }

    return profiles.map_matrices(compute_loadings, schema).withColumn(
        "variance_share", F.lit(float(variance) / profiles.count)
    )


def find_similar_pairs(
    profiles: ReturnProfiles,
    threshold: float = 0.8,
    miss_rate: float = 0.03,
    block_size: int = 2000,
    seed: int = 7,
) -> DataFrame:
    """Find nearly all profile pairs with cosine similarity of at least ``threshold``, with their exact ``similarity``.

    Uses random-hyperplane locality-sensitive hashing (Charikar, 2002) and compares only profiles that match on a band
    of signature bits. Band width grows with the profile count to keep buckets small, and the number of bands grows so
    that a pair exactly at the threshold is missed with a probability of about ``miss_rate``.

    When a market has a common factor, weakly correlated pairs grow quadratically with the instrument count. They are
    pruned by Hamming distance, first on a signature prefix and then on the full signature, so that profiles are joined
    only to close pairs.
    """
    mismatch_prob = acos(threshold) / pi
    band_bits = min(max(ceil(log2(max(profiles.count, 2))) - 1, 8), 40)
    num_bands = ceil(
        log(miss_rate) / log(1 - min((1 - mismatch_prob) ** band_bits, 0.5))
    )
    num_dates = len(profiles.days)

    def compute_signatures(matrices):
        rng = np.random.default_rng(seed)
        hyperplanes = rng.standard_normal((num_dates, NUM_HYPERPLANES))
        bit_indices = np.array(
            [
                rng.choice(NUM_HYPERPLANES, band_bits, replace=False)
                for _ in range(num_bands)
            ]
        )
        for ids, _, matrix in matrices:
            signs = matrix @ hyperplanes > 0
            buckets = np.tile(np.arange(num_bands), (len(ids), 1))
            for bit in range(band_bits):
                buckets = buckets * 2 + signs[:, bit_indices[:, bit]]
            signatures = np.packbits(signs, axis=1).view(np.int64)
            yield {
                "id": ids,
                "profile": matrix,
                "screen": signatures,
                "buckets": buckets,
            }

    hashed = materialize(
        profiles.map_matrices(
            compute_signatures,
            "id bigint, profile array<double>, screen array<bigint>, buckets array<bigint>",
        )
    )

    def max_hamming_distance(num_bits: int, num_sigmas: int) -> int:
        return int(
            num_bits * mismatch_prob
            + num_sigmas * sqrt(num_bits * mismatch_prob * (1 - mismatch_prob))
        )

    candidates = _find_candidate_pairs(
        hashed, max_hamming_distance(64 * SCREEN_WORDS, 4), block_size
    )
    hamming_expr = " + ".join(
        f"bit_count(screen[{n}] ^ peer_screen[{n}])"
        for n in range(NUM_HYPERPLANES // 64)
    )
    close_pairs = _with_both(candidates, hashed, "screen").filter(
        f"{hamming_expr} <= {max_hamming_distance(NUM_HYPERPLANES, 5)}"
    )
    close_pairs = materialize(close_pairs.selectExpr("id", "peer_id"))
    matched_profiles = semi_join_keys(
        hashed, close_pairs.selectExpr("explode(array(id, peer_id)) AS id").distinct()
    )
    cosine_expr = "aggregate(zip_with(profile, peer_profile, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    return (
        _with_both(close_pairs, matched_profiles, "profile")
        .selectExpr("id AS instrument_id", "peer_id", f"{cosine_expr} AS similarity")
        .filter(F.col("similarity") >= threshold)
    )


def _with_both(pairs: DataFrame, hashed: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``hashed`` onto both sides of each pair, aliasing the peer's value as ``peer_<column>``."""
    left = hashed.selectExpr("id", column)
    right = hashed.selectExpr("id AS peer_id", f"{column} AS peer_{column}")
    return pairs.join(hint_shuffle_join(left), "id").join(
        hint_shuffle_join(right), "peer_id"
    )


def _find_candidate_pairs(
    hashed: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return distinct pairs that share a bucket and whose signature prefixes differ in at most ``max_distance`` bits.

    To handle skew, buckets with more than ``block_size`` members are salted into blocks, and each pair of blocks gets
    its own join key. This spreads a large cluster of near-duplicates across tasks without losing any pairs. Both sides
    of the self-join have the same rows and keys, so they reuse one shuffle.
    """
    word_cols = [f"word_{index}" for index in range(SCREEN_WORDS)]
    word_exprs = (f"screen[{n}] AS {word}" for n, word in enumerate(word_cols))
    bucketed = hashed.selectExpr("id", *word_exprs, "explode(buckets) AS bucket")
    skewed_buckets = bucketed.groupBy("bucket").count().filter(f"count > {block_size}")
    block_counts = materialize(
        skewed_buckets.selectExpr("bucket", f"ceil(count / {block_size}) AS blocks")
    )
    block_pair_key = (
        "least(block, peer_block) * blocks + greatest(block, peer_block) AS cell"
    )
    salted = (
        lookup_join(bucketed, broadcast_if_small(block_counts), ["bucket"])
        .fillna(1, "blocks")
        .selectExpr(
            "*",
            "pmod(xxhash64(id), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS peer_block",
        )
        .selectExpr(
            "bucket",
            block_pair_key,
            "IF(block = peer_block, NULL, block < peer_block) AS side",
            "id",
            *word_cols,
        )
    )
    hamming_expr = " + ".join(
        f"bit_count(own.{word} ^ peer.{word})" for word in word_cols
    )
    return (
        salted.alias("own")
        .join(hint_shuffle_join(salted.alias("peer")), ["bucket", "cell"])
        .filter(
            f"own.id < peer.id AND (own.side = peer.side) IS NOT TRUE AND {hamming_expr} <= {max_distance}"
        )
        .selectExpr("own.id AS id", "peer.id AS peer_id")
        .distinct()
    )
