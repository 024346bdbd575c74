"""Approximate maximum inner product search (MIPS) using multi-probe p-stable LSH (Lv et al., 2007).

Vectors are scaled into the unit ball and augmented with one component that places them on the unit sphere, which
reduces MIPS to Euclidean nearest neighbour search (Neyshabur and Srebro, 2015). Each hash table assigns a vector to a
bucket by quantizing several Gaussian projections. A query probes its own bucket and then adjacent ones, in order of
estimated probability of containing a neighbour. Candidates from all tables are merged and reranked by exact inner
product.

Each index block holds all hash tables for its own rows, so hot buckets do not cause skew and candidates are never
shuffled. The bucket width is tuned against brute-force results on a bounded sample of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import concat_ranges, find_run_starts
from closebook.llm.vectors import (
    BLOCK_CELLS,
    Block,
    TopKAccumulator,
    pack_blocks,
    to_padded_matrix,
    pairwise_inner_products,
    build_query_blocks,
    rank_top_k,
    rounding_error_bounds,
    search_blocks,
    select_valid_vectors,
)
from closebook.session import materialize, stage_as_parquet

_BLOCK_ROWS = 8192
# Small enough that the candidates of a query batch fit in the CPU cache.
_QUERY_BATCH_SIZE = 32
_NARROWEST, _WIDEST = 2.0**-4, 2.0**12


@dataclass(frozen=True)
class HashFamily:
    """LSH projections for all hash tables. ``directions`` has shape (tables, projections, dimensions + 1)."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    largest_norm: float
    probes_per_table: int
    width: float = _WIDEST

    @property
    def dimensions(self) -> int:
        """Number of vector dimensions before augmentation."""
        return self.directions.shape[2] - 1

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 32-bit bucket key of each vector in each table, with shape (rows, tables)."""
        scaled = vectors / self.largest_norm
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        return self._keys(np.floor(self._project(augmented))).astype(np.int32)

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe, most promising first, with shape (queries, tables, probes).

        A probe perturbs some quantized projections by one. Its cost is the sum of squared distances from the query to
        the boundaries crossed; a higher cost means a lower chance of success. Pruning to the lowest-cost probes after
        each projection gives exactly the lowest-cost probes overall.
        """
        norms = np.maximum(
            np.linalg.norm(queries, axis=1, keepdims=True), np.finfo(float).tiny
        )
        projected = self._project(
            np.column_stack([queries / norms, np.zeros(len(queries))])
        )
        cells = np.floor(projected)
        keys = self._keys(cells)[:, :, None]
        costs = np.zeros(keys.shape)
        for projection in range(projected.shape[2]):
            lower_dist = (projected - cells)[:, :, [projection]]
            key_step = self.multipliers[:, [projection]]
            costs = np.concatenate(
                [costs, costs + lower_dist**2, costs + (1 - lower_dist) ** 2], axis=2
            )
            keys = np.concatenate([keys, keys - key_step, keys + key_step], axis=2)
            best_idx = np.argsort(costs, axis=2, kind="stable")[
                :, :, : self.probes_per_table
            ]
            costs = np.take_along_axis(costs, best_idx, 2)
            keys = np.take_along_axis(keys, best_idx, 2)
        return keys.astype(np.int32)

    def _project(self, augmented: np.ndarray) -> np.ndarray:
        component_idx = [*range(augmented.shape[1] - 1), self.dimensions]
        return (
            np.tensordot(augmented, self.directions[:, :, component_idx], (1, 2))
            / self.width
            + self.shifts
        )

    def _keys(self, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) * self.multipliers).sum(axis=2) + np.arange(
            len(self.multipliers)
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index: ``blocks`` of valid vectors with their buckets, the hash family, and its recall on the sample."""

    blocks: DataFrame
    family: HashFamily
    sample_recall: float


def build_index(
    embeddings_df: DataFrame,
    k: int,
    target_recall: float = 0.96,
    num_tables: int = 16,
    probes_per_table: int = 32,
    sample_size: int = 200,
    seed: int = 0,
) -> NeighbourIndex:
    """Index all valid vectors, using about the smallest bucket width that reaches ``target_recall`` at ``k``.

    Recall is measured against all rows for at most ``sample_size`` queries, sampled by a hash of vec_id. Only those
    queries and their true neighbours are collected to the driver. Rows are filtered by
    :func:`~closebook.llm.vectors.select_valid_vectors`, excluding zero and empty vectors. Vectors are never truncated;
    shorter ones are zero-padded.
    """
    vectors_df = stage_as_parquet(
        select_valid_vectors(embeddings_df, allow_zero=False), "vectors"
    )
    norm = F.expr("sqrt(aggregate(vector, 0d, (total, x) -> total + x * x))")
    row_count, dimensions, max_norm = vectors_df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    # Add a projection each time the row count doubles, to limit the growth of bucket sizes.
    shape = (num_tables, max(row_count.bit_length() - 2, 4))
    rng = np.random.default_rng(seed)
    projections = rng.standard_normal((*shape, (dimensions or 1) + 1)), rng.random(
        shape
    )
    family = HashFamily(
        *projections, rng.integers(2**31, size=shape), max_norm or 1.0, probes_per_table
    )
    family, sample_recall = _tune_bucket_width(
        family, *_sample_ground_truth(vectors_df, k, sample_size), target_recall
    )
    blocks_df = pack_blocks(
        vectors_df, _BLOCK_ROWS, partial(_with_buckets, family=family)
    )
    return NeighbourIndex(materialize(blocks_df), family, sample_recall)


def find_nearest_neighbours(
    index: NeighbourIndex, queries: DataFrame, k: int, block_queries: int = 1024
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller vec_id. The
    row with the query's own id is excluded. A query whose probes find fewer than ``k`` rows falls back to brute force,
    which returns all rows if there are fewer than ``k``. Queries are filtered by the same rules as indexed rows, and
    other columns are ignored. The result is empty if there are no indexed rows or no queries.
    """
    family = index.family
    # Components beyond the index dimensionality would only be multiplied by zero.
    truncated = F.slice("vector", 1, family.dimensions)
    valid_df = stage_as_parquet(
        select_valid_vectors(queries, allow_zero=False).withColumn("vector", truncated),
        "queries",
    )
    query_blocks_df = build_query_blocks(
        valid_df, valid_df.count(), block_queries, partial(_with_probes, family=family)
    )
    results_df = stage_as_parquet(
        _search_top_k(index.blocks, query_blocks_df, k), "neighbours"
    )
    complete_ids_df = results_df.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id")
    )
    fallback_df = valid_df.join(complete_ids_df, "vec_id", "left_anti")
    if not (count := fallback_df.count()):
        return results_df
    complete_df = results_df.join(
        fallback_df.selectExpr("vec_id AS query_id"), "query_id", "left_anti"
    )
    return complete_df.union(
        _search_top_k(
            index.blocks, build_query_blocks(fallback_df, count, block_queries), k
        )
    )


def _with_buckets(rows: Block, family: HashFamily) -> Block:
    """Add an inverted index over all tables: sorted keys (``buckets``) and their offsets (``starts``) in ``members``."""
    keys = family.buckets(rows["vector"])
    sort_order = np.argsort(keys, axis=None)
    sorted_keys = keys.take(sort_order)
    members = (sort_order // keys.shape[1]).astype(np.int16)
    starts = find_run_starts(sorted_keys)
    return rows | {
        "buckets": sorted_keys[starts],
        "starts": np.append(starts, keys.size),
        "members": members,
    }


def _with_probes(queries: Block, family: HashFamily) -> Block:
    probes = np.concatenate(
        [
            family.probes(queries["vector"][batch])
            for batch in _iter_query_slices(queries)
        ]
    )
    return queries | {"probes": np.sort(probes.reshape(len(probes), -1))}


def _iter_query_slices(queries: Block) -> Iterator[slice]:
    return (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(queries["vec_id"]), _QUERY_BATCH_SIZE)
    )


def _search_top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows by exact score in each query's probed buckets. Blocks without probes scan all rows."""
    return rank_top_k(search_blocks(rows, queries, partial(_rerank, k=k), k, float), k)


def _candidate_mask(rows: Block, probes: np.ndarray) -> np.ndarray:
    """Return a (queries, rows) mask that is true where the row is in a bucket that the query probes, in any table."""
    bucket_idx = np.minimum(
        rows["buckets"].searchsorted(probes), len(rows["buckets"]) - 1
    )
    query_idx, probe_idx = np.nonzero(rows["buckets"][bucket_idx] == probes)
    starts, stops = rows["starts"][bucket_idx[query_idx, probe_idx] + [[0], [1]]]
    mask = np.zeros((len(probes), len(rows["vec_id"])), bool)
    flat_idx = np.repeat(query_idx * mask.shape[1], stops - starts)
    flat_idx += rows["members"].take(concat_ranges(starts, stops - starts))
    mask.ravel()[flat_idx] = True
    return mask


def _rerank(leaders: TopKAccumulator, asked: Block, rows: Block, k: int) -> None:
    """Shortlist possible top-k candidates with a matrix product, then rescore them and add them to ``leaders``."""
    queries, vectors = asked["vector"], rows["vector"]
    margins = rounding_error_bounds(queries, vectors)
    shortlist = []
    for batch in _iter_query_slices(asked):
        mask = (
            _candidate_mask(rows, asked["probes"][batch])
            if "probes" in asked
            else np.ones((1, len(vectors)), bool)
        )
        hit_idx = np.flatnonzero(mask.any(axis=0))
        mask, candidates = (
            (mask, vectors)
            if len(hit_idx) == len(vectors)
            else (mask.take(hit_idx, 1), vectors.take(hit_idx, 0))
        )
        scores = queries[batch] @ candidates.T
        cutoff = leaders.floor[batch]
        if len(hit_idx) > k and np.isneginf(cutoff).any():
            # Use the top k + 1 scores, since the query's own row may be among them.
            cutoff = np.partition(np.where(mask, scores, -np.inf), -k - 1, axis=1)[
                :, -k - 1
            ]
        query_idx, row_idx = np.divmod(
            np.flatnonzero(mask & ~(scores < (cutoff - margins[batch])[:, None])),
            len(hit_idx),
        )
        shortlist.append((query_idx + batch.start, hit_idx[row_idx]))
    query_idx, row_idx = map(np.concatenate, zip(*shortlist))
    leaders.add(
        query_idx,
        rows["vec_id"][row_idx],
        pairwise_inner_products(queries, query_idx, vectors, row_idx),
    )


def _sample_ground_truth(
    rows: DataFrame, k: int, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sampled query vectors, their true neighbours by brute force, and the query index of each neighbour."""
    sample_df = materialize(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count))
    top_k_df = materialize(
        _search_top_k(
            pack_blocks(rows, _BLOCK_ROWS),
            build_query_blocks(sample_df, count, count),
            k,
        )
    )
    sample = sample_df.toArrow().sort_by("vec_id")
    pairs = rows.join(F.broadcast(top_k_df), "vec_id").toArrow()
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), pairs["query_id"].to_numpy()
    )
    return (
        to_padded_matrix(sample["vector"]),
        to_padded_matrix(pairs["vector"]),
        query_idx,
    )


def _tune_bucket_width(
    family: HashFamily,
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_idx: np.ndarray,
    target_recall: float,
) -> tuple[HashFamily, float]:
    """Binary search for the bucket width that reaches ``target_recall``; return the tuned family and its recall.

    A true neighbour in a probed bucket is always returned, so recall can be measured without running a search.
    """

    def measure_recall(trial_family: HashFamily) -> float:
        hits = (
            trial_family.probes(queries)[query_idx]
            == trial_family.buckets(neighbours)[:, :, None]
        )
        return float(hits.any(axis=(1, 2)).mean()) if len(query_idx) else 1.0

    lower_bound = _NARROWEST
    while family.width > 1.02 * lower_bound:
        mid_family = replace(family, width=(lower_bound * family.width) ** 0.5)
        if measure_recall(mid_family) >= target_recall:
            family = mid_family
        else:
            lower_bound = mid_family.width
    return family, measure_recall(family)
