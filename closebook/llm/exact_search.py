"""Exact top-k search by integer inner product, using the three-phase uniform threshold protocol (Cao and Wang, 2004).

The vector dimensions are split into m slices. For a given query, each slice of a row block produces a list of partial
scores, and a row's score is the sum of its entries in the m lists.

1. Each task collects the head (the top entries) of each local list. The k-th best score among those rows is the cutoff,
   a lower bound on the true top k scores. The last entries of a block's heads sum to a ceiling, an upper bound on the
   scores of its remaining rows.
2. The cutoff is sent to the shards whose ceiling reaches it; all other shards and queries are pruned. A row that reaches
   the cutoff scores at least cutoff / m in some list, so collecting the entries at or above that threshold is sufficient.
3. The collected rows are scored in exact integer arithmetic, and the top k are ranked.

Partial scores can be negative, so a missing entry cannot be treated as zero in the cutoff; phase 1 looks those entries
up. Each task holds all slices of its rows, so phases 2 and 3 run in the same task, which emits at most k rows per query
even when there are many duplicate vectors.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from closebook.llm.vectors import (
    HIT_COLUMNS,
    Block,
    TopKAccumulator,
    pack_blocks,
    inner_product_bounds,
    pairwise_inner_products,
    build_query_blocks,
    rank_top_k,
    rounding_error_bounds,
    search_blocks,
    select_valid_vectors,
)
from closebook.operators.relational import semi_join_keys
from closebook.session import materialize, stage_as_parquet

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


class InitialCandidates(NamedTuple):
    """The result of phase 1.

    Attributes:
        best: The ranked top rows found so far.
        open: Each ``query_id`` and ``shard`` pair that could not be pruned, with the query's ``cutoff``.
    """

    best: DataFrame
    open: DataFrame


def exact_top_k(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    lists: int = 2,
    block_queries: int = 1024,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` rows, or all if there are fewer: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Each component x is quantized to floor(``scale`` * x), the score is the
    inner product, and ties are broken by the smaller vec_id. The row with the query's own id is excluded.

    Rows are filtered by :func:`~closebook.llm.vectors.select_valid_vectors`; zero and empty vectors are kept. Vectors
    are never truncated, and shorter ones are zero-padded. Scores are clamped to the bigint range. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    quantize = partial(quantized, scale=scale)
    row_blocks = materialize(
        pack_blocks(
            select_valid_vectors(embeddings, allow_zero=True), block_rows, quantize
        )
    )
    valid_queries = select_valid_vectors(queries, allow_zero=True)
    initial_candidates = find_initial_candidates(
        row_blocks,
        build_query_blocks(valid_queries, queries.count(), block_queries, quantize),
        k,
        lists,
    )
    cutoffs = initial_candidates.open.selectExpr(
        "query_id AS vec_id", "cutoff"
    ).distinct()
    if not (num_open_queries := cutoffs.count()):
        return initial_candidates.best
    open_query_blocks = build_query_blocks(
        valid_queries.join(cutoffs, "vec_id"), num_open_queries, block_queries, quantize
    )
    open_shards = semi_join_keys(
        row_blocks, initial_candidates.open.select("shard").distinct()
    )
    remaining_hits = search_blocks(
        open_shards,
        open_query_blocks,
        partial(_scan_remaining_candidates, lists=lists),
        k,
        int,
    )
    return rank_top_k(
        initial_candidates.best.select(*HIT_COLUMNS)
        .union(remaining_hits.select(*HIT_COLUMNS))
        .distinct(),
        k,
    )


def quantized(block: Block, scale: int) -> Block:
    """Quantize the block's vectors to integers, stored as doubles so that partial scores are matrix products."""
    return block | {"vector": np.nan_to_num(np.floor(block["vector"] * scale))}


def find_initial_candidates(
    rows: DataFrame, queries: DataFrame, k: int, lists: int
) -> InitialCandidates:
    """Run phase 1 on :func:`quantized` blocks. Scanning somewhat deeper than ``k`` is cheap and tightens the ceilings."""
    hits = stage_as_parquet(
        search_blocks(
            rows, queries, partial(_scan_list_heads, lists=lists, depth=3 * k), k, int
        ),
        "list-heads",
    )
    top_hits = stage_as_parquet(rank_top_k(hits, k), "best-heads")
    cutoffs = top_hits.filter(f"rank = {k}").selectExpr("query_id", "score AS cutoff")
    shard_bounds = (
        hits.select("query_id", "shard", "ceiling").distinct().join(cutoffs, "query_id")
    )
    return InitialCandidates(
        top_hits, materialize(shard_bounds.filter("ceiling >= cutoff").drop("ceiling"))
    )


def _scan_list_heads(
    leaders: TopKAccumulator, asked: Block, rows: Block, lists: int, depth: int
) -> None:
    partial_scores = _compute_partial_scores(asked, rows, lists)
    is_candidate = np.full(partial_scores[0].shape, depth >= len(rows["vec_id"]))
    if depth < len(rows["vec_id"]):
        ceiling = rounding_error_bounds(asked["vector"], rows["vector"])
        for scores in partial_scores:
            top_indices = np.argpartition(scores, -depth, axis=1)[:, -depth:]
            np.put_along_axis(is_candidate, top_indices, True, axis=1)
            ceiling += np.take_along_axis(scores, top_indices[:, :1], axis=1)[:, 0]
        leaders.ceiling = np.maximum(leaders.ceiling, _to_upper_bound(ceiling))
    _score_candidates(leaders, asked, rows, partial_scores, is_candidate, leaders.floor)


def _scan_remaining_candidates(
    leaders: TopKAccumulator, asked: Block, rows: Block, lists: int
) -> None:
    partial_scores = _compute_partial_scores(asked, rows, lists)
    uniform_threshold = np.where(
        asked["cutoff"] > _LOWEST, asked["cutoff"] / lists, -np.inf
    )
    threshold = (
        uniform_threshold - rounding_error_bounds(asked["vector"], rows["vector"])
    )[:, None]
    is_candidate = ~np.logical_and.reduce(
        [scores < threshold for scores in partial_scores]
    )
    _score_candidates(
        leaders,
        asked,
        rows,
        partial_scores,
        is_candidate,
        np.maximum(leaders.floor, asked["cutoff"]),
    )


def _compute_partial_scores(asked: Block, rows: Block, lists: int) -> list[np.ndarray]:
    """Return a (queries, rows) matrix of partial scores for each slice of the dimensions."""
    slices = (np.array_split(block["vector"], lists, axis=1) for block in (asked, rows))
    return [query_slice @ row_slice.T for query_slice, row_slice in zip(*slices)]


def _to_upper_bound(estimates: np.ndarray) -> np.ndarray:
    """Treat overflowed (NaN) estimates as infinite so they prune nothing, and clamp the rest to the bigint minimum."""
    return np.maximum(np.nan_to_num(estimates, nan=np.inf), _LOWEST)


def _score_candidates(
    leaders: TopKAccumulator,
    asked: Block,
    rows: Block,
    partial_scores: list[np.ndarray],
    is_candidate: np.ndarray,
    min_scores: np.ndarray,
) -> None:
    """Accumulate exact scores for candidates that may reach ``min_scores``, using Python ints if int64 could overflow."""
    query_vectors = asked["vector"]
    row_vectors = rows["vector"]
    query_idx, row_idx = np.divmod(np.flatnonzero(is_candidate), len(row_vectors))
    estimates = (
        sum(scores[query_idx, row_idx] for scores in partial_scores)
        + rounding_error_bounds(query_vectors, row_vectors)[query_idx]
    )
    may_qualify = _to_upper_bound(estimates) >= min_scores[query_idx]
    query_idx, row_idx = query_idx[may_qualify], row_idx[may_qualify]
    to_int = (
        np.int64
        if inner_product_bounds(query_vectors, row_vectors).max() < 2.0**62
        else np.frompyfunc(int, 1, 1)
    )
    scores = pairwise_inner_products(
        to_int(query_vectors), query_idx, to_int(row_vectors), row_idx
    )
    leaders.add(
        query_idx,
        rows["vec_id"][row_idx],
        scores.clip(_LOWEST, _HIGHEST).astype(np.int64),
    )
