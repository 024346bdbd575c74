"""Shared helpers for the two vector searches: vector validation, query and corpus blocks, and top-k ranking.

Corpus and query vectors are packed into blocks of a few megabytes, one block per DataFrame row. Each task scans one
partition of corpus blocks (a *shard*) against a few query blocks and returns at most k hits per query. All tasks run
in a single job. Blocks are never shuffled or collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.batches import group_batches_by_size
from closebook.llm.frames import limit_arrow_batches
from closebook.session import materialize

# Arrays keyed by name: ``vec_id``, the ``vector`` matrix, and any search-specific extras.
Block = dict[str, np.ndarray]
HIT_COLUMNS = ("query_id", "vec_id", "score")
BLOCK_CELLS = 1 << 20

_QUERY_BLOCKS_PER_TASK = 8


class TopKAccumulator:
    """Tracks the top ``k`` hits for each query in a block, breaking ties by the smaller vec_id.

    Attributes:
        floor: Per query, the minimum score a candidate needs to enter the top k.
        ceiling: Per query, an upper bound on the score of any candidate the search has left unresolved.
    """

    def __init__(self, query_ids: np.ndarray, k: int, score_type: type) -> None:
        self._query_ids, self._k = query_ids, k
        self._hits = (
            np.zeros(0, np.intp),
            np.zeros(0, np.int64),
            np.zeros(0, score_type),
        )
        self.floor, self.ceiling = np.full((2, len(query_ids)), -np.inf)

    def add(self, query_idx: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        """Merge candidates into the top k of the queries at block indices ``query_idx``, excluding self-matches."""
        not_self = vec_id != self._query_ids[query_idx]
        query_idx, vec_id, score = (
            np.append(old, new[not_self])
            for old, new in zip(self._hits, (query_idx, vec_id, score))
        )
        order = np.lexsort((~vec_id, score, query_idx))
        rank = np.cumsum(np.bincount(query_idx))[query_idx[order]] - np.arange(
            len(order)
        )
        top_k = order[rank <= self._k]
        kth = order[rank == self._k]
        self._hits, self.floor[query_idx[kth]] = (
            query_idx[top_k],
            vec_id[top_k],
            score[top_k],
        ), score[kth]

    def to_batch(self, shard: int) -> pa.RecordBatch:
        """Return the accumulated hits as an output record batch for ``shard``."""
        query_idx, vec_id, score = self._hits
        columns = [
            self._query_ids[query_idx],
            vec_id,
            score,
            self.ceiling[query_idx],
            np.full(len(query_idx), shard, np.int32),
        ]
        return pa.record_batch(columns, [*HIT_COLUMNS, "ceiling", "shard"])


def select_valid_vectors(embeddings: DataFrame, allow_zero: bool) -> DataFrame:
    """Return one finite ``vector`` of doubles per ``vec_id``.

    Rows are dropped if vec_id or ``embedding`` is null, or if any component is null, NaN or infinite. Duplicate vec_ids
    are resolved by keeping the first valid vector in sort order.
    """
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(embedding AS array<double>) AS vector"
    )
    finite = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    valid = finite if allow_zero else finite.filter("exists(vector, x -> x != 0)")
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector and to at least one column."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def pack_blocks(
    vectors: DataFrame, block_size: int, preprocess: Callable[[Block], Block] = dict
) -> DataFrame:
    """Pack each partition (one ``shard``) into blocks of at most ``block_size`` vectors, or fewer for long vectors.

    Extra numeric columns are included. ``preprocess`` is applied to each block before it is serialized to ``content``.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _split_into_blocks(batches, block_size):
            other_columns = {
                name: table[name].to_numpy()
                for name in table.column_names
                if name != "vector"
            }
            content = BytesIO()
            np.savez(
                content,
                **preprocess(
                    {**other_columns, "vector": to_padded_matrix(table["vector"])}
                ),
            )
            yield pa.record_batch(
                {"size": [len(table)], "content": [content.getvalue()]}
            )

    limit_arrow_batches(vectors.sparkSession)
    return vectors.mapInArrow(pack_partition, "size bigint, content binary").withColumn(
        "shard", F.spark_partition_id()
    )


def build_query_blocks(
    queries: DataFrame,
    num_queries: int,
    block_size: int,
    preprocess: Callable[[Block], Block] = dict,
) -> DataFrame:
    """Materialize the queries (at most ``num_queries``) as blocks with unique ids, with only a few blocks per task."""
    repartitioned = queries.repartition(
        max(ceil(num_queries / block_size / _QUERY_BLOCKS_PER_TASK), 1)
    )
    return materialize(
        pack_blocks(repartitioned, block_size, preprocess).selectExpr(
            "monotonically_increasing_id() AS block", "content"
        )
    )


def search_blocks(
    corpus_blocks: DataFrame,
    query_blocks: DataFrame,
    score_block: Callable[[TopKAccumulator, Block, Block], None],
    k: int,
    score_type: type,
) -> DataFrame:
    """Cross join corpus and query blocks and call ``score_block`` on each pair to update the queries' accumulator.

    Both matrices are first truncated to the same width. Returns each shard's top ``k`` hits per query, along with the
    ``shard`` and the query's ``ceiling`` in that shard.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulators: dict[tuple[int, int], TopKAccumulator] = {}
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            query_block, corpus_block = (
                dict(np.load(BytesIO(pair[side]))) for side in ("queries", "rows")
            )
            # Dimensions present on only one side would be multiplied by zero, so they can be dropped.
            width = min(query_block["vector"].shape[1], corpus_block["vector"].shape[1])
            query_block["vector"], corpus_block["vector"] = (
                query_block["vector"][:, :width],
                corpus_block["vector"][:, :width],
            )
            if (key := (pair["shard"], pair["block"])) not in accumulators:
                accumulators[key] = TopKAccumulator(
                    query_block["vec_id"], k, score_type
                )
            score_block(accumulators[key], query_block, corpus_block)
        return (
            accumulator.to_batch(shard)
            for (shard, _), accumulator in accumulators.items()
        )

    replicated_queries = query_blocks.selectExpr("block", "content AS queries").hint(
        "shuffle_replicate_nl"
    )
    score_sql_type = "bigint" if score_type is int else "double"
    pairs = corpus_blocks.selectExpr("shard", "content AS rows").join(
        replicated_queries
    )
    return pairs.mapInArrow(
        search_partition,
        f"query_id bigint, vec_id bigint, score {score_sql_type}, ceiling double, shard int",
    )


def pairwise_inner_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products for the given index pairs. Unlike with matmul, equal vectors get exactly equal results."""
    products = np.empty(len(query_idx), queries.dtype)
    batch_size = max(BLOCK_CELLS // 16 // queries.shape[1], 1)
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (queries[query_idx[batch]] * vectors[vector_idx[batch]]).sum(
            axis=1
        )
    return products


def inner_product_bounds(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return each query's Cauchy-Schwarz bound on its inner product with any vector, including all partial sums."""
    return np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()


def rounding_error_bounds(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return each query's bound on the double-precision rounding error of its inner product with any vector."""
    return inner_product_bounds(queries, vectors) * queries.shape[1] * 2.0**-50


def rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits by score with a 1-based ``rank``, breaking ties by the smaller vec_id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    for remaining in map(
        pa.Table.from_batches, group_batches_by_size(batches, 16 * BLOCK_CELLS)
    ):
        while len(remaining):
            widths = np.maximum.accumulate(
                pc.list_value_length(remaining["vector"][:block_size]).to_numpy()
            )
            num_rows = max(
                np.count_nonzero(widths * np.arange(1, len(widths) + 1) <= BLOCK_CELLS),
                1,
            )
            yield remaining[:num_rows]
            remaining = remaining[num_rows:]
