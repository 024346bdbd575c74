"""Distributed connected components for graphs whose edges do not fit on one machine.

Contraction and shortcutting alternate, as in the large-star/small-star algorithm of Kiveris et al. (2014), until every
component is a star centered on its smallest node. Edges are grouped only by their larger endpoint, so the center of a
large star does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import rebatch_by_key
from closebook.operators.relational import lookup_join
from closebook.session import stage_as_parquet

EDGE_SCHEMA = "node bigint, parent bigint"


class UnionFind:
    """Vectorized union-find over the distinct values of one block."""

    def __init__(self, values: np.ndarray) -> None:
        self._nodes, self._node_at = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the values at indices ``left`` pairwise with those at indices ``right``."""
        left = self._node_at[left]
        right = self._node_at[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root value to the smallest value in its set, so fewer edges than values."""
        is_child = self._roots != np.arange(len(self._nodes))
        return pa.record_batch(
            {
                "node": self._nodes[is_child],
                "parent": self._nodes[self._roots[is_child]],
            }
        )


def connected_components(edges: DataFrame, block_edges: int = 500_000) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` has undirected ``node`` and ``parent`` columns. Each task holds about ``block_edges`` edges at a time.
    """
    oriented_edges = edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    edges = _contract_edges(oriented_edges, block_edges)
    while not _is_star_forest(edges):
        edges = _contract_edges(_shortcut_edges(edges), block_edges)
    return edges.withColumnRenamed("parent", "root")


def _contract_edges(edges: DataFrame, block_edges: int) -> DataFrame:
    """Partition edges by node and replace each block of edges with one star per local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "node", block_edges):
            union_find = UnionFind(
                np.concatenate([block["node"].to_numpy(), block["parent"].to_numpy()])
            )
            union_find.unite(np.arange(len(block)), np.arange(len(block)) + len(block))
            yield union_find.stars()

    return stage_as_parquet(
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, EDGE_SCHEMA),
        "component-edges",
    )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Point each edge at its smallest grandparent, if it has one (pointer jumping)."""
    grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    return lookup_join(edges, grandparents, ["parent"]).select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count_if("is_child").alias("parents"), F.count("*").alias("edges")
    )
    return degrees.filter("parents > 0 AND edges > 1").count() == 0
