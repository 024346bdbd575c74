"""Link a company's instruments across market transfers (same symbol) and relistings (same name)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.text import strip
from closebook.operators.instruments import PREFERRED_ID_SQL
from closebook.operators.ordering import with_row_number
from closebook.operators.relational import lookup_join
from closebook.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the lowest node of its connected component, given edges from ``node`` to a ``lower`` node.

    The root (lowest node) has no output row. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the number of iterations is logarithmic in the path length,
    and the number of edges never grows.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "lower")
        large_star = lookup_join(edges, min_neighbours, ["lower"]).selectExpr(
            "node", "coalesce(lowest, lower) AS lower"
        )
        joined = lookup_join(
            large_star, _get_min_neighbours(large_star), ["node"], "inner"
        )
        edges = materialize(
            joined.selectExpr(
                "IF(lower = lowest, node, lower) AS node", "lowest AS lower"
            ).distinct()
        )
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.selectExpr("stack(2, node, true, lower, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def build_lineages(master: DataFrame) -> DataFrame:
    """Return each instrument's lineage id, lineage size, preferred instrument and generation by listing date.

    Instruments that share a symbol or name are linked to the lowest id with that value rather than pairwise, so the
    edge count is linear in the number of instruments. Blank values create no edges.
    """
    keys = ["kind", "value"]
    identifiers = master.selectExpr(
        "instrument_id", "stack(2, 'symbol', symbol, 'name', name_kr) AS (kind, value)"
    )
    identifiers = identifiers.filter(strip("value") != "")
    min_ids = identifiers.groupBy(*keys).agg(
        F.expr("min(instrument_id) AS lower"), F.expr("count(*) AS uses")
    )
    edges = lookup_join(identifiers, min_ids.filter("uses > 1"), keys, "inner").filter(
        "instrument_id <> lower"
    )
    roots = connected_components(edges.selectExpr("instrument_id AS node", "lower"))
    members = materialize(
        master.join(roots, F.expr("instrument_id = node"), "left").selectExpr(
            "instrument_id",
            "coalesce(lower, instrument_id) AS lineage_id",
            "listing_status",
            "is_tradable",
            "asset_type",
            "listing_date",
        )
    )
    summary = members.groupBy("lineage_id").agg(
        F.expr("count(*) AS lineage_size"),
        F.expr(f"{PREFERRED_ID_SQL} AS preferred_instrument_id"),
    )
    numbered = with_row_number(
        members, ["lineage_id"], ["listing_date", "instrument_id"], "generation"
    )
    return lookup_join(numbered, summary, ["lineage_id"], "inner").selectExpr(
        "instrument_id",
        "lineage_id",
        "lineage_size",
        "preferred_instrument_id",
        "CAST(generation AS INT) AS generation",
    )
