"""Build a prefix trie over conversation turns to measure the savings from prefix caching or tree-structured training.

Texts are hashed before the shuffle. The serialized conversations, at 20 bytes per turn, are sorted and split into
*prefix shards* of bounded size, and a task packs each shard into a double-array trie. Shards are ranges of the sort
order, so a first turn or a whole conversation shared by a third of the corpus spans many shards instead of causing skew.

Only nodes on the paths of a shard's first and last conversation can have members in other shards. These *upper* nodes
are merged across shards; every other node is local to its shard and fully aggregated by its task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.llm.double_array import DoubleArrayTrie
from closebook.llm.frames import limit_arrow_batches
from closebook.operators.relational import lookup_join, semi_join_keys, union_all
from closebook.session import stage_as_parquet

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

# A turn is serialized as a hash of its role and text, followed by the byte length of its text.
_HASH_BYTES, _TURN_BYTES = 16, 20
_AGGREGATE_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# An upper node has one row per shard boundary ``path`` through it, with a ``key`` that is stable across shards. Its
# subtree aggregates cover only the local nodes below it. Children of an upper node store its key as ``parent_key``.
_SHARD_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*NODE_COLUMNS, "text_bytes", "path"), pa.int64()),
        **dict.fromkeys(("key", "parent_key", "next_key"), pa.binary()),
        "ended": pa.list_(pa.int64()),
    }
)


class PrefixTrie(NamedTuple):
    """A trie stored as two DataFrames. Nodes are keyed by ``depth`` and ``conv_id``, the smallest id among their members.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null for the root), ``n_convs`` (conversations passing through
            it), ``n_children``, ``n_leaves`` (leaves in its subtree) and ``saved_tokens`` (UTF-8 bytes of text saved by
            prefix sharing in its subtree). A subtree includes its own root.
        ends: The ids of the conversations that end at each node, as ascending arrays in ``ended``. A node with very
            many ids has several rows, with non-overlapping id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1 << 16
) -> PrefixTrie:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with one node per distinct prefix.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. ``shard_turns``
    bounds task memory and does not affect the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. A null role or text is treated
    as empty, duplicate rows count as separate turns, and rows with a null conv_id are dropped. Texts are compared
    without truncation, using 128 bits of SHA-256. Other columns are ignored. If there are no conversations, the trie
    has no nodes, not even the root.
    """
    limit_arrow_batches(turns.sparkSession)
    sort_cols = ("turns", "conv_id")
    shards = (
        _serialize_conversations(turns, conversations)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    packed = shards.mapInArrow(
        partial(_pack_shards, shard_turns=shard_turns),
        from_arrow_schema(_SHARD_NODE_SCHEMA),
    )
    shard_nodes = stage_as_parquet(packed, "trie-shards")
    local_nodes = shard_nodes.where("key IS NULL")
    boundary_nodes = shard_nodes.where("key IS NOT NULL")
    upper_nodes = stage_as_parquet(_merge_upper_nodes(boundary_nodes), "trie-upper")

    nodes = union_all(
        df.select(*NODE_COLUMNS, "parent_key") for df in (local_nodes, upper_nodes)
    )
    parents = upper_nodes.selectExpr("key AS parent_key", "conv_id AS parent_conv_id")
    upper_children = lookup_join(
        nodes.where("parent_key IS NOT NULL").drop("parent_conv_id"),
        parents,
        ["parent_key"],
    )
    upper_ends = boundary_nodes.where("ended IS NOT NULL").drop("conv_id")
    ends = (
        local_nodes.where("ended IS NOT NULL"),
        lookup_join(upper_ends, upper_nodes.select("key", "conv_id"), ["key"]),
    )
    return PrefixTrie(
        union_all([nodes.where("parent_key IS NULL"), upper_children]).select(
            *NODE_COLUMNS
        ),
        union_all(df.select("conv_id", "depth", "ended") for df in ends),
    )


def _serialize_conversations(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Serialize each conversation to one binary ``turns`` value. Texts are shuffled only when needed to break ties."""
    text_exprs = (
        f"coalesce(CAST({name} AS string), '') AS {name}" for name in ("role", "text")
    )
    valid_turns = turns.selectExpr(
        "CAST(conv_id AS bigint)", "turn", *text_exprs
    ).where("conv_id IS NOT NULL")
    digest = f"left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * _HASH_BYTES})"
    encoded = valid_turns.selectExpr(
        "*", f"unhex({digest} || lpad(hex(octet_length(text)), 8, '0')) AS code"
    )

    def collect_turns(df: DataFrame, order_by: str) -> DataFrame:
        steps = f"sort_array(collect_list(IF(code IS NULL, NULL, struct({order_by}, code)))) AS steps"
        return df.groupBy("conv_id").agg(F.expr(steps))

    extra_ids = (
        []
        if conversations is None
        else [conversations.selectExpr("CAST(conv_id AS bigint)").dropna()]
    )
    has_tie = "size(array_distinct(steps.turn)) < size(steps) AS has_tie"
    by_turn = stage_as_parquet(
        collect_turns(union_all([encoded, *extra_ids]), "turn").selectExpr(
            "conv_id", "steps.code", has_tie
        ),
        "turns",
    )
    ordered = by_turn.where("NOT has_tie").drop("has_tie")
    tied_ids = by_turn.where("has_tie").select("conv_id")
    if not tied_ids.isEmpty():
        ordered = ordered.union(
            collect_turns(semi_join_keys(encoded, tied_ids), "turn, role, text").select(
                "conv_id", "steps.code"
            )
        )
    return ordered.selectExpr(
        "conv_id", "unhex(array_join(transform(code, part -> hex(part)), '')) AS turns"
    )


def _pack_shards(
    batches: Iterable[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    shard, size = {}, 0
    for batch in batches:
        for conv_id, turns in zip(
            batch["conv_id"].to_pylist(), batch["turns"].to_pylist()
        ):
            shard[conv_id] = [
                turns[start : start + _TURN_BYTES]
                for start in range(0, len(turns), _TURN_BYTES)
            ]
            size += 1 + len(shard[conv_id])
            if size >= shard_turns:
                yield pa.RecordBatch.from_pylist(
                    list(_build_shard_nodes(shard)), _SHARD_NODE_SCHEMA
                )
                shard, size = {}, 0
    if shard:
        yield pa.RecordBatch.from_pylist(
            list(_build_shard_nodes(shard)), _SHARD_NODE_SCHEMA
        )


def _build_shard_nodes(shard: dict[int, list[bytes]]) -> Iterator[dict]:
    """Yield the trie nodes of one shard. The conversations must already be sorted by their turns."""
    trie = DoubleArrayTrie(list(shard.values()))
    nodes: dict[int, dict] = {}
    aggregates: dict[int, Counter] = defaultdict(Counter)
    ended_ids = defaultdict(list)
    for conv_id, turns in sorted(shard.items()):
        for depth, state in enumerate(trie.walk(turns)):
            if state not in nodes:
                text_bytes = (
                    int.from_bytes(turns[depth - 1][_HASH_BYTES:]) if depth else 0
                )
                nodes[state] = {
                    "conv_id": conv_id,
                    "depth": depth,
                    "text_bytes": text_bytes,
                }
            aggregates[state]["n_convs"] += 1
        ended_ids[state].append(conv_id)

    boundary_paths = {
        conv_id: trie.walk(shard[conv_id])
        for conv_id in (next(iter(shard)), next(reversed(shard)))
    }
    keys = {}
    for conv_id, path in boundary_paths.items():
        hash_chain = accumulate(
            shard[conv_id],
            lambda key, turn: blake2b(key + turn, digest_size=16).digest(),
            initial=b"",
        )
        keys.update(zip(path, hash_chain))

    for state in reversed(trie.states[1:]):
        node_stats = aggregates[state]
        parent = trie.check[state]
        if state not in keys:
            node_stats["n_leaves"] += not node_stats["n_children"]
            node_stats["saved_tokens"] += (node_stats["n_convs"] - 1) * nodes[state][
                "text_bytes"
            ]
            aggregates[parent]["n_children"] += 1
            parent_fields = {
                "parent_conv_id": nodes[parent]["conv_id"],
                "parent_key": keys.get(parent),
            }
            yield {
                **nodes[state],
                "n_children": 0,
                **node_stats,
                **parent_fields,
                "ended": ended_ids.get(state),
            }
        aggregates[parent]["n_leaves"] += node_stats["n_leaves"]
        aggregates[parent]["saved_tokens"] += node_stats["saved_tokens"]

    for conv_id, path in boundary_paths.items():
        for parent, state, child in zip([None, *path], path, [*path[1:], None]):
            links = {
                "path": conv_id,
                "key": keys[state],
                "parent_key": keys.get(parent),
                "next_key": keys.get(child),
            }
            # To avoid double counting, a node on both paths emits its aggregates and ended ids only on the first.
            yield {
                **nodes[state],
                **aggregates.pop(state, {}),
                **links,
                "ended": ended_ids.pop(state, None),
            }


def _merge_upper_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard rows of each upper node and compute its aggregates across all shards.

    An upper node's own contribution is assigned to exactly one path through it. That path also passes through all its
    ancestors, so a cumulative sum up each path, then a sum over each node's paths, counts it once per enclosing subtree.
    """
    upper_nodes = boundary_nodes.groupBy(
        "key", "parent_key", "depth", "text_bytes"
    ).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("path").alias("counted_on"),
        F.count_distinct("next_key").alias("upper_children"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _AGGREGATE_COLUMNS),
    )
    upper_nodes = upper_nodes.withColumn(
        "n_children", F.expr("n_children + upper_children")
    )
    contributions = {
        "n_leaves": "IF(n_children = 0, 1, 0)",
        "saved_tokens": "(n_convs - 1) * text_bytes",
    }
    path_window = Window.partitionBy("path").orderBy(F.desc("depth"))
    running_sums = {
        name: F.sum(F.expr(f"IF(path = counted_on, {value}, 0)")).over(path_window)
        for name, value in contributions.items()
    }
    return (
        lookup_join(boundary_nodes.select("path", "key"), upper_nodes, ["key"])
        .withColumns({f"upper_{name}": total for name, total in running_sums.items()})
        .groupBy("key", "parent_key", "conv_id", "depth", "n_convs", "n_children")
        .agg(
            *(
                F.expr(f"max({name}) + sum(upper_{name}) AS {name}")
                for name in contributions
            )
        )
        .withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    )
