"""Resample a corpus to target source weights using pivotal dependent rounding (Deville and Tillé, 1998).

A document's expected copy count is its source's target divided by its source's size. The integer part is guaranteed,
and the fractional part is the probability of one extra copy. Undecided documents are paired, and probability mass
(measured in words) is transferred at random until one probability reaches 0 or 1; the other document is then paired
with the next. Each transfer preserves the pair's expected word count and each document's marginal probability.

Documents are hash-partitioned into leaves of bounded size, so a large source is distributed across the cluster. Each
leaf leaves at most one document undecided, and those are resolved level by level in a tree reduction. The last one, at
a source's root, is rounded to the nearest integer, so a source misses its target by at most half a document.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.frames import row_key, unused_column_name
from closebook.operators.ordering import with_row_number
from closebook.operators.relational import lookup_join, union_all
from closebook.session import create_local_df, stage_as_parquet

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Probability mass is stored in fixed point with this many units per word, so transfers are exact.
_PROBABILITY_SCALE = 1 << 24
_MAX_GROUP_ROWS = 1024


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources.sparkSession,
            weights.items(),
            {"source": "string", "weight": "double"},
        )
        return lookup_join(sources, weights_df, ["source"]).fillna({"weight": default})

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [], [F.asc_nulls_last("source")], "place")
        return numbered.withColumn(
            "weight", F.lit(list(cycle))[(F.col("place") - 1) % len(cycle)]
        ).drop("place")

    return add_weights


def allocate_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``share`` of the total ``source_size`` in proportion to ``weight``.

    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed to the other
    sources by weight. If every source is capped, the remainder is left unallocated.
    """
    weight = F.col("weight").cast("double")
    cap = F.col("source_size").cast("double") * max_copies
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        total_size, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight,
            (share * total_size - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 2048,
) -> DataFrame:
    """Compute the number of ``copies`` of every row. Pass the plan to :func:`apply_mix` or :func:`copies_per_row`.

    A row's ``size`` is its word count, split on ASCII whitespace; null and empty texts have size zero and get no
    copies. A null source is treated like any other. Exact duplicate rows are planned in groups, where ``rows`` is the
    group size and ``copies`` is the group total. The plan depends on the rows and ``seed``, not on partitioning. Each
    tree node holds about ``fan_in`` rows. Texts are never truncated, and empty input returns an empty plan.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    groups = stage_as_parquet(_group_identical_rows(docs, seed), "mix-portions")
    sizes = groups.groupBy("source").agg(
        F.sum(F.expr("size * rows")).alias("source_size"), F.count("*").alias("n")
    )
    sizes = stage_as_parquet(sizes, "mix-sources")
    sources = stage_as_parquet(
        allocate_source_targets(weighting(sizes), share, max_copies), "mix-targets"
    )

    sampling_rate = F.when(
        F.col("size") > 0, F.try_divide("target", "source_size")
    ).otherwise(0.0)
    expected_copies = F.least(sampling_rate, F.lit(max_copies)) * F.col("rows")
    undecided = lookup_join(groups, sources, ["source"], "inner").select(
        *groups.columns,
        "source_size",
        "target",
        F.floor(expected_copies).alias("copies"),
        F.round(
            (expected_copies - F.floor(expected_copies))
            * F.col("size")
            * _PROBABILITY_SCALE
        )
        .cast("bigint")
        .alias("mass"),
        F.pmod("ticket", F.ceil(F.col("n") / fan_in)).alias("node"),
    )
    decided = []
    n_nodes = sizes.agg(F.max("n")).first()[0] or 0
    while n_nodes > 1:
        level = stage_as_parquet(
            undecided.groupBy("source", "node").applyInArrow(
                _pivotal_sample, undecided.schema
            ),
            "mix-level",
        )
        decided.append(level.filter("mass = 0"))
        undecided = level.filter("mass > 0").withColumn(
            "node", F.expr(f"node DIV {fan_in}")
        )
        n_nodes = -(-n_nodes // fan_in)
    roots = undecided.withColumn(
        "copies", F.expr(f"copies + int(2 * mass > size * {_PROBABILITY_SCALE})")
    )
    return union_all([*decided, roots]).drop("ticket", "mass", "node")


def copies_per_row(plan: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each planned input row."""
    exploded = plan.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
    )
    copies_expr = "(copies + turn) DIV rows AS copies"
    return exploded.selectExpr(
        "doc_id", "source", "size", "source_size", "target", copies_expr
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, repeating each row of ``docs`` unchanged as many times as its ``plan`` specifies."""
    key_col = unused_column_name(docs)
    distinct_docs = docs.withColumn(key_col, row_key(docs)).dropDuplicates([key_col])
    copies_col = unused_column_name(distinct_docs)
    sampled = distinct_docs.join(
        plan.filter("copies > 0").select(
            F.col("key").alias(key_col), F.col("copies").alias(copies_col)
        ),
        key_col,
    )
    return sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def _group_identical_rows(docs: DataFrame, seed: int) -> DataFrame:
    """Collapse duplicate rows into groups of bounded size, each with its own seeded hash in ``ticket``."""
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")
    doc_sizes = docs.select(
        "doc_id",
        row_key(docs).alias("key"),
        F.col("source").cast("string"),
        word_count.alias("size"),
    )
    row_counts = doc_sizes.groupBy(*doc_sizes.columns).count()
    groups = row_counts.withColumn(
        "before",
        F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(_MAX_GROUP_ROWS))),
    )
    group_size = F.least(
        F.col("count") - F.col("before"), F.lit(_MAX_GROUP_ROWS)
    ).alias("rows")
    return groups.select(
        *doc_sizes.columns,
        group_size,
        F.xxhash64(F.lit(seed), "key", "before").alias("ticket"),
    )


def _pivotal_sample(node: pa.Table) -> pa.Table:
    """Round all but at most one of a node's probabilities to 0 or 1, longest first so that similar sizes are paired."""
    node = node.sort_by([("size", "descending"), ("ticket", "ascending")])
    mass = node["mass"].to_pylist()
    copies = node["copies"].to_pylist()
    capacity = [size * _PROBABILITY_SCALE for size in node["size"].to_pylist()]
    rng = random.Random(node["ticket"].to_numpy().tobytes())
    _pivot_oversized_docs(mass, capacity, rng)
    pair: list[int] = []
    for row in range(len(node)):
        if 0 < mass[row] < capacity[row]:
            pair.append(row)
        if len(pair) == 2:
            pivot = pair[0]
            delta = _draw_unbiased_step(
                min(capacity[pivot] - mass[pivot], mass[row]),
                min(mass[pivot], capacity[row] - mass[row]),
                rng,
            )
            mass[pivot] += delta
            mass[row] -= delta
            pair = [member for member in pair if 0 < mass[member] < capacity[member]]
    for row in range(len(node)):
        if row not in pair:
            copies[row], mass[row] = copies[row] + (mass[row] > 0), 0
    updated_columns = {
        "copies": pa.array(copies, pa.int64()),
        "mass": pa.array(mass, pa.int64()),
    }
    return pa.table(
        {name: updated_columns.get(name, node[name]) for name in node.column_names}
    )


def _draw_unbiased_step(gain: int, loss: int, rng: random.Random) -> int:
    """Return ``gain`` or ``-loss`` at random, with an expected value of zero."""
    return gain if rng.randrange(gain + loss) < loss else -loss


def _pivot_oversized_docs(
    mass: list[int], capacity: list[int], rng: random.Random
) -> None:
    """Pivot each leading oversized document against all shorter documents combined, updating ``mass`` in place.

    Pairing them one at a time would barely change its probability, leaving it to be rounded at the root.
    """
    for pivot in range(len(mass)):
        slack = [
            min(row_mass, row_capacity - row_mass)
            for row_mass, row_capacity in zip(mass[pivot + 1 :], capacity[pivot + 1 :])
        ]
        total_slack = sum(slack)
        if not total_slack or 3 * capacity[pivot] < math.hypot(*capacity[pivot + 1 :]):
            return
        if 0 < mass[pivot] < capacity[pivot]:
            delta = _draw_unbiased_step(
                min(capacity[pivot] - mass[pivot], total_slack),
                min(mass[pivot], total_slack),
                rng,
            )
            for row, row_slack in enumerate(slack, pivot + 1):
                mass[pivot] += delta * row_slack // total_slack
                mass[row] -= delta * row_slack // total_slack
