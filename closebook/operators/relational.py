"""Join, union, deduplication and upsert helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.day_sets import day_block, bitmap_contains_day, pack_days
from closebook.session import materialize
from closebook.sources.feeds import ARRIVAL_ORDER_COLUMNS

MAX_BROADCAST_KEYS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``df`` on ``keys`` with null-safe equality, keeping the key columns of ``df``.

    Use this wherever ``df`` may be skewed on the join key. Adaptive query execution splits a skewed partition only if
    both sides come directly from a shuffle. A plain join to an aggregate on the same keys does not qualify, since it
    reuses the aggregate's partitioning; null-safe keys always get their own shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the number of bars is never broadcast.

    Spark estimates size from the files. Sorted keys, counts and factors are about 50 times smaller on disk than in the
    hash table the driver would have to build for a broadcast.
    """
    return df.hint("merge")


def broadcast_if_small(keys: DataFrame, max_count: int | None = None) -> DataFrame:
    """Hint a broadcast or shuffle join by the size of ``keys``. Pass an upper bound ``max_count`` to skip counting."""
    row_count = keys.count() if max_count is None else max_count
    return (
        F.broadcast(keys)
        if row_count * len(keys.columns) <= MAX_BROADCAST_KEYS
        else hint_shuffle_join(keys)
    )


def semi_join_keys(
    df: DataFrame, keys: DataFrame, max_count: int | None = None
) -> DataFrame:
    """Return the rows whose key is in the distinct ``keys``. Pass an upper bound ``max_count`` to skip counting them.

    A small key set is broadcast to avoid shuffling ``df``. The join strategy does not affect the result.
    """
    return lookup_join(
        df, broadcast_if_small(keys, max_count), keys.columns, "left_semi"
    )


def anti_join_keys(
    df: DataFrame, keys: DataFrame, date_column: str | None = None
) -> DataFrame:
    """Return the rows whose key is not in ``keys``, which may contain duplicates and should be cheap to count.

    Keys too numerous to broadcast are packed into bitmaps by ``date_column``, if they have it. Long date ranges for a
    subset of instruments then become small enough to broadcast, which avoids shuffling and sorting ``df``.
    """
    key_count = keys.count()
    if (
        date_column not in keys.columns
        or key_count * len(keys.columns) <= MAX_BROADCAST_KEYS
    ):
        return lookup_join(
            df,
            broadcast_if_small(keys.distinct(), key_count),
            keys.columns,
            "left_anti",
        )
    bitmaps = broadcast_if_small(materialize(pack_days(keys, date_column)))
    with_day_block = df.withColumn("day_block", day_block(date_column))
    in_bitmap = bitmap_contains_day(F.col("day_bits"), date_column)
    return lookup_join(
        with_day_block,
        bitmaps,
        bitmaps.drop("day_bits").columns,
        "left_anti",
        in_bitmap,
    ).drop("day_block")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Spark applies the limit both before and after the shuffle, so even a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_latest_by_arrival(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest feed record for each key, by arrival order."""
    return first_per_key(
        records, keys, [F.desc(column) for column in ARRIVAL_ORDER_COLUMNS]
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    on_insert: Callable[[DataFrame], DataFrame] | Mapping[str, Column],
) -> DataFrame:
    """Upsert ``incoming``, which must be unique by key, into ``stored`` and record the outcome in ``merge_action``.

    An incoming row overwrites its columns, even with null, in every stored row with the same key (``updated``). Columns
    missing from ``incoming``, such as ids and creation times, are preserved. Unmatched stored rows are ``kept``. Rows
    with a new key are ``inserted`` after ``on_insert`` supplies their missing columns. If ``on_insert`` maps column
    names to values, the upsert needs only one join. Key comparison is null-safe.
    """
    value_columns = [column for column in incoming.columns if column not in keys]
    if isinstance(on_insert, Mapping):
        return _upsert_in_one_join(
            stored, incoming.withColumns(on_insert), keys, value_columns
        )
    updates = incoming.selectExpr(*keys, f"struct({', '.join(value_columns)}) AS _sent")
    existing = lookup_join(stored, updates, keys).selectExpr(
        *(
            (
                f"IF(_sent IS NULL, {name}, _sent.{name}) AS {name}"
                if name in value_columns
                else name
            )
            for name in stored.columns
        ),
        "IF(_sent IS NULL, 'kept', 'updated') AS merge_action",
    )
    inserted = on_insert(
        lookup_join(incoming, stored.selectExpr(*keys).distinct(), keys, "left_anti")
    )
    return existing.unionByName(
        inserted.selectExpr(*stored.columns, "'inserted' AS merge_action")
    )


def _upsert_in_one_join(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    row_struct = f"struct({', '.join(stored.columns)})"
    old, new = (
        df.selectExpr(
            *(f"{key} AS {side}_{key}" for key in keys), f"{row_struct} AS {side}"
        )
        for df, side in ((stored, "old"), (incoming, "new"))
    )
    joined = old.join(
        new, F.expr(" AND ".join(f"old_{key} <=> new_{key}" for key in keys)), "full"
    )
    overwrite_conditions = {
        name: "new IS NOT NULL" if name in value_columns else "old IS NULL"
        for name in stored.columns
    }
    return joined.selectExpr(
        *(
            f"IF({condition}, new.{name}, old.{name}) AS {name}"
            for name, condition in overwrite_conditions.items()
        ),
        "IF(old IS NULL, 'inserted', IF(new IS NULL, 'kept', 'updated')) AS merge_action",
    )
