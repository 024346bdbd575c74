"""Change detection for universe and feature snapshots between runs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.config import FeatureSpec
from closebook.operators.relational import semi_join_keys, union_all
from closebook.session import materialize

# Relative tolerance: a numeric value has changed if abs(new - old) > TOLERANCE * max(1, abs(old)).
TOLERANCE = 1e-6

_SNAPSHOT_KEY = ("snapshot_date", "instrument_id")


class Snapshots(NamedTuple):
    """The universe and feature snapshots at one point in time."""

    universe: DataFrame
    features: DataFrame


def diff_snapshots(old: Snapshots, new: Snapshots, spec: FeatureSpec) -> DataFrame:
    """Return changed rows with their new features, labeled ``entered``, ``left``, ``reason`` or ``features``."""
    memberships = [
        snapshot.universe.select(*_SNAPSHOT_KEY, "included_flag", "exclusion_reason")
        for snapshot in (old, new)
    ]
    features = [
        snapshot.features.select(*_SNAPSHOT_KEY, *spec.columns)
        for snapshot in (old, new)
    ]
    memberships, features = _filter_changed_groups(
        "instrument_id", memberships, features
    )
    joined = _side_by_side(
        old_place=memberships[0],
        new_place=memberships[1],
        old=features[0],
        new=features[1],
    )
    was_included, is_included = (
        F.col(f"{side}.included_flag").eqNullSafe(True)
        for side in ("old_place", "new_place")
    )
    change_type = (
        F.when(is_included & ~was_included, "entered")
        .when(was_included & ~is_included, "left")
        .when(
            F.expr("old_place.exclusion_reason <> new_place.exclusion_reason"), "reason"
        )
        .when(F.size("changed_features") > 0, "features")
    )
    compared = joined.withColumn(
        "changed_features",
        F.when(was_included & is_included, _changed_feature_names(spec)).otherwise(
            F.array()
        ),
    )
    return (
        compared.withColumn("change", change_type)
        .filter("change IS NOT NULL")
        .selectExpr(
            *_SNAPSHOT_KEY,
            "change",
            "old_place.exclusion_reason AS old_reason",
            "new_place.exclusion_reason AS new_reason",
            "changed_features",
            "new.*",
        )
    )


def count_feature_changes(
    old: DataFrame, new: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Count the added, dropped and changed instruments for each date whose features differ."""
    (features,) = _filter_changed_groups(
        "snapshot_date", [df.select(*_SNAPSHOT_KEY, *spec.columns) for df in (old, new)]
    )
    joined = _side_by_side(old=features[0], new=features[1])
    in_both = F.expr("old IS NOT NULL AND new IS NOT NULL")
    counts = joined.groupBy(F.col("snapshot_date").alias("trade_date")).agg(
        F.expr("count_if(old IS NULL) AS features_added"),
        F.expr("count_if(new IS NULL) AS features_dropped"),
        F.count_if(in_both & (F.size(_changed_feature_names(spec)) > 0)).alias(
            "features_changed"
        ),
    )
    return counts.filter("features_added + features_dropped + features_changed > 0")


def _filter_changed_groups(
    group_col: str, *pairs: list[DataFrame]
) -> list[list[DataFrame]]:
    """Filter (old, new) DataFrame pairs to the ``group_col`` values whose rows differ in at least one pair.

    Groups are compared by row count and 64-bit checksum, so only those aggregates are shuffled for unchanged groups.
    """

    def compute_signed_hashes(df: DataFrame, pair_index: int, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so hash a null flag per column. Sum the 32-bit halves separately to avoid overflow.
        hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
        return df.selectExpr(
            group_col,
            f"xxhash64({pair_index}, {hash_inputs}) AS digest",
            f"{sign} AS rows",
        ).selectExpr(
            group_col,
            "rows",
            "rows * shiftright(digest, 32) AS high",
            "rows * (digest & 4294967295) AS low",
        )

    signed_hashes = union_all(
        compute_signed_hashes(df, i, sign)
        for i, pair in enumerate(pairs)
        for df, sign in zip(pair, (-1, 1))
    )
    group_diffs = signed_hashes.groupBy(group_col).agg(
        F.expr("sum(rows) <> 0 OR sum(high) <> 0 OR sum(low) <> 0 AS differs")
    )
    changed_keys = materialize(group_diffs.filter("differs").select(group_col))
    key_count = changed_keys.count()
    return [
        [semi_join_keys(df, changed_keys, key_count) for df in pair] for pair in pairs
    ]


def _side_by_side(**sides: DataFrame) -> DataFrame:
    """Full outer join the inputs by snapshot key in one shuffle, with each side's other columns as a nullable struct."""
    struct_dfs = (
        df.select(
            *_SNAPSHOT_KEY, F.struct(*df.columns[len(_SNAPSHOT_KEY) :]).alias(name)
        )
        for name, df in sides.items()
    )
    return (
        union_all(struct_dfs)
        .groupBy(*_SNAPSHOT_KEY)
        .agg(*(F.max(name).alias(name) for name in sides))
    )


def _changed_feature_names(spec: FeatureSpec) -> Column:
    """Return an array of the feature names that differ between the ``old`` and ``new`` structs."""

    def build_changed_sql(name: str) -> str:
        not_equal = f"NOT old.{name} <=> new.{name}"
        exceeds_tolerance = (
            f"abs(new.{name} - old.{name}) > {TOLERANCE} * greatest(1, abs(old.{name}))"
        )
        return (
            not_equal
            if name == spec.breakout
            else f"{not_equal} AND coalesce({exceeds_tolerance}, true)"
        )

    name_exprs = (
        f"IF({build_changed_sql(name)}, '{name}', NULL)" for name in spec.columns
    )
    return F.expr(f"array_compact(array({', '.join(name_exprs)}))")


def count_row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row with the ``stored_rows`` count of ``new`` and the rows added, changed and lost since ``old``.

    The first column of ``old`` is the join key. Its other columns are compared with null-safe equality.
    """
    join_key = old.columns[0]
    values_sql = f"struct({', '.join(old.columns[1:])})"
    joined = old.selectExpr(join_key, f"{values_sql} AS old").join(
        new.selectExpr(join_key, f"{values_sql} AS new"), join_key, "full"
    )
    return joined.selectExpr(
        "count(new) AS stored_rows",
        "count_if(old IS NULL) AS added_rows",
        "count_if(old <> new) AS changed_rows",
        "count_if(new IS NULL) AS lost_rows",
    )
