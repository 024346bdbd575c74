"""Row numbers, ranks and running aggregates for groups that may be too large for one task.

A window sorts each group in a single task. That works for one instrument's bars, which have at most one row per date,
but not for a date's full cross-section or a job's full history. These functions check the largest group's size first.
Up to ``spark.closebook.maxWindowRows`` they use a plain window. Above it they range-partition the groups into blocks,
run the window within each block, and combine it with the totals of the preceding blocks. Both give the same result.

Each function reads its input more than once, so materialize inputs that are expensive to compute.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.relational import lookup_join
from closebook.session import run_concurrently, materialize

MAX_WINDOW_ROWS_SETTING = "spark.closebook.maxWindowRows"
DEFAULT_MAX_WINDOW_ROWS = 100_000


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value``, with a function that combines the partial results of adjacent blocks."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum of ``value``."""
    return RunningAggregate(value, F.sum, operator.add)


def running_product(value: Column) -> RunningAggregate:
    """Define a cumulative product of ``value``."""
    return RunningAggregate(value, F.product, operator.mul)


def running_min(value: Column) -> RunningAggregate:
    """Define a cumulative minimum of ``value``."""
    return RunningAggregate(value, F.min, F.least)


def with_running(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each named aggregate over the current and preceding rows of the group. ``order_by`` must have no ties."""
    if _fits_in_one_task(df, group_by):
        return _with_running_single_window(df, group_by, order_by, aggregates)
    return _with_running_blockwise(df, group_by, order_by, aggregates)


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group, or across all rows if ``group_by`` is empty."""
    return with_running(df, group_by, order_by, **{name: running_sum(F.lit(1))})


def with_new_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], taken: DataFrame | int
) -> DataFrame:
    """Assign consecutive ids starting after ``taken``, or after its maximum ``id_column`` if it is a DataFrame."""

    def get_max_id() -> int:
        return (
            taken
            if isinstance(taken, int)
            else taken.agg(F.max(id_column)).first()[0] or 0
        )

    numbered, max_id = run_concurrently(
        df.sparkSession,
        lambda: with_row_number(materialize(df), [], order_by, id_column),
        get_max_id,
    )
    return numbered.withColumn(id_column, F.col(id_column) + max_id)


def with_ranks(df: DataFrame, group_by: Sequence[str], *columns: str) -> DataFrame:
    """For each column, count group rows with a lower (``<column>_below``) or lower-or-equal (``<column>_up_to``) value."""
    if _fits_in_one_task(df, group_by):
        for column in columns:
            window = Window.partitionBy(*group_by).orderBy(column)
            df = df.withColumns(
                {
                    f"{column}_below": F.rank().over(window).cast("bigint") - 1,
                    f"{column}_up_to": F.count("*").over(window),
                }
            )
        return df
    ranked = df
    for column in columns:
        # Count by value first so that heavily repeated values do not skew the sort.
        value_counts = df.groupBy(*group_by, column).count()
        cumulative_counts = _with_running_blockwise(
            value_counts, group_by, [column], {"up_to": running_sum(F.col("count"))}
        )
        ranks = cumulative_counts.selectExpr(
            *group_by,
            column,
            f"up_to - count AS {column}_below",
            f"up_to AS {column}_up_to",
        )
        ranked = lookup_join(ranked, ranks, [*group_by, column], "inner")
    return ranked


def compute_exact_medians(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Compute each group's exact ``median`` of non-null values, averaging the middle two for an even count."""
    value_counts = materialize(
        df.filter(f"{column} IS NOT NULL").groupBy(*group_by, column).count()
    )
    cumulative_counts = with_running(
        value_counts, group_by, [column], up_to=running_sum(F.col("count"))
    )
    with_totals = lookup_join(
        cumulative_counts,
        value_counts.groupBy(*group_by).agg(F.sum("count").alias("total")),
        group_by,
        "inner",
    )
    middle_values = with_totals.filter(
        "up_to - count <= total / 2 AND total / 2 <= up_to"
    )
    return middle_values.groupBy(*group_by).agg(F.avg(column).alias("median"))


def _fits_in_one_task(df: DataFrame, group_by: Sequence[str]) -> bool:
    max_rows = int(
        df.sparkSession.conf.get(MAX_WINDOW_ROWS_SETTING, str(DEFAULT_MAX_WINDOW_ROWS))
    )
    return df.groupBy(*group_by).count().filter(f"count > {max_rows}").isEmpty()


def _with_running_single_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )


def _with_running_blockwise(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint the blocks to keep them stable across both reads.
    blocks = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    block_keys = [*group_by, "_block"]
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = blocks.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    prefix_columns = (
        agg.aggregate(F.col(name)).over(preceding_window).alias(f"_before_{name}")
        for name, agg in aggregates.items()
    )
    prefix_totals = block_totals.select(*block_keys, *prefix_columns)
    combined = {
        name: F.coalesce(
            agg.combine(F.col(f"_before_{name}"), F.col(name)), name, f"_before_{name}"
        )
        for name, agg in aggregates.items()
    }
    joined = lookup_join(
        _with_running_single_window(blocks, block_keys, order_by, aggregates),
        prefix_totals,
        block_keys,
        "inner",
    )
    return joined.withColumns(combined).drop(
        "_block", *(f"_before_{name}" for name in aggregates)
    )
