"""Rolling window functions over each instrument's bars, which have at most one row per date."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.sources.measures import estimate_input_bytes

# Target Parquet input size per task, about 300,000 bars.
TASK_INPUT_BYTES = 8 << 20
# A centered sum of squares below this fraction of the raw sum of squares is rounding error, not variance.
_CANCELLATION_TOLERANCE = 1e-13


def instrument_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by trade date."""
    return Window.partitionBy("instrument_id").orderBy("trade_date")


def repartition_by_instrument(bars: DataFrame) -> DataFrame:
    """Repartition bars by instrument, scaling the partition count with the size of the input files.

    Spark sizes tasks by compressed shuffle bytes and caps their number, but each sort in a task holds its bars
    uncompressed. Joins and windows by instrument reuse this shuffle. Small inputs are returned unchanged.
    """
    cores = bars.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = ceil(estimate_input_bytes(bars) / TASK_INPUT_BYTES / cores)
    return (
        bars.repartition(tasks_per_core * cores, "instrument_id")
        if tasks_per_core > 1
        else bars
    )


def simple_return(price_column: str, bars: int, window: WindowSpec) -> Column:
    """Compute the simple return over ``bars`` rows, or null if the lagged price is missing or zero."""
    return F.try_divide(price_column, F.lag(price_column, bars).over(window)) - 1


class RollingAggregate(NamedTuple):
    """An aggregate of the SQL expression ``value`` over an instrument's last ``bars`` bars, including the current one."""

    value: str
    bars: int
    combine: Callable[[list[str]], str]


def rolling_sum(value: str, bars: int) -> RollingAggregate:
    """Define a rolling sum that is null if the window is incomplete or contains a null."""
    return RollingAggregate(value, bars, " + ".join)


def rolling_max(value: str, bars: int) -> RollingAggregate:
    """Define a rolling maximum that ignores nulls and allows an incomplete window."""
    return RollingAggregate(
        value, bars, lambda terms: f"greatest({', '.join(terms)}, NULL)"
    )


def with_rolling(bars: DataFrame, **aggregates: RollingAggregate) -> DataFrame:
    """Add a column for each named rolling aggregate.

    Spark recomputes a sliding frame for every row, which costs O(n) for a window of n rows. Aggregating short blocks
    first and then combining them costs about 2 * sqrt(n). Unlike a difference of running sums, this keeps outliers from
    degrading the precision of later windows and gives bit-identical results wherever the history starts.
    """

    def build_lag_exprs(column: str, offsets: range) -> list[str]:
        return [
            (
                f"lag({column}, {n}) OVER (PARTITION BY instrument_id ORDER BY trade_date)"
                if n
                else column
            )
            for n in offsets
        ]

    term_exprs, block_exprs, result_exprs = [], [], []
    for name, (value, window_size, combine) in aggregates.items():
        block_size = isqrt(window_size)
        remainder_start = window_size - window_size % block_size
        term_exprs.append(f"{value} AS {name}_term")
        block_exprs.append(
            f"{combine(build_lag_exprs(f'{name}_term', range(block_size)))} AS {name}_block"
        )
        partials = build_lag_exprs(
            f"{name}_block", range(0, remainder_start, block_size)
        ) + build_lag_exprs(f"{name}_term", range(remainder_start, window_size))
        result_exprs.append(f"{combine(partials)} AS {name}")
    return (
        bars.selectExpr("*", *term_exprs)
        .selectExpr("*", *block_exprs)
        .selectExpr(*bars.columns, *result_exprs)
    )


def rolling_moments(column: str, bars: int) -> dict[str, RollingAggregate]:
    """Define the rolling sum and sum of squares required by :func:`sum_squared_deviations` and :func:`sample_stddev`."""
    return {
        f"{column}_sum": rolling_sum(column, bars),
        f"{column}_squares": rolling_sum(f"{column} * {column}", bars),
    }


def sum_squared_deviations(column: str, bars: int) -> Column:
    """Compute the sum of squared deviations from the window mean, which is exactly zero if all values are equal."""
    centered_sum = f"{column}_squares - {column}_sum * {column}_sum / {bars}"
    return F.expr(
        f"IF({centered_sum} <= {_CANCELLATION_TOLERANCE} * {column}_squares, 0, {centered_sum})"
    )


def sample_stddev(column: str, bars: int) -> Column:
    """Compute the sample standard deviation over the window."""
    return F.sqrt(sum_squared_deviations(column, bars) / (bars - 1))
