"""Risk measures per instrument: beta, drawdown, exponentially weighted volatility and tracking error."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.numbers import EPSILON, round_for_comparison
from closebook.operators.bars import get_index_closes
from closebook.operators.features import get_benchmark_closes
from closebook.operators.rolling import (
    instrument_window,
    rolling_moments,
    rolling_sum,
    simple_return,
    sum_squared_deviations,
    with_rolling,
)
from closebook.research.series import filter_priced_bars, with_daily_return

# A fund's target multiple of its index return, by leverage type. All other types default to 1.
LEVERAGE_MULTIPLIERS = {"LEVERAGE": 2, "INVERSE": -1}


def compute_rolling_beta(
    adjusted_df: DataFrame,
    index_df: DataFrame,
    family: str = "KOSPI",
    periods: int = 60,
) -> DataFrame:
    """Compute beta and correlation to the benchmark over the last ``periods`` date-aligned pairs of returns."""
    window = instrument_window()
    benchmark_df = F.broadcast(
        get_benchmark_closes(index_df, family).filter("benchmark_close > 0")
    )
    returns_df = (
        filter_priced_bars(adjusted_df)
        .join(benchmark_df, "trade_date")
        .select(
            "instrument_id",
            "trade_date",
            simple_return("adj_close", 1, window).alias("own"),
            simple_return("benchmark_close", 1, window).alias("market"),
        )
    )
    moments = rolling_moments("own", periods) | rolling_moments("market", periods)
    covariation = F.expr(f"products - own_sum * market_sum / {periods}")
    instrument_ssd = sum_squared_deviations("own", periods)
    market_ssd = sum_squared_deviations("market", periods)
    return (
        with_rolling(
            returns_df, products=rolling_sum("own * market", periods), **moments
        )
        .filter("products IS NOT NULL")
        .select(
            "instrument_id",
            "trade_date",
            F.try_divide(covariation, market_ssd).alias("beta"),
            F.try_divide(covariation, F.sqrt(instrument_ssd * market_ssd)).alias(
                "correlation"
            ),
        )
    )


def compute_drawdowns(adjusted_df: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown, its peak, trough and recovery dates, and the current drawdown.

    Prices are compared at six decimal places, so rounding error from a split is not treated as a new peak or drawdown.
    """
    window = instrument_window()
    full_window = Window.partitionBy("instrument_id")
    drawdowns_df = (
        adjusted_df.select(
            "instrument_id",
            "trade_date",
            round_for_comparison("adj_close", 6).alias("price"),
        )
        .filter("price > 0")
        .withColumn(
            "peak",
            F.min(F.expr("struct(-price AS depth, trade_date, price)")).over(window),
        )
        .selectExpr("*", "1 - price / peak.price AS drawdown")
        .withColumn(
            "trough",
            F.min(
                F.struct(-round_for_comparison("drawdown"), "trade_date", "peak")
            ).over(full_window),
        )
    )
    summary_df = drawdowns_df.groupBy("instrument_id").agg(
        F.expr("max(drawdown) AS max_drawdown"),
        F.expr("max(trough.peak.trade_date) AS peak_date"),
        F.expr("max(trough.trade_date) AS trough_date"),
        F.expr(
            "min(IF(trade_date > trough.trade_date AND price >= trough.peak.price, trade_date, NULL)) AS recovery_date"
        ),
        F.expr("max_by(drawdown, trade_date) AS current_drawdown"),
    )
    date_columns = ("peak_date", "trough_date", "recovery_date")
    return summary_df.withColumns(
        {name: F.expr(f"IF(max_drawdown > 0, {name}, NULL)") for name in date_columns}
    )


def ewma_volatility(adjusted_df: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute exponentially weighted volatility and ``shock``, each return divided by the previous volatility.

    The recursion ``v = decay * v + (1 - decay) * r**2`` unrolls into a running sum of ``r**2 / decay**step``. To keep
    the divisor from underflowing, the series is split into blocks and ``step`` resets when the divisor reaches about
    1e-150. Each block carries over the final variance of the previous block.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_size = max(1, int(log(1e-150) / log(decay)))
    window = instrument_window()
    block_window = Window.partitionBy("instrument_id", "block").orderBy("trade_date")
    block_end_variance = F.last(
        F.expr(f"IF(step = {block_size - 1}, own, NULL)"), ignorenulls=True
    )
    prev_volatility = F.lag("ewma_volatility").over(window)
    return (
        with_daily_return(adjusted_df)
        .select(
            "instrument_id",
            "trade_date",
            "daily_return",
            (F.row_number().over(window) - 2).alias("return_no"),
        )
        .filter("return_no >= 0")
        .selectExpr(
            "*",
            f"return_no DIV {block_size} AS block",
            f"return_no % {block_size} AS step",
        )
        .selectExpr(
            "*",
            f"power({decay}D, step) AS faded",
            f"IF(return_no = 0, 1D, 1D - {decay}D) AS weight",
        )
        .withColumn(
            "own",
            F.col("faded")
            * F.sum(F.expr("weight * daily_return * daily_return / faded")).over(
                block_window
            ),
        )
        .withColumn(
            "carried",
            block_end_variance.over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .selectExpr(
            "instrument_id",
            "trade_date",
            "daily_return",
            f"sqrt(own + coalesce(carried, 0) * faded * {decay}D) AS ewma_volatility",
        )
        .withColumn(
            "shock",
            F.when(
                prev_volatility >= EPSILON,
                F.try_divide("daily_return", prev_volatility),
            ),
        )
    )


def compute_tracking_errors(
    funds_df: DataFrame, adjusted_df: DataFrame, index_df: DataFrame
) -> DataFrame:
    """Compute the mean and standard deviation of each fund's return minus its underlying index's leveraged return."""
    cases = " ".join(
        f"WHEN '{leverage}' THEN {multiplier}"
        for leverage, multiplier in LEVERAGE_MULTIPLIERS.items()
    )
    targets_df = funds_df.selectExpr(
        "instrument_id",
        "underlying_index",
        f"CASE leverage_type {cases} ELSE 1 END AS multiplier",
    )
    closes_df = get_index_closes(index_df, "index_name").filter("close > 0")
    window = instrument_window()
    difference = simple_return("adj_close", 1, window) - F.col(
        "multiplier"
    ) * simple_return("index_close", 1, window)
    stats_df = (
        filter_priced_bars(adjusted_df)
        .join(targets_df, "instrument_id")
        .join(
            closes_df.selectExpr(
                "index_name AS underlying_index", "trade_date", "close AS index_close"
            ),
            ["underlying_index", "trade_date"],
        )
        .withColumn("difference", difference)
        .groupBy("instrument_id")
        .agg(
            F.expr("count(difference) AS observations"),
            F.expr("avg(difference) AS tracking_difference"),
            F.expr("stddev_samp(difference) AS tracking_error"),
        )
    )
    return targets_df.join(stats_df, "instrument_id", "left").fillna(0, "observations")
