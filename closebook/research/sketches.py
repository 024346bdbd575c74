"""Liquidity and activity estimates from mergeable sketches, whose size does not depend on the number of bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.sources.tables import Table

PERCENTILES = (10, 50, 90, 99)
# Percentile rank error is at most 1 / accuracy; 2**14 HLL buckets give distinct counts a typical error of 0.8%.
PERCENTILE_ACCURACY = 2000
SKETCH_LG_CONFIG_K = 14

TRADING_SUMMARIES = Table(
    "monthly_trading_summary",
    "market_code string, month_start date, traded_rows bigint, instruments binary",
)


def estimate_turnover_percentiles(bars_df: DataFrame) -> DataFrame:
    """Estimate turnover percentiles per market and month, plus a per-market rollup with the period ``ALL``."""
    turnover_df = bars_df.filter("turnover IS NOT NULL").selectExpr(
        "market_code", "trunc(trade_date, 'month') AS month", "turnover"
    )
    estimates_df = turnover_df.groupingSets(
        [["market_code", "month"], ["market_code"]], "market_code", "month"
    ).agg(
        F.count("*").alias("bars"),
        F.percentile_approx(
            "turnover", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
        ).alias("estimates"),
    )
    return estimates_df.selectExpr(
        "market_code",
        "coalesce(substr(CAST(month AS STRING), 1, 7), 'ALL') AS period",
        "bars",
        *(
            f"estimates[{index}] AS p{percentile}"
            for index, percentile in enumerate(PERCENTILES)
        ),
    )


def build_trading_summaries(raw_df: DataFrame) -> DataFrame:
    """Aggregate rows with positive volume into a row count and an HLL sketch of instruments per market and month."""
    return (
        raw_df.filter("volume > 0")
        .groupBy("market_code", F.expr("trunc(trade_date, 'month') AS month_start"))
        .agg(
            F.count("*").alias("traded_rows"),
            F.hll_sketch_agg("instrument_id", SKETCH_LG_CONFIG_K).alias("instruments"),
        )
    )


def estimate_traded_instruments(
    summaries_df: DataFrame, lookback_months: int = 7
) -> DataFrame:
    """Estimate distinct traded instruments per month and over the trailing ``lookback_months``, from summaries only."""
    month_index = F.expr("12 * year(month_start) + month(month_start)")
    window = (
        Window.partitionBy("market_code")
        .orderBy(month_index)
        .rangeBetween(1 - lookback_months, Window.currentRow)
    )
    return summaries_df.select(
        "market_code",
        "month_start",
        "traded_rows",
        F.hll_sketch_estimate("instruments").alias("month_instruments"),
        F.hll_sketch_estimate(F.hll_union_agg("instruments").over(window)).alias(
            "lookback_instruments"
        ),
    )
