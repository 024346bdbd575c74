"""Market-wide series. Instruments are aggregated per date first, so cumulative windows are bounded by the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.event_types import canonical_event_type
from closebook.functions.numbers import exceeds
from closebook.operators.actions import get_dated_events
from closebook.operators.rolling import instrument_window
from closebook.research.series import with_daily_return
from closebook.session import materialize

MARKET_INDEX_BASE = 1000


def compute_breadth(adjusted: DataFrame) -> DataFrame:
    """Count advancing and declining instruments per market and date, and add the cumulative advance-decline line."""
    returns = with_daily_return(adjusted).filter("daily_return IS NOT NULL")
    counts = (
        returns.withColumns(
            {"up": exceeds("daily_return", 0), "down": exceeds("-daily_return", 0)}
        )
        .groupBy("market_code", "trade_date")
        .agg(
            F.expr("count_if(up) AS advancers"),
            F.expr("count_if(down) AS decliners"),
            F.expr("count_if(NOT up AND NOT down) AS unchanged"),
            F.expr(
                "try_divide(sum(IF(up, coalesce(turnover, 0), 0)), sum(turnover)) AS advancing_turnover_share"
            ),
        )
    )
    advance_decline_expr = (
        "sum(advancers - decliners) OVER (PARTITION BY market_code ORDER BY trade_date)"
    )
    return counts.selectExpr("*", f"{advance_decline_expr} AS advance_decline_line")


def compute_cap_weighted_index(adjusted: DataFrame) -> DataFrame:
    """Compute an index per market, weighting each return by the previous bar's market cap."""
    index_returns = (
        with_daily_return(adjusted)
        .withColumn("weight", F.lag("market_cap").over(instrument_window()))
        .filter("weight > 0")
        .groupBy("market_code", "trade_date")
        .agg(
            F.expr("count(*) AS constituents"),
            F.expr("sum(weight * daily_return) / sum(weight) AS index_return"),
            F.expr("max(weight) / sum(weight) AS top_weight"),
        )
    )
    cumulative_growth = F.product(F.expr("1 + index_return")).over(
        Window.partitionBy("market_code").orderBy("trade_date")
    )
    return index_returns.withColumn(
        "index_level", MARKET_INDEX_BASE * cumulative_growth
    )


def compute_event_study(
    adjusted: DataFrame,
    events: DataFrame,
    max_bar_offset: int = 10,
    max_delay_days: int = 7,
) -> DataFrame:
    """Compute mean and cumulative abnormal (market-adjusted) returns per event type and bar offset.

    Offset 0 is the instrument's first bar on or up to ``max_delay_days`` after the event date. Events are
    pre-aggregated by instrument, date and type, then equi-joined to the bars in their event window, which avoids
    joining against the instrument's full history.
    """
    bars = materialize(
        with_daily_return(adjusted).select(
            "instrument_id",
            "trade_date",
            "daily_return",
            F.row_number().over(instrument_window()).alias("bar_no"),
        )
    )
    returns = bars.filter("daily_return IS NOT NULL")
    market_returns = returns.groupBy("trade_date").agg(
        F.expr("avg(daily_return) AS market_return")
    )
    event_keys = ["instrument_id", "event_date", "canonical_type"]
    event_windows = (
        get_dated_events(events)
        .withColumn("canonical_type", canonical_event_type("event_type"))
        .groupBy(*event_keys)
        .agg(F.expr("count(*) AS events"))
        .selectExpr(
            "*",
            f"explode(sequence(event_date, event_date + {max_delay_days})) AS trade_date",
        )
        .join(bars, ["instrument_id", "trade_date"])
        .groupBy(*event_keys, "events")
        .agg(F.expr("min(bar_no) AS bar_zero"))
        .selectExpr(
            "*", f"explode(sequence({-max_bar_offset}, {max_bar_offset})) AS bar_offset"
        )
        .selectExpr(
            "instrument_id",
            "bar_zero + bar_offset AS bar_no",
            "canonical_type",
            "bar_offset",
            "events",
        )
    )
    abnormal_returns = (
        event_windows.join(returns, ["instrument_id", "bar_no"])
        .join(F.broadcast(market_returns), "trade_date")
        .groupBy("canonical_type", "bar_offset")
        .agg(
            F.expr("sum(events) AS observations"),
            F.expr(
                "sum(events * (daily_return - market_return)) / sum(events) AS mean_abnormal_return"
            ),
        )
    )
    cumulative_expr = "sum(mean_abnormal_return) OVER (PARTITION BY canonical_type ORDER BY bar_offset)"
    return abnormal_returns.selectExpr(
        "*", f"{cumulative_expr} AS cumulative_abnormal_return"
    )
