"""Price and return series per instrument. Bars without a positive adjusted close are invalid and are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.event_types import canonical_event_type
from closebook.functions.numbers import exceeds
from closebook.operators.adjustment import join_factor_intervals
from closebook.operators.bar_audit import PRICE_LIMIT
from closebook.operators.calendar import get_open_dates
from closebook.operators.rolling import instrument_window, simple_return

INDEX_BASE = 100


def filter_priced_bars(adjusted_df: DataFrame) -> DataFrame:
    """Keep the bars with a positive adjusted close."""
    return adjusted_df.filter("adj_close > 0")


def with_daily_return(adjusted_df: DataFrame) -> DataFrame:
    """Keep priced bars and add ``daily_return`` since the previous one (null for an instrument's first bar)."""
    return filter_priced_bars(adjusted_df).withColumn(
        "daily_return", simple_return("adj_close", 1, instrument_window())
    )


def filter_returns_within_limit(adjusted_df: DataFrame) -> DataFrame:
    """Keep the bars whose return is within the price limit. Larger moves indicate bad data or unrecorded events."""
    return with_daily_return(adjusted_df).filter(
        ~exceeds("abs(daily_return)", PRICE_LIMIT)
    )


def resample_monthly(adjusted_df: DataFrame) -> DataFrame:
    """Aggregate to one bar per instrument and month, with the return relative to the previous calendar month."""
    month_window = Window.partitionBy("instrument_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return (
        filter_priced_bars(adjusted_df)
        .groupBy("instrument_id", F.expr("trunc(trade_date, 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS bars"),
            F.expr("min_by(adj_open, trade_date) AS adj_open"),
            F.expr("max(adj_high) AS adj_high"),
            F.expr("min(adj_low) AS adj_low"),
            F.expr("max_by(adj_close, trade_date) AS adj_close"),
            F.expr("sum(volume) AS volume"),
            F.expr("sum(turnover) AS turnover"),
        )
        .withColumn(
            "month_return",
            F.when(is_consecutive, simple_return("adj_close", 1, month_window)),
        )
    )


def forward_fill_closes(adjusted_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Forward-fill each instrument's adjusted close to every trading day between its first and last bar.

    Each bar is exploded over the days until the next one, which avoids a cross join of instruments and dates.
    """
    fill_end = F.coalesce(
        F.date_sub(F.lead("trade_date").over(instrument_window()), 1), "trade_date"
    )
    return (
        filter_priced_bars(adjusted_df)
        .select(
            "instrument_id",
            "adj_close",
            F.expr("trade_date AS source_date"),
            fill_end.alias("until"),
        )
        .selectExpr("*", "explode(sequence(source_date, until)) AS trade_date")
        .join(F.broadcast(get_open_dates(calendar_df)), "trade_date", "left_semi")
        .selectExpr(
            "instrument_id",
            "trade_date",
            "source_date",
            "adj_close",
            "datediff(trade_date, source_date) AS age_days",
        )
    )


def compute_total_returns(adjusted_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compute each instrument's total-return index.

    Cash dividends are reinvested at the first bar on or after their ex-date.
    """
    ex_date_window = Window.partitionBy("instrument_id").orderBy("ex_date")
    # Accumulate dividends as decimals so the difference between two bars is exactly the amount paid between them.
    cumulative_dividends_df = (
        events_df.filter("cash_value > 0 AND ex_date IS NOT NULL")
        .filter(canonical_event_type("event_type") == "DIVIDEND_CASH")
        .groupBy("instrument_id", "ex_date")
        .agg(F.expr("sum(cash_value) AS cash"))
        .select(
            "instrument_id",
            F.expr("ex_date AS valid_from"),
            F.lead("ex_date").over(ex_date_window).alias("valid_to"),
            F.sum("cash").over(ex_date_window).cast("decimal(36,4)").alias("paid"),
        )
    )
    window = instrument_window()
    total_paid = F.expr("coalesce(paid, 0)")
    gross_return = F.expr("(close + dividend) * adjustment_factor") / F.lag(
        "adj_close"
    ).over(window)
    return (
        join_factor_intervals(filter_priced_bars(adjusted_df), cumulative_dividends_df)
        .withColumn(
            "dividend",
            F.coalesce(
                (total_paid - F.lag(total_paid).over(window)).cast("double"), F.lit(0.0)
            ),
        )
        .withColumn("total_return", gross_return - 1)
        .withColumn(
            "return_index",
            INDEX_BASE
            * F.product(F.expr("1 + coalesce(total_return, 0)")).over(window),
        )
        .selectExpr(
            "instrument_id", "trade_date", "dividend", "total_return", "return_index"
        )
    )
