"""Read-only data quality reports on stored bars: partition contents, gaps and price anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import TRADED_MARKETS
from closebook.functions.dates import is_valid_on, month_partition, year_partition
from closebook.functions.numbers import exceeds
from closebook.functions.text import slugify
from closebook.operators.bars import BAR_KEY, filter_traded_markets, get_traded_keys
from closebook.operators.calendar import get_open_dates
from closebook.operators.instruments import merge_listing_periods
from closebook.operators.relational import lookup_join, union_all
from closebook.operators.rolling import (
    repartition_by_instrument,
    instrument_window,
    simple_return,
)
from closebook.operators.validation import meets_min_coverage
from closebook.sources.tables import Table

# The exchange's daily price limit. A larger move between two bars is not ordinary trading.
PRICE_LIMIT = 0.3


def summarize_partitions(
    df: DataFrame, table: Table, series_col: str, calendar: DataFrame
) -> DataFrame:
    """Summarize each monthly partition of a table, including how many of the month's open dates are missing."""
    partition_col = table.folders[0]
    monthly_sessions = (
        get_open_dates(calendar)
        .groupBy(F.expr("trunc(trade_date, 'month') AS month_start"))
        .agg(F.expr("bit_or(shiftleft(1L, day(trade_date))) AS open_days"))
    )
    # Encode each month's dates as a bitmap (one bit per day) to avoid a second distinct count in the aggregation.
    series_stats = df.groupBy(
        partition_col, F.expr("trunc(trade_date, 'month') AS month_start"), series_col
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("bit_or(shiftleft(1L, day(trade_date))) AS days"),
        F.expr("min(trade_date) AS first_date"),
        F.expr("max(trade_date) AS last_date"),
    )
    partition_stats = series_stats.groupBy(
        slugify(partition_col).alias("value"), "month_start"
    ).agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr(f"count(DISTINCT {series_col}) AS series"),
        F.expr("bit_or(days) AS days"),
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
    )
    partition_path = F.format_string(
        f"{table.name}/{partition_col}=%s/year=%s/month=%s",
        "value",
        year_partition("month_start"),
        month_partition("month_start"),
    )
    return (
        partition_stats.join(F.broadcast(monthly_sessions), "month_start", "left")
        .withColumn("folder", partition_path)
        .selectExpr(
            "folder",
            "row_count",
            "series",
            "CAST(bit_count(days) AS BIGINT) AS dates",
            "first_date",
            "last_date",
            "CAST(bit_count(coalesce(open_days, 0) & ~days) AS BIGINT) AS missing_open_dates",
        )
    )


def find_missing_sessions(raw_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of consecutive sessions with no bar between each instrument's first and last bar.

    Only the dates inside gaps are generated, avoiding a cross join of instruments and sessions.
    ``market_wide_sessions`` counts the sessions in a gap on which no instrument has a bar, which suggests a missed
    load rather than a trading halt.
    """
    loaded_dates = (
        filter_traded_markets(raw_bars)
        .selectExpr("trade_date", "true AS loaded")
        .distinct()
    )
    sessions = (
        get_open_dates(calendar)
        .join(F.broadcast(loaded_dates), "trade_date", "left")
        .selectExpr("*", "row_number() OVER (ORDER BY trade_date) AS session_no")
    )
    return (
        get_traded_keys(raw_bars)
        .withColumn("previous_date", F.lag("trade_date").over(instrument_window()))
        .filter("datediff(trade_date, previous_date) > 1")
        .selectExpr(
            "instrument_id",
            "explode(sequence(previous_date + 1, trade_date - 1)) AS trade_date",
        )
        .join(F.broadcast(sessions), "trade_date")
        .withColumn(
            "run", F.col("session_no") - F.row_number().over(instrument_window())
        )
        .groupBy("instrument_id", "run")
        .agg(
            F.expr("min(trade_date) AS gap_start"),
            F.expr("max(trade_date) AS gap_end"),
            F.expr("count(*) AS missing_sessions"),
            F.expr("count_if(loaded IS NULL) AS market_wide_sessions"),
        )
        .drop("run")
    )


def find_flat_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive deduplicated bars with an identical close.

    Most runs are a single bar, so short runs are filtered out while the bars are still sorted. The aggregation then
    only holds state for the runs that are returned.
    """
    window = instrument_window()
    reaches_min_length = F.lead("run", max(min_bars - 1, 0)).over(window) == F.col(
        "run"
    )
    return (
        repartition_by_instrument(bars)
        .withColumns(
            {
                "moved": F.col("close") != F.lag("close").over(window),
                "is_last": F.lead("close").over(window).isNull(),
            }
        )
        .withColumn("run", F.count_if("moved").over(window))
        .withColumn("long_run", F.when(reaches_min_length, F.col("run")))
        .withColumn("last_long_run", F.max("long_run").over(window))
        .filter("run = last_long_run")
        .groupBy("instrument_id", "run")
        .agg(
            F.expr("min(trade_date) AS run_start"),
            F.expr("max(trade_date) AS run_end"),
            F.expr("count(*) AS bars"),
            F.expr("max(close) AS close"),
            F.expr("count_if(volume = 0) AS zero_volume_bars"),
            F.expr("bool_or(is_last) AS is_ongoing"),
        )
        .drop("run")
    )


def find_price_jumps(
    adjusted_bars: DataFrame, limit: float = PRICE_LIMIT, max_gap_days: int = 10
) -> DataFrame:
    """Find adjusted returns that exceed the price limit, with the most likely cause in ``suspect``."""
    window = instrument_window()
    returns = adjusted_bars.filter("adj_close > 0").select(
        *BAR_KEY,
        F.lag("trade_date").over(window).alias("previous_date"),
        simple_return("close", 1, window).alias("raw_return"),
        simple_return("adj_close", 1, window).alias("adjusted_return"),
        F.try_divide(
            "shares_outstanding", F.lag("shares_outstanding").over(window)
        ).alias("share_ratio"),
        (F.col("event_count") > F.lag("event_count").over(window)).alias("after_event"),
    )
    cause_sql = f"""CASE WHEN after_event THEN 'wrong_event'
                       WHEN share_ratio <> 1 THEN 'missing_event'
                       WHEN datediff(trade_date, previous_date) > {max_gap_days} THEN 'after_gap'
                       ELSE 'price' END AS suspect"""
    return (
        returns.filter(exceeds("abs(adjusted_return)", limit))
        .selectExpr("*", cause_sql)
        .drop("after_event")
    )


def compute_listing_coverage(
    calendar: DataFrame,
    listing_history: DataFrame,
    raw_bars: DataFrame,
    min_coverage: float = 0.90,
) -> DataFrame:
    """Compute how many listed instruments have a bar, per open date and traded market.

    Listed instruments are counted with a running sum of listings and delistings, which avoids exploding listing
    periods into daily rows.
    """
    listing_key = ["instrument_id", "market_code"]
    listing_periods = merge_listing_periods(
        filter_traded_markets(listing_history), *listing_key
    )
    listing_deltas = listing_periods.selectExpr(
        "market_code", "stack(2, valid_from, 1, valid_to, -1) AS (trade_date, change)"
    )
    bar_keys = (
        filter_traded_markets(raw_bars)
        .selectExpr(*listing_key, "trade_date")
        .distinct()
    )
    bars = lookup_join(
        bar_keys, listing_periods, listing_key, where=is_valid_on("trade_date")
    )
    date_market_spine = get_open_dates(calendar).selectExpr(
        "trade_date", f"explode(array{TRADED_MARKETS}) AS market_code", "true AS wanted"
    )
    counts = (
        union_all(
            [
                date_market_spine,
                listing_deltas.filter("trade_date IS NOT NULL"),
                bars.selectExpr(
                    "trade_date", "market_code", "valid_from IS NOT NULL AS bar_listed"
                ),
            ]
        )
        .groupBy("trade_date", "market_code")
        .agg(
            F.expr("bool_or(wanted) AS wanted"),
            F.expr("coalesce(sum(change), 0) AS change"),
            F.expr("count_if(bar_listed) AS covered"),
            F.expr("count_if(NOT bar_listed) AS unlisted"),
        )
        .withColumn(
            "listed",
            F.sum("change").over(
                Window.partitionBy("market_code").orderBy("trade_date")
            ),
        )
        .filter("wanted")
    )
    return counts.select(
        "trade_date",
        "market_code",
        "listed",
        "covered",
        "unlisted",
        F.try_divide("covered", "listed").alias("coverage"),
        F.when(meets_min_coverage("covered", F.col("listed"), min_coverage), "PASS")
        .otherwise("WARN")
        .alias("result"),
    )
