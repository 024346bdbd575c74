"""Trading calendar operations: feed upserts, the weekday fallback, and previous/next trade date links.

The calendar has one row per day, so its windows and broadcasts stay small regardless of the number of instruments.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.dates import parse_date_range, in_range
from closebook.operators.relational import upsert
from closebook.sources.feeds import CALENDAR_FEED

# Default exchange and regular trading hours, used for weekdays when there is no calendar feed.
DEFAULT_SCOPE = "KRX"
REGULAR_OPEN_TIME = "09:00:00"
REGULAR_CLOSE_TIME = "15:30:00"


def build_date_spine(
    spark: SparkSession, start: date | str, end: date | str
) -> DataFrame:
    """Build one ``trade_date`` row per day of an inclusive range. Raises if ``start`` is after ``end``."""
    start_date, end_date = parse_date_range(start, end)
    return spark.range((end_date - start_date).days + 1, numPartitions=1).selectExpr(
        f"date_add(DATE '{start_date}', CAST(id AS INT)) AS trade_date"
    )


def build_weekday_calendar(date_spine: DataFrame) -> DataFrame:
    """Build fallback calendar rows for the given dates: open Monday to Friday, with no holidays."""
    return recompute_trade_date_links(
        date_spine.selectExpr(
            "trade_date", "weekday(trade_date) < 5 AS is_open"
        ).selectExpr(
            "*",
            f"'{DEFAULT_SCOPE}' AS market_scope",
            f"IF(is_open, '{REGULAR_OPEN_TIME}', NULL) AS open_time",
            f"IF(is_open, '{REGULAR_CLOSE_TIME}', NULL) AS close_time",
            "false AS is_half_day",
        )
    )


def recompute_trade_date_links(
    calendar: DataFrame,
    prev_col: str = "prev_trade_date",
    next_col: str = "next_trade_date",
) -> DataFrame:
    """Set the previous open date on every row and the next open date on open rows, within each market scope."""
    open_date = F.expr("IF(is_open, trade_date, NULL)")
    scope_window = Window.partitionBy("market_scope").orderBy("trade_date")
    prev_open_date = F.max(open_date).over(
        scope_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_open_date = F.lead(open_date).over(
        Window.partitionBy("market_scope", "is_open").orderBy("trade_date")
    )
    return calendar.withColumns({prev_col: prev_open_date, next_col: next_open_date})


def merge_calendar(existing: DataFrame, updates: DataFrame, now: datetime) -> DataFrame:
    """Upsert calendar rows by date, overwriting all attributes (including date links) but preserving ``created_at``."""
    incoming = updates.selectExpr(*CALENDAR_FEED.columns).withColumn(
        "updated_at", F.lit(now)
    )
    return upsert(existing, incoming, ["trade_date"], {"created_at": F.lit(now)})


def get_open_dates(
    calendar: DataFrame, start: date | str | None = None, end: date | str | None = None
) -> DataFrame:
    """Return the open dates, optionally limited to an inclusive range."""
    return (
        calendar.filter("is_open")
        .filter(in_range("trade_date", start, end))
        .selectExpr("trade_date")
    )


def get_open_or_traded_dates(calendar: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Return the dates that are open or have a bar, which a full-history job must cover."""
    return get_open_dates(calendar).union(raw_bars.selectExpr("trade_date")).distinct()


def collect_distinct_dates(df: DataFrame, column: str = "trade_date") -> list[date]:
    """Collect a column's distinct dates, ascending with nulls first. Bounded by calendar size, not by row count."""
    dates = [row[0] for row in df.selectExpr(column).distinct().collect()]
    return sorted(dates, key=lambda day: day or date.min)


def audit_calendar(calendar: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """List each date's ``problems``: an open flag that contradicts the bars, a wrong date link, or a missing row."""
    instrument_counts = raw_bars.groupBy("trade_date").agg(
        F.count_distinct("instrument_id").alias("traded")
    )
    joined = recompute_trade_date_links(
        calendar, "expected_prev", "expected_next"
    ).join(instrument_counts, "trade_date", "full")
    return joined.selectExpr(
        "trade_date",
        "coalesce(traded, 0) AS instruments",
        "expected_prev",
        "expected_next",
        """array_compact(array(
            IF(is_open IS NULL, 'not_in_calendar', NULL),
            IF(is_open AND traded IS NULL, 'open_without_bars', NULL),
            IF(NOT is_open AND traded IS NOT NULL, 'closed_with_bars', NULL),
            IF(prev_trade_date <=> expected_prev, NULL, 'wrong_prev'),
            IF(next_trade_date <=> expected_next, NULL, 'wrong_next')
        )) AS problems""",
    )
