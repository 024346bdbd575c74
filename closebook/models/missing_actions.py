"""Detect likely corporate actions that appear in the bars but are missing from the event table.

A split or share issue multiplies the share count and typical volume by its ratio, and divides the price by it. After
adjusting for known events, none of the three series should have a level shift. A persistent shift in the share count
with an inverse shift in price gives the exact ratio. Where share counts are missing, a persistent price shift beyond
the daily limit is proposed if it is close to a common split ratio and volume moved in the opposite direction.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.event_types import canonical_event_type
from closebook.operators.adjustment import filter_adjusting_events
from closebook.operators.bar_audit import PRICE_LIMIT
from closebook.operators.relational import first_per_key, lookup_join
from closebook.operators.rolling import instrument_window
from closebook.research.series import filter_priced_bars

# Common split and reverse split ratios, as new shares per old share.
COMMON_RATIOS = (
    1 / 20,
    1 / 10,
    1 / 5,
    1 / 4,
    1 / 3,
    1 / 2,
    1.5,
    2.0,
    2.5,
    3.0,
    4.0,
    5.0,
    10.0,
    20.0,
    50.0,
)
# Bars on each side used to confirm that a shift persists. A stored event in this window is misdated, not missing.
_NEARBY_BARS = 5
# Log-scale thresholds: the smallest share count change that is not rounding, and the largest normal daily price move.
_MIN_CHANGE = 0.005
_TRADING_NOISE = log(1 + PRICE_LIMIT)
_COMMON_RATIO_TOLERANCE = 0.1


def _compute_unexplained_ratios(adjusted_df: DataFrame) -> DataFrame:
    """Compute, for each bar, the unexplained log ratios implied by share count, price and volume."""
    window = instrument_window()
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    pre_window = window.rowsBetween(-_NEARBY_BARS, -1)
    post_window = window.rowsBetween(Window.currentRow, _NEARBY_BARS - 1)
    log_levels_df = filter_priced_bars(adjusted_df).selectExpr(
        "instrument_id",
        "trade_date",
        "ln(adj_close) AS price",
        "ln(volume / adjustment_factor) AS activity",
        "ln(adjustment_factor) AS factor",
        "IF(shares_outstanding > 0, struct(trade_date AS day, ln(shares_outstanding) AS level, "
        "ln(shares_outstanding / adjustment_factor) AS adjusted), NULL) AS shares",
    )
    return log_levels_df.select(
        "instrument_id",
        "trade_date",
        F.last("shares", ignorenulls=True).over(history_window).alias("old"),
        F.coalesce("shares", F.expr("lead(shares) IGNORE NULLS").over(window)).alias(
            "new"
        ),
        F.first("shares", ignorenulls=True).over(pre_window).alias("initial"),
        F.last("shares", ignorenulls=True).over(post_window).alias("settled"),
        (F.lag("price").over(window) - F.col("price")).alias("by_price"),
        (F.avg("price").over(pre_window) - F.avg("price").over(post_window)).alias(
            "by_price_level"
        ),
        (
            F.avg("activity").over(post_window) - F.avg("activity").over(pre_window)
        ).alias("by_volume"),
        (F.last("factor").over(post_window) - F.first("factor").over(pre_window)).alias(
            "recorded_nearby"
        ),
    ).selectExpr(
        "*",
        "new.adjusted - old.adjusted AS by_shares",
        "new.level - old.level AS share_change",
    )


def _most_common_type_by_ratio(events_df: DataFrame) -> DataFrame:
    """Return the most frequent event type for each rounded ratio among the stored adjusting events."""
    grouped_events = filter_adjusting_events(events_df).groupBy(
        F.expr("round(CAST(ratio_value AS DOUBLE), 3) AS rough_ratio"),
        canonical_event_type("event_type").alias("kind"),
    )
    return (
        grouped_events.count()
        .groupBy("rough_ratio")
        .agg(F.expr("max(struct(count, kind)).kind AS usual_type"))
    )


def _is_share_count_break() -> Column:
    """Match share count changes that are neither explained by stored events nor transient data errors."""
    is_unexplained = F.expr(f"abs(by_shares) > {_MIN_CHANGE}")
    raw_count_changed = F.expr(f"share_change * signum(by_shares) > {_MIN_CHANGE}")
    is_not_misdated = F.expr(f"abs(share_change - recorded_nearby) > {_MIN_CHANGE}")
    net_change = (
        "coalesce(settled.level, new.level) - coalesce(initial.level, old.level)"
    )
    return (
        is_unexplained
        & raw_count_changed
        & is_not_misdated
        & F.expr(f"abs({net_change}) > {_MIN_CHANGE}")
    )


def _is_price_only_break() -> Column:
    """Match persistent price shifts beyond the daily limit where share counts are missing.

    Volume, if available, must have moved in the opposite direction.
    """
    is_unexplained = F.expr(
        f"by_shares IS NULL AND recorded_nearby = 0 AND abs(by_price) > {_TRADING_NOISE}"
    )
    is_persistent = F.expr("abs(by_price_level - by_price) < abs(by_price) / 2")
    return (
        is_unexplained
        & is_persistent
        & F.expr("coalesce(by_volume * by_price > 0, true)")
    )


def propose_actions(adjusted_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return one row per proposed action with its type, date, ratio and observed share, price and volume ratios.

    ``confidence`` is a score from 0 to 1 that ranks proposals for review, not a probability. Share count evidence
    contributes 0.5, a matching price move up to 0.4, and a consistent volume change 0.1.
    """
    common_ratio_structs = ", ".join(
        f"struct(abs(by_price - {log(ratio)!r}D) AS gap, {log(ratio)!r}D AS size)"
        for ratio in COMMON_RATIOS
    )
    candidates_df = (
        _compute_unexplained_ratios(adjusted_df)
        .filter(_is_share_count_break() | _is_price_only_break())
        .selectExpr(
            "*",
            f"coalesce(by_shares, array_min(array({common_ratio_structs})).size) AS size",
        )
        .selectExpr(
            "*",
            "abs(by_price - size) AS misfit",
            "IF(by_shares IS NULL, trade_date, new.day) AS seen_by",
        )
        .filter(
            f"misfit < IF(by_shares IS NULL, {_COMMON_RATIO_TOLERANCE}, {_TRADING_NOISE})"
        )
    )
    # Across a gap in share counts, every bar shows the same change. Keep the bar whose price move fits best.
    deduplicated_df = first_per_key(
        candidates_df, ["instrument_id", "seen_by"], ["misfit", "trade_date"]
    )
    classified_df = lookup_join(
        deduplicated_df.selectExpr("*", "round(exp(size), 3) AS rough_ratio"),
        _most_common_type_by_ratio(events_df),
        ["rough_ratio"],
    )
    return classified_df.selectExpr(
        "instrument_id",
        "trade_date AS effective_date",
        """coalesce(usual_type, CASE WHEN rough_ratio < 1 THEN 'REVERSE_SPLIT'
                                     WHEN rough_ratio >= 2 THEN 'SPLIT'
                                     WHEN round(rough_ratio * 1000) % 50 = 0 THEN 'BONUS_ISSUE'
                                     ELSE 'RIGHTS_ISSUE' END) AS event_type""",
        "round(exp(size), 4) AS ratio_value",
        "exp(by_shares) AS share_ratio",
        "exp(by_price) AS price_ratio",
        "exp(by_volume) AS volume_ratio",
        """IF(by_shares IS NULL, 0, 0.5D) + 0.4D * greatest(1 - misfit / abs(size), 0)
           + IF(by_volume * size > 0, 0.1D, 0) AS confidence""",
    )
