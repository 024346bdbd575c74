"""Screen instruments into the investable universe for each date and track membership changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import UniverseSpec
from closebook.functions.dates import is_valid_on
from closebook.operators.instruments import (
    IS_ACTIVE,
    filter_active,
    merge_listing_periods,
)
from closebook.session import materialize


def _bar_exclusion_reason(spec: UniverseSpec) -> Column:
    """Return the first bar-level rule that fails. ETFs are identified by market code, so a KOSPI-listed ETF passes."""
    return (
        F.when(
            F.lit(not spec.include_etf) & F.expr("market_code = 'ETF'"), "etf_excluded"
        )
        .when(F.expr("coalesce(adj_close, 0)") < spec.min_price, "below_min_price")
        .when(F.expr("coalesce(turnover, 0)") < spec.min_turnover, "below_min_turnover")
    )


def _to_snapshot_rows(
    candidates: DataFrame, exclusion_reason: Column, spec: UniverseSpec
) -> DataFrame:
    screened = candidates.withColumns(
        {"universe_name": F.lit(spec.name), "exclusion_reason": exclusion_reason}
    )
    return screened.selectExpr(
        "*", "trade_date AS snapshot_date", "exclusion_reason IS NULL AS included_flag"
    )


def screen_universe(
    adjusted_bars: DataFrame, roster: DataFrame, spec: UniverseSpec = UniverseSpec()
) -> DataFrame:
    """Apply all five screening rules to the adjusted bars of every roster instrument, keeping excluded rows.

    Input columns are preserved, so features already computed on the bars pass through.
    """
    instrument_attrs = roster.selectExpr(
        "instrument_id",
        "symbol",
        "name_kr",
        "listing_status",
        "is_tradable",
        "valid_from",
        "valid_to",
    )
    master_reason = F.expr(
        """CASE WHEN listing_status <> 'ACTIVE' THEN 'listing_status_not_active'
                WHEN NOT is_tradable THEN 'not_tradable' END"""
    )
    candidates = adjusted_bars.join(instrument_attrs, "instrument_id").filter(
        is_valid_on("trade_date")
    )
    return _to_snapshot_rows(
        candidates, F.coalesce(_bar_exclusion_reason(spec), master_reason), spec
    )


def build_universe_snapshots(
    adjusted_bars: DataFrame, roster: DataFrame, spec: UniverseSpec = UniverseSpec()
) -> DataFrame:
    """Build the standard universe by screening only active, tradable instruments."""
    return screen_universe(adjusted_bars, filter_active(roster), spec)


def build_point_in_time_snapshots(
    adjusted_bars: DataFrame,
    listing_history: DataFrame,
    master: DataFrame,
    spec: UniverseSpec,
) -> DataFrame:
    """Build the universe from the instruments listed on each date. ``is_survivor`` flags those still active today."""
    current_master = master.selectExpr(
        "instrument_id", "symbol", "name_kr", f"{IS_ACTIVE} AS is_survivor"
    )
    listing_periods = merge_listing_periods(listing_history, "instrument_id")
    listed_bars = adjusted_bars.join(listing_periods, "instrument_id").filter(
        is_valid_on("trade_date")
    )
    candidates = listed_bars.join(current_master, "instrument_id", "left").fillna(
        False, "is_survivor"
    )
    return _to_snapshot_rows(candidates, _bar_exclusion_reason(spec), spec)


def count_screen_outcomes(snapshots: DataFrame) -> DataFrame:
    """Count candidates by date and outcome (included or the exclusion reason), with each outcome's share of the date."""
    outcome = F.expr("coalesce(exclusion_reason, 'included') AS outcome")
    counts = snapshots.groupBy("snapshot_date", outcome).agg(
        F.expr("count(*) AS instruments")
    )
    return counts.selectExpr(
        "*", "instruments / sum(instruments) OVER (PARTITION BY snapshot_date) AS share"
    )


def compute_membership_periods(snapshots: DataFrame) -> DataFrame:
    """Group each instrument's consecutive included rows into membership periods, with their exit date and reason."""
    instrument_window = Window.partitionBy("instrument_id").orderBy("snapshot_date")
    # Gaps and islands: a period and the excluded row that ends it have the same number of preceding exclusions.
    exclusions_before = F.count_if(~F.col("included_flag")).over(
        instrument_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = (
        snapshots.withColumn("exclusions_before", exclusions_before)
        .groupBy("instrument_id", "exclusions_before")
        .agg(
            F.expr("min(snapshot_date) AS first_date"),
            F.expr("max(IF(included_flag, snapshot_date, NULL)) AS last_date"),
            F.expr("count_if(included_flag) AS snapshots"),
            F.expr("max(IF(included_flag, NULL, snapshot_date)) AS exit_date"),
            F.expr("max(exclusion_reason) AS exit_reason"),
        )
        .filter("snapshots > 0")
    )
    return periods.selectExpr(
        "instrument_id",
        "row_number() OVER (PARTITION BY instrument_id ORDER BY first_date) AS spell_no",
        "first_date",
        "last_date",
        "snapshots",
        "exit_date",
        "exit_reason",
    )


def compute_daily_churn(snapshots: DataFrame) -> DataFrame:
    """Compare each snapshot's members with those of the previous snapshot.

    A single window gives each row the date of its instrument's previous row, if that row was included. Aggregating by
    that pair of dates yields a table whose size is bounded by the calendar, which avoids a self-join of the snapshots.
    """
    instrument_window = Window.partitionBy("instrument_id").orderBy("snapshot_date")
    previous_member_date = F.lag(F.expr("IF(included_flag, snapshot_date, NULL)")).over(
        instrument_window
    )
    transitions = materialize(
        snapshots.select(
            "snapshot_date", "included_flag", previous_member_date.alias("member_on")
        )
        .groupBy("snapshot_date", "member_on")
        .agg(
            F.expr("count_if(included_flag) AS included"),
            F.expr("count_if(NOT included_flag) AS excluded"),
        )
    )
    member_counts = (
        transitions.groupBy("snapshot_date")
        .agg(F.expr("sum(included) AS members"))
        .selectExpr(
            "*",
            "lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date",
            "lag(members, 1, 0) OVER (ORDER BY snapshot_date) AS previous_members",
        )
    )
    retention_counts = transitions.selectExpr(
        "snapshot_date",
        "member_on AS previous_date",
        "included AS stayed",
        "excluded AS left_excluded",
    )
    return (
        member_counts.join(retention_counts, ["snapshot_date", "previous_date"], "left")
        .fillna(0, ["stayed", "left_excluded"])
        .selectExpr(
            "snapshot_date",
            "previous_date",
            "members",
            "stayed",
            "members - stayed AS entered",
            "left_excluded",
            "previous_members - stayed - left_excluded AS left_missing",
            "try_divide(stayed, members + previous_members - stayed) AS overlap",
        )
    )
