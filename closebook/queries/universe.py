"""Queries for alternative universes, alternative feature sets and membership changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.config import FeatureSpec, UniverseSpec
from closebook.operators import features, universe
from closebook.plans import builds
from closebook.queries import inputs
from closebook.queries.inputs import read
from closebook.sources.tables import ADJUSTED_PRICES, INDEX_BARS

STOCKS_ONLY = UniverseSpec(name="core_equity", include_etf=False)
POINT_IN_TIME = UniverseSpec(name="point_in_time_equity_etf")
LONG_LOOKBACK = FeatureSpec(
    name="long_v1",
    return_bars=(120, 250),
    volatility_bars=60,
    turnover_bars=60,
    breakout_bars=250,
    strength_bars=120,
    history_months=None,
)


def universe_exclusion_counts(
    spark: SparkSession, data_dir: str, *, spec: UniverseSpec = STOCKS_ONLY
) -> DataFrame:
    """Count the instruments excluded by each universe rule per date, across the full instrument master."""
    candidates = inputs.load_adjusted_bars(spark, data_dir, "turnover")
    return universe.count_screen_outcomes(
        universe.screen_universe(candidates, inputs.load_roster(spark, data_dir), spec)
    )


def universe_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the adjusted prices and return the price and turnover used to screen each active instrument."""
    context = inputs.sandbox(spark, data_dir)
    adjusted = builds.build_adjusted(
        context, builds.get_traded_dates(context), from_events=True
    ).written[ADJUSTED_PRICES]
    return universe.build_universe_snapshots(
        adjusted, inputs.load_roster(spark, data_dir)
    ).selectExpr(
        "snapshot_date",
        "instrument_id",
        "market_code",
        "asset_type",
        "adj_close",
        "turnover",
        "exclusion_reason",
    )


def point_in_time_universe(
    spark: SparkSession, data_dir: str, *, spec: UniverseSpec = POINT_IN_TIME
) -> DataFrame:
    """Build snapshots from listing periods, retaining later-delisted instruments to avoid survivorship bias."""
    context = inputs.sandbox(spark, data_dir)
    snapshots = builds.build_point_in_time_universe(
        context, builds.get_traded_dates(context), spec
    )
    return snapshots.selectExpr(
        "snapshot_date",
        "instrument_id",
        "included_flag",
        "exclusion_reason",
        "is_survivor",
    )


def universe_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's membership periods in the standard universe, with their exit reasons."""
    return universe.compute_membership_periods(
        inputs.load_universe_snapshots(spark, data_dir)
    )


def universe_daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained, added and removed members of the standard universe on each date."""
    return universe.compute_daily_churn(inputs.load_universe_snapshots(spark, data_dir))


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-bar and 20-bar returns for each index family's benchmark."""
    return features.compute_benchmark_returns(read(spark, data_dir, INDEX_BARS))


def long_lookback_features(
    spark: SparkSession, data_dir: str, *, spec: FeatureSpec = LONG_LOOKBACK
) -> DataFrame:
    """Compute features with long lookback windows over each instrument's full history."""
    features_df = features.with_features(
        inputs.load_adjusted_bars(spark, data_dir, "turnover"), spec
    )
    return features_df.selectExpr(
        "instrument_id", "trade_date", *spec.measures, spec.breakout
    )
