"""Research queries over the adjusted bars and the standard universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.config import FeatureSpec
from closebook.operators import bars, features
from closebook.queries import inputs
from closebook.queries.inputs import read
from closebook.research import comovement, cross_section, market, risk, series, sketches
from closebook.sources.tables import (
    CALENDAR,
    ETF_METADATA,
    EVENTS,
    INDEX_BARS,
    INSTRUMENTS,
    RAW_PRICES,
)
from closebook.sources.warehouse import Warehouse


def monthly_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample adjusted daily bars to monthly bars with month-over-month returns."""
    return series.resample_monthly(
        inputs.load_adjusted_bars(spark, data_dir, "turnover")
    )


def calendar_aligned_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align closes to the trading days in each instrument's lifetime, forward-filling halts and missing loads."""
    return series.forward_fill_closes(
        inputs.load_adjusted_bars(spark, data_dir), read(spark, data_dir, CALENDAR)
    )


def total_return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's total-return index with cash dividends reinvested."""
    return series.compute_total_returns(
        inputs.load_adjusted_bars(spark, data_dir), read(spark, data_dir, EVENTS)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancers, decliners and the advance-decline line for each market."""
    return market.compute_breadth(
        inputs.load_adjusted_bars(spark, data_dir, "turnover")
    )


def cap_weighted_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-cap-weighted index for each market from its constituents' bars."""
    return market.compute_cap_weighted_index(
        inputs.load_adjusted_bars(spark, data_dir, "market_cap")
    )


def corporate_action_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean market-adjusted returns from ten bars before to ten bars after each corporate action type."""
    return market.compute_event_study(
        inputs.load_adjusted_bars(spark, data_dir), read(spark, data_dir, EVENTS)
    )


def rolling_benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's beta and correlation to the benchmark over a rolling window of 60 returns."""
    return risk.compute_rolling_beta(
        inputs.load_adjusted_bars(spark, data_dir), read(spark, data_dir, INDEX_BARS)
    )


def maximum_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown and recovery date."""
    return risk.compute_drawdowns(inputs.load_adjusted_bars(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's EWMA volatility and standardise its returns by it."""
    return risk.ewma_volatility(inputs.load_adjusted_bars(spark, data_dir))


def etf_tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ETF's leverage-adjusted tracking error against its underlying index."""
    etfs = read(spark, data_dir, ETF_METADATA)
    return risk.compute_tracking_errors(
        etfs,
        inputs.load_adjusted_bars(spark, data_dir, of=etfs),
        read(spark, data_dir, INDEX_BARS),
    )


def cross_sectional_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and standardise return, volatility and liquidity across the universe on each date."""
    return cross_section.compute_feature_scores(
        inputs.load_member_features(spark, data_dir), ["ret_20d", "vol_20d", "adv_20d"]
    )


def top_breakout_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 20 breakouts per date by relative strength against the benchmark."""
    members = features.with_relative_strength(
        inputs.load_member_features(spark, data_dir), read(spark, data_dir, INDEX_BARS)
    )
    return cross_section.select_top_breakouts(members)


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly returns of the universe's momentum quintile portfolios."""
    return cross_section.compute_momentum_quintiles(
        inputs.load_screened_bars(spark, data_dir)
    )


def _members_with_forward_return(
    spark: SparkSession, data_dir: str, bars_ahead: int
) -> DataFrame:
    return cross_section.with_forward_return(
        inputs.load_screened_bars(spark, data_dir), bars_ahead
    ).filter("included_flag")


def feature_information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily rank correlation with five-bar forward returns across the universe."""
    members = _members_with_forward_return(spark, data_dir, 5)
    return cross_section.compute_information_coefficients(
        members, FeatureSpec().measures
    )


def daily_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily momentum and volatility factor returns by cross-sectional regression of next-bar returns."""
    return cross_section.compute_factor_returns(
        _members_with_forward_return(spark, data_dir, 1)
    )


def clipped_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each date's 20-bar return outliers by iterative 3-sigma clipping and z-score all returns against the inliers."""
    return cross_section.sigma_clip_outliers(
        inputs.load_member_features(spark, data_dir)
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's loading on the first principal component of daily returns."""
    return comovement.compute_leading_factor(
        comovement.ReturnProfiles.of(inputs.load_adjusted_bars(spark, data_dir))
    )


def approx_correlated_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find stock pairs whose daily returns have a cosine similarity of at least ``threshold``. A few may be missed."""
    stocks = read(spark, data_dir, INSTRUMENTS).filter("asset_type = 'COMMON'")
    return comovement.find_similar_pairs(
        comovement.ReturnProfiles.of(
            inputs.load_adjusted_bars(spark, data_dir, of=stocks)
        ),
        threshold,
    )


def approx_turnover_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate turnover percentiles per market and month, for calibrating the universe's liquidity threshold."""
    return sketches.estimate_turnover_percentiles(
        bars.get_latest_bars(read(spark, data_dir, RAW_PRICES), "turnover")
    )


def approx_traded_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traded instruments per market, monthly and over seven months, from stored sketches."""
    summaries = sketches.build_trading_summaries(read(spark, data_dir, RAW_PRICES))
    return sketches.estimate_traded_instruments(
        Warehouse.sandbox(spark).overwrite(sketches.TRADING_SUMMARIES, summaries)
    )
