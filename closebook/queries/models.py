"""Model training and scoring queries. Fitted models are saved in a sandbox warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.models import anomalies, forecasts, missing_actions, styles
from closebook.queries import inputs
from closebook.queries.inputs import read
from closebook.session import materialize
from closebook.sources.tables import EVENTS, INDEX_BARS
from closebook.sources.warehouse import Warehouse

FIRST_SCORED_DATE = date(2025, 1, 1)


def forward_return_model(
    spark: SparkSession, data_dir: str, *, cut_off: date = FIRST_SCORED_DATE
) -> DataFrame:
    """Rank the universe by predicted 20-bar forward return, training before the cutoff and scoring from it onward."""
    return forecasts.score_forward_returns(
        inputs.sandbox(spark, data_dir),
        inputs.load_screened_bars(spark, data_dir),
        cut_off,
    )


def volatility_forecast_model(
    spark: SparkSession, data_dir: str, *, cut_off: date = FIRST_SCORED_DATE
) -> DataFrame:
    """Forecast volatility over the next 20 bars, training before the cutoff and scoring from it onward."""
    return forecasts.forecast_volatility(
        inputs.sandbox(spark, data_dir),
        inputs.load_screened_bars(spark, data_dir),
        cut_off,
    )


def universe_exit_model(
    spark: SparkSession, data_dir: str, *, cut_off: date = FIRST_SCORED_DATE
) -> DataFrame:
    """Predict which members will exit the universe, training before the cutoff and scoring from it onward."""
    return forecasts.predict_exit_probabilities(
        inputs.sandbox(spark, data_dir),
        inputs.load_screened_bars(spark, data_dir),
        cut_off,
    )


def instrument_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments into five styles by return, volatility and liquidity."""
    style_features = styles.compute_style_features(
        inputs.load_adjusted_bars(spark, data_dir, "turnover")
    )
    return styles.cluster_styles(inputs.sandbox(spark, data_dir), style_features)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current bar against its instrument's baseline and report the most anomalous signal."""
    adjusted = inputs.load_adjusted_bars(spark, data_dir, "shares_outstanding")
    signals = materialize(
        anomalies.compute_bar_signals(adjusted, read(spark, data_dir, INDEX_BARS))
    )
    baselines = Warehouse.sandbox(spark).overwrite(
        anomalies.BAR_NORMS, anomalies.fit_norms(signals)
    )
    return anomalies.score_bars(signals, baselines)


def infer_missing_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type, date and ratio of undisclosed corporate actions from the bars."""
    adjusted = inputs.load_adjusted_bars(spark, data_dir, "shares_outstanding")
    return missing_actions.propose_actions(adjusted, read(spark, data_dir, EVENTS))
