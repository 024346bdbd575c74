"""Forecasts for universe members: 20-bar forward return, 20-bar forward volatility, and universe exit probability.

Each is a generalized linear model on a few robust features, which Spark fits in one or a few passes. A model is
trained only on samples whose label was known before the cutoff date, and scores the samples from the cutoff onward.
Its feature subset and regularization penalty are selected on a validation period covering the last months before the
cutoff. Features use no data dated after their sample, which avoids look-ahead bias.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import FeatureSpec
from closebook.functions.numbers import round_for_comparison
from closebook.models.tuning import RIDGE_PENALTIES, select_features_and_penalty
from closebook.operators.ordering import running_sum, with_running
from closebook.operators.rolling import (
    instrument_window,
    rolling_moments,
    rolling_sum,
    sample_stddev,
    with_rolling,
)
from closebook.plans.context import JobContext
from closebook.research.cross_section import (
    compute_information_coefficients,
    with_forward_return,
)
from closebook.session import materialize
from closebook.sources.tables import Table

MODEL_QUALITY = Table(
    "model_quality",
    "model_name string, measure string, model_value double, baseline string, baseline_value double, "
    "cases bigint, measured_at timestamp",
)

HORIZON_BARS = 20
EXIT_BARS = 5
TUNING_DAYS = 120
# Larger one-bar returns are mostly bad prints or unrecorded splits, so they are clipped to this bound in the features.
_MAX_ABS_RETURN = 0.15
# Added to a volatility before taking its log or dividing by it, because flat prices have zero volatility.
_VOLATILITY_FLOOR = 0.001


def _expanding_mean(expression: str) -> Column:
    return F.avg(F.expr(expression)).over(
        instrument_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_clipped_returns(screened_df: DataFrame) -> DataFrame:
    return screened_df.selectExpr(
        "*",
        f"coalesce(signum(bar_return), 0) * least(abs(bar_return), {_MAX_ABS_RETURN}D) AS move",
    )


def _build_model_dataset(
    screened_df: DataFrame, horizon: int, cutoff_date: date, columns: Sequence[str]
) -> DataFrame:
    """Return universe members that have all core features, with ``columns`` and the ``trains`` and ``scored`` flags.

    For tuning, ``period`` is ``late`` from the start of the validation period, and ``early`` if the label was known
    before it.
    """
    label_date = F.lead("trade_date", horizon).over(instrument_window())
    split_columns = {
        "trains": F.coalesce(label_date < cutoff_date, F.lit(False)),
        "scored": F.col("snapshot_date") >= cutoff_date,
    }
    validation_start = cutoff_date - timedelta(days=TUNING_DAYS)
    split_columns["period"] = F.when(label_date < validation_start, "early").when(
        F.col("snapshot_date") >= validation_start, "late"
    )
    has_all_features = " AND ".join(
        f"{name} IS NOT NULL" for name in FeatureSpec().measures
    )
    dataset_df = screened_df.withColumns(split_columns).filter(
        f"included_flag AND {has_all_features} AND (trains OR scored)"
    )
    return materialize(
        dataset_df.selectExpr(
            "snapshot_date", "instrument_id", *columns, *split_columns
        )
    )


def _fit_and_score(
    context: JobContext,
    model_name: str,
    family: str,
    dataset_df: DataFrame,
    label: str,
    inputs: Sequence[str],
    untrained: str,
) -> DataFrame:
    """Tune, fit and save a model, then return the scoring rows with the reloaded model's ``prediction``.

    ``label``, ``inputs`` and ``untrained`` are SQL expressions. ``untrained`` is the fallback prediction used when the
    training set is empty.
    """
    # Tuning uses least squares, which can select a logistic model's features but not its penalty.
    penalties = RIDGE_PENALTIES if family == "gaussian" else RIDGE_PENALTIES[:1]
    inputs, penalty = select_features_and_penalty(
        dataset_df.filter("trains"), label, inputs, penalties
    )
    vectorized_df = dataset_df.withColumns(
        {
            "label": F.expr(label),
            "features": array_to_vector(F.expr(f"array({', '.join(inputs)})")),
        }
    )
    train_df = vectorized_df.filter("trains AND label IS NOT NULL")
    scoring_df = vectorized_df.filter("scored")
    if train_df.isEmpty():
        return scoring_df.withColumn("prediction", F.expr(untrained))
    model_path = f"{context.warehouse.root}/models/{model_name}/{context.clock():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    GeneralizedLinearRegression(family=family, regParam=penalty, tol=1e-4).fit(
        train_df
    ).save(model_path)
    return GeneralizedLinearRegressionModel.load(model_path).transform(scoring_df)


def _write_model_metrics(
    context: JobContext, model_name: str, metrics_df: DataFrame
) -> None:
    context.warehouse.append(
        MODEL_QUALITY,
        metrics_df.withColumns(
            {"model_name": F.lit(model_name), "measured_at": F.lit(context.clock())}
        ),
    )


def score_forward_returns(
    context: JobContext, screened_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Score universe members by their expected return over the next 20 bars.

    The features and label are standardized cross-sectionally on each date, which removes the market-wide return.
    """
    signals = ("drift_20", "drift_60", "momentum")
    bars_df = with_rolling(
        _with_clipped_returns(screened_df),
        drift_20=rolling_sum("move", 20),
        drift_60=rolling_sum("move", 60),
    )
    bars_df = with_forward_return(bars_df, HORIZON_BARS).selectExpr(
        "*", "tanh(2 * ret_60d) AS momentum"
    )
    dataset_df = _build_model_dataset(
        bars_df, HORIZON_BARS, cutoff_date, [*signals, "forward_return", "ret_60d"]
    )
    dataset_df = dataset_df.selectExpr(
        "*", "IF(trains, tanh(2 * forward_return), NULL) AS outcome"
    )
    daily_stats_df = dataset_df.groupBy("snapshot_date").agg(
        *(
            F.expr(
                f"struct(avg({name}) AS mean, stddev_pop({name}) AS deviation) AS {name}_scale"
            )
            for name in (*signals, "outcome")
        )
    )

    def zscore_expr(name: str) -> str:
        return f"({name} - {name}_scale.mean) / greatest({name}_scale.deviation, 1e-9)"

    predictions_df = _fit_and_score(
        context,
        "forward_return",
        "gaussian",
        dataset_df.join(F.broadcast(daily_stats_df), "snapshot_date"),
        label=zscore_expr("outcome"),
        inputs=[zscore_expr(name) for name in signals],
        untrained="momentum",
    )
    scores_df = predictions_df.withColumn("score", round_for_comparison("prediction"))
    metrics_df = compute_information_coefficients(
        scores_df, ["score", "ret_60d"]
    ).selectExpr(
        "'mean_daily_rank_correlation' AS measure",
        "avg(IF(feature_name = 'score', rank_correlation, NULL)) AS model_value",
        "'ret_60d' AS baseline",
        "avg(IF(feature_name = 'ret_60d', rank_correlation, NULL)) AS baseline_value",
        "sum(IF(feature_name = 'score', pairs, 0)) AS cases",
    )
    _write_model_metrics(context, "forward_return", metrics_df)
    return scores_df.selectExpr(
        "snapshot_date", "instrument_id", "forward_return", "score"
    )


def forecast_volatility(
    context: JobContext, screened_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Forecast each member's volatility over its next 20 bars.

    The features are its mean absolute return over a week, a month and its full history. This is a heterogeneous
    autoregressive (HAR) model (Corsi, 2009) fitted in log space, so it estimates the median outcome.
    """
    rolling_features = {
        f"size_{window_size}": rolling_sum(f"abs(move) / {window_size}", window_size)
        for window_size in (5, 20)
    }
    feature_names = [*rolling_features, "size_all"]
    realized_volatility = F.lead(
        sample_stddev("bar_return", HORIZON_BARS), HORIZON_BARS
    ).over(instrument_window())
    bars_df = with_rolling(
        _with_clipped_returns(screened_df),
        **rolling_features,
        **rolling_moments("bar_return", HORIZON_BARS),
    )
    bars_df = bars_df.withColumns(
        {
            "size_all": _expanding_mean("abs(move)"),
            "realised_volatility": realized_volatility,
        }
    )
    capped_volatility = f"IF(realised_volatility > {_MAX_ABS_RETURN}D, {_MAX_ABS_RETURN}D, realised_volatility)"
    predictions_df = _fit_and_score(
        context,
        "volatility",
        "gaussian",
        _build_model_dataset(
            bars_df,
            HORIZON_BARS,
            cutoff_date,
            [*feature_names, "vol_20d", "realised_volatility"],
        ),
        label=f"ln({capped_volatility} + {_VOLATILITY_FLOOR}D)",
        inputs=[f"ln({name} + {_VOLATILITY_FLOOR}D)" for name in feature_names],
        untrained=f"ln(vol_20d + {_VOLATILITY_FLOOR}D)",
    )
    forecast = round_for_comparison(
        f"greatest(exp(least(prediction, 0)) - {_VOLATILITY_FLOOR}D, 0)"
    )
    forecasts_df = predictions_df.select(
        "snapshot_date",
        "instrument_id",
        "vol_20d",
        "realised_volatility",
        forecast.alias("forecast"),
    )
    metrics_df = forecasts_df.selectExpr(
        "'mean_absolute_error' AS measure",
        "avg(abs(forecast - realised_volatility)) AS model_value",
        "'vol_20d' AS baseline",
        "avg(abs(vol_20d - realised_volatility)) AS baseline_value",
        "count(realised_volatility) AS cases",
    )
    _write_model_metrics(context, "volatility", metrics_df)
    return forecasts_df


def predict_exit_probabilities(
    context: JobContext, screened_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Estimate the probability that a member is excluded from the universe on any of its next five bars.

    The features are its historical exclusion rates and its margins above the turnover and price thresholds. The
    margins are capped because they stop being informative once they are large.
    """
    universe_spec = context.settings.universe
    forward_window = instrument_window().rowsBetween(1, EXIT_BARS)
    mean_abs_return = _expanding_mean("abs(move)") + _VOLATILITY_FLOOR
    columns = {
        "exits": F.when(
            F.count("*").over(forward_window) == EXIT_BARS,
            ~F.min("included_flag").over(forward_window),
        ),
        "usual_room": F.expr(
            f"log1p(greatest(adv_20d, 0)) - log1p({universe_spec.min_turnover})"
        ),
        "todays_room": F.expr(
            f"log1p(greatest(turnover, 0)) - log1p({universe_spec.min_turnover})"
        ),
        "price_room": F.expr(f"log1p(adj_close) - log1p({universe_spec.min_price})")
        / mean_abs_return,
        "excluded_ever": _expanding_mean("IF(included_flag, 0D, 1D)"),
    }
    bars_df = with_rolling(
        _with_clipped_returns(screened_df),
        excluded_lately=rolling_sum("IF(included_flag, 0, 1) / 20", 20),
    )
    dataset_df = _build_model_dataset(
        bars_df.withColumns(columns),
        EXIT_BARS,
        cutoff_date,
        [*columns, "excluded_lately", "adv_20d"],
    )
    base_rate = (
        dataset_df.filter("trains")
        .selectExpr("coalesce(avg(CAST(exits AS DOUBLE)), 0.5D)")
        .first()[0]
    )
    capped_margins = [
        "least(usual_room, 2)",
        "least(todays_room, 2)",
        "least(price_room, 8)",
    ]
    predictions_df = _fit_and_score(
        context,
        "universe_exit",
        "binomial",
        dataset_df,
        label="CAST(exits AS DOUBLE)",
        inputs=[*capped_margins, "excluded_lately", "sqrt(excluded_ever)"],
        untrained=f"{base_rate!r}D",
    )
    probability = round_for_comparison("prediction").alias("probability")
    probabilities_df = materialize(
        predictions_df.select(
            "snapshot_date", "instrument_id", "exits", probability, "adv_20d"
        )
    )
    labeled_df = probabilities_df.filter("exits IS NOT NULL")
    mse_df = labeled_df.selectExpr(
        "'mean_squared_error' AS measure",
        "avg(power(probability - CAST(exits AS DOUBLE), 2)) AS model_value",
        "'training exit rate' AS baseline",
        f"avg(power({base_rate!r}D - CAST(exits AS DOUBLE), 2)) AS baseline_value",
        "count(*) AS cases",
    )
    _write_model_metrics(
        context, "universe_exit", mse_df.unionByName(_compute_auc(labeled_df))
    )
    return probabilities_df.drop("adv_20d")


def _compute_auc(labeled_df: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the exit model and of a baseline that ranks by lowest turnover. Ties count as half."""
    score_counts_df = materialize(
        labeled_df.selectExpr(
            "exits", "stack(2, true, probability, false, -adv_20d) AS (by_model, score)"
        )
        .groupBy("by_model", "score")
        .agg(
            F.expr("double(count_if(exits)) AS leavers"),
            F.expr("double(count_if(NOT exits)) AS stayers"),
        )
    )
    auc_df = (
        with_running(
            score_counts_df,
            ["by_model"],
            ["score"],
            stayers_up_to=running_sum(F.col("stayers")),
        )
        .groupBy("by_model")
        .agg(
            F.expr(
                "try_divide(sum(leavers * (stayers_up_to - stayers / 2)), sum(leavers) * sum(stayers)) AS area"
            ),
            F.expr("sum(leavers + stayers) AS cases"),
        )
    )
    return auc_df.selectExpr(
        "'area_under_roc' AS measure",
        "max(IF(by_model, area, NULL)) AS model_value",
        "'lowest adv_20d' AS baseline",
        "max(IF(by_model, NULL, area)) AS baseline_value",
        "CAST(max(cases) AS BIGINT) AS cases",
    )
