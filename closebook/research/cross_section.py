"""Cross-sectional analytics per date: ranks, screens, portfolios, outliers and factor returns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.dates import in_dates
from closebook.functions.numbers import EPSILON, round_for_comparison
from closebook.operators.ordering import with_ranks, with_row_number
from closebook.operators.rolling import instrument_window
from closebook.research.series import filter_priced_bars
from closebook.session import create_local_df, materialize, stage_as_parquet

_CROSS_SECTION_KEYS = ("snapshot_date", "feature_name")
# Two regressors are treated as collinear when less than this fraction of one's variance is unexplained by the other.
_COLLINEARITY_TOLERANCE = 1e-12


def with_forward_return(adjusted: DataFrame, bars_ahead: int) -> DataFrame:
    """Adds the ``forward_return`` to the bar that many rows later; null unless that bar has a positive close."""
    future_close = F.lead("adj_close", bars_ahead).over(instrument_window())
    return adjusted.withColumn(
        "forward_return",
        F.when(future_close > 0, F.try_divide(future_close, "adj_close") - 1),
    )


def _unpivot_features(
    members: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    wide_df = stage_as_parquet(
        members.selectExpr("snapshot_date", *id_cols, *feature_cols), "features"
    )
    long_df = wide_df.unpivot(
        ["snapshot_date", *id_cols], list(feature_cols), "feature_name", "feature_value"
    )
    return long_df.filter("feature_value IS NOT NULL")


def compute_feature_scores(
    members: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature value's percent rank and z-score within its date's cross-section."""
    values = _unpivot_features(members, ["instrument_id"], feature_cols).withColumn(
        "level", round_for_comparison("feature_value")
    )
    stats = values.groupBy(*_CROSS_SECTION_KEYS).agg(
        F.expr("count(*) AS peers"),
        F.expr("avg(feature_value) AS mean"),
        F.expr("stddev_samp(feature_value) AS deviation"),
        (
            round_for_comparison("min(feature_value)")
            < round_for_comparison("max(feature_value)")
        ).alias("varies"),
    )
    return (
        with_ranks(values, _CROSS_SECTION_KEYS, "level")
        .join(F.broadcast(stats), list(_CROSS_SECTION_KEYS))
        .selectExpr(
            "snapshot_date",
            "instrument_id",
            "feature_name",
            "feature_value",
            "level_below / greatest(peers - 1, 1) AS rank_share",
            "IF(varies, try_divide(feature_value - mean, deviation), NULL) AS z_score",
        )
    )


def compute_information_coefficients(
    members: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Per date and feature, the Spearman correlation with ``forward_return``; null for fewer than three pairs."""
    labelled = members.filter("forward_return IS NOT NULL").withColumn(
        "outcome", round_for_comparison("forward_return")
    )
    pairs = _unpivot_features(labelled, ["outcome"], feature_cols).withColumn(
        "level", round_for_comparison("feature_value")
    )
    # Summing a tie group's rank bounds gives its average rank up to a scale and shift, which do not affect correlation.
    ranks = with_ranks(
        pairs.drop("feature_value"), _CROSS_SECTION_KEYS, "level", "outcome"
    ).selectExpr(
        *_CROSS_SECTION_KEYS,
        "level_below + level_up_to AS x",
        "outcome_below + outcome_up_to AS y",
    )
    return ranks.groupBy(*_CROSS_SECTION_KEYS).agg(
        F.expr("count(*) AS pairs"),
        F.expr(
            "IF(count(*) >= 3, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))), NULL) AS rank_correlation"
        ),
    )


def select_top_breakouts(members: DataFrame, top_n: int = 20) -> DataFrame:
    """Select each date's ``top_n`` breakouts by relative strength, breaking ties by lowest instrument id."""
    strength_col = "relative_strength_vs_benchmark"
    output_cols = ["instrument_id", "symbol", strength_col, "adv_20d"]
    breakouts = materialize(
        members.filter(f"breakout_20d AND {strength_col} IS NOT NULL").selectExpr(
            "snapshot_date", *output_cols
        )
    )
    counts = breakouts.groupBy("snapshot_date").agg(F.expr("count(*) AS candidates"))
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        round_for_comparison(strength_col).desc(), "instrument_id"
    )
    top_breakouts = breakouts.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(f"place <= {top_n}")
    return top_breakouts.join(F.broadcast(counts), "snapshot_date").selectExpr(
        "snapshot_date", "place", *output_cols, "candidates"
    )


def compute_momentum_quintiles(
    screened_bars: DataFrame, signal_col: str = "ret_60d"
) -> DataFrame:
    """Compute the returns of ``signal_col`` quintile portfolios, rebalanced at each month's last snapshot.

    ``screened_bars`` must also contain excluded rows, since a holding still needs a price after it leaves the universe.
    """
    required_cols = (
        "snapshot_date",
        "instrument_id",
        "adj_close",
        "included_flag",
        signal_col,
    )
    bars = stage_as_parquet(
        filter_priced_bars(screened_bars).selectExpr(*required_cols), "holdings"
    )
    periods = materialize(
        bars.filter("included_flag")
        .groupBy(F.trunc("snapshot_date", "month"))
        .agg(F.expr("max(snapshot_date) AS rebalance_date"))
        .selectExpr(
            "rebalance_date",
            "lead(rebalance_date) OVER (ORDER BY rebalance_date) AS next_date",
        )
        .filter("next_date IS NOT NULL")
    )
    holding_dates = periods.selectExpr(
        "rebalance_date",
        "explode(sequence(rebalance_date + 1, next_date)) AS snapshot_date",
    )
    exits = (
        bars.join(F.broadcast(holding_dates), "snapshot_date")
        .groupBy("rebalance_date", "instrument_id")
        .agg(F.expr("max_by(adj_close, snapshot_date) AS exit_close"))
    )
    entries = (
        bars.filter(f"included_flag AND {signal_col} IS NOT NULL")
        .withColumnRenamed("snapshot_date", "rebalance_date")
        .join(F.broadcast(periods), "rebalance_date")
    )
    entry_counts = entries.groupBy("rebalance_date").agg(F.expr("count(*) AS ranked"))
    quintiles = (
        with_row_number(
            entries,
            ["rebalance_date"],
            [round_for_comparison(signal_col), "instrument_id"],
            "place",
        )
        .join(F.broadcast(entry_counts), "rebalance_date")
        .join(exits, ["rebalance_date", "instrument_id"], "left")
        .groupBy(
            "rebalance_date",
            F.expr("CAST(1 + 5 * (place - 1) DIV ranked AS INT) AS quintile"),
            "next_date",
        )
        .agg(
            F.expr("count(*) AS members"),
            F.expr(
                "avg(coalesce(exit_close, adj_close) / adj_close - 1) AS mean_return"
            ),
        )
    )
    period_window = Window.partitionBy("rebalance_date")
    universe_return = F.sum(F.expr("members * mean_return")).over(
        period_window
    ) / F.sum("members").over(period_window)
    return quintiles.withColumn("excess_return", F.col("mean_return") - universe_return)


def sigma_clip_outliers(
    members: DataFrame, feature_col: str = "ret_20d", num_sigmas: float = 3.0
) -> DataFrame:
    """Iteratively clip each date's values at ``num_sigmas`` standard deviations and z-score all against the inliers.

    A date's inliers always form an interval, so rows are never rewritten. Each iteration aggregates the unconverged
    dates within their current bounds and collects one row of statistics per date. The staged rows are sorted by date,
    so the scan can skip dates that have converged.
    """
    spark = members.sparkSession
    non_null = members.selectExpr(
        "snapshot_date", "instrument_id", feature_col
    ).dropna()
    values = stage_as_parquet(
        non_null.hint("rebalance", "snapshot_date").sortWithinPartitions(
            "snapshot_date"
        ),
        "clipping",
    )
    stat_exprs = [
        F.expr(f"{agg_func}({feature_col})")
        for agg_func in ("avg", "stddev_samp", "min", "max")
    ]
    intervals: dict[date, list[list[float]]] = {}
    converged, inliers = [], values
    while True:
        unconverged = []
        for day, mean, stddev, min_value, max_value in (
            inliers.groupBy("snapshot_date").agg(*stat_exprs).collect()
        ):
            stddev = stddev if stddev is not None and stddev >= EPSILON else None
            if stddev and max(mean - min_value, max_value - mean) > num_sigmas * stddev:
                low, high = intervals.get(day, [[-inf, inf]])[-1]
                new_bounds = [
                    max(low, mean - num_sigmas * stddev),
                    min(high, mean + num_sigmas * stddev),
                ]
                if min_value < new_bounds[0] or max_value > new_bounds[1]:
                    intervals.setdefault(day, []).append(new_bounds)
                    unconverged.append((day, *new_bounds))
                    continue
            converged.append((day, mean, stddev, intervals.get(day, [[-inf, inf]])))
        if not unconverged:
            break
        bounds = create_local_df(
            spark,
            unconverged,
            {"snapshot_date": "date", "low": "double", "high": "double"},
        )
        unconverged_values = values.filter(
            in_dates("snapshot_date", (day for day, *_ in unconverged))
        )
        inliers = unconverged_values.join(F.broadcast(bounds), "snapshot_date").filter(
            f"{feature_col} BETWEEN low AND high"
        )

    schema = {
        "snapshot_date": "date",
        "mean": "double",
        "deviation": "double",
        "intervals": "array<array<double>>",
    }
    rounds_retained = f"size(filter(intervals, bound -> {feature_col} >= bound[0] AND {feature_col} <= bound[1]))"
    return values.join(
        F.broadcast(create_local_df(spark, converged, schema)), "snapshot_date"
    ).selectExpr(
        *values.columns,
        f"nullif({rounds_retained}, size(intervals)) + 1 AS dropped_in_round",
        f"({feature_col} - mean) / deviation AS clipped_score",
    )


def compute_factor_returns(
    members: DataFrame, momentum_col: str = "ret_60d", volatility_col: str = "vol_20d"
) -> DataFrame:
    """Each date's least-squares fit of ``forward_return`` on a constant, momentum and volatility.

    With two regressors the normal equations have a closed form, so all dates are fitted by one aggregation.
    """
    observations = members.selectExpr(
        "snapshot_date",
        f"{momentum_col} AS x",
        f"{volatility_col} AS z",
        "forward_return AS y",
    )
    moments = (
        observations.dropna()
        .groupBy("snapshot_date")
        .agg(
            F.expr("count(*) AS cases"),
            *(F.expr(f"avg({a}) AS mean_{a}") for a in "xzy"),
            # Merging partial aggregates can give a constant column a tiny variance, so detect constants by min and max.
            *(
                F.expr(
                    f"IF(min({a}) < max({a}) AND min({b}) < max({b}), covar_pop({a}, {b}), 0) AS {a}{b}"
                )
                for a, b in ("xx", "zz", "yy", "xz", "xy", "zy")
            ),
        )
    )
    return (
        moments.filter("cases >= 4")
        .selectExpr(
            "*",
            f"IF(xx * zz - xz * xz > {_COLLINEARITY_TOLERANCE} * xx * zz, xx * zz - xz * xz, NULL) AS determinant",
        )
        .selectExpr(
            "*",
            "(xy * zz - zy * xz) / determinant AS momentum_return",
            "(zy * xx - xy * xz) / determinant AS volatility_return",
        )
        .selectExpr(
            "snapshot_date",
            "cases",
            "mean_y - momentum_return * mean_x - volatility_return * mean_z AS intercept",
            "momentum_return",
            "volatility_return",
            "try_divide(momentum_return * xy + volatility_return * zy, yy) AS r_squared",
        )
    )
