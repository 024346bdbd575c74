"""Rolling research features: returns, volatility, liquidity, breakouts and relative strength against a benchmark.

All dates are computed in one sorted pass per instrument. Each date's lookback is limited to a number of calendar
months, so a value is kept only if the oldest bar it needs falls within that period. Building a date range therefore
gives the same result as building each date separately.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.config import FeatureSpec, UniverseSpec
from closebook.functions.dates import first_of_month
from closebook.operators.bars import filter_index_families, get_index_closes
from closebook.operators.day_sets import day_block, bitmap_contains_day, pack_days
from closebook.operators.instruments import build_current_roster
from closebook.operators.relational import union_all
from closebook.operators.rolling import (
    repartition_by_instrument,
    instrument_window,
    rolling_max,
    rolling_moments,
    rolling_sum,
    sample_stddev,
    simple_return,
    with_rolling,
)
from closebook.operators.universe import build_universe_snapshots


def get_history_start(as_of_date: date, spec: FeatureSpec) -> date | None:
    """Return the earliest date that features for ``as_of_date`` may use, or ``None`` if the lookback is unbounded."""
    return (
        None
        if spec.history_months is None
        else first_of_month(as_of_date, 1 - spec.history_months)
    )


def _with_history_start(bars: DataFrame, spec: FeatureSpec) -> DataFrame:
    months = spec.history_months
    start_sql = (
        "DATE '0001-01-01'"
        if months is None
        else f"add_months(trunc(trade_date, 'month'), {1 - months})"
    )
    return bars.selectExpr("*", f"{start_sql} AS history_start")


def find_dependent_bars(
    keys: DataFrame, changed_keys: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return ``changed_keys`` plus those of the distinct ``keys`` that have a changed bar in their lookback period."""
    all_keys = union_all(
        [keys, changed_keys.withColumn("changed_on", F.col("trade_date"))]
    )
    last_change = F.max("changed_on").over(
        Window.partitionBy("instrument_id").orderBy("trade_date")
    )
    with_last_change = _with_history_start(all_keys, spec).withColumn(
        "changed_on", last_change
    )
    return with_last_change.filter("changed_on >= history_start").select(*keys.columns)


def _has_lookback(lookback: int, window: WindowSpec) -> Column:
    """Return true if the bar ``lookback`` rows earlier exists and is on or after this row's ``history_start``."""
    return F.lag("trade_date", lookback).over(window) >= F.col("history_start")


def with_features(
    adjusted_bars: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Add the features computed from each instrument's own adjusted bars, using the column names in ``spec``.

    A value is null if the history is too short, a required turnover is null or a divisor is zero. The breakout flag is
    false rather than null.
    """
    window = instrument_window()
    rolling_aggs = {
        **rolling_moments("bar_return", spec.volatility_bars),
        "turnover_sum": rolling_sum("turnover", spec.turnover_bars),
        "previous_high": rolling_max("previous_close", spec.breakout_bars),
    }
    # (expression, lookback) pairs, where lookback is the row offset of the oldest bar the expression needs.
    measures = [
        *(
            (simple_return("adj_close", lookback, window), lookback)
            for lookback in spec.return_bars
        ),
        (sample_stddev("bar_return", spec.volatility_bars), spec.volatility_bars),
        (F.col("turnover_sum") / spec.turnover_bars, spec.turnover_bars - 1),
    ]
    feature_cols = {
        name: F.when(_has_lookback(lookback, window), expr)
        for name, (expr, lookback) in zip(spec.measures, measures)
    }
    is_breakout = _has_lookback(spec.breakout_bars, window) & F.expr(
        "adj_close >= previous_high"
    )
    bars_with_returns = (
        _with_history_start(adjusted_bars, spec)
        .withColumn("previous_close", F.lag("adj_close").over(window))
        .selectExpr("*", "try_divide(adj_close, previous_close) - 1 AS bar_return")
    )
    return (
        with_rolling(bars_with_returns, **rolling_aggs)
        .withColumns(
            {**feature_cols, spec.breakout: F.coalesce(is_breakout, F.lit(False))}
        )
        .drop("history_start", "previous_close", *rolling_aggs)
    )


def compute_benchmark_returns(
    index_bars: DataFrame, lookbacks: tuple[int, ...] = (1, 20)
) -> DataFrame:
    """Compute each family's benchmark close and returns over its own dates, flagging changes of index code."""
    window = Window.partitionBy("index_family").orderBy("trade_date")
    code_changed = F.coalesce(
        F.col("index_code") != F.lag("index_code").over(window), F.lit(False)
    )
    return_cols = {
        f"bench_ret_{n}d": simple_return("close", n, window) for n in lookbacks
    }
    return get_index_closes(filter_index_families(index_bars)).withColumns(
        {"code_changed": code_changed, **return_cols}
    )


def get_benchmark_closes(index_bars: DataFrame, family: str) -> DataFrame:
    """Return one family's ``benchmark_close``. The result has one row per date, so it is safe to broadcast."""
    closes = get_index_closes(index_bars.filter(F.col("index_family") == family))
    return closes.selectExpr("index_family", "trade_date", "close AS benchmark_close")


def with_relative_strength(
    features: DataFrame, index_bars: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Add the instrument's return minus the benchmark's return on the same date, or null if either is missing."""
    window = Window.partitionBy("index_family").orderBy("trade_date")
    lookback = spec.strength_bars
    benchmark_returns = _with_history_start(
        get_benchmark_closes(index_bars, spec.benchmark_family), spec
    ).select(
        "trade_date",
        F.when(
            _has_lookback(lookback, window),
            simple_return("benchmark_close", lookback, window),
        ).alias("benchmark_return"),
    )
    joined = features.join(F.broadcast(benchmark_returns), "trade_date", "left")
    relative_strength = F.expr(f"ret_{lookback}d - benchmark_return")
    return joined.withColumn("relative_strength_vs_benchmark", relative_strength).drop(
        "benchmark_return"
    )


def compute_member_features(
    adjusted_bars: DataFrame,
    master: DataFrame,
    universe_spec: UniverseSpec = UniverseSpec(),
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Compute features for each universe member and date, applying the current universe screen in the same pass.

    A member's lookback includes the bars from dates on which it was excluded.
    """
    return with_features(
        build_universe_snapshots(
            adjusted_bars, build_current_roster(master), universe_spec
        ),
        spec,
    ).filter("included_flag")


def compute_snapshot_features(
    adjusted_bars: DataFrame, snapshots: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Compute features for the included rows of stored universe snapshots.

    Membership dates are packed into one row per instrument, so the join reuses the shuffle that the windows require.
    """
    members = snapshots.filter("included_flag AND snapshot_date IS NOT NULL").select(
        "instrument_id", "snapshot_date"
    )
    membership_bitmaps = (
        pack_days(members, "snapshot_date")
        .groupBy("instrument_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(day_block, day_bits))) AS member_days"
            )
        )
    )
    is_member = bitmap_contains_day(
        F.try_element_at("member_days", day_block("trade_date")), "trade_date"
    )
    history = repartition_by_instrument(adjusted_bars).join(
        membership_bitmaps.hint("shuffle_hash"), "instrument_id"
    )
    features = with_features(
        history.withColumn("is_member", is_member).drop("member_days"), spec
    )
    return (
        features.filter("is_member")
        .drop("is_member")
        .selectExpr("*", "trade_date AS snapshot_date")
    )
