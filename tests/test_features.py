"""Tests for rolling-window features and universe screening."""

from __future__ import annotations

from datetime import date
from random import Random
from statistics import stdev

import pytest

from closebook.config import FeatureSpec, UniverseSpec
from closebook.operators import features, universe
from closebook.operators.adjustment import build_adjusted_bars
from closebook.operators.instruments import build_current_roster
from closebook.operators.rolling import rolling_max, rolling_sum, with_rolling
from closebook.plans import builds
from closebook.queries.inputs import sandbox
from closebook.sources.tables import (
    EVENTS,
    INDEX_BARS,
    INSTRUMENTS,
    RAW_PRICES,
    feature_table,
)
from tests import builders as make
from tests.builders import bar, day, create_df, values
from tests.comparison import assert_same_rows


def make_adjusted_bars(spark, bars):
    return build_adjusted_bars(
        create_df(spark, RAW_PRICES, bars), create_df(spark, EVENTS)
    )


@pytest.fixture(scope="module")
def series(spark):
    """Return a function that looks up a feature's values, in date order, for a named price scenario."""
    varying_closes = [5000 + 40 * (n % 7) for n in range(70)]
    histories = {
        "ordinary": [bar(0, day(n), varying_closes[n]) for n in range(70)],
        "flat": [bar(1, day(n), 10) for n in range(25)],
        "new and dear": [bar(2, day(0), 10**6)],
        "one missing turnover": [
            bar(3, day(n), turnover=None if n == 25 else 8.0) for n in range(50)
        ],
        "one zero price": [bar(4, day(n), 0 if n == 25 else 10) for n in range(50)],
        "halted": [bar(5, day(n if n < 30 else n + 250)) for n in range(40)],
        "one wild print": [
            bar(6, day(n), 1e14 if n == 3 else varying_closes[n]) for n in range(70)
        ],
    }
    rows = (
        features.with_features(make_adjusted_bars(spark, sum(histories.values(), [])))
        .orderBy("trade_date")
        .collect()
    )
    return lambda name, feature: [
        row[feature] for row in rows if row.instrument_id == list(histories).index(name)
    ]


def null_positions(feature_values: list) -> list[int]:
    return [position for position, value in enumerate(feature_values) if value is None]


@pytest.mark.parametrize(
    ("feature", "warm_up"),
    [("ret_5d", 5), ("adv_20d", 19), ("ret_20d", 20), ("vol_20d", 20), ("ret_60d", 60)],
)
def test_feature_is_null_until_window_is_full(series, feature, warm_up):
    assert null_positions(series("ordinary", feature)) == list(range(warm_up))


def test_volatility_is_sample_stddev_of_trailing_returns(series):
    closes = series("ordinary", "adj_close")[-21:]
    returns = [close / prev_close - 1 for prev_close, close in zip(closes, closes[1:])]
    assert series("ordinary", "vol_20d")[-1] == pytest.approx(stdev(returns), rel=1e-12)


def test_flat_prices_have_zero_volatility_and_count_as_breakouts(series):
    assert series("flat", "vol_20d")[20:] == 5 * [0]
    assert series("flat", "breakout_20d") == 20 * [False] + 5 * [True]


def test_first_bar_is_never_a_breakout(series):
    assert series("new and dear", "breakout_20d") == [False]


def test_missing_value_nulls_only_dependent_windows(series):
    assert null_positions(series("one missing turnover", "adv_20d"))[19:] == list(
        range(25, 45)
    )
    assert null_positions(series("one zero price", "ret_5d"))[5:] == [30]
    assert null_positions(series("one zero price", "vol_20d"))[20:] == list(
        range(26, 46)
    )


def test_warm_up_restarts_after_long_halt(series):
    assert null_positions(series("halted", "ret_5d"))[5:] == list(range(30, 35))


def test_outlier_has_no_effect_after_leaving_window(series):
    assert (
        series("one wild print", "vol_20d")[24:] == series("ordinary", "vol_20d")[24:]
    )


def test_rolling_aggregates_match_python_slices_for_any_window_size(spark):
    closes = Random(1).choices(range(-50, 50), k=40)
    window_sizes = [1, 2, 3, 7, 16, 23]
    aggregates = {
        f"{name}_{n}": agg("close", n)
        for n in window_sizes
        for name, agg in [("sum", rolling_sum), ("max", rolling_max)]
    }
    bars = create_df(
        spark, RAW_PRICES, [bar(1, day(n), close) for n, close in enumerate(closes)]
    )
    for end, row in enumerate(
        with_rolling(bars, **aggregates).orderBy("trade_date").collect(), 1
    ):
        for n in window_sizes:
            assert row[f"sum_{n}"] == (sum(closes[end - n : end]) if end >= n else None)
            assert row[f"max_{n}"] == max(closes[max(end - n, 0) : end])


def test_relative_strength_requires_benchmark_on_same_date(spark):
    spec = FeatureSpec(return_bars=(1,), strength_bars=1)
    features_df = features.with_features(
        make_adjusted_bars(spark, [bar(1, day(n), 100 * 2**n) for n in range(4)]), spec
    )
    index_bars = [
        make.index_bar(day(0), 100),
        make.index_bar(day(1), 125),
        make.index_bar(day(1), 9, index_code="0002"),
        make.index_bar(day(3), 250),
    ]
    strength = features.with_relative_strength(
        features_df, create_df(spark, INDEX_BARS, index_bars), spec
    )
    assert [
        row[1]
        for row in values(strength, "trade_date", "relative_strength_vs_benchmark")
    ] == [None, 0.75, None, 0]
    no_benchmark_df = features.with_relative_strength(
        features_df, create_df(spark, INDEX_BARS), spec
    )
    assert values(no_benchmark_df, "relative_strength_vs_benchmark") == 4 * [None]


def test_batch_build_matches_per_date_builds(spark, odd_dir):
    dates = [date(2024, 8, 30), date(2025, 1, 20)]
    table = feature_table(FeatureSpec())
    batch_context = sandbox(spark, odd_dir)
    per_date_context = sandbox(spark, odd_dir)
    builds.build_features(batch_context, dates)
    builds.build_universe(per_date_context, dates)
    for dt in dates:
        builds.build_features(per_date_context, [dt], from_snapshots=True)
    assert batch_context.warehouse.read(table).count() > 10
    assert_same_rows(
        per_date_context.warehouse.read(table), batch_context.warehouse.read(table)
    )


def test_exclusion_reason_is_first_failed_rule(spark):
    ineligible = {"listing_status": "active", "is_tradable": False}
    cases = [
        (None, {"close": 1000, "turnover": 1e8}, {"asset_type": "ETF"}),
        ("etf_excluded", {"close": 1, "market_code": "ETF"}, ineligible),
        ("below_min_price", {"close": 999.99, "turnover": 0.0}, ineligible),
        ("below_min_turnover", {"turnover": None}, ineligible),
        ("listing_status_not_active", {}, ineligible),
        ("not_tradable", {}, {"is_tradable": False}),
    ]
    bars = make_adjusted_bars(
        spark, [bar(n, day(0), **case[1]) for n, case in enumerate(cases)]
    )
    roster = build_current_roster(
        create_df(
            spark,
            INSTRUMENTS,
            [make.instrument(n, **case[2]) for n, case in enumerate(cases)],
        )
    )
    screened = universe.screen_universe(bars, roster, UniverseSpec(include_etf=False))
    assert values(screened, "instrument_id", "exclusion_reason") == [
        (n, case[0]) for n, case in enumerate(cases)
    ]
    assert values(
        universe.build_universe_snapshots(bars, roster),
        "instrument_id",
        "included_flag",
    ) == [(0, True)]
