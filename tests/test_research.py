"""Tests for research queries: brute-force NumPy checks where there is no SQL equivalent, plus edge cases."""

from __future__ import annotations

from math import sqrt

import numpy as np
import pytest

from closebook.operators.adjustment import build_adjusted_bars
from closebook.queries import inputs, research
from closebook.research import comovement, cross_section, risk
from closebook.session import create_local_df
from closebook.sources.tables import EVENTS, RAW_PRICES
from tests.builders import bar, day, create_df, values
from tests.comparison import run_partial


def make_bars_from_returns(spark, returns_by_id):
    """Build adjusted bars with the given daily returns for each instrument."""
    closes = {
        n: 1000 * np.cumprod([1, *(1 + np.asarray(returns))])
        for n, returns in returns_by_id.items()
    }
    bars = [
        bar(n, day(offset), close)
        for n in closes
        for offset, close in enumerate(closes[n])
    ]
    return build_adjusted_bars(
        create_df(spark, RAW_PRICES, bars), create_df(spark, EVENTS)
    )


def load_normalized_profiles(
    data_dir: str, stocks_only: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    returns = run_partial("profile_returns", data_dir).to_pandas()
    returns = returns[returns.is_stock] if stocks_only else returns
    pivoted = returns.pivot(
        index="instrument_id", columns="trade_date", values="daily_return"
    )
    centered = pivoted.sub(pivoted.mean(axis=1), axis=0).fillna(0).to_numpy()
    return pivoted.index.to_numpy(), centered / np.linalg.norm(
        centered, axis=1, keepdims=True
    )


@pytest.mark.parametrize("market", ["sample_dir", "odd_dir"])
def test_loadings_match_leading_eigenvector(request, spark, market):
    data_dir = request.getfixturevalue(market)
    ids, profiles = load_normalized_profiles(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(profiles @ profiles.T)
    actual = (
        research.market_factor_loadings(spark, data_dir)
        .orderBy("instrument_id")
        .toPandas()
    )
    assert actual.instrument_id.tolist() == ids.tolist()
    np.testing.assert_allclose(
        actual.loading,
        eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()),
        atol=1e-8,
    )
    np.testing.assert_allclose(actual.variance_share, eigenvalues[-1] / len(ids))


def test_loadings_over_ten_years_use_fixed_number_of_passes(spark, monkeypatch):
    rng = np.random.default_rng(1)
    passes = []
    original_map_matrices = comovement.ReturnProfiles.map_matrices
    returns = rng.normal(0, 0.01, 2500) + rng.normal(0, 0.01, (6, 2500))
    monkeypatch.setattr(
        comovement.ReturnProfiles,
        "map_matrices",
        lambda *args: passes.append(1) or original_map_matrices(*args),
    )
    loadings_df = comovement.compute_leading_factor(
        comovement.ReturnProfiles.of(
            make_bars_from_returns(spark, dict(enumerate(returns)))
        )
    )
    leading_eigenvector = np.abs(np.linalg.eigh(np.corrcoef(returns))[1][:, -1])
    np.testing.assert_allclose(
        values(loadings_df, "instrument_id", "loading"),
        list(enumerate(leading_eigenvector)),
        atol=1e-9,
    )
    assert len(passes) == 2


def test_correlated_pairs_have_exact_similarity_and_high_recall(spark, large_dir):
    ids, profiles = load_normalized_profiles(large_dir, stocks_only=True)
    similarities = np.triu(profiles @ profiles.T, 1)
    expected = {
        (ids[a], ids[b]): similarities[a, b]
        for a, b in zip(*np.nonzero(similarities >= 0.8))
    }
    actual = research.approx_correlated_pairs(spark, large_dir).collect()
    assert (
        len({pair[:2] for pair in actual}) == len(actual) >= 0.97 * len(expected) > 50
    )
    assert [pair.similarity for pair in actual] == pytest.approx(
        [expected[pair[:2]] for pair in actual]
    )


def test_skewed_bucket_is_split_into_blocks_without_losing_pairs(spark):
    rng = np.random.default_rng(2)
    shared_returns = rng.normal(0, 0.02, 70)
    returns = {
        n: shared_returns if n < 25 else rng.normal(0, 0.02, 70) for n in range(40)
    } | {
        40: -shared_returns,
        41: np.zeros(70),
        42: shared_returns[:50],
    }
    pairs_df = comovement.find_similar_pairs(
        comovement.ReturnProfiles.of(make_bars_from_returns(spark, returns)),
        block_size=4,
    )
    assert values(pairs_df, "instrument_id", "peer_id") == [
        (a, b) for a in range(25) for b in range(a + 1, 25)
    ]


@pytest.mark.parametrize("market", ["large_dir", "odd_dir"])
def test_turnover_percentile_rank_error_is_within_half_a_percent(
    request, spark, market
):
    data_dir = request.getfixturevalue(market)
    groups = run_partial("turnovers_by_period", data_dir).to_pylist()
    actual = {
        row[:2]: row
        for row in research.approx_turnover_percentiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for group in groups:
        row = actual[group["market_code"], group["period"]]
        assert row.bars == len(group["turnovers"])
        for percentile in (10, 50, 90, 99):
            low, high = np.percentile(
                group["turnovers"],
                [percentile - 0.5, percentile + 0.5],
                method="inverted_cdf",
            )
            assert low <= row[f"p{percentile}"] <= high


@pytest.mark.parametrize("market", ["large_dir", "odd_dir"])
def test_approx_distinct_instrument_counts_are_within_five_percent(
    request, spark, market
):
    data_dir = request.getfixturevalue(market)
    months = run_partial("traded_instruments_by_month", data_dir).to_pylist()
    actual = {
        row[:2]: row
        for row in research.approx_traded_instruments(spark, data_dir).collect()
    }
    assert len(actual) == len(months)
    for month in months:
        row = actual[month["market_code"], month["month"]]
        lookback_months = (
            other
            for other in months
            if other["market_code"] == row.market_code
            and 0 <= (row.month_start - other["month"]).days < 200
        )
        assert row.traded_rows == month["n"]
        assert row.month_instruments == pytest.approx(
            len(month["ids"]), rel=0.05, abs=1
        )
        assert row.lookback_instruments == pytest.approx(
            len({n for other in lookback_months for n in other["ids"]}), rel=0.05, abs=1
        )


def test_ewma_variance_carries_over_across_blocks(spark):
    returns = np.random.default_rng(3).normal(0, 0.02, 400)
    decay = 0.1
    variances = [returns[0] ** 2]
    for daily_return in returns[1:]:
        variances.append(decay * variances[-1] + (1 - decay) * daily_return**2)
    actual = values(
        risk.ewma_volatility(make_bars_from_returns(spark, {1: returns}), decay),
        "trade_date",
        "ewma_volatility",
    )
    assert [volatility for _, volatility in actual] == pytest.approx(
        [sqrt(variance) for variance in variances]
    )


def test_rank_deficient_regression_has_null_coefficients(spark):
    xs = [0.1, 0.3, -0.2, 0.7, 0.05]
    samples_by_date = {
        day(0): [(x, x * x, 1 + 2 * x - 3 * x * x) for x in xs],
        day(1): [(x, 0.3 * x + 0.1, x * x) for x in xs],
        day(2): [(x, 0.1, x) for x in xs],
        day(3): [(x, x * x, 0.5) for x in xs],
        day(4): [(x, x * x, x) for x in xs[:3]],
    }
    schema = {
        "snapshot_date": "date",
        "ret_60d": "double",
        "vol_20d": "double",
        "forward_return": "double",
    }
    fits_df = cross_section.compute_factor_returns(
        create_local_df(
            spark,
            [
                (snapshot_date, *sample)
                for snapshot_date in samples_by_date
                for sample in samples_by_date[snapshot_date]
            ],
            schema,
        )
    )
    assert [fit[2:] for fit in values(fits_df, *fits_df.columns)] == [
        pytest.approx((1, 2, -3, 1)),
        4 * (None,),
        4 * (None,),
        (0.5, 0, 0, None),
    ]


def test_constant_columns_are_detected_across_partitions(spark):
    samples_df = spark.range(0, 4003, 1, 7).selectExpr(
        "date_add(DATE '2026-01-01', int(id % 40)) AS snapshot_date",
        "sin(id) AS ret_60d",
        "id",
    )
    constant_expr = "0.1D * (id % 40 + 1) / 3"
    varying_expr = "cos(3 * id)"
    constant_feature_df = cross_section.compute_factor_returns(
        samples_df.selectExpr(
            "*", f"{constant_expr} vol_20d", f"{varying_expr} forward_return"
        )
    )
    constant_target_df = cross_section.compute_factor_returns(
        samples_df.selectExpr(
            "*", f"{varying_expr} vol_20d", f"{constant_expr} forward_return"
        )
    )
    assert values(constant_feature_df, "intercept", "volatility_return") == 40 * [
        (None, None)
    ]
    assert values(constant_target_df, "momentum_return", "r_squared") == 40 * [
        (0, None)
    ]


def test_sigma_clipping_iterates_until_convergence(spark):
    returns_by_date = {
        day(0): [0.0] * 20 + [1.0, 1e3, 1e6],
        day(1): [4.0],
        day(2): [1.0, 3.0],
    }
    rows = [
        (snapshot_date, n, value)
        for snapshot_date in returns_by_date
        for n, value in enumerate(returns_by_date[snapshot_date])
    ]
    clipped_df = cross_section.sigma_clip_outliers(
        create_local_df(
            spark,
            rows,
            {"snapshot_date": "date", "instrument_id": "bigint", "ret_20d": "double"},
        )
    )
    outliers_df = clipped_df.where("dropped_in_round IS NOT NULL")
    assert values(outliers_df, "ret_20d", "dropped_in_round") == [
        (1, 3),
        (1e3, 2),
        (1e6, 1),
    ]
    assert values(
        clipped_df.where("clipped_score IS NOT NULL"), "clipped_score"
    ) == pytest.approx([-sqrt(0.5), sqrt(0.5)])


def test_comovement_results_are_empty_with_insufficient_history(spark, odd_dir):
    profiles = comovement.ReturnProfiles.of(
        inputs.load_adjusted_bars(spark, odd_dir).where("trade_date < '2024-02-01'")
    )
    assert comovement.compute_leading_factor(profiles).isEmpty()
    assert comovement.find_similar_pairs(profiles).isEmpty()


def test_weakly_correlated_pairs_are_pruned_before_profile_join(spark, monkeypatch):
    rng = np.random.default_rng(3)
    pair_counts = {}
    original_with_both = comovement._with_both
    returns = dict(enumerate(rng.normal(0, 0.01, 400) + rng.normal(0, 0.01, (60, 400))))
    returns[60] = returns[0] + rng.normal(0, 0.002, 400)

    def spy_with_both(pairs_df, hashed_df, column):
        pair_counts[column] = pairs_df.count()
        return original_with_both(pairs_df, hashed_df, column)

    monkeypatch.setattr(comovement, "_with_both", spy_with_both)
    pairs_df = comovement.find_similar_pairs(
        comovement.ReturnProfiles.of(make_bars_from_returns(spark, returns))
    )
    assert values(pairs_df, "instrument_id", "peer_id") == [(0, 60)]
    assert pair_counts["profile"] < pair_counts["screen"] / 10
