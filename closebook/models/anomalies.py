"""Score each bar against its instrument's baseline to detect bad data that passes the fixed validation checks.

Each bar is described by a few signals, each sensitive to a common type of data error. Baselines are estimated per
instrument from quartiles, which are robust to the errors themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.bars import get_index_closes
from closebook.operators.rolling import instrument_window
from closebook.operators.validation import violates_ohlc, count_negative_values
from closebook.sources.tables import Table

# Minimum spread per signal, so that a low-volatility instrument is not flagged on every tick.
MIN_SIGNAL_SPREADS = {
    "price_move": 0.01,
    "opening_gap": 0.01,
    "day_range": 0.01,
    "volume_level": 0.5,
    "turnover_mismatch": 0.01,
    "market_cap_mismatch": 0.005,
}
# Score, in spreads, for a bar that is certainly invalid because it has a zero price or fails the fixed checks.
HARD_ERROR_SCORE = 100.0
ANOMALY_THRESHOLD = 10.0
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

BAR_NORMS = Table(
    "bar_norm",
    "instrument_id bigint, "
    + ", ".join(
        f"{name}_median double, {name}_spread double" for name in MIN_SIGNAL_SPREADS
    ),
)


def compute_bar_signals(
    adjusted_bars: DataFrame, index_bars: DataFrame, family: str = "KOSPI"
) -> DataFrame:
    """Compute each bar's signals as log ratios; a signal is null where an input is missing or not positive.

    Prices are adjusted for the benchmark return and compared with the nearer of the two previous closes, so that
    neither a market-wide drop nor the bar after a bad print is flagged.
    """
    window = instrument_window()
    index_closes = get_index_closes(index_bars.filter(F.col("index_family") == family))
    benchmark = F.broadcast(
        index_closes.selectExpr("trade_date", "index_code", "ln(close) AS market")
    )

    def expected_log_price(lag: int) -> Column:
        # A fallback index is used on dates without the usual one, and the jump between the two is not a market return.
        same_index = F.col("index_code") == F.lag("index_code", lag).over(window)
        market_return = F.when(
            same_index, F.col("market") - F.lag("market", lag).over(window)
        )
        return F.log(F.lag("adj_close", lag).over(window)) + F.coalesce(
            market_return, F.lit(0)
        )

    def excess_return_sql(price_col: str) -> str:
        nearest_baseline = f"IF(base_1 IS NULL OR abs(ln({price_col}) - base_2) < abs(ln({price_col}) - base_1) / 4, base_2, base_1)"
        return f"ln({price_col}) - {nearest_baseline}"

    baselines = {f"base_{lag}": expected_log_price(lag) for lag in (1, 2)}
    clamped_turnover = "least(greatest(turnover, volume * low), volume * high)"
    passes_checks = (count_negative_values() == 0) & ~violates_ohlc()
    bars = adjusted_bars.join(benchmark, "trade_date", "left").withColumns(
        {**baselines, "passes_fixed_checks": passes_checks}
    )
    return bars.selectExpr(
        "instrument_id",
        "trade_date",
        "passes_fixed_checks",
        "least(open, high, low, close) <= 0 AS unusable_price",
        f"{excess_return_sql('adj_close')} AS price_move",
        f"{excess_return_sql('adj_open')} AS opening_gap",
        "ln(high) - ln(low) AS day_range",
        "log1p(greatest(try_divide(volume, adjustment_factor), 0)) AS volume_level",
        f"log1p(abs(turnover)) - log1p(abs({clamped_turnover})) AS turnover_mismatch",
        "log1p(abs(market_cap)) - log1p(abs(shares_outstanding * close)) AS market_cap_mismatch",
    )


def fit_norms(signals: DataFrame) -> DataFrame:
    """Compute the median and IQR-based spread of every signal for each instrument."""
    quartiles = signals.groupBy("instrument_id").agg(
        *(
            F.expr(f"percentile({name}, array(0.25D, 0.5D, 0.75D)) AS {name}")
            for name in MIN_SIGNAL_SPREADS
        )
    )
    return quartiles.selectExpr(
        "instrument_id",
        *(f"{name}[1] AS {name}_median" for name in MIN_SIGNAL_SPREADS),
        *(
            f"greatest(({name}[2] - {name}[0]) / {_IQR_PER_STDDEV}D, {min_spread}D) AS {name}_spread"
            for name, min_spread in MIN_SIGNAL_SPREADS.items()
        ),
    )


def score_bars(
    signals: DataFrame, norms: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each bar by the Euclidean norm of its robust z-scores and report the largest one as ``main_signal``."""
    z_score_exprs = {
        name: f"coalesce(abs({name} - {name}_median) / {name}_spread, 0)"
        for name in MIN_SIGNAL_SPREADS
    }
    z_score_exprs["unusable_price"] = f"IF(unusable_price, {HARD_ERROR_SCORE}D, 0)"
    z_score_exprs["fixed_checks"] = f"IF(passes_fixed_checks, 0, {HARD_ERROR_SCORE}D)"
    z_scores = signals.join(norms, "instrument_id", "left").selectExpr(
        "instrument_id",
        "trade_date",
        "passes_fixed_checks",
        *(f"{expr} AS {name}" for name, expr in z_score_exprs.items()),
    )
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in z_score_exprs)
    score_sql = f"sqrt({' + '.join(f'{name} * {name}' for name in z_score_exprs)})"
    return z_scores.selectExpr(
        "instrument_id",
        "trade_date",
        f"{score_sql} AS anomaly_score",
        f"{score_sql} > {threshold} AS is_anomaly",
        f"CASE greatest({', '.join(z_score_exprs)}) {when_clauses} END AS main_signal",
        "passes_fixed_checks",
    )
