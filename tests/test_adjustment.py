"""Tests for adjustment factors and adjusted prices."""

from __future__ import annotations

import pytest

from closebook.config import AdjustmentSpec, Settings
from closebook.operators import adjustment
from closebook.operators.bars import get_latest_bars
from closebook.plans import builds, disclosures, staleness
from closebook.plans.context import JobContext
from closebook.sources.tables import (
    ADJUSTED_PRICES,
    EVENTS,
    FACTORS,
    INSTRUMENTS,
    LEDGER,
    RAW_PRICES,
    SECURITY_FEED,
    UNIVERSE,
)
from tests import builders as make
from tests.builders import NOW, bar, day, event, create_df, values

CASES = {
    "no events": ([], 1.0, 0),
    "ratios multiply": (
        [("SPLIT", day(-900), 2), ("BONUS_ISSUE", day(3), 1.1)],
        2.2,
        2,
    ),
    "aliases count": ([("stock_split", day(0), 2), ("유상증자", day(3), 1.1)], 2.2, 2),
    "a Saturday and the day itself count": (
        [("SPLIT", day(5), 2), ("SPLIT", day(7), 2), ("SPLIT", day(7), 2)],
        8.0,
        3,
    ),
    "a reverse split is not inverted": ([("REVERSE_SPLIT", day(0), 0.2)], 0.2, 1),
    "a tie rounds up": (
        [("REVERSE_SPLIT", day(0), "0.3333333333"), ("BONUS_ISSUE", day(1), 1.5)],
        0.5,
        2,
    ),
    "dividends do not count": (
        [("DIVIDEND_CASH", day(0), 1.2), ("DIVIDEND_STOCK", day(0), 1.2)],
        1.0,
        0,
    ),
    "unusable ratios do not count": (
        [("SPLIT", day(0), None), ("SPLIT", day(0), 0), ("SPLIT", day(0), -1)],
        1.0,
        0,
    ),
    "future and undated events do not count": (
        [("SPLIT", day(8), 2), ("SPLIT", None, 2)],
        1.0,
        0,
    ),
}


def test_computes_adjustment_factor_per_bar(spark):
    events = [
        event(n, *args)
        for n, (case_events, _, _) in enumerate(CASES.values())
        for args in case_events
    ]
    bars_df = create_df(spark, RAW_PRICES, [bar(n, day(7)) for n in range(len(CASES))])
    actual = values(
        adjustment.build_adjusted_bars(bars_df, create_df(spark, EVENTS, events)),
        "instrument_id",
        "adjustment_factor",
        "event_count",
    )
    assert {name: row[1:] for name, row in zip(CASES, actual)} == {
        name: case[1:] for name, case in CASES.items()
    }


def test_adjustment_applies_from_effective_date(spark):
    bars_df = create_df(
        spark,
        RAW_PRICES,
        [bar(1, day(0), 100), bar(1, day(1), 100), bar(1, day(2), 50)],
    )
    events_df = create_df(
        spark,
        EVENTS,
        [event(1, "SPLIT", day(2), 2, ex_date=day(1), announce_date=day(0))],
    )
    assert values(
        adjustment.build_adjusted_bars(bars_df, events_df), "adj_close", "volume"
    ) == 3 * [(100, 100)]
    assert values(
        adjustment.backward_adjust_bars(bars_df, events_df), "back_close", "back_volume"
    ) == [
        (50, 100),
        (50, 200),
        (50, 200),
    ]


def test_deduplication_keeps_latest_bar_and_ranks_nulls_lowest_on_ties(spark):
    later_timestamp = make.at(day(1))
    versions = [
        bar(1, day(0), 900),
        bar(1, day(0), 100, ingested_at=later_timestamp, turnover=None, market_cap=9.0),
        bar(1, day(0), 100, ingested_at=later_timestamp, turnover=-1.0),
        bar(1, day(0), 5, ingested_at=make.at(day(2)), market_code="KONEX"),
    ]
    latest_df = get_latest_bars(create_df(spark, RAW_PRICES, versions))
    assert values(latest_df, "close", "turnover", "market_cap") == [(100, -1, None)]


def test_factor_build_preserves_other_dates_and_versions_and_warns_without_sync(seeded):
    context = seeded(
        {
            RAW_PRICES: [bar(1, day(0)), bar(1, day(1))],
            EVENTS: [
                event(1, "SPLIT", day(1), 10**6),
                event(1, "SPLIT", day(1), 10**6),
            ],
            LEDGER: [make.ledger_run(day(0), "WARNING")],
        }
    )
    run = builds.build_factors(context, [day(0), day(1), day(2)])
    assert [outcome[:2] for outcome in run.outcomes.values()] == [
        ("SUCCESS", 1),
        ("WARNING", 1),
        ("FAILED", 0),
    ]
    builds.build_factors(context, [day(0)])
    builds.build_factors(
        JobContext(context.warehouse, Settings(adjustment=AdjustmentSpec("trial"))),
        [day(0)],
    )
    factors_df = adjustment.decode_factor_rows(context.warehouse.read(FACTORS))
    assert values(factors_df, "factor_version", "cumulative_factor") == [
        ("trial", 1),
        ("v1_corporate_action", 1),
        ("v1_corporate_action", 1e12),
    ]


def test_restatement_backfills_earlier_sync_into_prices_and_universe_snapshots(seeded):
    dates = [day(0), day(1)]
    late_split = {
        "symbol": "000001",
        "event_type": "SPLIT",
        "effective_date": day(1),
        "ratio": 2,
    }
    context = seeded(
        {
            INSTRUMENTS: [make.instrument(1)],
            RAW_PRICES: [bar(1, day(0), 1200), bar(1, day(1), 600)],
            SECURITY_FEED: [make.payload("corporate_actions", day(3), [late_split])],
        }
    )
    read = context.warehouse.read
    builds.build_adjusted(context, dates, from_events=True)
    builds.build_universe(context, dates)
    disclosures.catch_up_and_restate(context, day(2), day(2))
    disclosures.catch_up_actions(context, day(3), day(3))
    assert values(read(UNIVERSE), "included_flag") == [False, True]

    disclosures.catch_up_and_restate(context, day(4), day(4))
    assert values(read(ADJUSTED_PRICES), "adj_close") == [1200, 1200]
    assert values(read(UNIVERSE), "included_flag") == [True, True]
    assert read(staleness.RERUN_QUEUE_TABLE).isEmpty()
