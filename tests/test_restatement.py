"""Tests that builds use the stored factor version and that late events, reloads and repairs match a full rebuild."""

from __future__ import annotations

from functools import partial

import pytest

from closebook.config import FeatureSpec
from closebook.operators.adjustment import decode_factor_rows
from closebook.plans import builds, daily, loads, repairs, staleness
from closebook.queries import restatements, runs
from closebook.sources import tables
from closebook.sources.feeds import PRICE_FEED
from tests import builders as make
from tests.background import started
from tests.builders import bar, day, event, create_df, values

FEATURES = tables.feature_table(FeatureSpec())


def split_record(instrument_id: int, effective_date, ratio) -> dict:
    return {
        "symbol": f"{instrument_id:06d}",
        "event_type": "SPLIT",
        "effective_date": effective_date,
        "ratio": ratio,
    }


def make_market_tables(closes: dict[int, list[float]], extra_tables: dict) -> dict:
    """Build calendar, instrument and raw price rows from each instrument's closes, and add ``extra_tables``."""
    day_offsets = range(max(map(len, closes.values())))
    return {
        tables.CALENDAR: [make.calendar_day(day(n)) for n in day_offsets],
        tables.INSTRUMENTS: [make.instrument(n) for n in closes],
        tables.RAW_PRICES: [
            bar(n, day(offset), close)
            for n in closes
            for offset, close in enumerate(closes[n])
        ],
        **extra_tables,
    }


def moved_split() -> dict:
    """Build a scenario where the price halves on day 3 and a split stored for day 1 is retracted and resent for day 3."""
    records = [
        split_record(1, day(1), None),
        split_record(1, day(3), 2),
        split_record(2, day(1), 4),
    ]
    extra_tables = {
        tables.EVENTS: [event(1, "SPLIT", day(1), 2)],
        tables.SECURITY_FEED: [make.payload("corporate_actions", day(9), records)],
    }
    return make_market_tables(
        {1: 3 * [4000] + 6 * [2000], 2: [2000, 500]}, extra_tables
    )


def reloaded_day() -> dict:
    """Build a scenario where day 1 is reloaded.

    Instrument 1 gets a new close, 2 is absent from the reload, 3 gets its first bar and 4 gets a negative close.
    """
    records = [
        make.price_record(n, day(1), close)
        for n, close in [(1, 2500), (3, 5000), (4, -5)]
    ]
    extra_tables = {
        tables.LEDGER: [make.ledger_run(day(n)) for n in range(8)],
        tables.SECURITY_FEED: [make.payload("daily_price", day(9), records)],
        tables.MARKET_FEED: [
            make.payload("index_daily", day(9), [make.index_record(day(20))])
        ],
    }
    return make_market_tables(
        {1: 8 * [5000], 2: 2 * [5000], 3: [], 4: []}, extra_tables
    )


def known_late() -> dict:
    """Build a scenario with late-arriving data.

    Splits effective on day 0 are stored on day 2. All day 1 bars and instrument 2's day 2 bar are ingested late.
    """
    late_ingestion = {"ingested_at": make.at(day(5))}
    return {
        tables.INSTRUMENTS: [make.instrument(1), make.instrument(2)],
        tables.RAW_PRICES: [
            bar(1, day(0), 600),
            bar(1, day(1), **late_ingestion),
            bar(1, day(2), 600),
            bar(2, day(2), **late_ingestion),
        ],
        tables.EVENTS: [
            event(n, "SPLIT", day(0), 2, created_at=make.at(day(2))) for n in (1, 2)
        ],
    }


def new_listing() -> dict:
    """Build a scenario where instrument 9 is newly listed with a split.

    The corporate actions payload for day 1 has an error status, so the day 2 sync is never attempted.
    """
    pages = [
        make.payload("instrument_master", day(0), [make.instrument_record(9)]),
        make.payload("corporate_actions", day(0), [split_record(9, day(1), 5)]),
        make.payload("corporate_actions", day(1), {"status": "013"}),
        make.payload("corporate_actions", day(2), [split_record(9, day(2), 7)]),
        *(
            make.payload("daily_price", day(n), [make.price_record(9, day(n))])
            for n in range(3)
        ),
    ]
    return {tables.SECURITY_FEED: pages}


def broken_loads() -> dict:
    """Build a scenario with synthetic malformed pages. Day 0 can be repaired; the day 1 calendar load cannot."""

    def make_price_page(offset: int, content, **overrides) -> dict:
        return make.payload(
            "daily_price", day(offset), content, payload_id=offset, **overrides
        )

    valid_pages = [[make.price_record(1, day(n))] for n in range(3)]
    corrections = [
        (0, "<html>"),
        (0, valid_pages[0]),
        (1, valid_pages[1]),
        (2, "[}"),
        (7, valid_pages[0]),
    ]
    return {
        tables.INSTRUMENTS: [make.instrument(1)],
        tables.SECURITY_FEED: [
            *(
                make_price_page(offset, content)
                for offset, content in enumerate([[{}, {}], None, valid_pages[2]])
            ),
            make.payload("corporate_actions", day(3), [{}], payload_id=3),
        ],
        tables.MARKET_FEED: [
            make.payload("index_daily", day(0), [make.index_record(day(0))]),
            make.payload("calendar_range", day(1), "<html>"),
        ],
        tables.CORRECTIONS[tables.SECURITY_FEED]: [
            make_price_page(*correction, correction_id=correction_id)
            for correction_id, correction in enumerate(corrections)
        ],
    }


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def collect_rows(query, data_dir: str) -> list:
        result_df = query(spark, data_dir)
        return values(result_df, *result_df.columns)

    cases = {
        broken_loads: runs.repair_failed_load,
        reloaded_day: restatements.restate_reloaded_dates,
        moved_split: restatements.rerun_restated_snapshots,
        known_late: restatements.build_from_factor_version,
        new_listing: partial(runs.disclosures_to_factors, start=day(0), end=day(2)),
    }
    data_dirs = {
        scenario: make.write_tables(tmp_path_factory.mktemp("market"), scenario())
        for scenario in cases
    }
    with started(
        {
            scenario: partial(collect_rows, query, data_dirs[scenario])
            for scenario, query in cases.items()
        }
    ) as futures:
        yield futures


def test_moved_split_restates_dependent_lookback_features(results):
    assert [row[:7] for row in results[moved_split].result()] == [
        (day(1), 2, "entered", "below_min_price", None, [], None),
        (day(6), 1, "features", None, None, ["ret_5d"], 0),
        (day(7), 1, "features", None, None, ["ret_5d"], 0),
    ]


def test_reload_is_revalidated_and_propagates_to_later_dates(results):
    assert results[reloaded_day].result() == [
        (day(1), "loaded", 1, 1, 0, "ready", "validation_not_passed"),
        (day(6), "lookback", 0, 0, 1, "ready", "ready"),
        (day(20), "loaded", 0, 0, 0, None, None),
    ]


def test_snapshots_use_selected_factor_version(results):
    assert [(*row[:8], row[13]) for row in results[known_late].result()] == [
        (
            day(0),
            1,
            "core/as-known",
            "as_known",
            1,
            600,
            False,
            "below_min_price",
            None,
        ),
        (day(2), 1, "core/as-known", "as_known", 2, 1200, True, None, False),
        (day(2), 2, "core/as-known", "as_known", 1, 5000, True, None, False),
    ]


def test_factor_build_reads_newly_written_listings_and_sync_runs(results):
    assert [(row[0], *row[3:]) for row in results[new_listing].result()] == [
        ("000009", day(0), 1, 0, "SUCCESS", "SUCCESS"),
        ("000009", day(1), 5, 1, "WARNING", "FAILED"),
        ("000009", day(2), 5, 1, "WARNING", "MISSING"),
    ]


def test_failed_loads_are_rerun_with_latest_corrections(results):
    assert results[broken_loads].result() == [
        ("calendar_range", day(1), 0, 1, 1, "FAILED", 0, "sync_market_calendar", None),
        ("corporate_actions", day(3), 0, 1, 1, "FAILED", 0, None, None),
        ("daily_price", day(0), 1, 2, 0, "SUCCESS", 1, None, 1),
        ("daily_price", day(1), 1, 1, 0, None, None, "sync_market_calendar", None),
    ]


def test_land_corrections_is_idempotent_and_retains_original_page(seeded):
    context = seeded(broken_loads())
    for _ in range(2):
        assert repairs.land_corrections(context, PRICE_FEED, [day(0)]) == {day(0): 1}
    assert values(
        context.warehouse.read(tables.REPLACED_PAGES), "correction_id", "payload"
    ) == [(1, "[{}, {}]")]
    assert context.warehouse.read(tables.SECURITY_FEED).count() == 4


def test_factor_build_preserves_existing_rows_missing_from_its_output(spark, seeded):
    context = seeded(make_market_tables({1: [5000], 2: [5000]}, {}))
    builds.build_factors(context, [day(0)])
    context.warehouse.overwrite(
        tables.RAW_PRICES, create_df(spark, tables.RAW_PRICES, [bar(1, day(0))])
    )
    context.warehouse.overwrite(
        tables.EVENTS, create_df(spark, tables.EVENTS, [event(1, "SPLIT", day(0), 3)])
    )
    assert builds.build_factors(context, [day(0)]).row_count(day(0)) == 1
    factors_df = decode_factor_rows(context.warehouse.read(tables.FACTORS))
    assert values(factors_df, "instrument_id", "cumulative_factor") == [(1, 3), (2, 1)]


def test_daily_load_invalidates_and_queues_overwritten_earlier_date(seeded):
    records = [make.price_record(1, day(0), -5), make.price_record(1, day(2))]
    extra_tables = {
        tables.READINESS: [make.readiness_row(day(n), True) for n in (0, 1)],
        tables.SECURITY_FEED: [make.payload("daily_price", day(2), records)],
    }
    context = seeded(make_market_tables({1: [5000, 5000]}, extra_tables))
    daily.run_date(context, day(2))
    assert values(
        context.warehouse.read(tables.READINESS).filter("research_ready"), "trade_date"
    ) == [day(1)]
    assert staleness.get_queued_dates(context, staleness.LOADED) == [day(0)]
