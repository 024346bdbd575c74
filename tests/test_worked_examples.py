"""Test queries against hand-calculated results on small datasets, covering ties, nulls and boundary values."""

from __future__ import annotations

import json
from datetime import date
from functools import partial
from math import sqrt

import pytest

from closebook.queries.catalogue import catalogue
from closebook.sources.tables import (
    CALENDAR,
    ETF_METADATA,
    EVENTS,
    INDEX_BARS,
    INSTRUMENTS,
    LEDGER,
    LISTING_HISTORY,
    MARKET_FEED,
    RAW_PRICES,
    RUN_LOG,
    SECURITY_FEED,
)
from tests import builders as make
from tests.background import get_selected_params, started
from tests.builders import at, bar, day, event, index_bar, payload, price_record, values

EXAMPLES = {}


def example(function):
    """Register a test case under its function name, which must match the query name.

    The function returns the input tables, the columns to select and the expected rows.
    """
    EXAMPLES[function.__name__] = function
    return function


def make_bar_series(
    instrument_id: int, closes, start_offset: int = 0, **overrides
) -> list[dict]:
    """Build one bar per day starting at ``start_offset``, skipping days whose close is ``None``."""
    return [
        bar(instrument_id, day(n), close, **overrides)
        for n, close in enumerate(closes, start_offset)
        if close is not None
    ]


def make_open_days(*offsets: int) -> list[dict]:
    return [make.calendar_day(day(n)) for n in offsets]


def make_listing_row(
    instrument_id: int, start_offset: int, end_offset: int | None = None
) -> dict:
    period = {
        "effective_from": day(start_offset),
        "effective_to": None if end_offset is None else day(end_offset),
    }
    return {"instrument_id": instrument_id, "market_code": "KOSPI", **period}


def make_ingest_log_row(
    log_id: int, batch_id: int, run_id: int, status: str, **overrides
) -> dict:
    return {
        "log_id": log_id,
        "batch_id": batch_id,
        "ingest_run_id": run_id,
        "status": status,
        "job_name": "a",
        **overrides,
    }


@example
def batch_run_summary():
    log_rows = [
        make_ingest_log_row(1, 1, 1, "FAILED"),
        *2
        * [make_ingest_log_row(2, 1, 1, "SUCCESS", row_count=5, artifacts=["x", "y"])],
        make_ingest_log_row(
            9, 1, 2, "FAILED", row_count=1, job_name="b", target_date=day(0)
        ),
        make_ingest_log_row(3, 1, 3, "SUCCESS", row_count=100),
        make_ingest_log_row(4, 2, 4, "RUNNING"),
        make_ingest_log_row(5, 3, 5, "PARTIAL"),
        make_ingest_log_row(6, 4, 6, "WARNING", row_count=2),
    ]
    return (
        {RUN_LOG: log_rows},
        "*",
        [
            (1, "FAILED", 2, 1, 6, 2, "b", day(0)),
            (2, "WARNING", 0, 0, 0, 0, None, None),
            (3, "SUCCESS", 1, 0, 0, 0, None, None),
            (4, "WARNING", 1, 0, 2, 0, None, None),
        ],
    )


@example
def preflight_details():
    def make_metadata(check_name, **fields):
        return json.dumps(
            {
                f"preflight_{key}": value
                for key, value in {"check_name": check_name, **fields}.items()
            }
        )

    log_rows = [
        *2
        * [
            make_ingest_log_row(
                1,
                1,
                1,
                "SUCCESS",
                target_date=day(0),
                metadata=make_metadata(" sync ", status=" ok", ready=True),
            )
        ],
        make_ingest_log_row(
            3, 1, 2, "FAILED", metadata=make_metadata("sync", status=None, ready="true")
        ),
        make_ingest_log_row(2, 1, 2, "FAILED", metadata=make_metadata("sync", ready=1)),
        make_ingest_log_row(4, 1, 3, "RUNNING", metadata=make_metadata("sync")),
        *(
            make_ingest_log_row(n, 1, n, "SUCCESS", metadata=text)
            for n, text in enumerate([make_metadata(" "), "{", "[]", None], 5)
        ),
    ]
    return (
        {RUN_LOG: log_rows},
        "*",
        [
            (1, 3, "2026-03-02", "a", "sync", " OK", True),
            (2, 1, "-", "a", "sync", "MISSING", False),
            (3, 2, "-", "a", "sync", "MISSING", False),
        ],
    )


@example
def job_reliability():
    def make_run(run_id, status, start_hour, duration_hours=None, target_date=day(0)):
        finished_at = (
            None if duration_hours is None else at(day(0), start_hour + duration_hours)
        )
        return make.ledger_run(
            target_date,
            status,
            ingest_run_id=run_id,
            started_at=at(day(0), start_hour),
            finished_at=finished_at,
        )

    runs = [
        make_run(1, "FAILED", 1, 1),
        make_run(2, "FAILED", 6, 2),
        make_run(3, "RUNNING", 2),
        make_run(4, "WARNING", 4),
    ]
    runs += [
        make_run(5, "FAILED", 5),
        make_run(6, "FAILED", 5, target_date=None),
        make_run(7, "SUCCESS", 24 * 30, target_date=None),
    ]
    return (
        {LEDGER: runs},
        "* EXCEPT (job_name)",
        [
            (date(2026, 3, 1), 6, 4, 4, 5400, 2, 1800),
            (date(2026, 4, 1), 1, 0, 1, None, 0, None),
        ],
    )


@example
def adjust_with_known_factors():
    bars = [
        bar(1, day(0), 10, ingested_at=at(day(0), 23.9)),
        bar(2, day(1), ingested_at=at(day(2), 0)),
    ]
    bars += [
        bar(1, day(1), 10),
        bar(1, day(1), 30, ingested_at=at(day(4))),
        bar(1, day(2), ingested_at=at(day(3))),
    ]
    events = [event(n, "SPLIT", day(0), 2, created_at=at(day(1), 23.9)) for n in (1, 2)]
    return (
        {RAW_PRICES: bars, EVENTS: events},
        "*",
        [
            (day(0), 1, 1, False, 10),
            (day(1), 1, 2, False, 60),
            (day(1), 2, 1, True, 5000),
        ],
    )


@example
def doubled_event_groups():
    duplicate_events = [
        event(1, event_type, day(n), 2, event_id=n)
        for event_type, n in [("SPLIT", 0), ("액면분할", 7), ("SPLIT", 14)]
    ]
    ungrouped_events = [
        event(1, "SPLIT", day(22), 2),
        event(1, "SPLIT", day(0), 2, 5),
        *2 * [event(1, "NOTICE", day(0))],
    ]
    return (
        {EVENTS: duplicate_events + ungrouped_events},
        "event_id, group_id, group_size, is_newest",
        [
            (0, 0, 3, False),
            (7, 0, 3, False),
            (14, 0, 3, True),
        ],
    )


@example
def factor_event_trail():
    cutoff_date = date(2025, 5, 30)
    events = [
        event(1, "SPLIT", None, 5, event_id=1, ex_date=date(2020, 1, 1)),
        event(1, "SPLIT", cutoff_date, 2, event_id=3),
        event(1, "DIVIDEND", cutoff_date, 9, event_id=2),
        event(1, "SPLIT", cutoff_date, None, event_id=4),
        *(
            event(n, "SPLIT", event_date, 7)
            for n, event_date in [(1, date(2025, 5, 31)), (1, None), (99, cutoff_date)]
        ),
    ]
    return (
        {EVENTS: events},
        "event_no, event_id, applied, running_factor",
        [
            (1, 2, False, 1),
            (2, 3, True, 2),
            (3, 4, False, 2),
            (4, 1, True, 10),
        ],
    )


@example
def instrument_change_history():
    names_by_day = {0: ["x", "a"], 1: ["a"], 2: [], 3: ["b"], 4: ["a"]}
    records_by_day = {
        n: [
            make.instrument_record(1, name_kr=name, is_tradable=n or "Y")
            for name in names_by_day[n]
        ]
        for n in (0, 1)
    }
    records_by_day |= {
        n: [make.instrument_record(1, name_kr=name) for name in names_by_day[n]]
        for n in (2, 3, 4)
    }
    payloads = [
        payload("instrument_master", day(n), records)
        for n, records in records_by_day.items()
    ]
    return (
        {SECURITY_FEED: payloads},
        "version_no, name_kr, valid_from, valid_to, days_seen",
        [
            (1, "a", day(0), day(3), 2),
            (2, "b", day(3), day(4), 1),
            (3, "a", day(4), None, 1),
        ],
    )


@example
def feed_load_status():
    daily_ids = [(0, [1, 1]), (1, [1, 99]), (2, [99]), (3, [1])]
    payloads = [
        payload(
            "daily_price",
            day(n),
            [price_record(instrument_id, day(n)) for instrument_id in ids],
        )
        for n, ids in daily_ids
    ]
    payloads += [
        payload("daily_price", day(3), None),
        payload("corporate_actions", day(0), []),
    ]
    payloads += [
        payload(
            "instrument_master",
            day(0),
            [make.instrument_record(1, is_etf="y"), make.instrument_record(2)],
        )
    ]
    return (
        {SECURITY_FEED: payloads, MARKET_FEED: [payload("index_daily", day(0), [{}])]},
        "*",
        [
            ("corporate_actions", day(0), 1, 0, 0, 0, 0, 0, "WARNING"),
            ("daily_price", day(0), 1, 0, 2, 0, 2, 0, "SUCCESS"),
            ("daily_price", day(1), 1, 0, 2, 0, 1, 0, "WARNING"),
            ("daily_price", day(2), 1, 0, 1, 0, 0, 0, "FAILED"),
            ("daily_price", day(3), 2, 1, 1, 0, 0, 0, "FAILED"),
            ("index_daily", day(0), 1, 0, 1, 1, 0, 0, "FAILED"),
            ("instrument_master", day(0), 1, 0, 2, 0, 2, 1, "SUCCESS"),
        ],
    )


@example
def price_reload_diff():
    records = [
        price_record(1, day(0), 7),
        price_record(1, day(0)),
        price_record(2, day(0), turnover=None, high=6000),
    ]
    records += [price_record(4, day(0), 9), price_record(1, day(1))]
    input_tables = {
        RAW_PRICES: [bar(n, day(0)) for n in (1, 2, 3)],
        SECURITY_FEED: [payload("daily_price", day(1), records)],
    }
    return (
        input_tables,
        "* EXCEPT (trade_date)",
        [
            (2, "changed", ["high", "turnover"], 5000, 5000),
            (3, "dropped", [], 5000, None),
            (4, "added", [], None, 9),
        ],
    )


@example
def unmapped_price_sample():
    unmapped_records = [price_record(n, day(0)) for n in (99, 99, *range(98, 88, -1))]
    batches = [
        [price_record(1, day(0)), *unmapped_records],
        unmapped_records,
        [*unmapped_records, {}],
    ]
    payloads = [
        payload("daily_price", day(n), records) for n, records in enumerate(batches)
    ]
    expected = [
        (day(n), sample_no, row["symbol"], 12)
        for n in (0, 1)
        for sample_no, row in enumerate(unmapped_records[: 10 - 5 * n], 1)
    ]
    return (
        {SECURITY_FEED: payloads},
        "request_date, sample_no, symbol, unmapped_records",
        expected,
    )


@example
def unmapped_feed_symbols():
    price_records = [
        price_record(1, day(0)),
        price_record(1, day(0), market_code="ETF"),
        price_record(2, day(0)),
    ]
    event_records = [
        {"symbol": symbol, "event_type": "x"} for symbol in ("000002", "000001 ")
    ]
    payloads = [
        *(payload("daily_price", day(n), price_records) for n in (0, 3)),
        payload("corporate_actions", day(1), event_records),
    ]
    instruments = [make.instrument(1), make.instrument(2, listing_status="active")]
    return (
        {SECURITY_FEED: payloads, INSTRUMENTS: instruments},
        "* EXCEPT (api_name)",
        [
            ("000001", "ETF", "COMMON", "other_market_or_type", 2, day(0), day(3)),
            ("000001 ", None, None, "unknown_symbol", 1, day(1), day(1)),
            ("000002", "KOSPI", "COMMON", "not_active", 2, day(0), day(3)),
        ],
    )


@example
def benchmark_returns():
    bars = [
        index_bar(day(0), 50),
        index_bar(day(0), 100),
        index_bar(day(0), 999, index_code="0002"),
    ]
    bars += [
        index_bar(day(1), 0, index_code="0002"),
        index_bar(day(0), index_family="THEME"),
    ]
    bars += [index_bar(day(2), 500), index_bar(day(2), 120, ingested_at=at(day(3)))]
    bars += [index_bar(day(2 * n), 150) for n in range(3, 21)]
    return (
        {INDEX_BARS: bars},
        "trade_date, close, code_changed, bench_ret_1d, bench_ret_20d",
        [
            (day(0), 100, False, None, None),
            (day(1), 0, True, -1, None),
            (day(2), 120, True, None, None),
            (day(6), 150, False, 0.25, None),
            *((day(2 * n), 150, False, 0, None) for n in range(4, 20)),
            (day(40), 150, False, 0, 0.5),
        ],
    )


@example
def store_inventory():
    bars = [
        *2 * [bar(1, day(0), market_code="A/B")],
        bar(2, day(2), market_code=" A B "),
    ]
    return (
        {
            RAW_PRICES: bars,
            INDEX_BARS: [index_bar(day(30))],
            CALENDAR: make_open_days(0, 1),
        },
        "*",
        [
            (
                "daily_price_raw/market_code=A_B/year=2026/month=03",
                3,
                2,
                2,
                day(0),
                day(2),
                1,
            ),
            (
                "index_daily/index_family=KOSPI/year=2026/month=04",
                1,
                1,
                1,
                day(30),
                day(30),
                0,
            ),
        ],
    )


@example
def calendar_audit():
    calendar_days = [
        make.calendar_day(day(0), next_trade_date=day(2)),
        make.calendar_day(
            day(1), False, prev_trade_date=day(0), next_trade_date=day(2)
        ),
        make.calendar_day(day(2)),
    ]
    return (
        {
            CALENDAR: calendar_days,
            RAW_PRICES: 2 * make_bar_series(1, [1, 1, None, 1], market_code="KONEX"),
        },
        "*",
        [
            (day(0), 1, None, day(2), []),
            (day(1), 1, day(0), None, ["closed_with_bars", "wrong_next"]),
            (day(2), 0, day(0), None, ["open_without_bars", "wrong_prev"]),
            (day(3), 1, None, None, ["not_in_calendar"]),
        ],
    )


@example
def missing_bar_gaps():
    bars = make_bar_series(1, [1, None, 1, None, 1, None, 1]) + make_bar_series(
        2, [1, 1]
    )
    return (
        {RAW_PRICES: bars, CALENDAR: make_open_days(0, 1, 3, 4, 5, 7)},
        "*",
        [
            (1, day(1), day(3), 2, 1),
            (1, day(5), day(5), 1, 1),
        ],
    )


@example
def stale_price_runs():
    bars = (
        make_bar_series(1, [7, 7, None, 7, 7, 7])
        + make_bar_series(1, 5 * [0], 6, volume=0)
        + 2 * make_bar_series(2, [3, 3, 3, 3, 4])
    )
    return (
        {RAW_PRICES: bars},
        "*",
        [(1, day(0), day(5), 5, 7, 0, False), (1, day(6), day(10), 5, 0, 5, True)],
    )


@example
def unexplained_price_jumps():
    bars = (
        make_bar_series(1, [100, 130, 91])
        + make_bar_series(2, [100, 100])
        + make_bar_series(4, [100, *10 * [0], 200])
    )
    bars += [
        bar(3, day(0), 100, shares_outstanding=5),
        bar(3, day(1), 50, shares_outstanding=10),
    ]
    bars += make_bar_series(5, [100, *9 * [None], 200], shares_outstanding=5)
    return (
        {RAW_PRICES: bars, EVENTS: [event(2, "SPLIT", day(1), 2)]},
        "*",
        [
            (2, day(1), day(0), 0, 1, None, "wrong_event"),
            (3, day(1), day(0), -0.5, -0.5, 2, "missing_event"),
            (4, day(11), day(0), 1, 1, None, "after_gap"),
            (5, day(10), day(0), 1, 1, 1, "price"),
        ],
    )


@example
def point_in_time_coverage():
    listings = [
        *(make_listing_row(n, -5, 0) for n in range(10)),
        make_listing_row(0, 0),
        make_listing_row(10, 1),
        make_listing_row(11, -5, -1),
    ]
    bars = 2 * [bar(n, day(0)) for n in range(1, 11)]
    return (
        {LISTING_HISTORY: listings, RAW_PRICES: bars, CALENDAR: make_open_days(0)},
        "* EXCEPT (trade_date)",
        [
            ("ETF", 0, 0, 0, None, "WARN"),
            ("KOSDAQ", 0, 0, 0, None, "WARN"),
            ("KOSPI", 10, 9, 1, 0.9, "PASS"),
        ],
    )


@example
def point_in_time_universe():
    bars = (
        make_bar_series(99, [1000, 1000, 999, 1000], turnover=1e8)
        + make_bar_series(1, [5000], turnover=None)
        + make_bar_series(2, [5000])
    )
    return (
        {
            RAW_PRICES: bars,
            LISTING_HISTORY: [
                make_listing_row(99, 1, 2),
                make_listing_row(1, 0),
                make_listing_row(1, -3),
            ],
        },
        "*",
        [
            (day(0), 1, False, "below_min_turnover", True),
            (day(1), 99, True, None, False),
            (day(2), 99, False, "below_min_price", False),
        ],
    )


@example
def universe_membership_spells():
    return (
        {
            RAW_PRICES: make_bar_series(1, [5, 1000, None, 1000, 5, 5, 1000])
            + make_bar_series(2, [5])
        },
        "*",
        [
            (1, 1, day(1), day(3), 2, day(4), "below_min_price"),
            (1, 2, day(6), day(6), 1, None, None),
        ],
    )


@example
def universe_daily_churn():
    closes = {
        1: [5, 1000, None, 1000],
        2: [5, 1000, None, 5],
        3: [5, 1000],
        4: [5, 5, None, 1000],
    }
    return (
        {RAW_PRICES: [row for n in closes for row in make_bar_series(n, closes[n])]},
        "*",
        [
            (day(0), None, 0, 0, 0, 0, 0, None),
            (day(1), day(0), 3, 0, 3, 0, 0, 0),
            (day(3), day(1), 2, 1, 1, 1, 1, 0.25),
        ],
    )


@example
def calendar_aligned_closes():
    input_tables = {
        RAW_PRICES: make_bar_series(1, [10, None, 0, 6]),
        EVENTS: [event(1, "SPLIT", day(1), 2)],
    }
    return (
        {**input_tables, CALENDAR: make_open_days(-1, 1, 2, 3, 4)},
        "* EXCEPT (instrument_id)",
        [
            (day(1), day(0), 10, 1),
            (day(2), day(0), 10, 2),
            (day(3), day(3), 12, 0),
        ],
    )


@example
def total_return_series():
    payouts = [(0, 7), (1, 5), (1, 5), (3, -1)]
    dividends = [
        event(1, "DIVIDEND", day(9), cash=cash, ex_date=day(n)) for n, cash in payouts
    ]
    input_tables = {
        RAW_PRICES: make_bar_series(1, [100, None, 45, 54]),
        EVENTS: [*dividends, event(1, "SPLIT", day(2), 2)],
    }
    return (
        input_tables,
        "* EXCEPT (instrument_id)",
        [(day(0), 0, None, 100), (day(2), 10, 0.1, 110), (day(3), 0, 0.2, 132)],
    )


@example
def market_breadth():
    bars = make_bar_series(1, [10, 11], turnover=30.0) + make_bar_series(
        2, [0.3, 0.1], turnover=10.0
    )
    bars += make_bar_series(3, [9, 8, 7], turnover=None)
    return (
        {RAW_PRICES: bars, EVENTS: [event(2, "SPLIT", day(1), 3)]},
        "* EXCEPT (market_code)",
        [
            (day(1), 1, 1, 1, 0.75, 0),
            (day(2), 0, 1, 0, None, -1),
        ],
    )


@example
def cap_weighted_market_index():
    bars = make_bar_series(1, [10, 12, 6], market_cap=3.0) + make_bar_series(
        2, [10, 8], market_cap=1.0
    )
    bars += make_bar_series(3, [1, 9]) + make_bar_series(4, [1, 9], market_cap=0.0)
    return (
        {RAW_PRICES: bars},
        "* EXCEPT (market_code)",
        [(day(1), 2, 0.1, 0.75, 1100), (day(2), 1, -0.5, 1, 550)],
    )


@example
def corporate_action_event_study():
    events = [event(1, "NOTICE", day(n)) for n in (-8, -7, 1, 3)]
    return (
        {
            RAW_PRICES: make_bar_series(1, [10, 12, 18])
            + make_bar_series(2, [10, 10, 10]),
            EVENTS: events,
        },
        "*",
        [
            ("NOTICE", 0, 1, 0.1, 0.1),
            ("NOTICE", 1, 2, 0.175, 0.275),
            ("NOTICE", 2, 1, 0.25, 0.525),
        ],
    )


@example
def rolling_benchmark_beta():
    # Index returns alternate between +25% and -20%; instrument 1's returns are twice as large.
    high_beta_closes = [1000 * 0.9 ** (n // 2) * 1.5 ** (n % 2) for n in range(61)]
    bars = (
        make_bar_series(1, high_beta_closes)
        + make_bar_series(2, 61 * [1000])
        + make_bar_series(3, high_beta_closes[:60])
    )
    input_tables = {
        RAW_PRICES: bars,
        INDEX_BARS: [index_bar(day(n), 100 + 25 * (n % 2)) for n in range(61)],
    }
    return input_tables, "*", [(1, day(60), 2, 1), (2, day(60), 0, None)]


@example
def maximum_drawdowns():
    bars = (
        make_bar_series(1, [10, 10, 5, 0, 5, 10, 8])
        + make_bar_series(2, [1, 1, 2])
        + make_bar_series(3, [4, 3])
    )
    return (
        {RAW_PRICES: bars},
        "*",
        [
            (1, 0.5, day(0), day(2), day(5), 0.2),
            (2, 0, None, None, None, 0),
            (3, 0.25, day(0), day(1), None, 0.25),
        ],
    )


@example
def etf_tracking_error():
    etf_specs = [
        (1, "Main", "LEVERAGE"),
        (2, "Main", "INVERSE"),
        (3, "main", "NORMAL"),
        (4, None, "NORMAL"),
    ]
    etf_rows = [
        dict(zip(("instrument_id", "underlying_index", "leverage_type"), spec))
        for spec in etf_specs
    ]
    bars = (
        make_bar_series(1, [100, 120, 132])
        + make_bar_series(2, [100, 0, 95])
        + make_bar_series(3, [1, 2])
        + make_bar_series(4, [1, 2])
    )
    index_bars = [index_bar(day(n), close) for n, close in enumerate([100, 110, 110])]
    return (
        {ETF_METADATA: etf_rows, RAW_PRICES: bars, INDEX_BARS: index_bars},
        "* EXCEPT (underlying_index)",
        [
            (1, 2, 2, 0.05, sqrt(0.005)),
            (2, -1, 1, 0.05, None),
            (3, 1, 0, None, None),
            (4, 1, 0, None, None),
        ],
    )


@example
def cross_sectional_feature_scores():
    bars = (
        make_bar_series(1, 22 * [5000], turnover=2e8)
        + make_bar_series(2, 20 * [5000], turnover=2e8)
        + make_bar_series(3, 20 * [5000])
    )
    single_instrument_scores = [
        (day(n), 1, name, 0, None)
        for n in (20, 21)
        for name in ("adv_20d", "ret_20d", "vol_20d")
    ]
    return (
        {RAW_PRICES: bars},
        "* EXCEPT (feature_value)",
        [
            (day(19), 1, "adv_20d", 0, -1 / sqrt(3)),
            (day(19), 2, "adv_20d", 0, -1 / sqrt(3)),
            (day(19), 3, "adv_20d", 1, 2 / sqrt(3)),
            *single_instrument_scores,
        ],
    )


@example
def top_breakout_screen():
    final_closes = {**dict.fromkeys(range(1, 22), 2000), 22: 3000, 23: 1999}
    bars = [
        row
        for n, close in final_closes.items()
        for row in make_bar_series(n, [*20 * [2000], close, close])
    ]
    input_tables = {
        RAW_PRICES: bars,
        INDEX_BARS: [index_bar(day(n)) for n in range(21)],
    }
    tied_rows = [(day(20), n + 1, n, 0, 22) for n in range(1, 20)]
    columns = "snapshot_date, place, instrument_id, relative_strength_vs_benchmark, candidates"
    return input_tables, columns, [(day(20), 1, 22, 0.5, 22), *tied_rows]


@example
def momentum_quintile_returns():
    # Day 29 is the last day of March. After that, instrument 2 leaves the universe and instrument 3 stops trading.
    final_closes = {1: [2000, 2200], 2: [2000, 600], 3: [3000]}
    bars = [
        row
        for n, closes in final_closes.items()
        for row in make_bar_series(n, 60 * [2000] + closes, -31)
    ]
    return (
        {RAW_PRICES: bars},
        "*",
        [
            (day(29), 1, day(30), 1, 0.1, 0.3),
            (day(29), 2, day(30), 1, -0.7, -0.5),
            (day(29), 4, day(30), 1, 0, 0.2),
        ],
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_tables = (
        CALENDAR,
        ETF_METADATA,
        EVENTS,
        INDEX_BARS,
        LISTING_HISTORY,
        MARKET_FEED,
        RAW_PRICES,
        SECURITY_FEED,
    )
    default_tables = {
        **dict.fromkeys(empty_tables, ()),
        INSTRUMENTS: [make.instrument(n) for n in range(1, 30)],
    }

    def run_example(name: str, data_dir) -> tuple[list, list]:
        input_tables, columns, expected = EXAMPLES[name]()
        actual_df = catalogue()[name](
            spark, make.write_tables(data_dir, default_tables | input_tables)
        ).selectExpr(*columns.split(", "))
        return values(actual_df, *actual_df.columns), expected

    names = [
        case["name"]
        for case in get_selected_params(
            request, "test_query_gives_the_rows_worked_out_by_hand"
        )
    ]
    with started(
        {
            name: partial(run_example, name, tmp_path_factory.mktemp("example"))
            for name in names
        }
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_gives_the_rows_worked_out_by_hand(results, name):
    actual, expected = results[name].result()
    assert actual == [
        tuple(pytest.approx(value, abs=1e-9) for value in row) for row in expected
    ]
