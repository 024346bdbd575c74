"""A small synthetic market dataset with deliberate edge cases in every table.

The June loads are designed to expose incorrect date batching in catch-up runs: instruments are halted, resumed and
listed on consecutive days, one load overwrites an earlier date, and a later one fails validation.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from random import Random

from closebook.functions.dates import days_between
from closebook.sources import tables
from tests import builders as make

IDS = [-3, 0, *range(1, 17), 2**40]
UNKNOWN_ID = 77
SESSIONS = days_between("2024-01-02", "2025-05-30", weekdays_only=True)
JUNE = days_between("2025-06-02", "2025-06-11", weekdays_only=True)
EVENT_TYPE_LABELS = [
    "SPLIT",
    " stock split",
    "　액면병합\t",
    "Bonus-Issue",
    "유상증자",
    "dividend",
    "DIVIDEND_CASH",
    "Straße 1",
    "공시",
    "_",
]
MARKETS = {3: "ETF", 4: "ETF", 5: "KONEX", 6: "KOSDAQ", 7: "KOSDAQ"}


def generate_tables(seed: int = 5) -> dict:
    rng = Random(seed)
    events = _generate_events(rng)
    return {
        tables.INSTRUMENTS: _generate_instruments(rng),
        tables.LISTING_HISTORY: _generate_listings(rng),
        tables.ETF_METADATA: _generate_etf_metadata(),
        tables.RAW_PRICES: _generate_bars(rng),
        tables.INDEX_BARS: _generate_index_bars(rng),
        tables.EVENTS: events,
        tables.CALENDAR: _generate_calendar(rng),
        tables.READINESS: [
            make.readiness_row(day, day > date(2025, 5, 20) or rng.random() < 0.7)
            for day in SESSIONS[9:]
        ],
        tables.LEDGER: _generate_ledger(rng),
        tables.RUN_LOG: _generate_run_log(rng),
        tables.MARKET_FEED: _generate_market_feed(),
        tables.SECURITY_FEED: _generate_security_feed(rng, events),
    }


def _random_date(rng: Random, null_rate: float = 0.0) -> date | None:
    return (
        None
        if rng.random() < null_rate
        else date(2023, 11, 1) + timedelta(days=rng.randrange(660))
    )


def _generate_instruments(rng: Random) -> list[dict]:
    overrides = {
        8: {"listing_status": "active"},
        9: {"is_tradable": False, "name_kr": " 　"},
        10: {"name_kr": " 　"},
        11: {"symbol": "000006", "listing_status": "DELISTED", "name_kr": "회사 12"},
        13: {"asset_type": "ETF"},
    }
    rows = [
        make.instrument(
            n,
            **{
                "market_code": MARKETS.get(n, "KOSPI"),
                "listing_date": _random_date(rng, 0.3),
                **overrides.get(n, {}),
            },
        )
        for n in IDS
    ]
    # Add a long chain of market transfers and relistings with shuffled instrument IDs.
    chain_ids = rng.sample(range(100, 140), 40)
    for i, n in enumerate(chain_ids):
        fields = {
            "symbol": f"C{i // 2}",
            "name_kr": f"사슬 {(i + 1) // 2}",
            "market_code": ("KOSPI", "KOSDAQ")[i % 2],
        }
        rows.append(
            make.instrument(
                n,
                listing_status="DELISTED",
                listing_date=_random_date(rng, 0.3),
                **fields,
            )
        )
    return rows


def _generate_listings(rng: Random) -> list[dict]:
    periods = {
        (rng.choice([*IDS, UNKNOWN_ID]), _random_date(rng)) for _ in range(45)
    } | {(1, make.LONG_AGO.date())}
    return [
        {
            **make.instrument(
                n, market_code=rng.choice([MARKETS.get(n, "KOSPI"), "KOSDAQ"])
            ),
            "listing_history_id": history_id,
            "effective_from": start_date,
            "effective_to": rng.choice(
                [None, start_date, start_date + timedelta(days=rng.randrange(-20, 200))]
            ),
        }
        for history_id, (n, start_date) in enumerate(sorted(periods))
    ]


def _generate_etf_metadata() -> list[dict]:
    funds = [
        (3, "Main", "LEVERAGE"),
        (4, "Other", "INVERSE"),
        (13, "Main", "odd"),
        (1, None, "NORMAL"),
        (UNKNOWN_ID, "?", "NORMAL"),
    ]
    return [
        {**make.instrument(n), "underlying_index": index, "leverage_type": leverage}
        for n, index, leverage in funds
    ]


def _generate_bars(rng: Random) -> list[dict]:
    rows = []
    for n in [*IDS, UNKNOWN_ID]:
        close = rng.choice([1000, 4000, 90000])
        for day in SESSIONS[-1:] if n == 16 else [*SESSIONS, date(2024, 6, 8)]:
            is_halted = n == 2 and date(2024, 5, 1) < day < date(2025, 1, 9)
            if rng.random() < 0.03 or day == date(2024, 4, 4) or is_halted:
                continue
            is_flat = n == 14 and day.month < 6
            close = (
                close
                if is_flat
                else max(
                    50,
                    round(
                        close
                        * rng.gauss(1, 0.02)
                        * (1.6 if rng.random() < 0.004 else 1)
                    ),
                )
            )
            row = make.bar(
                n,
                day,
                close,
                high=close + 10.0,
                market_code=MARKETS.get(n, "KOSPI"),
                volume=rng.choice([0, 5, 700]),
                turnover=rng.choices(
                    [None, 0.0, 1e8, 99_999_999.0, float(rng.randrange(10**8, 10**10))],
                    [1, 2, 4, 4, 180],
                )[0],
                market_cap=rng.choice([None, 0.0, close * 1e6, close * 3e6]),
                shares_outstanding=rng.choice([None, 0, 10**6, 10**6]),
                ingested_at=make.at(
                    day, rng.choice([0, 9, 9, 23.999, 24, 700]) if day.day != 11 else 30
                ),
            )
            rows += _corrupt_bar(rng, row) if rng.random() < 0.008 else [row]
    return rows


def _corrupt_bar(rng: Random, row: dict) -> list[dict]:
    return rng.choice(
        [
            [row, row, row],
            [
                row,
                {**row, "turnover": None},
                {**row, "close": row["close"] - 1, "low": 1.0},
            ],
            [
                row,
                {
                    **row,
                    "market_code": "KOSDAQ",
                    "ingested_at": row["ingested_at"] + timedelta(days=200),
                },
            ],
            [row, {**row, "market_code": " KOSPI/2 "}],
            [{**row, **dict.fromkeys(("open", "high", "low", "close"), 0.0)}],
            [{**row, "close": -row["close"], "volume": -1}],
            [{**row, "high": 1.0}],
        ]
    )


def _generate_index_bars(rng: Random) -> list[dict]:
    indexes = [
        ("0001", "Main", "KOSPI"),
        ("0002", "Other", "KOSPI"),
        ("10", "Other", "SECTOR"),
        ("9", "Theme", "THEME"),
    ]
    return [
        make.index_bar(
            day,
            rng.choices([rng.gauss(2500, 30), 0], [80, 1])[0],
            index_code=code,
            index_name=name,
            index_family=family,
        )
        for day in SESSIONS
        for code, name, family in indexes
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def _generate_events(rng: Random) -> list[dict]:
    rows = []
    for _ in range(110):
        row = make.event(
            rng.choice([*IDS, 1, 1, 1, UNKNOWN_ID]),
            rng.choice(EVENT_TYPE_LABELS),
            _random_date(rng, 0.4),
            ratio=rng.choice([None, 0, -1, 0.5, 2, 1.25]),
            cash=rng.choice([None, 0, 12.3456]),
            ex_date=_random_date(rng, 0.3),
            announce_date=_random_date(rng, 0.4),
            source=rng.choice(["DART", "DART", "MANUAL"]),
            created_at=make.at(_random_date(rng), rng.choice([0, 23.9])),
        )
        rows.append(row)
        while rng.random() < 0.3:
            shifted_date = row["effective_date"] and row["effective_date"] + timedelta(
                days=rng.choice([0, 0, 7, 8])
            )
            row = {**row, "event_id": 10**6 - len(rows), "effective_date": shifted_date}
            rows.append(row)
    return rows


def _generate_calendar(rng: Random) -> list[dict]:
    return [
        make.calendar_day(
            day,
            day.weekday() < 5 and (day.month in (5, 6) or rng.random() < 0.95),
            market_scope=rng.choices(["KRX", "NXT"], [9, 1])[0],
            prev_trade_date=rng.choice([None, day - timedelta(days=1)]),
            next_trade_date=rng.choice([None, day + timedelta(days=1)]),
        )
        for day in days_between("2024-01-01", "2025-06-25")
        if day >= date(2025, 5, 1) or rng.random() < 0.97
    ]


def _generate_ledger(rng: Random) -> list[dict]:
    rows = []
    for run_id in rng.sample(range(1, 5000), 900):
        started_at = make.at(
            rng.choice([date(2025, 1, 31), date(2025, 2, 1), date(2025, 3, 9)]),
            rng.random() * 24,
        )
        rows.append(
            make.ledger_run(
                rng.choice([None, SESSIONS[0], rng.choice(SESSIONS), rng.choice(JUNE)]),
                rng.choice(
                    [
                        "SUCCESS",
                        "SUCCESS",
                        "WARNING",
                        "FAILED",
                        "FAILED",
                        "RUNNING",
                        "success",
                        " ",
                    ]
                ),
                ingest_run_id=run_id,
                job_name=rng.choice(
                    ["sync_corporate_action_events", "ingest_index_daily"]
                ),
                started_at=started_at,
                finished_at=rng.choice(
                    [
                        None,
                        started_at
                        + timedelta(seconds=rng.choice([-1, 2.5, 2.5, rng.random()])),
                    ]
                ),
                row_count=rng.choice([None, 3]),
                error_message=rng.choice([None, "old"]),
            )
        )
    return rows


def _generate_run_log(rng: Random) -> list[dict]:
    metadata_values = [
        None,
        "{",
        "[1]",
        '{"preflight_check_name": "late"} trailing',
        json.dumps({"preflight_check_name": " \t"}),
        json.dumps(
            {
                "preflight_check_name": " sync ",
                "preflight_status": "success",
                "preflight_ready": True,
            }
        ),
        json.dumps(
            {
                "preflight_check_name": "sync",
                "preflight_status": " warning",
                "preflight_ready": "true",
            }
        ),
        json.dumps(
            {
                "preflight_check_name": "Sync",
                "preflight_status": None,
                "preflight_ready": 1,
            }
        ),
    ]
    rows = [
        {
            **make.ledger_run(
                rng.choice([None, *JUNE]),
                ingest_run_id=rng.randrange(150),
                job_name=rng.choice("ab"),
            ),
            "log_id": log_id,
            "batch_id": rng.choice([1, rng.randrange(90)]),
            "status": rng.choice(
                [
                    "RUNNING",
                    "RUNNING",
                    "SUCCESS",
                    "SUCCESS",
                    "WARNING",
                    "PARTIAL",
                    "FAILED",
                    "lost",
                ]
            ),
            "logged_at": make.at(JUNE[0], rng.random() * 50),
            "row_count": rng.choice([None, 0, 7]),
            "message": rng.choice([None, "note"]),
            "artifacts": rng.choice([None, [], ["x", None]]),
            "metadata": rng.choice(metadata_values),
        }
        for log_id in range(300)
    ]
    return rows + rng.sample(rows, 40)


def _generate_market_feed() -> list[dict]:
    pages = [make.payload("daily_price", JUNE[0], "a page in the wrong table")]
    for i, day in enumerate(JUNE):
        calendar_records = [
            {
                "date": f"{day:%Y/%-m/%-d}",
                "open_flag": " Y",
                "market_open": "9:0",
                "market_close": "15:30:05",
            },
            {
                "trade_date": "",
                "trd_dd": 20250628,
                "is_open": i % 2,
                "market": "NXT",
                "prev_open_date": day,
            },
        ]
        pages += (
            [make.payload("calendar_range", day, {"data": calendar_records})]
            if i != 1
            else []
        )
        index_records = [
            make.index_record(day, 2500 + i),
            5,
            make.index_record(day, index_code=7, index_family="a/b=c"),
        ]
        pages.append(make.payload("index_daily", day, index_records))
    pages.append(
        make.payload(
            "calendar_range",
            date(2025, 6, 20),
            [{"date": "2025-06-20", "is_open": 1, "open_time": "24:00"}],
        )
    )
    pages.append(
        make.payload(
            "index_daily",
            date(2025, 6, 20),
            [make.index_record(SESSIONS[3]), make.index_record(SESSIONS[3])],
        )
    )
    pages.append(make.payload("index_daily", date(2025, 6, 23), "[] []"))
    return pages


def _generate_security_feed(rng: Random, events: list[dict]) -> list[dict]:
    pages = []
    instrument_ids = [n for n in IDS if n not in (11, 13)] + [50]
    for i, day in enumerate(JUNE):
        instrument_records = [
            make.instrument_record(1, listing_status="HALTED" if i == 1 else "ACTIVE"),
            make.instrument_record(
                9, is_tradable="t" if i == 2 else 0, list_date=f"2024010{1 + i // 3}"
            ),
            make.instrument_record(
                3,
                market_code="ETF",
                etf_flag=i < 4,
                category="[a]",
                expense_ratio=f"0.0{i}005",
            ),
            *(
                [make.instrument_record(50, name_kr="true", is_etf="YES")] * 2
                if i >= 2
                else []
            ),
        ]
        pages += (
            [make.payload("instrument_master", day, instrument_records)]
            if i != 3
            else []
        )
        prices = [
            make.price_record(
                n, day, rng.randrange(990, 9000), market_code=MARKETS.get(n, "KOSPI")
            )
            for n in instrument_ids
        ]
        prices += (
            [make.price_record(1, JUNE[0], 7777), make.price_record(12, SESSIONS[-2])]
            if i == 4
            else []
        )
        prices += [make.price_record(12, day, volume=" 12.9 ")] if i == 6 else []
        pages += [
            make.payload("daily_price", day, prices[:7]),
            make.payload("daily_price", day, {"status": 1, "data": prices[7:]}),
        ]
    unmatched_records = [
        {**make.price_record(0, JUNE[0]), "symbol": symbol}
        for symbol in ["000001 ", 1, "000013", *"ABCDEFGHIJ"]
    ]
    pages.append(make.payload("daily_price", date(2025, 6, 16), unmatched_records))
    invalid_batch = [
        {},
        make.price_record(1, JUNE[0], 1234),
        make.price_record(2, JUNE[0], symbol=True, open="1,000", turnover="7d"),
    ]
    pages.append(make.payload("daily_price", date(2025, 6, 17), invalid_batch))
    pages += [
        make.payload("daily_price", date(2025, 6, 18), text)
        for text in (None, "", "null", '{"data": {}}', "[]")
    ]
    pages += _generate_disclosure_pages(rng, events)
    return [{**page, "fetched_at": make.at(JUNE[0], rng.random())} for page in pages]


def _generate_disclosure_pages(rng: Random, events: list[dict]) -> list[dict]:
    existing_events = [
        row for row in events if row["event_type"] in ("SPLIT", "DIVIDEND_CASH")
    ]
    pages = []
    for day in days_between("2025-05-31", "2025-06-14"):
        records = [
            {
                "stock_code": f"{rng.choice([row['instrument_id']] * 3 + [rng.randrange(900, 930)]):06d}",
                "report_nm": rng.choice(
                    [row["event_type"], rng.choice(EVENT_TYPE_LABELS)]
                ),
                **{
                    name: row[name]
                    for name in ("announce_date", "ex_date", "effective_date")
                },
                "ratio": rng.choice([None, "2", 4e0, "1.5e0"]),
                "amount": rng.choice(["", "0.00005"]),
            }
            for row in rng.choices(existing_events, k=rng.choice([0, 3, 60]))
        ]
        pages.append(
            make.payload(
                "corporate_actions",
                day,
                {"status": "000", "list": records, "data": [{}]},
            )
        )
    error_responses = [
        {"status": 0, "list": []},
        {"status": "013", "message": "", "msg": "no data"},
    ]
    return pages + [
        make.payload("corporate_actions", date(2025, 6, 12), response)
        for response in error_responses
    ]
