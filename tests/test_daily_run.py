"""Entry point tests: a catch-up matches a sequential daily run and recovers from a crash after any write."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import groupby
from pathlib import Path

import pytest

from closebook.config import CatchupSpec, FeatureSpec, Settings
from closebook.operators.ledger import summarize_batches, parse_job_results
from closebook.operators.preflight import build_check_report
from closebook.plans import catchup, daily
from closebook.plans.context import BUILD_FEATURES, JobContext, worst_status
from closebook.queries import runs
from closebook.queries.inputs import sandbox
from closebook.sources import tables
from closebook.sources.warehouse import Export, Warehouse
from tests import builders as make
from tests.background import get_selected_params, started
from tests.builders import day, values
from tests.comparison import assert_same_rows
from tests.day_by_day import SequentialReference

START, END = "2025-05-26", "2025-06-30"
FEATURES = tables.feature_table(FeatureSpec())
STEP_COLUMNS = ("target_date", "step_no", "status", "row_count")
DATA_TABLES = (
    tables.CALENDAR,
    tables.INSTRUMENTS,
    tables.LISTING_HISTORY,
    tables.ETF_METADATA,
    tables.RAW_PRICES,
    tables.INDEX_BARS,
    tables.UNMAPPED_RECORDS,
    tables.CHECK_RESULTS,
    tables.FACTORS,
    tables.ADJUSTED_PRICES,
    tables.UNIVERSE,
    FEATURES,
    tables.READINESS,
)


def small_backlog() -> dict:
    """Build four trading days. Day two lists instrument 3 and halts instrument 2; day three has negative prices."""
    days = [day(n) for n in range(4)]
    listings = [
        make.instrument_record(2, listing_status="HALTED"),
        make.instrument_record(3, is_etf=True),
    ]
    prices = [
        [make.price_record(n, dt, -1 if dt == day(2) else 5000) for n in (1, 2, 3)]
        for dt in days
    ]
    return {
        tables.CALENDAR: [make.calendar_day(dt) for dt in days],
        tables.INSTRUMENTS: [make.instrument(1), make.instrument(2)],
        tables.RAW_PRICES: [make.bar(1, day(-n), 4000) for n in range(1, 8)],
        tables.LEDGER: [make.ledger_run(day(1), ingest_run_id=1)],
        tables.SECURITY_FEED: [
            make.payload("instrument_master", day(1), listings, payload_id=0),
            *(
                make.payload("daily_price", days[n], prices[n], payload_id=n + 1)
                for n in range(4)
            ),
        ],
        tables.MARKET_FEED: [
            make.payload("index_daily", dt, [make.index_record(dt)]) for dt in days
        ],
    }


def check_against_day_by_day(spark, data_dir: str) -> None:
    context = sandbox(spark, data_dir)
    report = catchup.catch_up(context, START, END)
    reference = SequentialReference(data_dir)
    expected = reference.run(reference.unready_dates(START, END))
    assert len(expected) > 40 and expected[-1][2] == "FAILED"
    assert values(report, *STEP_COLUMNS) == expected
    assert set(values(report, "overall_status")) == {"FAILED"}

    # New instruments may be assigned different IDs, so compare rows by symbol.
    read = context.warehouse.read
    symbols = read(tables.INSTRUMENTS).select("instrument_id", "symbol")
    symbol_join = "JOIN (SELECT instrument_id, symbol FROM instrument_master) USING (instrument_id)"
    assert_same_rows(
        read(FEATURES)
        .join(symbols, "instrument_id")
        .drop("instrument_id", "feature_set_name"),
        reference.table(
            f"SELECT * EXCLUDE (instrument_id) FROM built_features {symbol_join}"
        ),
    )
    assert_same_rows(
        read(tables.RAW_PRICES)
        .join(symbols, "instrument_id")
        .drop("instrument_id", "ingested_at"),
        reference.table(
            f"SELECT * EXCLUDE (instrument_id, ingested_at) FROM daily_price_raw {symbol_join}"
        ),
    )
    master = reference.table("SELECT * EXCLUDE (instrument_id) FROM instrument_master")
    assert_same_rows(read(tables.INSTRUMENTS).select(master.column_names), master)


def check_one_date(spark, data_dir: str) -> None:
    report = runs.eod_run_date(spark, data_dir)
    assert values(report, *STEP_COLUMNS) == SequentialReference(data_dir).run(
        [report.first().target_date]
    )
    assert [name for _, name in values(report, "step_no", "job_name")] == [
        job.name for job in daily.DAILY_JOBS
    ]


def check_drill(spark, data_dir: str) -> None:
    reference = SequentialReference(data_dir)
    reference.run(reference.unready_dates(START, END))
    features_df = runs.eod_catchup_restart(spark, data_dir)
    max_existing_id = (
        Export(spark, data_dir)
        .read(tables.INSTRUMENTS)
        .selectExpr("max(instrument_id)")
        .first()[0]
    )
    assert features_df.count() == reference.table("FROM built_features").num_rows
    assert_same_rows(
        features_df.filter(f"instrument_id <= {max_existing_id}").drop(
            "feature_set_name"
        ),
        reference.table(
            f"FROM built_features WHERE instrument_id <= {max_existing_id}"
        ),
    )


class CrashingWarehouse(Warehouse):
    """Warehouse that simulates a crash right after writing a table in ``stops``, once per table."""

    stops: set[tables.Table]

    def publish(self, *changes):
        written = super().publish(*changes)
        if not self.stops.isdisjoint(written):
            self.stops.difference_update(written)
            raise runs.Stopped
        return written


def backlog_run(spark, folder: Path, stops: Sequence[tables.Table]) -> JobContext:
    seed = make.write_tables(folder, small_backlog())
    root = str(folder / "warehouse")
    pending_crashes = set(stops)
    while pending_crashes:
        crashing_warehouse = CrashingWarehouse(spark, root, seed)
        crashing_warehouse.stops = pending_crashes
        assert crashing_warehouse.read(tables.READINESS).isEmpty()
        with pytest.raises(runs.Stopped):
            catchup.catch_up(
                JobContext(crashing_warehouse, clock=lambda: make.NOW), day(0), day(9)
            )
    context = JobContext(Warehouse(spark, root, seed), clock=lambda: make.NOW)
    report = catchup.catch_up(context, day(0), day(9))
    assert values(report.filter("step_no = 3"), "row_count") == [2, 2, 2]
    assert values(report, *STEP_COLUMNS)[-1] == (day(2), 5, "FAILED", 2)
    return context


CRASH_POINTS = {
    "every loaded table": DATA_TABLES[:7],
    "every built table": DATA_TABLES[7:],
}


@pytest.fixture(scope="module")
def work(request, spark, strained, sample_dir, odd_dir, tmp_path_factory):
    checks = {
        "catch-up of the odd market": partial(
            check_against_day_by_day, strained, odd_dir
        ),
        "catch-up of the sample": partial(check_against_day_by_day, spark, sample_dir),
        "restart drill on the sample": partial(check_drill, spark, sample_dir),
        "one date of the sample": partial(check_one_date, spark, sample_dir),
    }
    tasks = {
        case["check"]: checks[case["check"]]
        for case in get_selected_params(request, "test_equals_running_day_by_day")
    }
    for name in [
        None,
        *(
            case["table"]
            for case in get_selected_params(
                request, "test_restart_ends_like_an_undisturbed_run"
            )
        ),
    ]:
        tasks[name] = partial(
            backlog_run,
            spark,
            tmp_path_factory.mktemp("backlog"),
            CRASH_POINTS.get(name, ()),
        )
    with started(tasks) as futures:
        yield futures


@pytest.mark.parametrize(
    "check",
    [
        "catch-up of the odd market",
        "catch-up of the sample",
        "restart drill on the sample",
        "one date of the sample",
    ],
)
def test_equals_running_day_by_day(work, check):
    work[check].result()


@pytest.mark.parametrize("table", CRASH_POINTS)
def test_restart_ends_like_an_undisturbed_run(work, table):
    restarted = work[table].result().warehouse
    baseline = work[None].result().warehouse
    for data_table in DATA_TABLES:
        assert_same_rows(restarted.read(data_table), baseline.read(data_table))
    ledger = restarted.read(tables.LEDGER)
    crashed_jobs = (
        daily.DAILY_JOBS[:4]
        if tables.CALENDAR in CRASH_POINTS[table]
        else daily.DAILY_JOBS[4:]
    )
    assert set(values(ledger.filter("status = 'RUNNING'"), "job_name")) == {
        job.name for job in crashed_jobs
    }
    columns = ("job_name", "target_date", "status", "row_count")
    assert values(ledger.filter("status <> 'RUNNING'"), *columns) == values(
        baseline.read(tables.LEDGER), *columns
    )


def test_failed_date_keeps_check_results_and_blocks_later_dates(work):
    read = work[None].result().warehouse.read
    assert values(
        read(tables.CHECK_RESULTS).filter("result = 'FAIL'"),
        "target_date",
        "check_name",
    ) == [(day(2), "non_negative_columns")]
    assert values(read(tables.READINESS), "trade_date", "status_note") == [
        (day(0), "corporate_action_sync_not_ready(None)"),
        (day(1), "ready"),
    ]
    assert max(values(read(tables.RAW_PRICES), "trade_date")) == day(2)
    assert max(values(read(tables.ADJUSTED_PRICES), "trade_date")) == day(1)


def test_typical_backlog_runs_each_step_once(work):
    entries = values(
        work[None].result().warehouse.read(tables.RUN_LOG), "log_id", "job_name"
    )
    assert [name for name, _ in groupby(name for _, name in entries)] == [
        job.name for job in daily.DAILY_JOBS
    ]


def test_step_results_are_logged_and_reported(work):
    read = work[None].result().warehouse.read
    log = read(tables.RUN_LOG)
    results = {
        row.job_name: row
        for row in parse_job_results(log).filter(f"target_date = '{day(1)}'").collect()
    }
    _, master, prices, index, checks, factors, adjusted, *_, readiness = (
        results[job.name] for job in daily.DAILY_JOBS
    )
    assert {(row.run_mode, row.attempt_no) for row in results.values()} == {
        ("catchup", 1)
    }
    assert (master.etf_count, prices.group_counts, index.group_counts) == (
        1,
        ["KOSPI=2"],
        ["KOSPI=1"],
    )
    assert (prices.unmapped_keys, checks.coverage_ratio) == (["000002|KOSPI|COMMON"], 1)
    assert (
        factors.derived_event_count_total,
        factors.preflight_status,
        readiness.preflight_ready,
    ) == (0, "SUCCESS", True)
    assert [path.split("/daily_price_raw/")[1] for path in prices.artifacts] == [
        "market_code=KOSPI/year=2026/month=03"
    ]
    assert adjusted.artifacts and (
        checks.artifacts,
        checks.etf_count,
        adjusted.preflight_status,
    ) == 3 * (None,)
    messages = values(read(tables.LEDGER, day(1), day(1)), "error_message")
    assert "1 records map to no instrument, first 000002|KOSPI|COMMON" in messages
    details = values(read(tables.CHECK_RESULTS), "detail")
    assert (
        "2 price rows for 2 active instruments: ratio 1.0000 (minimum 0.9)" in details
    )
    assert values(summarize_batches(log), "status", "failed_job") == [
        ("FAILED", "validate_daily_market_data")
    ]
    assert values(build_check_report(log), "preflight_status") == 2 * [
        "MISSING"
    ] + 2 * ["SUCCESS"]


def test_rerunning_a_date_is_idempotent(seeded):
    context = seeded(small_backlog(), clock=lambda: make.NOW)
    first_run = values(daily.run_date(context, day(1)), *STEP_COLUMNS)
    before = {table: context.warehouse.read(table).toArrow() for table in DATA_TABLES}
    assert values(daily.run_date(context, day(1)), *STEP_COLUMNS) == first_run
    for table, rows in before.items():
        assert_same_rows(context.warehouse.read(table), rows)


def test_failed_rerun_marks_date_not_ready(seeded):
    context = seeded(
        {
            tables.READINESS: [
                make.readiness_row(day(0), True),
                make.readiness_row(day(1), True),
            ],
            tables.MARKET_FEED: [make.payload("calendar_range", day(0), "<html>")],
        }
    )
    assert values(daily.run_date(context, day(0)), *STEP_COLUMNS) == [
        (day(0), 1, "FAILED", 0)
    ]
    assert values(
        context.warehouse.read(tables.READINESS), "trade_date", "research_ready"
    ) == [
        (day(0), False),
        (day(1), True),
    ]
    assert values(context.warehouse.read(tables.FEED_REJECTS), "reason") == [
        "invalid_json"
    ]


def test_job_error_is_recorded_in_ledger_and_reraised(seeded):
    context = seeded()
    with pytest.raises(OSError, match="disk"), context.booked(
        BUILD_FEATURES, [day(0), day(1)]
    ):
        raise OSError("disk")
    assert values(
        context.warehouse.read(tables.LEDGER),
        "ingest_run_id",
        "status",
        "error_message",
    ) == [
        (1, "FAILED", "disk"),
        (2, "FAILED", "disk"),
    ]


def test_invalid_dates_are_rejected_before_any_job_runs(seeded):
    context = seeded()
    with pytest.raises(ValueError):
        daily.run_date(context, "2026-02-30")
    with pytest.raises(ValueError, match="after"):
        catchup.catch_up(context, day(3), day(1))
    assert not context.warehouse.exists(tables.LEDGER)


def test_empty_calendar_returns_empty_report(seeded):
    assert catchup.catch_up(seeded({tables.CALENDAR: []}), day(0), day(9)).isEmpty()


@pytest.mark.parametrize(
    ("spec", "expected"),
    [
        (CatchupSpec(), [2, 3]),
        (CatchupSpec(include_unsynced=True), [1, 2, 3]),
        (CatchupSpec(include_ready=True), [0, 1, 2, 3]),
    ],
)
def test_catchup_spec_controls_date_selection(seeded, spec, expected):
    state = {
        tables.CALENDAR: [
            make.calendar_day(day(n), is_open=n < 4) for n in range(-1, 6)
        ],
        tables.READINESS: [make.readiness_row(day(n), ready=n < 2) for n in range(3)],
        tables.LEDGER: [
            make.ledger_run(day(0), "warning"),
            make.ledger_run(day(1)),
            make.ledger_run(day(1), "FAILED"),
        ],
    }
    context = seeded(state, settings=Settings(catchup=spec))
    assert catchup.select_dates_to_run(context, day(0), day(9)) == [
        day(n) for n in expected
    ]


def test_falls_back_to_weekdays_when_calendar_is_unreadable(spark, tmp_path):
    context = sandbox(spark, str(tmp_path))
    assert catchup.select_dates_to_run(context, day(3), day(7)) == [
        day(3),
        day(4),
        day(7),
    ]
    # Deliberately write a corrupt calendar file.
    Path(tables.CALENDAR.path_in(str(tmp_path))).write_text(
        "this is not a Parquet file"
    )
    assert catchup.select_dates_to_run(context, day(3), day(7)) == [
        day(3),
        day(4),
        day(7),
    ]


def test_default_range_is_last_thirty_days(seeded):
    context = replace(
        seeded(
            {tables.CALENDAR: [make.calendar_day(day(n)) for n in (-24, -23, 7, 8)]}
        ),
        clock=lambda: make.NOW,
    )
    assert catchup.select_dates_to_run(context) == [day(-23), day(7)]


@pytest.mark.parametrize(
    ("statuses", "overall"),
    [
        ([], "WARNING"),
        (["SUCCESS"], "SUCCESS"),
        (["SUCCESS", "WARNING"], "WARNING"),
        (["WARNING", "FAILED"], "FAILED"),
    ],
)
def test_worst_status(statuses, overall):
    assert worst_status(statuses) == overall
