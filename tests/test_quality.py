"""Tests for data quality checks, readiness gates, preflight checks and table constraints."""

from __future__ import annotations

import pytest

from closebook.config import AdjustmentSpec, Settings
from closebook.operators import constraints, preflight, validation
from closebook.operators.instruments import build_current_roster
from closebook.plans import builds
from closebook.queries.inputs import sandbox
from closebook.sources import tables
from closebook.sources.tables import INDEX_BARS, INSTRUMENTS, LEDGER, RAW_PRICES
from tests import builders as make
from tests.builders import bar, day, create_df, values


def test_each_check_detects_its_violation(spark):
    def make_bars(offset: int, count: int = 10) -> list[dict]:
        return [bar(n, day(offset)) for n in range(count)]

    raw_bars = [
        *make_bars(0, 9),
        *make_bars(1, 8),
        *make_bars(2) + 2 * [bar(0, day(2))],
        *make_bars(3)
        + [bar(10, day(3), -1, volume=-1), bar(11, day(3), -1, market_code="KONEX")],
        *make_bars(4) + [bar(10, day(4), 95, open=100.0, high=99.0, low=80.0)],
    ]
    checks_df = validation.run_checks(
        create_df(
            spark, tables.CALENDAR, [make.calendar_day(day(n)) for n in range(6)]
        ),
        create_df(spark, RAW_PRICES, raw_bars),
        create_df(
            spark,
            INDEX_BARS,
            [
                make.index_bar(day(n), index_family="THEME" if n == 5 else "SECTOR")
                for n in range(6)
            ],
        ),
        build_current_roster(
            create_df(spark, INSTRUMENTS, [make.instrument(n) for n in range(10)])
        ),
    )
    assert checks_df.count() == 5 * 6 + 3
    assert values(
        checks_df.filter("result <> 'PASS'"),
        "target_date",
        "check_name",
        "observed",
        "date_status",
    ) == [
        (day(1), "expected_coverage", 8, "WARNING"),
        (day(2), "no_duplicate_keys", 2, "FAILED"),
        (day(3), "non_negative_columns", 5, "FAILED"),
        (day(4), "ohlc_relationship", 1, "FAILED"),
        (day(5), "expected_coverage", 0, "WARNING"),
        (day(5), "index_minimum_row_count", 0, "WARNING"),
        (day(5), "minimum_row_count", 0, "WARNING"),
    ]


def test_check_results_are_upserted_with_null_safe_run_id(seeded):
    context = seeded({RAW_PRICES: [bar(1, day(0))]})
    for run_id in (None, None, 7):
        builds.validate(context, [day(0)], run_id=run_id)
    assert values(context.warehouse.read(tables.CHECK_RESULTS), "run_id") == 6 * [
        None
    ] + 6 * [7]


def test_missing_datasets_mark_date_not_ready_without_raising(seeded):
    run = builds.update_readiness(seeded(), [day(0)])
    failed_gates = "reference_not_ready,raw_not_ready,validation_not_passed,adjusted_not_ready,feature_not_ready"
    assert run.outcomes[day(0)] == (
        "WARNING",
        1,
        f"{failed_gates},corporate_action_sync_not_ready(None)",
    )


@pytest.mark.parametrize(
    ("required", "note", "shown"),
    [
        (True, "corporate_action_sync_not_ready(FAILED)", "FAILED"),
        (False, "ready", "NOT_REQUIRED"),
    ],
)
def test_sync_gate_can_be_disabled(seeded, required, note, shown):
    context = seeded(
        {
            tables.CALENDAR: [make.calendar_day(day(0), is_open=False)],
            INSTRUMENTS: [make.instrument(1)],
            RAW_PRICES: [bar(1, day(0))],
            LEDGER: [make.ledger_run(day(0)), make.ledger_run(day(0), "FAILED")],
        },
        settings=Settings(adjustment=AdjustmentSpec(require_sync=required)),
    )
    builds.update_readiness(
        context, [day(0)], outputs=builds.derive_outputs(context, [day(0)])
    )
    assert values(
        context.warehouse.read(tables.READINESS), "research_ready", "status_note"
    ) == [(not required, note)]
    preflight_df = preflight.run_sync_preflight(
        context.dates_frame([day(0)]), context.warehouse.read(LEDGER), required
    )
    assert values(preflight_df, "preflight_ready", "preflight_status") == [
        (not required, shown)
    ]


def test_preflight_counts_include_total_row_for_empty_log(spark):
    counts_df = preflight.count_check_outcomes(create_df(spark, tables.RUN_LOG))
    assert values(counts_df, "date_label", "checks", "missing") == [("ALL", 0, 0)]


def test_constraint_violations_are_detected_in_every_table(seeded):
    incomplete_row = {"instrument_id": 7}
    invalid_rows = {
        table: 2 * [{} if table == INSTRUMENTS else incomplete_row]
        for table in constraints.CONSTRAINTS
    }
    report = values(
        constraints.count_constraint_violations(seeded(invalid_rows).warehouse.read),
        "table_name",
        "violations",
    )
    assert len({name for name, _ in report}) == 19 and all(
        violations for _, violations in report
    )


def test_constraint_violations_are_counted_per_row(seeded):
    context = seeded(
        {
            INSTRUMENTS: [
                make.instrument(1),
                make.instrument(2, symbol="000001"),
                make.instrument(3, name_kr=None),
            ],
            tables.CALENDAR: 3 * [make.calendar_day(day(0))],
            RAW_PRICES: [
                bar(1, day(0), turnover=None),
                bar(1, day(0), high=None, low=None),
                *2 * [bar(9, day(0))],
            ],
        }
    )
    report_df = constraints.count_constraint_violations(context.warehouse.read)
    assert values(report_df.filter("violations > 0"), *report_df.columns) == [
        ("daily_price_raw", "known_instrument", 2),
        ("daily_price_raw", "required", 1),
        ("instrument_master", "required", 1),
        ("instrument_master", "unique(symbol,market_code,asset_type)", 1),
        ("market_calendar", "unique(trade_date)", 2),
    ]
