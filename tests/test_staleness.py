"""Tests for stale data detection.

After any sequence of commands, each date must match a full rebuild or be marked not ready. A single rerun must then
bring every date in line with the full rebuild.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import pytest

from closebook.config import FeatureSpec
from closebook.operators import freshness
from closebook.operators.features import find_dependent_bars
from closebook.operators.relational import union_all
from closebook.plans import builds, loads, staleness
from closebook.plans.context import JobContext
from closebook.queries.inputs import sandbox
from closebook.session import create_local_df
from closebook.sources import tables
from tests import builders as make
from tests.background import started
from tests.builders import bar, day, event, create_df, values

DERIVED_TABLES = (
    tables.FACTORS,
    tables.ADJUSTED_PRICES,
    tables.UNIVERSE,
    tables.feature_table(FeatureSpec()),
)
DATES = [day(n) for n in range(7)]
KEY_SCHEMA = {"instrument_id": "bigint", "trade_date": "date"}
# The price halves on day 2 but the split is stored for day 1. Only that bar is wrong, but later lookback windows read it.
WRONG = [event(1, "SPLIT", day(1), 2)]
RIGHT = [event(1, "SPLIT", day(2), 2)]
CORRECTION = [
    {
        "symbol": "000001",
        "event_type": "SPLIT",
        "effective_date": day(offset),
        "ratio": ratio,
    }
    for offset, ratio in [(1, None), (2, 2)]
]
# "edit" modifies the events table directly, bypassing the library, so only subsequent commands can detect the change.
STEP_SEQUENCES = [
    "sync",
    "sync adjusted snapshots grade",
    "sync rerun-snapshots restate grade",
    "restate sync factors grade",
    "edit grade",
    "edit factors adjusted grade",
]


def build_derived_tables(context: JobContext) -> JobContext:
    expected_dates = builds.get_expected_dates(context)
    traded_dates = builds.get_traded_dates(context)
    with context.batch("rebuild"):
        builds.validate(context, expected_dates)
        builds.build_factors(context, traded_dates)
        builds.build_snapshots(
            context,
            traded_dates,
            builds.build_adjusted(context, traded_dates).written[DERIVED_TABLES[1]],
        )
        builds.update_readiness(context, expected_dates, rebuilt_for=staleness.CAUSES)
    return context


def open_sandbox(spark, seed_dir: str) -> JobContext:
    return sandbox(spark, seed_dir, make.NOW.date())


def rows_by_date(context: JobContext) -> dict:
    read = context.warehouse.read
    grouped_rows = defaultdict(list)
    table_dfs = (
        read(table).selectExpr(f"{table.sliced_by} AS day", "to_json(struct(*)) AS row")
        for table in DERIVED_TABLES
    )
    for row_date, row in values(union_all(table_dfs), "day", "row"):
        grouped_rows[row_date].append(row)
    return grouped_rows


def ready_dates(context: JobContext) -> list:
    return values(
        context.warehouse.read(tables.READINESS).filter("research_ready"), "trade_date"
    )


def test_dependent_bars_are_limited_to_same_instrument_and_seven_months(spark):
    keys_df = create_local_df(
        spark,
        [(1, day(-1)), (1, day(3)), (1, day(212)), (1, day(213)), (2, day(5))],
        KEY_SCHEMA,
    )
    dependent_df = find_dependent_bars(
        keys_df, create_local_df(spark, [(1, day(0))], KEY_SCHEMA), FeatureSpec()
    )
    assert values(dependent_df, "trade_date") == [day(0), day(3), day(212)]


def test_stale_instruments_from_state_boundaries_match_row_level_check(spark):
    splits = [(n, day(n % 5), 2 + n // 5 % 2) for n in range(10)]
    events_df = create_df(
        spark,
        tables.EVENTS,
        [
            event(n, "SPLIT", effective_date, ratio)
            for n, effective_date, ratio in splits
        ],
    )
    rows = [
        (n, day(offset), 1.0 + offset // 2, offset // 2, True)
        for n in range(11)
        for offset in range(4)
    ]
    states_df = create_local_df(
        spark,
        rows,
        {
            **KEY_SCHEMA,
            "old_factor": "double",
            "old_event_count": "int",
            "is_bar": "boolean",
        },
    )
    row_level_ids = sorted(
        set(values(freshness.find_stale_keys(states_df, events_df), "instrument_id"))
    )
    assert (
        values(freshness.find_stale_instruments(states_df, events_df), "instrument_id")
        == row_level_ids
        == [0, 1, *range(3, 11)]
    )
