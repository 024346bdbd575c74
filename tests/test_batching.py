"""Tests that batched runs match running each date separately, even when some dates fail and the rest continue."""

from __future__ import annotations

from functools import partial
from itertools import groupby

import pytest

from closebook.plans import batching, daily, repairs
from closebook.plans.context import BUILD_FEATURES, JobContext
from closebook.queries.inputs import sandbox
from closebook.sources import tables
from closebook.sources.feeds import FEEDS
from closebook.sources.payloads import LoadSummary, ParsedFeed, aggregate_load_counts
from closebook.sources.warehouse import Export
from tests import builders as make
from tests.background import started
from tests.builders import day, values
from tests.comparison import assert_same_rows
from tests.day_by_day import SequentialReference

DAYS = [day(n) for n in range(4)]


def make_market_tables(
    calendar_pages: list[dict], make_price_page, overrides: dict
) -> dict:
    """Build tables for four trading days. The instrument master halts instrument 1 on day 0 and 2 on day 2."""
    halts = {day(0): 1, day(2): 2}
    master_records = {
        when: [make.instrument_record(n, listing_status="HALTED")]
        for when, n in halts.items()
    }
    return {
        tables.CALENDAR: [make.calendar_day(when) for when in DAYS],
        tables.INSTRUMENTS: [make.instrument(n) for n in (1, 2, 3)],
        tables.RAW_PRICES: [
            make.bar(n, day(-lag), 4000 + lag) for n in (1, 3) for lag in range(1, 4)
        ],
        tables.INDEX_BARS: [],
        tables.EVENTS: [],
        tables.LEDGER: [make.ledger_run(day(1))],
        tables.SECURITY_FEED: [
            *(
                make.payload("instrument_master", when, records)
                for when, records in master_records.items()
            ),
            *(
                make.payload(
                    "daily_price", when, make_price_page(when), payload_id=-when.day
                )
                for when in DAYS
            ),
        ],
        tables.MARKET_FEED: [
            *calendar_pages,
            *(
                make.payload("index_daily", when, [make.index_record(when)])
                for when in DAYS
            ),
        ],
        **overrides,
    }


def prices(when) -> list[dict]:
    return [make.price_record(n, when, 5000 + when.day) for n in (1, 2, 3)]


def run_past_a_bad_calendar(
    spark, folder
) -> tuple[JobContext, list, SequentialReference]:
    # The synthetic calendar payload is deliberately malformed.
    data_dir = make.write_tables(
        folder,
        make_market_tables(
            [make.payload("calendar_range", day(0), "<html>")], prices, {}
        ),
    )
    context = sandbox(spark, data_dir)
    with context.batch("repair"):
        report_df = daily.build_step_report(
            spark,
            batching.run_dates_independently(
                context, daily.DailyFeeds(context, DAYS), DAYS
            ),
        )
    return (
        context,
        values(report_df, "target_date", "step_no", "status", "row_count"),
        SequentialReference(data_dir),
    )


def repair_around_a_sync(spark, folder) -> JobContext:
    """Repair all price payloads and day 2's corporate actions, which originally arrived empty.

    The corrected corporate actions contain a split of instrument 3, effective on day 0.
    """
    split = [
        {
            "symbol": "000003",
            "event_type": "SPLIT",
            "effective_date": day(0),
            "ratio": 2,
        }
    ]
    corrections = [
        make.payload("corporate_actions", day(2), split, payload_id=0, correction_id=0),
        *(
            make.payload(
                "daily_price",
                when,
                prices(when),
                payload_id=-when.day,
                correction_id=when.day,
            )
            for when in DAYS
        ),
    ]
    rows_by_table = make_market_tables(
        [], lambda _: None, {tables.CORRECTIONS[tables.SECURITY_FEED]: corrections}
    )
    rows_by_table[tables.SECURITY_FEED].append(
        make.payload("corporate_actions", day(2), None, payload_id=0)
    )
    context = sandbox(spark, make.write_tables(folder, rows_by_table))
    assert set(
        values(repairs.repair_failed_loads(context), "quarantined_after", "failed_job")
    ) == {(0, None)}
    return context


def get_feature_batches(context: JobContext) -> list[list]:
    """Return the target dates of each feature build batch."""
    starts_df = context.warehouse.read(tables.RUN_LOG).filter("status = 'RUNNING'")
    job_groups = groupby(
        values(starts_df, "log_id", "job_name", "target_date"), lambda entry: entry[1]
    )
    return [
        [entry[2] for entry in entries]
        for name, entries in job_groups
        if name == BUILD_FEATURES.name
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    cases = (run_past_a_bad_calendar, repair_around_a_sync)
    with started(
        {
            case: partial(case, spark, tmp_path_factory.mktemp("market"))
            for case in cases
        }
    ) as futures:
        yield futures


def test_failed_date_skips_remaining_steps_without_blocking_later_dates(results):
    context, report, reference = results[run_past_a_bad_calendar].result()
    assert report == [step for when in DAYS for step in reference.run([when])]
    assert report[0] == (day(0), 1, "FAILED", 0) and get_feature_batches(context) == [
        DAYS[1:]
    ]
    features_df = context.warehouse.read(
        tables.feature_table(context.settings.features)
    )
    assert_same_rows(
        features_df.drop("feature_set_name"), reference.table("FROM built_features")
    )


def test_repaired_sync_splits_batches_and_affects_only_later_batches(results):
    context = results[repair_around_a_sync].result()
    assert get_feature_batches(context) == [DAYS[:2], DAYS[2:]]
    adjusted_df = context.warehouse.read(tables.ADJUSTED_PRICES).filter(
        "instrument_id = 3"
    )
    assert values(adjusted_df, "trade_date", "adjustment_factor") == list(
        zip(DAYS, [1, 1, 2, 2])
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.api_name)
def test_parse_time_counts_match_saved_entries(spark, odd_dir, feed):
    parsed = ParsedFeed.parse(Export(spark, odd_dir).read(feed.table), feed)
    counts = aggregate_load_counts(parsed.entries).collect()
    assert parsed.loads == {
        row.request_date: LoadSummary(row.records, row.bad_payloads, row.bad_records)
        for row in counts
    }
