"""Split dates into batches that produce the same result as processing one date at a time.

A batch ends only where batching would change the result: at a date that is expected to fail, and around a load that
contains bars for other dates. Finding those dates requires matching all new bars to instruments and counting them, so
the daily steps reuse those results.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from closebook.operators import (
    adjustment,
    bars,
    instruments,
    readiness,
    universe,
    validation,
)
from closebook.operators.relational import union_all
from closebook.plans import staleness
from closebook.plans.context import JobContext
from closebook.plans.daily import (
    DAILY_FEEDS,
    DailyFeeds,
    PrecomputedInputs,
    StepOutcomes,
    run_single_date,
    run_steps,
)
from closebook.session import run_concurrently, stage_as_parquet
from closebook.sources import tables
from closebook.sources.feeds import (
    CALENDAR_FEED,
    INDEX_FEED,
    INSTRUMENT_FEED,
    PRICE_FEED,
)

_MATCHES_REQUEST_DATE = "trade_date = request_date"


def run_dates_independently(
    context: JobContext, feeds: DailyFeeds, dates: Sequence[date]
) -> StepOutcomes:
    """Run the daily steps for ``dates`` (sorted ascending). Unlike in a catch-up, a failure stops only its own date."""
    if len(dates) == 1:
        return run_single_date(context, feeds, dates[0])
    master_history = stage_as_parquet(
        project_master_history(context, feeds, dates), "master-history"
    )
    batches, precomputed = plan_batches(context, feeds, dates, master_history)
    staleness.withdraw_readiness(context, dates)
    outcomes: StepOutcomes = {}
    for batch in batches:
        outcomes |= run_steps(context, feeds, batch, master_history, ahead=precomputed)
    return outcomes


def project_master_history(
    context: JobContext, feeds: DailyFeeds, dates: Sequence[date]
) -> DataFrame:
    """Project the instrument master's version history, skipping the lists of dates whose calendar load fails."""
    applied_dates = (
        dates
        if context.settings.calendar.weekday_rule
        else feeds[CALENDAR_FEED].only(dates).clean_dates
    )
    records = feeds[INSTRUMENT_FEED].only(applied_dates).clean_records()
    return instruments.build_master_history(
        context.warehouse.read(tables.INSTRUMENTS), records
    )


def plan_batches(
    context: JobContext,
    feeds: DailyFeeds,
    dates: Sequence[date],
    master_history: DataFrame,
) -> tuple[list[list[date]], PrecomputedInputs]:
    """Split ``dates`` (sorted ascending) into batches and return them with the inputs computed during planning.

    ``master_history`` comes from :func:`project_master_history`. Within a batch, a date receives bars only from its
    own load, so the precomputed counts remain valid for its checks.
    """
    roster = instruments.build_point_in_time_roster(
        master_history, context.warehouse.read(tables.INSTRUMENTS)
    )
    records = feeds[PRICE_FEED].only(dates).clean_records()
    matched_prices = stage_as_parquet(
        instruments.match_price_records(records, roster), "matched-prices"
    )
    same_day_bars = bars.to_price_bars(
        matched_prices.filter(_MATCHES_REQUEST_DATE), context.clock()
    )
    counts, previews = run_concurrently(
        context.spark,
        lambda: validation.price_counts(same_day_bars).collect(),
        lambda: _preview_loads(context, feeds, dates, roster, same_day_bars).collect(),
    )
    failing_dates = {
        row.trade_date
        for row in counts
        if any(row[name] for name in validation.VIOLATION_COUNT_COLUMNS)
    }
    index_dates = set(feeds[INDEX_FEED].usable_dates)
    batches: list[list[date]] = [[]]
    for preview in sorted(previews):
        day = preview.trade_date
        loads_pass = day in index_dates and all(
            feeds[feed].loads[day].is_clean for feed in DAILY_FEEDS
        )
        will_pass = loads_pass and preview.has_members and day not in failing_dates
        if preview.changes_past:
            batches.append([])
        batches[-1].append(day)
        # Readiness for a date with no calendar row must be evaluated before a later calendar load can supply one.
        if not will_pass or preview.changes_future or not preview.in_calendar:
            batches.append([])
    return [batch for batch in batches if batch], PrecomputedInputs(
        matched_prices, {row.trade_date: row for row in counts}
    )


def _preview_loads(
    context: JobContext,
    feeds: DailyFeeds,
    dates: Sequence[date],
    roster: DataFrame,
    new_bars: DataFrame,
) -> DataFrame:
    """Dry-run each date's loads, using the same operators as the daily steps but writing nothing."""
    read = context.warehouse.read
    dated_feeds = (CALENDAR_FEED, PRICE_FEED, INDEX_FEED)
    calendar_days, prices, indexes = (
        feeds[feed].only(dates).clean_records() for feed in dated_feeds
    )
    candidates = adjustment.build_adjusted_bars(
        new_bars, read(tables.EVENTS), through="turnover"
    )
    members = universe.build_universe_snapshots(
        candidates, roster, context.settings.universe
    ).filter("included_flag")
    bar_dates = union_all(
        df.selectExpr("request_date", "trade_date") for df in (prices, indexes)
    )
    return readiness.dataset_presence(
        context.dates_frame(dates),
        in_calendar=union_all(
            [read(tables.CALENDAR), calendar_days.filter(_MATCHES_REQUEST_DATE)]
        ).selectExpr("trade_date"),
        has_members=members.selectExpr("snapshot_date"),
        changes_past=bar_dates.filter("trade_date < request_date").selectExpr(
            "request_date"
        ),
        changes_future=bar_dates.filter("trade_date > request_date").selectExpr(
            "request_date"
        ),
    )
