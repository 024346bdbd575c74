"""The end-of-day pipeline: ten steps from landed feeds to the readiness update."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from closebook.functions.dates import in_dates, to_trade_date
from closebook.operators.instruments import (
    build_point_in_time_roster,
    build_current_roster,
    resolve_placeholder_ids,
)
from closebook.plans import builds, loads, staleness
from closebook.plans.context import (
    BUILD_ADJUSTED,
    BUILD_FACTORS,
    BUILD_FEATURES,
    BUILD_UNIVERSE,
    FAILED,
    INGEST_INDEX,
    INGEST_PRICES,
    SYNC_CALENDAR,
    SYNC_INSTRUMENTS,
    UPDATE_READINESS,
    VALIDATE,
    Job,
    JobContext,
    JobRun,
    JobOutcome,
    worst_status,
)
from closebook.session import run_concurrently, create_local_df, materialize
from closebook.sources.feeds import (
    CALENDAR_FEED,
    INDEX_FEED,
    INSTRUMENT_FEED,
    PRICE_FEED,
    Feed,
)
from closebook.sources.payloads import ParsedFeed
from closebook.sources.tables import ADJUSTED_PRICES, INSTRUMENTS

DAILY_FEEDS = (CALENDAR_FEED, INSTRUMENT_FEED, PRICE_FEED, INDEX_FEED)
DAILY_JOBS = (
    SYNC_CALENDAR,
    SYNC_INSTRUMENTS,
    INGEST_PRICES,
    INGEST_INDEX,
    VALIDATE,
    BUILD_FACTORS,
    BUILD_ADJUSTED,
    BUILD_UNIVERSE,
    BUILD_FEATURES,
    UPDATE_READINESS,
)
REPORT_COLUMNS = {
    "target_date": "date",
    "step_no": "int",
    "job_name": "string",
    "status": "string",
    "row_count": "bigint",
    "overall_status": "string",
    "message": "string",
}

StepOutcomes = dict[tuple[date, Job], JobOutcome]


class PrecomputedInputs(NamedTuple):
    """Results computed while planning a catch-up and reused by its steps.

    Attributes:
        matched: Clean price records joined to their instruments. Instruments not yet listed have a placeholder id.
        price_counts: The counts needed for validation, for each date that gets bars from its own load.
    """

    matched: DataFrame
    price_counts: dict[date, Row]


class DailyFeeds:
    """The four daily feeds, parsed together on first access. Parsing is lazy because a restart may not need them."""

    def __init__(self, context: JobContext, dates: Sequence[date]) -> None:
        self._context = context
        self._dates = dates

    @cached_property
    def _parsed(self) -> dict[Feed, ParsedFeed]:
        tasks = (
            partial(loads.parse_feed, self._context, feed, self._dates)
            for feed in DAILY_FEEDS
        )
        return dict(zip(DAILY_FEEDS, run_concurrently(self._context.spark, *tasks)))

    def __getitem__(self, feed: Feed) -> ParsedFeed:
        return self._parsed[feed]


def run_date(context: JobContext, target_date: date | str) -> DataFrame:
    """Run the ten steps for one date and return a step report. Stops at the first failure and is safe to rerun."""
    day = to_trade_date(target_date)
    with context.batch("manual"):
        return build_step_report(
            context.spark, run_single_date(context, DailyFeeds(context, [day]), day)
        )


def run_single_date(context: JobContext, feeds: DailyFeeds, day: date) -> StepOutcomes:
    """Mark one date as not ready and run its steps against the current instrument master."""
    staleness.withdraw_readiness(context, [day])
    return run_steps(context, feeds, [day])


def run_steps(
    context: JobContext,
    feeds: DailyFeeds,
    dates: Sequence[date],
    instrument_history: DataFrame | None = None,
    completed_steps: Mapping[tuple[date, Job], JobOutcome] | None = None,
    ahead: PrecomputedInputs | None = None,
) -> StepOutcomes:
    """Run each step once across all dates. If a date fails a step, it and all later dates skip the remaining steps.

    ``instrument_history`` gives each date a point-in-time master, as of that date's instrument list. Steps in
    ``completed_steps`` are reported but not rerun. Price records are mapped and counted here only if ``ahead`` does
    not supply the precomputed results.
    """

    @cache
    def get_roster() -> DataFrame:
        master_df = context.warehouse.read(INSTRUMENTS)
        if instrument_history is None:
            return build_current_roster(master_df)
        return materialize(build_point_in_time_roster(instrument_history, master_df))

    def sync_calendar(days: list[date]) -> JobRun:
        if context.settings.calendar.weekday_rule:
            return loads.refresh_weekday_calendar(context, days)
        return loads.sync_calendar(context, feeds[CALENDAR_FEED].only(days))

    def ingest_prices(days: list[date]) -> JobRun:
        matched_df = ahead and resolve_placeholder_ids(
            ahead.matched.filter(in_dates("request_date", days)),
            context.warehouse.read(INSTRUMENTS),
        )
        return loads.ingest_prices(
            context, feeds[PRICE_FEED].only(days), get_roster(), days, matched_df
        )

    def build_universe(days: list[date]) -> JobRun:
        return builds.build_universe(
            context,
            days,
            context.warehouse.read_slices(ADJUSTED_PRICES, days),
            get_roster(),
        )

    job_runners: dict[Job, Callable[[list[date]], JobRun]] = {
        SYNC_CALENDAR: sync_calendar,
        SYNC_INSTRUMENTS: lambda days: loads.sync_instruments(
            context, feeds[INSTRUMENT_FEED].only(days)
        ),
        INGEST_PRICES: ingest_prices,
        INGEST_INDEX: lambda days: loads.ingest_index(
            context, feeds[INDEX_FEED].only(days), days
        ),
        VALIDATE: lambda days: builds.validate(
            context, days, get_roster(), counted=ahead and ahead.price_counts
        ),
        BUILD_FACTORS: lambda days: builds.build_factors(context, days),
        BUILD_ADJUSTED: lambda days: builds.build_adjusted(context, days),
        BUILD_UNIVERSE: build_universe,
        BUILD_FEATURES: lambda days: builds.build_features(
            context, days, from_snapshots=True, just_built=days
        ),
        UPDATE_READINESS: lambda days: builds.update_readiness(
            context, days, get_roster(), rebuilt_for=staleness.CAUSES
        ),
    }
    known_outcomes: StepOutcomes = dict(completed_steps or {})
    step_outcomes: StepOutcomes = {}
    active_dates = list(dates)
    for job in DAILY_JOBS:
        pending_dates = [
            day for day in active_dates if (day, job) not in known_outcomes
        ]
        if pending_dates:
            known_outcomes.update(
                {
                    (day, job): outcome
                    for day, outcome in job_runners[job](pending_dates).outcomes.items()
                }
            )
        step_outcomes.update(
            {(day, job): known_outcomes[day, job] for day in active_dates}
        )
        first_failed_date = min(
            (day for day in active_dates if known_outcomes[day, job].status == FAILED),
            default=date.max,
        )
        active_dates = [day for day in active_dates if day < first_failed_date]
    return step_outcomes


def build_step_report(spark: SparkSession, step_outcomes: StepOutcomes) -> DataFrame:
    """Return one row per date and step, sorted by both, with the worst status of any row as ``overall_status``."""
    overall_status = worst_status(
        {outcome.status for outcome in step_outcomes.values()}
    )
    rows = (
        (
            day,
            DAILY_JOBS.index(job) + 1,
            job.name,
            status,
            row_count,
            overall_status,
            message,
        )
        for (day, job), (status, row_count, message) in step_outcomes.items()
    )
    return create_local_df(spark, sorted(rows), REPORT_COLUMNS)
