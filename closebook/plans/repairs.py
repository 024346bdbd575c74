"""Repair failed loads with refetched pages and rerun the affected dates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from datetime import date
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.relational import first_per_key
from closebook.plans import batching, daily, loads
from closebook.plans.context import BUILD_FEATURES, FAILED, SYNC_ACTIONS, JobContext
from closebook.session import create_local_df, stage_as_parquet
from closebook.sources import tables
from closebook.sources.feeds import ACTION_FEED, FEEDS, Feed

_PAGE_KEY = ["api_name", "request_date", "payload_id"]
_JOB_BY_FEED = {
    **dict(zip(daily.DAILY_FEEDS, daily.DAILY_JOBS)),
    ACTION_FEED: SYNC_ACTIONS,
}
_REPORT_COLUMNS = {
    "api_name": "string",
    "request_date": "date",
    "corrected_pages": "bigint",
    "quarantined_before": "bigint",
    "quarantined_after": "bigint",
    "status": "string",
    "row_count": "bigint",
    "failed_job": "string",
    "feature_rows": "bigint",
}


def land_corrections(
    context: JobContext, feed: Feed, dates: Collection[date]
) -> Counter[date]:
    """Upsert the latest correction for each page of these loads and return the corrected page count per date.

    Pages keep their arrival order. The previous content is archived in ``replaced_page`` once per correction, so the
    operation is idempotent. Corrections that match no page are ignored.
    """
    warehouse = context.warehouse
    api_name = feed.api_name
    all_corrections = warehouse.read_slices(
        tables.CORRECTIONS[feed.table], dates, name=api_name
    )
    latest_corrections = first_per_key(
        all_corrections, _PAGE_KEY, [F.desc("correction_id")]
    )
    corrections = latest_corrections.selectExpr(
        *_PAGE_KEY, "correction_id", "struct(fetched_at, payload) AS correction"
    )
    pages = stage_as_parquet(
        warehouse.read_slices(feed.table, dates, name=api_name).join(
            corrections, _PAGE_KEY
        ),
        "corrected-pages",
    )
    archived_pages = warehouse.read_slices(tables.REPLACED_PAGES, dates, name=api_name)
    warehouse.append(
        tables.REPLACED_PAGES,
        pages.join(archived_pages, [*_PAGE_KEY, "correction_id"], "left_anti"),
    )
    warehouse.upsert(feed.table, pages.select(*_PAGE_KEY, "correction.*"), _PAGE_KEY)
    return Counter(dict(pages.groupBy("request_date").count().collect()))


def repair_failed_loads(context: JobContext) -> DataFrame:
    """Apply corrections to every failed load, rerun its date, and report quarantine counts and rerun outcomes.

    Dates run in ascending order, each seeing the output of earlier ones, and a failure does not stop later dates. For
    each date, disclosures are synced if their load had failed, then the daily steps run if any daily load had failed.
    Consecutive syncs are combined into one merge, and the daily runs between two syncs are batched together.
    """
    loads.rebuild_quarantine(context)
    counts_before = _count_quarantined(context)
    failed_dates = {
        feed: days
        for feed in FEEDS
        if (
            days := {
                day for api_name, day in counts_before if api_name == feed.api_name
            }
        )
    }
    corrected_counts = {
        feed: land_corrections(context, feed, days)
        for feed, days in failed_dates.items()
    }

    daily_dates = sorted(
        {day for feed in daily.DAILY_FEEDS for day in failed_dates.get(feed, ())}
    )
    feeds = daily.DailyFeeds(context, daily_dates)
    disclosures = loads.parse_feed(
        context, ACTION_FEED, failed_dates.get(ACTION_FEED, ())
    )
    for feed, days in failed_dates.items():
        loads.update_quarantine(
            context, disclosures if feed == ACTION_FEED else feeds[feed].only(days)
        )

    schedule = sorted(
        [
            *((day, False) for day in disclosures.loads),
            *((day, True) for day in daily_dates),
        ]
    )
    step_outcomes: daily.StepOutcomes = {}
    with context.batch("repair"):
        for is_daily, group in groupby(schedule, key=itemgetter(1)):
            days = [day for day, _ in group]
            if is_daily:
                step_outcomes |= batching.run_dates_independently(context, feeds, days)
            else:
                sync_outcomes = loads.sync_actions(
                    context, disclosures.only(days)
                ).outcomes
                step_outcomes |= {
                    (day, SYNC_ACTIONS): outcome
                    for day, outcome in sync_outcomes.items()
                }

    counts_after = _count_quarantined(context)
    failed_jobs = {
        day: job.name
        for (day, job), outcome in step_outcomes.items()
        if outcome.status == FAILED and job != SYNC_ACTIONS
    }
    feature_counts = {
        day: outcome.row_count
        for (day, job), outcome in step_outcomes.items()
        if job == BUILD_FEATURES
    }

    def build_report_row(feed: Feed, day: date) -> tuple:
        load_key, (status, row_count, _) = (feed.api_name, day), step_outcomes.get(
            (day, _JOB_BY_FEED[feed]), 3 * [None]
        )
        return (
            *load_key,
            corrected_counts[feed][day],
            counts_before[load_key],
            counts_after[load_key],
            status,
            row_count,
            failed_jobs.get(day),
            feature_counts.get(day),
        )

    return create_local_df(
        context.spark,
        (
            build_report_row(feed, day)
            for feed in failed_dates
            for day in failed_dates[feed]
        ),
        _REPORT_COLUMNS,
    )


def _count_quarantined(context: JobContext) -> Counter[tuple[str, date]]:
    counts = (
        context.warehouse.read(tables.FEED_REJECTS)
        .groupBy("api_name", "request_date")
        .count()
    )
    return Counter(
        {(api_name, day): row_count for api_name, day, row_count in counts.collect()}
    )
