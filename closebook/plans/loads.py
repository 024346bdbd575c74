"""Jobs that load landed feeds into the warehouse.

Each job takes a parsed feed and processes all of its request dates in one pass. An invalid load is not applied: its bad
payloads and records go to the quarantine table, and its run is recorded as failed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from closebook.functions.dates import to_trade_date
from closebook.operators import actions, bars, calendar, feed_audit, instruments
from closebook.operators.ordering import with_new_ids
from closebook.operators.relational import get_latest_by_arrival, union_all
from closebook.plans import staleness
from closebook.plans.context import (
    FAILED,
    INGEST_INDEX,
    INGEST_PRICES,
    SUCCESS,
    SYNC_ACTIONS,
    SYNC_CALENDAR,
    SYNC_INSTRUMENTS,
    WARNING,
    Job,
    JobContext,
    JobRun,
    JobOutcome,
)
from closebook.session import alongside, run_concurrently, materialize
from closebook.sources import tables
from closebook.sources.feeds import FEEDS, Feed
from closebook.sources.payloads import (
    ParsedFeed,
    select_feed_payloads,
    parse_entries,
    select_rejects,
)
from closebook.sources.tables import Table
from closebook.sources.warehouse import StagedChange

MERGE_METADATA_COLUMNS = ("merge_action",)


def configure_feed(context: JobContext, feed: Feed) -> Feed:
    """Return the feed with its envelope keys, if it has any, taken from the run's settings."""
    return (
        replace(feed, envelope=context.settings.disclosures) if feed.envelope else feed
    )


def land_payloads(
    context: JobContext, feed: Feed, request_date: date | str, path: str
) -> DataFrame:
    """Land the response files under ``path`` as the load for one request date, one page per file in filename order.

    Any pages already landed for that date are overwritten, which is how an invalid load is repaired.
    """
    day = to_trade_date(request_date)
    pages_df = context.spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file", "value AS payload"
    )
    (max_payload_id,) = context.warehouse.highest(feed.table, "payload_id")
    ids_df = with_new_ids(
        pages_df.selectExpr("file"), "payload_id", ["file"], max_payload_id
    )
    metadata_columns = {
        "api_name": F.lit(feed.api_name),
        "request_date": F.lit(day),
        "fetched_at": F.lit(context.clock()),
    }
    return context.warehouse.replace(
        feed.table,
        pages_df.join(ids_df, "file").withColumns(metadata_columns),
        [day],
        name=feed.api_name,
    )


def parse_feed(
    context: JobContext, feed: Feed, dates: Collection[date] | None = None
) -> ParsedFeed:
    """Parse the landed payloads for the given request dates, or for all dates if ``dates`` is None."""
    feed = configure_feed(context, feed)
    warehouse = context.warehouse
    if dates is None:
        return ParsedFeed.parse(warehouse.read(feed.table, name=feed.api_name), feed)
    return ParsedFeed.parse(
        warehouse.read_slices(feed.table, dates, name=feed.api_name), feed, dates
    )


def update_quarantine(context: JobContext, parsed: ParsedFeed) -> None:
    """Overwrite the quarantined payloads and records of the parsed loads, so a repaired load leaves no stale rejects."""
    api_name = parsed.feed.api_name
    if all(load.is_clean for load in parsed.loads.values()):
        context.warehouse.clear(tables.FEED_REJECTS, parsed.loads, name=api_name)
    else:
        context.warehouse.replace(
            tables.FEED_REJECTS,
            select_rejects(parsed.entries),
            parsed.loads,
            name=api_name,
        )


def rebuild_quarantine(context: JobContext) -> DataFrame:
    """Validate all landed payloads of the five APIs without loading them, and return the rebuilt quarantine table."""
    feeds = [configure_feed(context, feed) for feed in FEEDS]
    reject_dfs = (
        select_rejects(
            parse_entries(
                select_feed_payloads(context.warehouse.read(feed.table), feed), feed
            )
        )
        for feed in feeds
    )
    return context.warehouse.overwrite(tables.FEED_REJECTS, union_all(reject_dfs))


def sync_calendar(context: JobContext, parsed: ParsedFeed) -> JobRun:
    """Upsert the calendar feed by date. An empty load is only a warning."""
    warehouse = context.warehouse
    with _track_load(context, SYNC_CALENDAR, parsed) as run:
        latest_df = get_latest_by_arrival(parsed.clean_records(), ["trade_date"])
        merged_df = calendar.merge_calendar(
            warehouse.read(tables.CALENDAR), latest_df, context.clock()
        )
        run.written[tables.CALENDAR] = warehouse.overwrite(
            tables.CALENDAR, merged_df, notes=MERGE_METADATA_COLUMNS
        )
        run.outcomes = _build_load_outcomes(parsed, if_empty=WARNING)
    return run


def sync_weekday_calendar(
    context: JobContext, start: date | str, end: date | str
) -> DataFrame:
    """Fill a calendar range using the weekday rule, then recompute the trade date links for the whole calendar."""
    return _upsert_weekday_calendar(
        context, calendar.build_date_spine(context.spark, start, end)
    )


def refresh_weekday_calendar(context: JobContext, dates: Collection[date]) -> JobRun:
    """Apply the weekday rule to each date and the ``refresh_days`` before it, for daily runs with no calendar feed."""
    offsets = range(context.settings.calendar.refresh_days + 1)
    with context.booked(SYNC_CALENDAR, dates) as run:
        refresh_dates = {
            day - timedelta(days=offset) for day in dates for offset in offsets
        }
        run.written[tables.CALENDAR] = _upsert_weekday_calendar(
            context, context.dates_frame(refresh_dates)
        )
        run.outcomes = dict.fromkeys(dates, JobOutcome(SUCCESS, len(offsets)))
    return run


def sync_instruments(context: JobContext, parsed: ParsedFeed) -> JobRun:
    """Upsert the instrument master, and the listing history and ETF metadata keyed by the ids it assigns.

    The three tables are committed atomically.
    """
    warehouse = context.warehouse
    now = context.clock()
    dependent_merges = {
        tables.LISTING_HISTORY: instruments.merge_listing_history,
        tables.ETF_METADATA: instruments.merge_etf_metadata,
    }
    with _track_load(context, SYNC_INSTRUMENTS, parsed) as run:
        records_df = parsed.clean_records()
        # Reserve ids still used in the dependent tables, so a new instrument cannot inherit a deleted one's rows.
        used_ids_df = union_all(
            warehouse.read(table).selectExpr("instrument_id")
            for table in dependent_merges
        )
        master_df = instruments.merge_master(
            warehouse.read(tables.INSTRUMENTS), records_df, now, used_ids_df
        )

        def stage_table(table: Table) -> StagedChange:
            merged_df = (
                dependent_merges[table](
                    warehouse.read(table), records_df, master_df, now
                )
                if table in dependent_merges
                else master_df
            )
            return warehouse.prepare(table, merged_df, notes=MERGE_METADATA_COLUMNS)

        count_etfs = records_df.filter("is_etf").groupBy("request_date").count().collect
        staging_tasks = (
            partial(stage_table, table)
            for table in (tables.INSTRUMENTS, *dependent_merges)
        )
        etf_count_rows, *staged_changes = run_concurrently(
            context.spark, count_etfs, *staging_tasks
        )
        run.written, etf_counts = warehouse.publish(*staged_changes), dict(
            etf_count_rows
        )
        run.outcomes = _build_load_outcomes(parsed, if_empty=WARNING)
        run.details = {
            day: {"etf_count": etf_counts.get(day, 0)} for day in parsed.clean_dates
        }
    return run


def ingest_prices(
    context: JobContext,
    parsed: ParsedFeed,
    roster_df: DataFrame | None = None,
    rebuilding_dates: Collection[date] = (),
    matched_df: DataFrame | None = None,
) -> JobRun:
    """Map price records to active instruments and overwrite every date that receives a bar, across all markets.

    Records are mapped against the current master unless ``roster_df`` or an already mapped ``matched_df`` is given.
    Unmapped records cause a warning, and a load with no bars fails. Dates invalidated by the new bars are marked not
    ready and queued for a rerun, except for ``rebuilding_dates``, which the caller is already rebuilding.
    """
    with _track_load(context, INGEST_PRICES, parsed) as run:
        if roster_df is None:
            roster_df = instruments.build_current_roster(
                context.warehouse.read(tables.INSTRUMENTS)
            )
        if matched_df is None:
            matched_df = instruments.match_price_records(
                parsed.clean_records(), roster_df
            )
        matched_df = materialize(matched_df)
        mapped_df = matched_df.filter("instrument_id IS NOT NULL")
        new_bars_df = bars.to_price_bars(mapped_df, context.clock())
        _, counts_by_date, sample_rows = run_concurrently(
            context.spark,
            lambda: _replace_bars(
                context,
                run,
                parsed,
                tables.RAW_PRICES,
                mapped_df,
                new_bars_df,
                rebuilding_dates,
            ),
            lambda: _store_unmapped_records(context, parsed, matched_df),
            feed_audit.sample_unmapped_keys(matched_df).collect,
        )
        sample_keys = defaultdict(list)
        for row in sorted(sample_rows):
            sample_keys[row.request_date].append(
                "|".join(row[name] for name in instruments.INSTRUMENT_KEY)
            )

        def evaluate_load(day: date) -> JobOutcome:
            counts = counts_by_date[day]
            status = (
                FAILED if not counts.mapped else WARNING if counts.unmapped else SUCCESS
            )
            return _build_mapping_outcome(status, counts, sample_keys[day])

        run.outcomes = _build_load_outcomes(
            parsed, if_empty=FAILED, grade=evaluate_load
        )
        for day in parsed.clean_dates:
            run.details[day]["unmapped_keys"] = sample_keys[day]
    return run


def ingest_index(
    context: JobContext, parsed: ParsedFeed, rebuilding_dates: Collection[date] = ()
) -> JobRun:
    """Overwrite each date that receives an index bar, in all families, like :func:`ingest_prices`. Empty loads fail."""
    with _track_load(context, INGEST_INDEX, parsed) as run:
        records_df = parsed.clean_records()
        new_bars_df = bars.to_index_bars(records_df, context.clock())
        _replace_bars(
            context,
            run,
            parsed,
            tables.INDEX_BARS,
            records_df,
            new_bars_df,
            rebuilding_dates,
        )
        run.outcomes = _build_load_outcomes(parsed, if_empty=FAILED)
    return run


def sync_actions(context: JobContext, parsed: ParsedFeed) -> JobRun:
    """Map and classify disclosures and upsert them into the event table. A day without events is only a warning."""
    with _track_load(context, SYNC_ACTIONS, parsed) as run:
        master_df = context.warehouse.read(tables.INSTRUMENTS)
        matched_df = instruments.match_disclosures(parsed.clean_records(), master_df)
        # The counts need every record but not its JSON; the merge needs the JSON of only the latest record per key.
        latest_df = get_latest_by_arrival(
            actions.build_disclosure_events(matched_df), actions.EVENT_KEY
        )
        counts_by_date, run.written[tables.EVENTS] = run_concurrently(
            context.spark,
            lambda: _store_unmapped_records(
                context, parsed, materialize(matched_df.drop("record"))
            ),
            lambda: store_events(context, materialize(latest_df)),
        )

        def evaluate_load(day: date) -> JobOutcome:
            return _build_mapping_outcome(
                SUCCESS if counts_by_date[day].mapped else WARNING, counts_by_date[day]
            )

        run.outcomes = _build_load_outcomes(
            parsed, if_empty=WARNING, grade=evaluate_load
        )
    return run


def store_events(context: JobContext, events_df: DataFrame) -> DataFrame:
    """Upsert disclosed events and return the inserted or updated rows. Affected dates are marked not ready first.

    The key includes the instrument and announce date, so only the months and buckets in the input are read and
    rewritten.
    """
    warehouse = context.warehouse
    table = tables.EVENTS
    existing_df, (max_event_id,) = run_concurrently(
        context.spark,
        lambda: warehouse.read_beside(table, events_df),
        lambda: warehouse.highest(table, "event_id"),
    )
    changed_df = actions.merge_events(
        existing_df, events_df, context.clock(), max_event_id
    ).filter("merge_action <> 'kept'")
    return warehouse.upsert(
        table,
        staleness.invalidate_before_sync(context, changed_df),
        ["event_id"],
        notes=MERGE_METADATA_COLUMNS,
    )


@contextmanager
def _track_load(context: JobContext, job: Job, parsed: ParsedFeed) -> Iterator[JobRun]:
    """Record a run per load, and quarantine invalid loads concurrently while the block applies the valid ones."""
    with context.booked(job, parsed.loads) as run, alongside(
        context.spark, lambda: update_quarantine(context, parsed)
    ):
        yield run


def _replace_bars(
    context: JobContext,
    run: JobRun,
    parsed: ParsedFeed,
    table: Table,
    records_df: DataFrame,
    new_bars_df: DataFrame,
    rebuilding_dates: Collection[date],
) -> None:
    """Write the bars built from ``records_df``, and record each load's partitions and counts per market or family."""
    trade_dates = defaultdict(set)
    group_counts = defaultdict(Counter)
    for request_date, trade_date, group, row_count in (
        records_df.groupBy("request_date", "trade_date", table.folders[0])
        .count()
        .collect()
    ):
        trade_dates[request_date].add(trade_date)
        group_counts[request_date][group] += row_count
    loaded_dates = set().union(*trade_dates.values())
    staleness.invalidate_before_change(
        context, staleness.LOADED, loaded_dates, rebuilding_dates
    )
    run.written[table] = context.warehouse.replace(table, new_bars_df, loaded_dates)
    run.artifacts = context.artifacts(
        table,
        {
            request_date: trade_dates[request_date]
            for request_date in parsed.clean_dates
        },
    )
    for request_date in parsed.clean_dates:
        run.details[request_date] = {
            "group_counts": [
                f"{group}={row_count}"
                for group, row_count in sorted(group_counts[request_date].items())
            ]
        }


def _upsert_weekday_calendar(context: JobContext, dates_df: DataFrame) -> DataFrame:
    existing_df = context.warehouse.read(tables.CALENDAR)
    merged_df = calendar.merge_calendar(
        existing_df, calendar.build_weekday_calendar(dates_df), context.clock()
    )
    return context.warehouse.overwrite(
        tables.CALENDAR,
        calendar.recompute_trade_date_links(merged_df),
        notes=MERGE_METADATA_COLUMNS,
    )


def _store_unmapped_records(
    context: JobContext, parsed: ParsedFeed, matched_df: DataFrame
) -> dict[date, Row]:
    """Store the records that match no instrument, and return each load's ``mapped`` and ``unmapped`` counts."""
    counts_df = matched_df.groupBy("request_date").agg(
        F.expr("count(instrument_id) AS mapped"),
        F.expr("count_if(instrument_id IS NULL) AS unmapped"),
    )
    counts_by_date = {row.request_date: row for row in counts_df.collect()}
    table = tables.UNMAPPED_RECORDS
    api_name = parsed.feed.api_name
    if any(row.unmapped for row in counts_by_date.values()):
        context.warehouse.replace(
            table,
            instruments.get_unmatched_records(matched_df),
            parsed.loads,
            name=api_name,
        )
    else:
        context.warehouse.clear(table, parsed.loads, name=api_name)
    return counts_by_date


def _build_mapping_outcome(
    status: str, counts: Row, sample_keys: Collection[str] = ()
) -> JobOutcome:
    sample_suffix = f", first {', '.join(sample_keys)}" if sample_keys else ""
    message = f"{counts.unmapped} records map to no instrument{sample_suffix}"
    return JobOutcome(status, counts.mapped, message if counts.unmapped else None)


def _build_load_outcomes(
    parsed: ParsedFeed, if_empty: str, grade: Callable[[date], JobOutcome] | None = None
) -> dict[date, JobOutcome]:
    outcomes = {}
    for day, load in parsed.loads.items():
        if not load.is_clean:
            outcomes[day] = JobOutcome(
                FAILED,
                0,
                f"{load.bad_payloads} bad payloads and {load.bad_records} bad records",
            )
        elif not load.records:
            outcomes[day] = JobOutcome(if_empty, 0, "no records landed")
        else:
            outcomes[day] = grade(day) if grade else JobOutcome(SUCCESS, load.records)
    return outcomes
