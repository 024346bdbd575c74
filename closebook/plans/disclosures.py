"""Entry points for corporate actions, which are synced separately from the daily run, including on weekends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import days_between
from closebook.operators import actions, instruments
from closebook.plans import loads, rebuild
from closebook.plans.context import JobContext
from closebook.session import create_local_df, materialize
from closebook.sources import tables
from closebook.sources.feeds import ACTION_FEED


def catch_up_actions(
    context: JobContext, start: date | str, end: date | str
) -> DataFrame:
    """Sync each calendar day in a range, stopping at the first invalid load, and return per-day counts."""
    warehouse = context.warehouse
    parsed = loads.parse_feed(context, ACTION_FEED, days_between(start, end))
    first_invalid_date = min(
        (day for day, load in parsed.loads.items() if not load.is_clean),
        default=date.max,
    )
    feed_to_sync = parsed.only(
        [day for day in parsed.loads if day <= first_invalid_date]
    )
    matched_df = instruments.match_disclosures(
        feed_to_sync.clean_records(), warehouse.read(tables.INSTRUMENTS)
    )
    existing_df = warehouse.read_beside(
        tables.EVENTS, actions.build_disclosure_events(matched_df)
    )
    counts_df = materialize(actions.compute_daily_sync_counts(matched_df, existing_df))

    run = loads.sync_actions(context, feed_to_sync)
    statuses = ((day, outcome.status) for day, outcome in run.outcomes.items())
    status_df = create_local_df(
        context.spark, statuses, {"target_date": "date", "status": "string"}
    )
    report_df = status_df.join(
        counts_df.withColumnRenamed("request_date", "target_date"),
        "target_date",
        "left",
    ).fillna(0)
    return report_df.withColumns(
        {
            name: F.coalesce(name, F.array())
            for name in ("event_type_counts", "unmapped_sample")
        }
    )


def catch_up_and_restate(
    context: JobContext, start: date | str, end: date | str
) -> DataFrame:
    """Sync a range with :func:`catch_up_actions`, then rebuild everything invalidated by this or an earlier sync."""
    with context.batch("restate"):
        report_df = catch_up_actions(context, start, end)
        rebuild.rerun_queued(context)
    return report_df
