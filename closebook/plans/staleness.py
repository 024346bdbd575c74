"""Detect built dates that are stale relative to their inputs, mark them as not ready, and queue them for a rerun.

Stale prices need no separate tracking. Every stored factor and adjusted bar records which events it reflects, so a
join with the stored events detects staleness regardless of what changed the events. A bar built from a stale factor is
also stale. Snapshots carry no such lineage, so their dates are queued before their input prices change and dequeued
only after their readiness is rewritten. A date is never marked ready while it is stale or queued, so commands can run,
or be interrupted, in any order.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import not_in_dates, in_dates
from closebook.functions.event_types import affects_factor
from closebook.operators import adjustment, freshness
from closebook.operators.actions import get_dated_events
from closebook.operators.bars import BAR_KEY, get_traded_keys
from closebook.operators.calendar import collect_distinct_dates
from closebook.operators.features import find_dependent_bars, get_history_start
from closebook.operators.relational import semi_join_keys, union_all
from closebook.plans.context import JobContext
from closebook.session import create_local_df, materialize
from closebook.sources import tables
from closebook.sources.tables import Table

# Rerun causes: the date's bars were reloaded (LOADED), its factors were replaced by an import (IMPORTED), or only its
# snapshots are stale because their input prices have changed or are about to (LOOKBACK).
LOADED, IMPORTED, LOOKBACK = CAUSES = "loaded", "imported", "lookback"
RERUN_QUEUE_TABLE = Table(
    "rerun_queue",
    "trade_date date, cause string, noted_at timestamp",
    sliced_by="trade_date",
    named_by="cause",
    is_small=True,
)
WITHDRAWN_NOTE = "rerun_not_finished"


def withdraw_readiness(context: JobContext, dates: Collection[date]) -> None:
    """Mark dates as not ready before their data is modified, so an interrupted run leaves none of them ready."""
    updates = {
        "research_ready": False,
        "status_note": WITHDRAWN_NOTE,
        "updated_at": context.clock(),
    }

    def mark_not_ready() -> None:
        ready_df = context.warehouse.read_slices(tables.READINESS, dates).filter(
            "research_ready"
        )
        if ready_dates := [row.trade_date for row in ready_df.collect()]:
            updated_df = ready_df.withColumns(
                {name: F.lit(value) for name, value in updates.items()}
            )
            context.warehouse.replace(tables.READINESS, updated_df, ready_dates)

    if dates:
        context.warehouse.retrying(tables.READINESS, mark_not_ready)


def enqueue(context: JobContext, cause: str, dates: Collection[date]) -> None:
    """Add the dates to the rerun queue, skipping those already queued for this cause."""
    if dates and (new_dates := set(dates).difference(get_queued_dates(context, cause))):
        queue_df = create_local_df(
            context.spark,
            ((day, cause, context.clock()) for day in new_dates),
            RERUN_QUEUE_TABLE.columns,
        )
        context.warehouse.retrying(
            RERUN_QUEUE_TABLE,
            lambda: context.warehouse.replace(
                RERUN_QUEUE_TABLE, queue_df, new_dates, name=cause
            ),
        )


def get_queued_dates(context: JobContext, *causes: str) -> list[date]:
    """Return the dates queued for any of the given causes, in ascending order."""
    if not causes or not context.warehouse.exists(RERUN_QUEUE_TABLE):
        return []
    rows = context.warehouse.retrying(
        RERUN_QUEUE_TABLE, lambda: context.warehouse.read(RERUN_QUEUE_TABLE).collect()
    )
    return sorted({row.trade_date for row in rows if row.cause in causes})


def dequeue(context: JobContext, dates: Collection[date], *causes: str) -> None:
    """Remove the dates from the rerun queue for the given causes."""
    if dates and (
        queued_dates := set(get_queued_dates(context, *causes)).intersection(dates)
    ):
        warehouse = context.warehouse
        empty_df = create_local_df(context.spark, [], RERUN_QUEUE_TABLE.columns)
        cause_filter = F.col("cause").isin(*causes)
        warehouse.retrying(
            RERUN_QUEUE_TABLE,
            lambda: warehouse.replace(
                RERUN_QUEUE_TABLE, empty_df, queued_dates, only=cause_filter
            ),
        )


def get_price_input_state(context: JobContext) -> frozenset[str]:
    """Return the state of the event and raw price tables. Call this before reading them."""
    return context.warehouse.state(tables.EVENTS, tables.RAW_PRICES)


def mark_prices_fresh(context: JobContext, input_state: frozenset[str]) -> None:
    """Record that all stored prices are up to date with ``input_state``, from :func:`get_price_input_state`.

    The rest of the batch then skips the staleness scan until the prices or their inputs change.
    """
    context.fresh_state = input_state | _get_price_table_state(context)


@contextmanager
def building_prices(context: JobContext) -> Iterator[None]:
    """Wrap a build of factors followed by adjusted prices, and mark prices as fresh if it is the initial build.

    Later builds can leave stale rows, because other dates keep their rows and a factor remains after its bar is deleted.
    """
    is_initial_build = not any(
        map(context.warehouse.exists, (tables.FACTORS, tables.ADJUSTED_PRICES))
    )
    input_state = get_price_input_state(context)
    yield
    if is_initial_build:
        mark_prices_fresh(context, input_state)


def find_stale_rows(
    context: JobContext,
    start: date | None = None,
    end: date | None = None,
    only: Collection[date] | None = None,
) -> DataFrame | None:
    """Return the keys in a date range whose factor or adjusted bar does not match the stored events, or ``None``.

    The schema matches :func:`~closebook.operators.freshness.find_stale_keys`. A single scan finds the affected
    instruments without shuffling bars, and only their buckets are compared row by row. The ``as_known`` version is
    never stale. ``only`` restricts the range to specific dates.
    """
    warehouse = context.warehouse
    version = context.settings.adjustment.factor_version
    state_extractors = {
        tables.FACTORS: freshness.factor_states,
        tables.ADJUSTED_PRICES: freshness.bar_states,
    }
    state_extractors = {
        table: extract
        for table, extract in state_extractors.items()
        if warehouse.exists(table)
    }
    if not state_extractors or version == adjustment.AS_KNOWN_VERSION:
        return None
    if context.fresh_state and context.fresh_state == get_price_input_state(
        context
    ) | _get_price_table_state(context):
        return None

    def read_states(read_table: Callable[[Table], DataFrame]) -> DataFrame:
        states = union_all(
            extract(read_table(table), version)
            for table, extract in state_extractors.items()
        )
        return states if only is None else states.filter(in_dates("trade_date", only))

    all_states = read_states(lambda table: warehouse.read(table, start, end))
    stale_instruments = materialize(
        freshness.find_stale_instruments(all_states, warehouse.read(tables.EVENTS))
    )
    if stale_instruments.isEmpty():
        return None
    candidate_states = read_states(
        lambda table: warehouse.read_instruments(table, stale_instruments, start, end)
    )
    return materialize(
        freshness.find_stale_keys(
            candidate_states,
            warehouse.read_instruments(tables.EVENTS, stale_instruments),
        )
    )


def find_outdated_dates(context: JobContext, stale_df: DataFrame | None) -> list[date]:
    """Return the built dates with a bar that is materially stale or has such a bar in its feature lookback window."""
    if stale_df is None:
        return []
    changed_keys = stale_df.filter(freshness.IS_MATERIAL_CHANGE).select(*BAR_KEY)
    changed_dates = [day for day in collect_distinct_dates(changed_keys) if day]
    if not changed_dates:
        return []
    # A date with a changed bar is already outdated, so its other bars can be skipped.
    other_bars = context.warehouse.read(tables.RAW_PRICES, changed_dates[0]).filter(
        not_in_dates("trade_date", changed_dates)
    )
    candidate_bars = semi_join_keys(
        other_bars, changed_keys.select("instrument_id").distinct()
    )
    return _filter_built_dates(
        context,
        collect_distinct_dates(
            find_dependent_bars(
                get_traded_keys(candidate_bars), changed_keys, context.settings.features
            )
        ),
    )


def withhold(context: JobContext, dates: Collection[date]) -> None:
    """Withdraw readiness and queue a rerun for dates whose snapshots depend on prices that are about to change."""
    withdraw_readiness(context, dates)
    enqueue(context, LOOKBACK, dates)


def find_blocked_dates(
    context: JobContext, dates: Collection[date], resolved_causes: Collection[str] = ()
) -> set[date]:
    """Return the subset of ``dates`` that must not be marked ready.

    A date is blocked if it depends on stale prices or is queued for a cause outside ``resolved_causes``.
    """
    if not dates:
        return set()
    stale_df = find_stale_rows(
        context, get_history_start(min(dates), context.settings.features), max(dates)
    )
    queued_dates = get_queued_dates(context, *set(CAUSES).difference(resolved_causes))
    return {*find_outdated_dates(context, stale_df), *queued_dates}.intersection(dates)


def build_backlog_report(context: JobContext) -> DataFrame:
    """Return every outdated date with its ``stale_bars`` count and ``causes``, without modifying any table.

    The cause ``events`` indicates a stale bar on the date or in its lookback window.
    """
    stale_df = find_stale_rows(context)
    stale_counts = (
        {}
        if stale_df is None
        else dict(
            stale_df.filter(freshness.IS_MATERIAL_CHANGE)
            .groupBy("trade_date")
            .count()
            .collect()
        )
    )
    dates_by_cause = {
        "events": {*find_outdated_dates(context, stale_df), *stale_counts}
    } | {cause: {*get_queued_dates(context, cause)} for cause in CAUSES}
    backlog_dates = sorted(set().union(*dates_by_cause.values()))
    rows = (
        (
            day,
            stale_counts.get(day, 0),
            ",".join(cause for cause in dates_by_cause if day in dates_by_cause[cause]),
        )
        for day in backlog_dates
    )
    return create_local_df(
        context.spark,
        rows,
        {"trade_date": "date", "stale_bars": "bigint", "causes": "string"},
    )


def get_built_dates(context: JobContext, start: date) -> list[date]:
    """Return the dates on or after ``start`` that have adjusted prices or a snapshot. Earlier months are not scanned.

    Most dates come from listing the snapshot partition directories; rows are read only for the rest.
    """
    warehouse = context.warehouse
    built_tables = _get_built_tables(context)
    if not built_tables:
        return []
    partition_dates = {
        day for table in built_tables for day in warehouse.filed_dates(table, start)
    }
    dates_df = union_all(
        warehouse.read(table, start).selectExpr(f"{table.sliced_by} AS trade_date")
        for table in built_tables
    )
    return sorted(
        partition_dates.union(
            collect_distinct_dates(
                dates_df.filter(not_in_dates("trade_date", partition_dates))
            )
        )
    )


def find_dependent_snapshot_dates(
    context: JobContext, changed_dates: Collection[date]
) -> list[date]:
    """Return the built dates that use prices from ``changed_dates``, directly or in their feature lookback window."""
    if not changed_dates:
        return []
    sorted_dates = sorted(changed_dates)
    spec = context.settings.features
    built_dates = get_built_dates(context, sorted_dates[0])
    return [
        day
        for day in built_dates
        if sorted_dates[bisect_right(sorted_dates, day) - 1]
        >= (get_history_start(day, spec) or date.min)
    ]


def invalidate_before_change(
    context: JobContext,
    cause: str,
    changed_dates: Collection[date],
    rebuild_dates: Collection[date] = (),
) -> None:
    """Withdraw readiness and queue a rerun for dates affected by replacing the bars or factors of ``changed_dates``.

    ``rebuild_dates`` are skipped because the caller rebuilds them.
    """
    replaced_dates = set(changed_dates).difference(rebuild_dates)
    dependent_dates = set(
        find_dependent_snapshot_dates(context, changed_dates)
    ).difference(changed_dates, rebuild_dates)
    withdraw_readiness(context, replaced_dates | dependent_dates)
    enqueue(context, cause, replaced_dates)
    enqueue(context, LOOKBACK, dependent_dates)


def invalidate_before_rebuild(
    context: JobContext, dates: Collection[date], *, between: bool = True
) -> None:
    """Invalidate the dates that depend on stale rows in ``dates``, before the rebuild makes them undetectable.

    With ``between``, the days between the given dates are checked too. Callers that go on to restate all prices can
    disable this.
    """
    stale_df = find_stale_rows(
        context, min(dates), max(dates), only=None if between else dates
    )
    withhold(context, find_outdated_dates(context, stale_df))


def invalidate_before_sync(context: JobContext, changed_events: DataFrame) -> DataFrame:
    """Withdraw readiness and queue a rerun for dates affected by these new or updated events, and return the events."""
    if not _get_built_tables(context):
        return changed_events
    warehouse = context.warehouse
    changed_events = materialize(changed_events)
    factor_events = get_dated_events(changed_events).filter(
        affects_factor("event_type")
    )
    if min_event_date := factor_events.selectExpr("min(event_date)").first()[0]:
        instruments = materialize(factor_events.select("instrument_id").distinct())
        stored_events = warehouse.read_instruments(tables.EVENTS, instruments)
        merged_events = stored_events.join(
            factor_events, "event_id", "left_anti"
        ).unionByName(tables.EVENTS.conform(factor_events))
        keys = get_traded_keys(
            semi_join_keys(
                warehouse.read(tables.RAW_PRICES, min_event_date), instruments
            )
        )
        withhold(
            context,
            find_outdated_dates(
                context,
                materialize(
                    freshness.find_invalidated_keys(keys, stored_events, merged_events)
                ),
            ),
        )
    return changed_events


def _filter_built_dates(context: JobContext, dates: Collection[date]) -> list[date]:
    """Return the subset of ``dates`` that have been built.

    No rows are read for dates that have a feature file. Snapshots are read only for dates that also lack adjusted prices.
    """
    if not dates:
        return []
    missing_dates = set(dates) - context.warehouse.filed_dates(
        tables.feature_table(context.settings.features), min(dates)
    )
    for table in _get_built_tables(context):
        if missing_dates:
            missing_dates.difference_update(
                collect_distinct_dates(
                    context.warehouse.read_slices(table, missing_dates), table.sliced_by
                )
            )
    return sorted(set(dates) - missing_dates)


def _get_price_table_state(context: JobContext) -> frozenset[str]:
    return context.warehouse.state(tables.FACTORS, tables.ADJUSTED_PRICES)


def _get_built_tables(context: JobContext) -> list[Table]:
    output_tables = (
        tables.ADJUSTED_PRICES,
        tables.UNIVERSE,
        tables.feature_table(context.settings.features),
    )
    return list(filter(context.warehouse.exists, output_tables))
