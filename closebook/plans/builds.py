"""Jobs that derive tables from the stored bars: checks, factors, adjusted prices, universe, features and readiness.

Each job processes any number of dates in one pass and modifies only those dates. Adjusted prices are built from the
stored factors of the configured version, and snapshots from the stored adjusted prices. Where accepted, ``roster``
overrides the current instrument master.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from closebook.config import UniverseSpec
from closebook.functions.dates import not_in_dates, in_dates
from closebook.operators import (
    adjustment,
    bars,
    calendar,
    features,
    readiness,
    universe,
    validation,
)
from closebook.operators.instruments import build_current_roster
from closebook.operators.preflight import run_sync_preflight
from closebook.operators.relational import upsert
from closebook.plans import staleness
from closebook.plans.context import (
    BUILD_ADJUSTED,
    BUILD_FACTORS,
    BUILD_FEATURES,
    BUILD_UNIVERSE,
    FAILED,
    SUCCESS,
    UPDATE_READINESS,
    VALIDATE,
    WARNING,
    Job,
    JobContext,
    JobRun,
    JobOutcome,
)
from closebook.session import alongside, run_concurrently, create_local_df, materialize
from closebook.sources import tables
from closebook.sources.measures import WriteMetrics
from closebook.sources.tables import Table

CHECK_KEY = ("target_date", "data_domain", "check_name", "run_id")
FACTOR_KEY = (*bars.BAR_KEY, "factor_version")
# Adjusted bar columns required by the universe screen and the features.
_SCREEN_INPUT_COLUMNS = (
    *bars.BAR_KEY,
    "market_code",
    "asset_type",
    "adj_close",
    "turnover",
)
# Readiness flags that only require rows to exist, mapped to the job that counts those rows.
_JOB_BY_READY_FLAG = {
    "raw_ready": VALIDATE,
    "adjusted_ready": BUILD_ADJUSTED,
    "feature_ready": BUILD_FEATURES,
}


def get_traded_dates(context: JobContext) -> list[date]:
    """Return every date with a stored bar in a traded market."""
    return calendar.collect_distinct_dates(
        bars.filter_traded_markets(context.warehouse.read(tables.RAW_PRICES))
    )


def get_expected_dates(context: JobContext) -> list[date]:
    """Return every date that is open in the calendar or has a stored bar."""
    read = context.warehouse.read
    return calendar.collect_distinct_dates(
        calendar.get_open_or_traded_dates(
            read(tables.CALENDAR), read(tables.RAW_PRICES)
        )
    )


def compute_adjusted_for_dates(
    context: JobContext, dates: Collection[date]
) -> DataFrame:
    """Compute adjusted bars for the given dates from the current raw bars and events, without storing them."""
    return _adjust_raw_bars(
        context, context.warehouse.read_slices(tables.RAW_PRICES, dates)
    )


def load_adjusted_history(
    context: JobContext,
    start: date | None,
    end: date | None,
    just_built: Collection[date] = (),
) -> DataFrame:
    """Load the adjusted bars for a date range, recomputing only missing or stale dates from the raw bars.

    ``just_built`` lists dates the caller has just built from the events, which need no staleness comparison.
    """
    warehouse = context.warehouse
    raw_bars = warehouse.read(tables.RAW_PRICES, start, end)
    if not warehouse.exists(tables.ADJUSTED_PRICES):
        return _adjust_raw_bars(context, raw_bars).select(*_SCREEN_INPUT_COLUMNS)
    matches_version = (
        F.col("adjustment_version") == context.settings.adjustment.factor_version
    )
    stored_bars = warehouse.read(tables.ADJUSTED_PRICES, start, end).filter(
        matches_version
    )
    built_dates = calendar.collect_distinct_dates(stored_bars)
    dates_to_check = set(built_dates).difference(just_built)
    stale_rows = (
        staleness.find_stale_rows(context, min(dates_to_check), max(dates_to_check))
        if dates_to_check
        else None
    )
    stale_dates = (
        []
        if stale_rows is None
        else calendar.collect_distinct_dates(stale_rows.filter("bar_is_stale"))
    )
    stale_dates += staleness.get_queued_dates(context, staleness.LOADED)
    fresh_dates = sorted(set(built_dates).difference(stale_dates))
    fresh_bars = stored_bars.filter(in_dates("trade_date", fresh_dates)).select(
        *_SCREEN_INPUT_COLUMNS
    )
    return fresh_bars.union(
        _adjust_raw_bars(
            context, raw_bars.filter(not_in_dates("trade_date", fresh_dates))
        ).select(*_SCREEN_INPUT_COLUMNS)
    )


def validate(
    context: JobContext,
    dates: Collection[date],
    roster: DataFrame | None = None,
    run_id: int | None = None,
    counted: Mapping[date, Row] | None = None,
) -> JobRun:
    """Run the daily checks and store all results, including failures, before setting any date's outcome.

    Earlier results are overwritten unless they were stored under a different ``run_id``. ``counted`` holds price counts
    computed during ingestion; the bars for those dates are not read again.
    """
    warehouse = context.warehouse
    table = tables.CHECK_RESULTS
    counted = counted or {}
    with context.booked(VALIDATE, dates) as run:
        checks = validation.run_checks(
            context.dates_frame(dates),
            warehouse.read_slices(tables.RAW_PRICES, set(dates).difference(counted)),
            warehouse.read_slices(tables.INDEX_BARS, dates),
            _resolve_roster(context, roster),
            context.settings.validation,
            (
                create_local_df(
                    context.spark, counted.values(), validation.PRICE_COUNT_COLUMNS
                )
                if counted
                else None
            ),
        )
        checks = run.written[table] = materialize(checks)
        updates = checks.drop("date_status", "coverage_ratio").withColumns(
            {
                "data_domain": F.lit(validation.CHECK_DOMAIN),
                "run_id": F.lit(run_id).cast("bigint"),
            }
        )
        summary = checks.groupBy("target_date", "coverage_ratio", "date_status").agg(
            F.expr("max(IF(check_name = 'minimum_row_count', observed, NULL))"),
            F.expr(
                "nullif(array_join(sort_array(collect_list(IF(result = 'PASS', NULL, check_name))), ','), '')"
            ),
        )
        with alongside(context.spark, summary.collect) as summary_future:
            existing = warehouse.read_slices(table, dates)
            now = F.lit(context.clock())
            merged = upsert(existing, updates, CHECK_KEY, {"created_at": now})
            warehouse.replace(table, merged, dates)
        for day, coverage_ratio, *outcome in summary_future.result():
            run.outcomes[day], run.details[day] = JobOutcome(*outcome), {
                "coverage_ratio": coverage_ratio
            }
    return run


def build_factors(
    context: JobContext, dates: Collection[date], *, readers_withheld: bool = False
) -> JobRun:
    """Upsert the factors of the configured version by instrument and date, preserving unmatched existing rows.

    A date whose corporate actions were not synced is still built, with a warning. Set ``readers_withheld`` if the
    caller has already run :func:`~closebook.plans.staleness.invalidate_before_rebuild`.
    """
    warehouse = context.warehouse
    version = context.settings.adjustment.factor_version
    with context.booked(BUILD_FACTORS, dates) as run:
        raw_bars = warehouse.read_slices(tables.RAW_PRICES, dates)
        events = warehouse.read(tables.EVENTS)
        factors = adjustment.to_factor_rows(
            adjustment.compute_factors_for_version(raw_bars, events, version),
            version,
            context.clock(),
        )
        table = tables.FACTORS
        metrics = WriteMetrics(dates, summed="derived_from_event_count")
        with alongside(
            context.spark, lambda: _load_preflight_results(context, dates)
        ) as preflight_future:
            if _has_rows(context, table, dates, version):
                if not readers_withheld:
                    staleness.invalidate_before_rebuild(context, dates)
                run.written[table] = warehouse.upsert(
                    table, factors, FACTOR_KEY, tally=metrics
                )
            else:
                run.written[table] = warehouse.replace(
                    table, factors, dates, name=version, tally=metrics
                )
        row_counts, event_counts = metrics.totals()
        run.outcomes = _outcomes_from_counts(dates, row_counts)
        for day, preflight in preflight_future.result().items():
            if day not in row_counts:
                preflight |= {"preflight_status": "MISSING", "preflight_ready": False}
            elif not preflight["preflight_ready"]:
                message = (
                    f"corporate actions are not synced: {preflight['preflight_status']}"
                )
                run.outcomes[day] = JobOutcome(WARNING, run.row_count(day), message)
            run.details[day] = {
                **preflight,
                "derived_event_count_total": event_counts[day],
            }
    return run


def build_adjusted(
    context: JobContext,
    dates: Collection[date],
    *,
    from_events: bool = False,
    readers_withheld: bool = False,
    factor_run: JobRun | None = None,
) -> JobRun:
    """Adjust the given dates' prices with the stored factors of the configured version and store the result.

    A date with no such factors produces no rows and fails. With ``from_events``, the factors are computed in the same
    pass instead, for callers that keep no factor table. Stale factors produce stale bars, so dates that depend on those
    bars, or on stale bars replaced here, are invalidated first, unless ``readers_withheld`` says the caller has done so.
    Passing a ``factor_run`` that has just stored factors for every date skips the lookup of which dates have factors.
    """
    warehouse = context.warehouse
    table = tables.ADJUSTED_PRICES
    version = context.settings.adjustment.factor_version
    with context.booked(BUILD_ADJUSTED, dates) as run:
        if not readers_withheld and _has_rows(context, table, dates):
            staleness.invalidate_before_rebuild(context, dates)
        if from_events:
            adjusted_bars = compute_adjusted_for_dates(context, dates)
        else:
            factors = warehouse.read_slices(tables.FACTORS, dates, name=version)
            factor_dates = (
                context.dates_frame(dates)
                if factor_run and all(map(factor_run.row_count, dates))
                else None
            )
            adjusted_bars = adjustment.adjust_with_stored_factors(
                warehouse.read_slices(tables.RAW_PRICES, dates), factors, factor_dates
            )
        _write_job_output(
            context,
            run,
            table,
            adjustment.to_adjusted_price_rows(adjusted_bars, version, context.clock()),
            dates,
        )
    return run


def build_universe(
    context: JobContext,
    dates: Collection[date],
    adjusted_bars: DataFrame | None = None,
    roster: DataFrame | None = None,
) -> JobRun:
    """Build and store the configured universe's snapshots for the given dates, including excluded rows.

    ``adjusted_bars`` holds the bars to screen and defaults to :func:`load_adjusted_history`.
    """
    spec = context.settings.universe
    with context.booked(BUILD_UNIVERSE, dates) as run:
        if adjusted_bars is None:
            adjusted_bars = load_adjusted_history(
                context, min(dates, default=None), max(dates, default=None)
            )
        candidates = adjusted_bars.filter(in_dates("trade_date", dates))
        snapshots = universe.build_universe_snapshots(
            candidates, _resolve_roster(context, roster), spec
        )
        _write_job_output(context, run, tables.UNIVERSE, snapshots, dates, spec.name)
    return run


def build_point_in_time_universe(
    context: JobContext, dates: Collection[date], spec: UniverseSpec
) -> DataFrame:
    """Build snapshots from listing periods instead of the current master and store them under ``spec.name``."""
    read = context.warehouse.read
    listings = read(tables.LISTING_HISTORY)
    master = read(tables.INSTRUMENTS)
    snapshots = universe.build_point_in_time_snapshots(
        compute_adjusted_for_dates(context, dates), listings, master, spec
    )
    return context.warehouse.replace(
        tables.UNIVERSE, snapshots, dates, name=spec.name, notes=["is_survivor"]
    )


def build_features(
    context: JobContext,
    dates: Collection[date],
    history: DataFrame | None = None,
    *,
    from_snapshots: bool = False,
    just_built: Collection[date] = (),
) -> JobRun:
    """Build and store the feature snapshots for the given dates.

    ``history`` holds the adjusted bars for the lookback window and defaults to :func:`load_adjusted_history`, which
    documents ``just_built``. With ``from_snapshots``, members are read from the stored universe; otherwise the screen
    is applied in the same pass, which avoids a join.
    """
    warehouse = context.warehouse
    settings = context.settings
    spec = context.settings.features
    date_range = (
        (features.get_history_start(min(dates), spec), max(dates))
        if dates
        else (None, None)
    )
    with context.booked(BUILD_FEATURES, dates) as run:
        if history is None:
            history = load_adjusted_history(context, *date_range, just_built)
        if from_snapshots:
            snapshots = warehouse.read_slices(
                tables.UNIVERSE, dates, name=settings.universe.name
            )
            member_features = features.compute_snapshot_features(
                history, snapshots, spec
            )
        else:
            member_features = features.compute_member_features(
                history, warehouse.read(tables.INSTRUMENTS), settings.universe, spec
            )
        target_features = member_features.filter(
            in_dates("snapshot_date", dates)
        ).withColumn("feature_set_name", F.lit(spec.name))
        feature_rows = features.with_relative_strength(
            target_features, warehouse.read(tables.INDEX_BARS, *date_range), spec
        )
        _write_job_output(
            context, run, tables.feature_table(spec), feature_rows, dates, spec.name
        )
    return run


def build_snapshots(
    context: JobContext, dates: Collection[date], adjusted_bars: DataFrame | None = None
) -> JobRun:
    """Build the universe for the given dates, then the features of its stored members. Return the feature job's run."""
    if adjusted_bars is None and dates:
        adjusted_bars = load_adjusted_history(
            context,
            features.get_history_start(min(dates), context.settings.features),
            max(dates),
        )
    with context.batch("rebuild"):
        build_universe(context, dates, adjusted_bars)
        return build_features(context, dates, adjusted_bars, from_snapshots=True)


def read_stored_outputs(
    context: JobContext, dates: Collection[date], runs: Collection[JobRun] = ()
) -> readiness.Outputs:
    """Read the daily jobs' stored outputs for the dates, skipping prices and features already counted by ``runs``.

    A table that was never written is read as empty.
    """
    read = context.warehouse.read_slices
    spec = context.settings.features
    return readiness.Outputs(
        checks=read(tables.CHECK_RESULTS, dates).filter(
            F.col("data_domain") == validation.CHECK_DOMAIN
        ),
        adjusted=read(
            tables.ADJUSTED_PRICES,
            set(dates) - _get_dates_with_rows(runs, BUILD_ADJUSTED),
        ),
        features=read(
            tables.feature_table(spec),
            set(dates) - _get_dates_with_rows(runs, BUILD_FEATURES),
            name=spec.name,
        ),
    )


def derive_outputs(context: JobContext, dates: Collection[date]) -> readiness.Outputs:
    """Derive the daily jobs' outputs from the stored bars, to evaluate readiness without building any tables."""
    read = context.warehouse.read_slices
    settings = context.settings
    roster = _resolve_roster(context, None)
    raw_bars = read(tables.RAW_PRICES, dates)
    index_bars = read(tables.INDEX_BARS, dates)
    snapshots = universe.build_universe_snapshots(
        compute_adjusted_for_dates(context, dates), roster, settings.universe
    )
    # Readiness only checks which dates have rows. Every traded bar yields an adjusted bar and every member a feature row.
    return readiness.Outputs(
        checks=validation.run_checks(
            context.dates_frame(dates),
            raw_bars,
            index_bars,
            roster,
            settings.validation,
        ),
        adjusted=bars.filter_traded_markets(raw_bars),
        features=snapshots.filter("included_flag"),
    )


def update_readiness(
    context: JobContext,
    dates: Collection[date],
    roster: DataFrame | None = None,
    outputs: readiness.Outputs | None = None,
    rebuilt_for: Collection[str] = (),
    runs: Collection[JobRun] = (),
) -> JobRun:
    """Evaluate the dates' readiness, by default from the stored outputs, and replace their readiness rows.

    Dates that are not ready get a warning, including those that depend on stale prices or are queued for a rebuild.
    ``rebuilt_for`` lists the queue causes the caller has just resolved; the dates are dequeued for those causes. Rows
    already counted by ``runs`` are not read again to check that they exist.
    """
    warehouse = context.warehouse
    table = tables.READINESS
    require_sync = context.settings.adjustment.require_sync

    def evaluate_readiness() -> DataFrame:
        ready_dates_by_flag = {
            flag: _get_dates_with_rows(runs, job)
            for flag, job in _JOB_BY_READY_FLAG.items()
        }
        statuses = readiness.grade_dates(
            context.dates_frame(dates),
            calendar=warehouse.read(tables.CALENDAR),
            roster=_resolve_roster(context, roster),
            raw=warehouse.read_slices(
                tables.RAW_PRICES, set(dates) - ready_dates_by_flag["raw_ready"]
            ),
            outputs=outputs or read_stored_outputs(context, dates, runs),
            ledger=_read_preflight_runs(context, dates),
            require_sync=require_sync,
            met=ready_dates_by_flag,
        )
        return create_local_df(context.spark, statuses.collect(), dict(statuses.dtypes))

    with context.booked(UPDATE_READINESS, dates) as run:
        statuses, blocked_dates, run.details = run_concurrently(
            context.spark,
            evaluate_readiness,
            lambda: staleness.find_blocked_dates(context, dates, rebuilt_for),
            lambda: _load_preflight_results(context, dates, require_sync),
        )
        readiness_rows = readiness.held_back(statuses, blocked_dates).withColumn(
            "updated_at", F.lit(context.clock())
        )
        run.written[table] = warehouse.retrying(
            table, lambda: warehouse.replace(table, readiness_rows, dates)
        )
        staleness.dequeue(context, dates, *rebuilt_for)
        for row in readiness_rows.collect():
            warning_outcome = JobOutcome(WARNING, 1, row.status_note)
            run.outcomes[row.trade_date] = (
                JobOutcome(SUCCESS, 1) if row.research_ready else warning_outcome
            )
    return run


def _resolve_roster(context: JobContext, roster: DataFrame | None) -> DataFrame:
    return (
        build_current_roster(context.warehouse.read(tables.INSTRUMENTS))
        if roster is None
        else roster
    )


def _has_rows(
    context: JobContext, table: Table, dates: Collection[date], name: str | None = None
) -> bool:
    return (
        context.warehouse.exists(table)
        and not context.warehouse.read_slices(table, dates, name=name).isEmpty()
    )


def _get_dates_with_rows(runs: Collection[JobRun], job: Job) -> set[date]:
    """Return the dates for which a run of ``job`` reported a non-zero row count."""
    return {
        day
        for run in runs
        if run.job == job
        for day in run.outcomes
        if day and run.row_count(day)
    }


def _read_preflight_runs(context: JobContext, dates: Collection[date]) -> DataFrame:
    runs = context.warehouse.read_slices(tables.LEDGER, dates)
    max_run_id = context.last_counted_sync
    return (
        runs
        if max_run_id is None
        else runs.filter(F.col("ingest_run_id") <= max_run_id)
    )


def _load_preflight_results(
    context: JobContext, dates: Collection[date], require_sync: bool = True
) -> dict[date, dict]:
    """Return each date's sync preflight result from the stored ledger, formatted as run metadata."""
    checks = run_sync_preflight(
        context.dates_frame(dates), _read_preflight_runs(context, dates), require_sync
    ).drop("ingest_run_id")
    return {
        row[0]: row.asDict()
        for row in checks.withColumnRenamed(
            "target_date", "preflight_target_date"
        ).collect()
    }


def _adjust_raw_bars(context: JobContext, raw_bars: DataFrame) -> DataFrame:
    events = context.warehouse.read(tables.EVENTS)
    version = context.settings.adjustment.factor_version
    if version != adjustment.AS_KNOWN_VERSION:
        return adjustment.build_adjusted_bars(raw_bars, events, through="turnover")
    factors = adjustment.compute_point_in_time_factors(raw_bars, events)
    return adjustment.adjust_with_stored_factors(
        raw_bars, adjustment.to_factor_rows(factors, version, context.clock())
    )


def _write_job_output(
    context: JobContext,
    run: JobRun,
    table: Table,
    df: DataFrame,
    dates: Collection[date],
    name: str | None = None,
) -> None:
    metrics = WriteMetrics(dates)
    run.written[table] = context.warehouse.replace(
        table, df, dates, name=name, tally=metrics
    )
    row_counts, _ = metrics.totals()
    run.outcomes = _outcomes_from_counts(dates, row_counts)
    run.artifacts = context.artifacts(
        table, {day: [day] if day in row_counts else [] for day in dates}, name
    )


def _outcomes_from_counts(
    dates: Collection[date], row_counts: Mapping[date, int]
) -> dict[date, JobOutcome]:
    """Map each date to its outcome, marking dates with no written rows as failed."""
    failure = JobOutcome(FAILED, 0, "no rows to build")
    return {
        day: JobOutcome(SUCCESS, row_counts[day]) if day in row_counts else failure
        for day in dates
    }
