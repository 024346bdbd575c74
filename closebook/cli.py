"""Command-line interface with one subcommand per job. Exits with 1 if a step failed and 2 for invalid arguments."""

from __future__ import annotations

from argparse import SUPPRESS, ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from closebook.config import Settings
from closebook.functions.dates import parse_date_range, to_trade_date
from closebook.operators.preflight import run_sync_preflight
from closebook.plans import (
    catchup,
    daily,
    disclosures,
    imports,
    loads,
    losses,
    maintenance,
    panel,
    rebuild,
    repairs,
    staleness,
)
from closebook.plans.context import FAILED, JobContext
from closebook.queries.catalogue import catalogue
from closebook.session import build_session
from closebook.sources import layout, tables
from closebook.sources.feeds import FEEDS
from closebook.sources.warehouse import Warehouse
from closebook.streaming import bars, feeds, runner, runs
from closebook.streaming.runner import StreamJob

_FEEDS = {feed.api_name: feed for feed in FEEDS}
_STREAMS: dict[str, Callable[[JobContext], StreamJob]] = {
    "price-ingest": lambda context: feeds.price_ingest(),
    "action-factors": lambda context: feeds.action_factors(),
    "daily-checks": lambda context: bars.daily_checks_job(),
    "latest-features": lambda context: bars.latest_features_job(
        context.settings.features
    ),
    "weekly-totals": lambda context: bars.weekly_totals_job(),
    "run-monitor": lambda context: runs.run_monitor_job(),
}


def _ingest_response_files(context: JobContext, options: Namespace) -> DataFrame:
    """Ingest response files for one API and date."""
    return loads.land_payloads(
        context, _FEEDS[options.api], options.date, options.path
    ).drop("payload")


def _run_daily_pipeline(context: JobContext, options: Namespace) -> DataFrame:
    """Run the ten-step daily pipeline for one date."""
    return daily.run_date(context, options.date)


def _backfill_dates(context: JobContext, options: Namespace) -> DataFrame:
    """Backfill the given dates, or the dates in a range that are not research-ready."""
    return catchup.catch_up(
        context, options.start_date, options.end_date, dates=options.date
    )


def _sync_actions(context: JobContext, options: Namespace) -> DataFrame:
    """Sync corporate action disclosures for every day in a date range."""
    sync_fn = (
        disclosures.catch_up_and_restate
        if options.restate
        else disclosures.catch_up_actions
    )
    return sync_fn(context, options.start_date, options.end_date).orderBy("target_date")


def _fill_weekday_calendar(context: JobContext, options: Namespace) -> DataFrame:
    """Populate the trading calendar for a date range using the weekday rule."""
    calendar_df = loads.sync_weekday_calendar(
        context, options.start_date, options.end_date
    )
    return calendar_df.groupBy("merge_action").count()


def _rebuild_derived_tables(context: JobContext, _: Namespace) -> DataFrame:
    """Rebuild all derived tables from the stored bars."""
    return rebuild.rebuild_history(context).orderBy("trade_date")


def _list_stale_dates(context: JobContext, _: Namespace) -> DataFrame:
    """List the dates that are stale relative to their inputs, with the reasons."""
    return staleness.build_backlog_report(context)


def _restate_adjustments(context: JobContext, _: Namespace) -> DataFrame:
    """Recompute factors and adjusted prices from the stored events, and queue the dependent dates for a rerun."""
    return rebuild.restate(context).groupBy("trade_date").count().orderBy("trade_date")


def _rebuild_stale_data(context: JobContext, _: Namespace) -> DataFrame:
    """Rebuild all data invalidated by reloads, imports and syncs."""
    return context.dates_frame(rebuild.rerun_queued(context))


def _import_factors(context: JobContext, options: Namespace) -> DataFrame:
    """Import factors from Parquet files with instrument_id, trade_date and cumulative_factor."""
    factors_df = context.spark.read.parquet(options.path)
    return imports.import_factors(context, factors_df, options.version).orderBy(
        "trade_date"
    )


def _export_panel(context: JobContext, options: Namespace) -> DataFrame:
    """Export the research panel for the research-ready dates in a range, and list the excluded dates."""
    settings = context.settings
    date_range = (options.start_date, options.end_date)
    export_result = panel.export_panel(
        context, settings.universe.name, settings.features, *date_range
    )
    return export_result.withheld.orderBy("snapshot_date")


def _optimize_tables(context: JobContext, options: Namespace) -> DataFrame:
    """Rewrite the large tables as sorted files, with bucket counts based on table size."""
    stream_tables = feeds.LIVE_FACTORS, bars.recent_bars_table(
        context.settings.features
    )
    targets = (
        *maintenance.GROWING_TABLES,
        tables.EVENTS,
        *stream_tables,
        _STREAMS["latest-features"](context).result,
    )
    return maintenance.reorganize(context, targets, options.small_bucket)


def _list_missing_partitions(context: JobContext, options: Namespace) -> DataFrame:
    """List the partition directories that were deleted externally, and how to recover each."""
    report_fn = (
        losses.write_off_replaceable if options.write_off else losses.lost_folders
    )
    return report_fn(context).orderBy("table_name", "folder")


def _repair(context: JobContext, _: Namespace) -> DataFrame:
    """Ingest corrections for all loads with errors and rerun their dates."""
    return repairs.repair_failed_loads(context).orderBy("request_date", "api_name")


def _deduplicate_raw_bars(context: JobContext, _: Namespace) -> DataFrame:
    """Deduplicate raw bars by instrument and date."""
    return maintenance.compact_prices(context).selectExpr(
        "count(*) AS bars", "sum(versions - 1) AS superseded"
    )


def _quarantine_invalid_bars(context: JobContext, _: Namespace) -> DataFrame:
    """Quarantine invalid raw bars."""
    return maintenance.quarantine_prices(context).groupBy("reasons").count()


def _merge_run_log(context: JobContext, _: Namespace) -> DataFrame:
    """Merge the run log into the ledger."""
    return maintenance.book_run_log(context).groupBy("status").count()


def _compact_log_files(context: JobContext, options: Namespace) -> DataFrame:
    """Compact small ledger and run log files for a date range."""
    return maintenance.consolidate_log(
        context, options.start_date, options.end_date
    ).selectExpr("count(*) AS entries")


def _run_report(context: JobContext, options: Namespace) -> DataFrame:
    """Run a read-only query against the warehouse."""
    result_df = catalogue()[options.query](context.spark, context.warehouse.root)
    if options.output is None:
        return result_df
    result_df.write.parquet(options.output)
    return context.spark.read.schema(result_df.schema).parquet(options.output)


def _run_stream(context: JobContext, options: Namespace) -> DataFrame:
    """Run a streaming job on a landing directory of Parquet files."""
    job = _STREAMS[options.job](context)
    runner.run(
        context,
        job,
        options.landing,
        files_per_batch=options.files_per_batch,
        every=options.every,
    )
    return context.warehouse.read(job.result)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="closebook", description="End-of-day market data jobs on Spark."
    )
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")
    parser.add_argument(
        "--seed",
        help="read-only folder of <table>.parquet files that a new warehouse starts from",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="buckets that tables start with, instead of sizing them",
    )
    parser.add_argument(
        "--settings", type=Path, help="TOML file that overrides the default settings"
    )
    parser.add_argument(
        "--show", type=int, default=200, help="how many rows of the report to print"
    )
    parser.set_defaults(
        start_date=None, end_date=None, show_preflight=False, reports_steps=False
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, run: Callable[[JobContext, Namespace], DataFrame], **defaults: bool
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run, **defaults)
        return subparser

    def add_date_range_args(subparser: ArgumentParser, required: bool) -> None:
        for flag in ("--start-date", "--end-date"):
            subparser.add_argument(flag, type=to_trade_date, required=required)

    land_parser = add_command("land", _ingest_response_files)
    land_parser.add_argument("--api", choices=_FEEDS, required=True)
    land_parser.add_argument("--date", type=to_trade_date, required=True)
    land_parser.add_argument("path")

    run_date_parser = add_command("run-date", _run_daily_pipeline, reports_steps=True)
    run_date_parser.add_argument("--date", type=to_trade_date, required=True)

    catchup_parser = add_command("catchup", _backfill_dates, reports_steps=True)
    add_date_range_args(catchup_parser, required=False)
    catchup_parser.add_argument("--date", type=to_trade_date, action="append")
    for option in ("--include-ready", "--include-unsynced"):
        catchup_parser.add_argument(
            option, action=BooleanOptionalAction, default=SUPPRESS
        )
    for daily_parser in (run_date_parser, catchup_parser):
        daily_parser.add_argument(
            "--show-preflight",
            action="store_true",
            help="also print each date's sync status",
        )

    sync_parser = add_command(
        "sync-corporate-actions", _sync_actions, reports_steps=True
    )
    add_date_range_args(sync_parser, required=True)
    sync_parser.add_argument(
        "--restate",
        action="store_true",
        help="then rebuild whatever the new events made stale",
    )

    add_date_range_args(
        add_command("weekday-calendar", _fill_weekday_calendar), required=True
    )
    add_command("rebuild", _rebuild_derived_tables)
    add_command("stale-dates", _list_stale_dates)
    add_command("restate", _restate_adjustments)
    add_command("rerun", _rebuild_stale_data)
    add_command("repair", _repair, reports_steps=True)
    add_command("compact", _deduplicate_raw_bars)
    add_command("quarantine", _quarantine_invalid_bars)
    add_command("book-log", _merge_run_log)
    add_date_range_args(
        add_command("consolidate-log", _compact_log_files), required=True
    )
    add_date_range_args(add_command("export-panel", _export_panel), required=False)

    reorg_parser = add_command("reorganize", _optimize_tables)
    reorg_parser.add_argument(
        "--small-bucket",
        type=int,
        default=layout.SMALL_BUCKET_INSTRUMENTS,
        help="in instruments",
    )

    missing_parser = add_command("lost-folders", _list_missing_partitions)
    missing_parser.add_argument(
        "--write-off",
        action="store_true",
        help="hand the replaceable ones to catchup and rerun",
    )

    import_parser = add_command("import-factors", _import_factors, reports_steps=True)
    import_parser.add_argument("--version", required=True)
    import_parser.add_argument("path")

    report_parser = add_command("report", _run_report)
    report_parser.add_argument(
        "query", choices=catalogue(), metavar="query", help="one of: %(choices)s"
    )
    report_parser.add_argument(
        "--output", help="new folder to save the rows in, as Parquet"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("landing")
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    overrides = {
        name: getattr(options, name)
        for name in ("include_ready", "include_unsynced")
        if name in options
    }
    try:
        parse_date_range(options.start_date, options.end_date)
        settings = Settings.from_toml(
            options.settings.read_text(encoding="utf-8") if options.settings else ""
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))
    settings = settings.overriding({"catchup": overrides})

    context = JobContext(
        Warehouse(build_session(), options.warehouse, options.seed, options.buckets),
        settings,
    )
    report_df = options.run(context, options)
    report_df.show(options.show, truncate=False)
    if options.show_preflight:
        dates_df = report_df.selectExpr("target_date AS trade_date").distinct()
        checks_df = run_sync_preflight(
            dates_df,
            context.warehouse.read(tables.LEDGER),
            settings.adjustment.require_sync,
        )
        checks_df.orderBy("target_date").show(options.show, truncate=False)
    return int(
        options.reports_steps and not report_df.filter(f"status = '{FAILED}'").isEmpty()
    )
