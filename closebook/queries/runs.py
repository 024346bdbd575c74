"""Queries that run each pipeline entry point end to end in a sandbox."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import ledger
from closebook.operators.adjustment import decode_factor_rows
from closebook.operators.instruments import INSTRUMENT_KEY
from closebook.plans import (
    builds,
    catchup,
    daily,
    disclosures,
    loads,
    panel,
    rebuild,
    repairs,
)
from closebook.plans.context import BUILD_FEATURES, Job, JobContext
from closebook.queries.inputs import sandbox
from closebook.session import create_local_df
from closebook.sources import tables
from closebook.sources.feeds import INSTRUMENT_FEED, PRICE_FEED
from closebook.sources.warehouse import Warehouse


class Stopped(BaseException):
    """Simulates a killed process by bypassing job error handling, so no failure is recorded."""


def eod_run_date(
    spark: SparkSession, data_dir: str, *, target_date: date | str = "2025-06-02"
) -> DataFrame:
    """Run the ten end-of-day steps for one date and report each step's status and row count."""
    report = daily.run_date(sandbox(spark, data_dir), target_date)
    return report.selectExpr(
        "step_no", "target_date", "job_name", "status", "row_count"
    )


def eod_catchup(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | str = "2025-05-26",
    end: date | str = "2025-06-30",
) -> DataFrame:
    """Backfill the trading days in a range that are not research-ready and report each step up to the first failure."""
    return catchup.catch_up(sandbox(spark, data_dir), start, end).drop("message")


def eod_catchup_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | str = "2025-05-26",
    end: date | str = "2025-06-30",
) -> DataFrame:
    """Simulate a crash before a catch-up's first feature build, restart it, and return the stored features."""

    def crash_before_feature_build(job: Job, _: list[date]) -> None:
        if job == BUILD_FEATURES:
            raise Stopped

    initial_context = sandbox(spark, data_dir)
    with suppress(Stopped):
        catchup.catch_up(
            replace(initial_context, on_start=crash_before_feature_build), start, end
        )
    retry_context = JobContext(
        Warehouse(spark, initial_context.warehouse.root, data_dir), attempt_no=2
    )
    catchup.catch_up(retry_context, start, end)
    return retry_context.warehouse.read(
        tables.feature_table(retry_context.settings.features)
    )


def eod_rebuild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all derived tables, gated on validation, and report row counts and readiness per date."""
    return rebuild.rebuild_history(sandbox(spark, data_dir))


def export_research_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Rebuild the history and export universe members with their prices and features for research-ready dates."""
    context = sandbox(spark, data_dir)
    rebuild.rebuild_history(context)
    return panel.export_panel(
        context, context.settings.universe.name, context.settings.features, start, end
    ).panel


def corporate_action_catchup(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | str = "2025-06-01",
    end: date | str = "2025-06-30",
) -> DataFrame:
    """Sync disclosures for each calendar day, stopping at the first failure, and report daily counts."""
    return disclosures.catch_up_actions(sandbox(spark, data_dir), start, end)


def record_job_results(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | str = "2025-05-26",
    end: date | str = "2025-06-30",
) -> DataFrame:
    """Run a catch-up and return each step's result from the run log."""
    context = sandbox(spark, data_dir)
    with context.batch("catchup") as journal:
        catchup.catch_up(context, start, end)
    return ledger.parse_job_results(
        context.warehouse.read(tables.RUN_LOG).filter(
            F.col("batch_id") == journal.batch_id
        )
    )


def repair_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest corrections for each load with errors, rerun its date, and report any remaining issues."""
    return repairs.repair_failed_loads(sandbox(spark, data_dir))


def disclosures_to_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | str = "2025-06-01",
    end: date | str = "2025-06-30",
) -> DataFrame:
    """Sync instruments and a date range of disclosures, ingest prices, and return all factors with preflight status."""
    context = sandbox(spark, data_dir)
    with context.batch("manual"):
        loads.sync_instruments(context, loads.parse_feed(context, INSTRUMENT_FEED))
        disclosures.catch_up_actions(context, start, end)
        loads.ingest_prices(context, loads.parse_feed(context, PRICE_FEED))
        factor_run = builds.build_factors(context, builds.get_traded_dates(context))
    status_rows = (
        (day, outcome.status, factor_run.details[day]["preflight_status"])
        for day, outcome in factor_run.outcomes.items()
    )
    statuses = create_local_df(
        spark,
        status_rows,
        {"trade_date": "date", "run_status": "string", "preflight_status": "string"},
    )
    factors = decode_factor_rows(
        context.warehouse.read(
            tables.FACTORS, name=context.settings.adjustment.factor_version
        )
    )
    return (
        factors.join(context.warehouse.read(tables.INSTRUMENTS), "instrument_id")
        .join(F.broadcast(statuses), "trade_date")
        .select(
            *INSTRUMENT_KEY,
            "trade_date",
            "cumulative_factor",
            "derived_from_event_count",
            *statuses.columns[1:],
        )
    )
