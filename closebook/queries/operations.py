"""Operational reports for the daily run: the run ledger, preflight checks and the backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.config import CatchupSpec
from closebook.operators import ledger, preflight, readiness
from closebook.plans import maintenance
from closebook.queries.inputs import read, sandbox
from closebook.sources.tables import CALENDAR, LEDGER, READINESS, RUN_LOG


def catchup_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Return the open dates that are not research-ready or have unsynced corporate actions, in execution order."""
    input_dfs = (
        read(spark, data_dir, table) for table in (CALENDAR, READINESS, LEDGER)
    )
    return readiness.catchup_dates(
        *input_dfs, start, end, CatchupSpec(include_unsynced=True)
    )


def sync_preflight(
    spark: SparkSession, data_dir: str, *, required: bool = True
) -> DataFrame:
    """Check whether corporate actions were synced for each calendar date."""
    return preflight.run_sync_preflight(
        read(spark, data_dir, CALENDAR), read(spark, data_dir, LEDGER), required
    )


def preflight_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preflight checks recorded in job result metadata, in report order."""
    return preflight.build_check_report(read(spark, data_dir, RUN_LOG))


def preflight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged preflight checks by outcome, per date and overall."""
    return preflight.count_check_outcomes(read(spark, data_dir, RUN_LOG))


def update_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the run log in the ledger and return the updated ledger."""
    return maintenance.book_run_log(sandbox(spark, data_dir)).drop("created_at")


def latest_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each job and date."""
    return ledger.get_latest_runs(read(spark, data_dir, LEDGER))


def batch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and totals of each command invocation, up to its first failure."""
    return ledger.summarize_batches(read(spark, data_dir, RUN_LOG))


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure, duration and recovery metrics per job and month."""
    return ledger.compute_reliability_metrics(read(spark, data_dir, LEDGER))
