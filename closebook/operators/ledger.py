"""Merge the append-only run log into the run ledger, and build reports on both."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import utc_date
from closebook.operators.ordering import (
    compute_exact_medians,
    running_min,
    with_running,
)
from closebook.operators.relational import lookup_join

# A run that ended with a warning still completed its work.
SUCCESSFUL_STATUSES = ("SUCCESS", "WARNING")

# Schema of the JSON metadata that the daily jobs write with their results.
_METADATA_SCHEMA = (
    "run_mode string, attempt_no int, etf_count bigint, group_counts array<string>, unmapped_keys array<string>, "
    "coverage_ratio double, derived_event_count_total bigint, preflight_status string, preflight_ready boolean"
)


def _seconds_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start})) / 1e6"


def _last_result(*columns: str) -> Column:
    """Aggregate ``columns`` of a run's last non-``RUNNING`` log entry into a ``result`` struct, or null if none."""
    return F.expr(
        f"max_by(struct({', '.join(columns)}), IF(status <> 'RUNNING', log_id, NULL)) AS result"
    )


def merge_log_into_ledger(
    ledger: DataFrame, log: DataFrame, now: datetime
) -> DataFrame:
    """Merge the log into the ledger: insert new runs, and set or correct each run's outcome from its last result.

    ``PARTIAL`` is recorded as ``WARNING`` and any unknown status as ``FAILED``. The merge is idempotent.
    """
    identity_columns = ["job_name", "data_domain", "target_date", "attempt_no"]
    logged_runs = log.groupBy("ingest_run_id").agg(
        F.expr(
            f"min_by(struct({', '.join(identity_columns)}, logged_at AS started_at), log_id) AS opening"
        ),
        _last_result("status", "logged_at", "row_count", "message"),
    )
    outcome = """CASE WHEN result.status = 'SUCCESS' THEN 'SUCCESS'
                      WHEN result.status IN ('WARNING', 'PARTIAL') THEN 'WARNING'
                      WHEN result IS NOT NULL THEN 'FAILED' END AS outcome"""
    runs = ledger.selectExpr("*", "true AS stored").join(
        logged_runs.selectExpr("*", outcome), "ingest_run_id", "full"
    )
    return runs.withColumn(
        "created_at", F.coalesce("created_at", F.lit(now))
    ).selectExpr(
        "ingest_run_id",
        *(
            f"IF(stored, {name}, opening.{name}) AS {name}"
            for name in (*identity_columns, "started_at")
        ),
        "coalesce(outcome, status, 'RUNNING') AS status",
        "coalesce(result.logged_at, finished_at) AS finished_at",
        "IF(outcome IS NULL, row_count, IF(outcome = 'FAILED', NULL, coalesce(result.row_count, 0))) AS row_count",
        "IF(outcome IS NULL, error_message, IF(outcome = 'SUCCESS', NULL, result.message)) AS error_message",
        "created_at",
    )


def get_latest_runs(ledger: DataFrame) -> DataFrame:
    """Return the run with the highest id for each job and date.

    ``hides_success`` flags an unsuccessful run that supersedes a successful one.
    """
    run_columns = "ingest_run_id, status, attempt_no, started_at, finished_at, row_count, error_message"
    runs = (
        ledger.filter("target_date IS NOT NULL")
        .groupBy("job_name", "target_date")
        .agg(
            F.expr(f"max_by(struct({run_columns}), ingest_run_id) AS run"),
            F.expr("count(*) AS runs"),
            F.expr(f"bool_or(status IN {SUCCESSFUL_STATUSES}) AS any_good"),
        )
    )
    return runs.selectExpr(
        "job_name",
        "target_date",
        "run.*",
        "runs",
        f"any_good AND run.status NOT IN {SUCCESSFUL_STATUSES} AS hides_success",
    )


def summarize_batches(log: DataFrame) -> DataFrame:
    """Summarize the results of each batch (one command invocation) in run order, through the first failure."""
    runs = (
        log.withColumn("artifacts", F.expr("coalesce(array_size(artifacts), 0)"))
        .groupBy("batch_id", "ingest_run_id")
        .agg(
            _last_result("status", "job_name", "target_date", "row_count", "artifacts")
        )
        .selectExpr("batch_id", "ingest_run_id", "result.*")
    )
    first_failures = (
        runs.filter("status = 'FAILED'")
        .groupBy("batch_id")
        .agg(F.expr("min(struct(ingest_run_id, job_name, target_date)) AS failure"))
    )
    is_included = "status IS NOT NULL AND (failure IS NULL OR ingest_run_id <= failure.ingest_run_id) AS kept"
    totals = (
        lookup_join(runs, first_failures, ["batch_id"])
        .selectExpr(
            "*",
            is_included,
            "failure.job_name AS failed_job",
            "failure.target_date AS failed_date",
        )
        .groupBy("batch_id", "failed_job", "failed_date")
        .agg(
            F.expr("count_if(kept) AS results"),
            F.expr("count(status) - count_if(kept) AS ignored_results"),
            F.expr("sum(IF(kept, coalesce(row_count, 0), 0)) AS total_rows"),
            F.expr("sum(IF(kept, artifacts, 0)) AS artifact_count"),
            F.expr("count_if(kept AND status = 'WARNING') AS warnings"),
        )
    )
    return totals.selectExpr(
        "batch_id",
        """CASE WHEN failed_job IS NOT NULL THEN 'FAILED'
                WHEN warnings > 0 OR results = 0 THEN 'WARNING'
                ELSE 'SUCCESS' END AS status""",
        "results",
        "ignored_results",
        "total_rows",
        "artifact_count",
        "failed_job",
        "failed_date",
    )


def compute_reliability_metrics(ledger: DataFrame) -> DataFrame:
    """Compute failure counts, median duration and mean time to recovery for each job and UTC month.

    A failed run is recovered by the next successful run for the same job and date, found with a running minimum over
    the runs ordered from newest to oldest.
    """
    group_keys = ["job_name", "month_start"]
    runs = ledger.withColumns(
        {
            "month_start": F.trunc(utc_date("started_at"), "month"),
            "seconds": F.expr(_seconds_between("started_at", "finished_at")),
        }
    )
    counts = runs.groupBy(*group_keys).agg(
        F.expr("count(*) AS runs"),
        F.expr("count_if(status = 'FAILED') AS failed_runs"),
        F.expr("count_if(finished_at IS NULL) AS unfinished_runs"),
    )
    finished_runs = runs.filter(
        f"target_date IS NOT NULL AND (status = 'FAILED' OR status IN {SUCCESSFUL_STATUSES})"
    )
    successful_run = F.expr(
        "IF(status = 'FAILED', NULL, struct(ingest_run_id, started_at))"
    )
    recoveries = (
        with_running(
            finished_runs.selectExpr(
                *group_keys, "target_date", "ingest_run_id", "status", "started_at"
            ),
            ["job_name", "target_date"],
            [F.desc("ingest_run_id")],
            recovery=running_min(successful_run),
        )
        .filter("status = 'FAILED' AND recovery IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS recovered"),
            F.expr(
                f"avg({_seconds_between('started_at', 'recovery.started_at')}) AS mean_recovery_seconds"
            ),
        )
    )
    return (
        counts.join(
            compute_exact_medians(runs, group_keys, "seconds"), group_keys, "left"
        )
        .join(recoveries, group_keys, "left")
        .selectExpr(
            *counts.columns,
            "median AS median_seconds",
            "coalesce(recovered, 0) AS recovered_runs",
            "mean_recovery_seconds",
        )
    )


def parse_job_results(log: DataFrame) -> DataFrame:
    """Return the log's distinct result entries with their JSON metadata parsed into columns."""
    results = (
        log.filter("status <> 'RUNNING'")
        .distinct()
        .withColumn("details", F.from_json("metadata", _METADATA_SCHEMA))
    )
    return results.select(
        "target_date", "job_name", "status", "row_count", "details.*", "artifacts"
    )


def extract_run_facts(log: DataFrame) -> DataFrame:
    """Extract the start or result fields of each log entry as input for :func:`compute_run_states`."""
    result_columns = {
        "result_log_id": "log_id",
        "result_status": "status",
        "finished_at": "logged_at",
    }
    return log.selectExpr(
        "ingest_run_id",
        "job_name",
        "log_id AS first_log_id",
        "IF(status = 'RUNNING', logged_at, NULL) AS started_at",
        *(
            f"IF(status = 'RUNNING', NULL, {column}) AS {name}"
            for name, column in result_columns.items()
        ),
    )


def compute_run_states(facts: DataFrame) -> DataFrame:
    """Pair each run's start with its last result and classify it as ``open``, ``no_start`` or ``finished``.

    A state keeps the log ids it was derived from and is itself valid input, so states can be merged incrementally with
    later entries. Duplicates and input order do not affect the result.
    """
    runs = facts.groupBy("ingest_run_id").agg(
        F.expr("min(struct(first_log_id, job_name)) AS opening"),
        F.expr("min(started_at) AS started_at"),
        F.expr("max(struct(result_log_id, finished_at, result_status)) AS result"),
    )
    return runs.selectExpr(
        "ingest_run_id",
        "opening.*",
        "started_at",
        "result.*",
        "IF(result.result_log_id IS NULL, 'open', IF(started_at IS NULL, 'no_start', 'finished')) AS state",
        f"{_seconds_between('started_at', 'result.finished_at')} AS duration_seconds",
    )
