"""Preflight checks that a date's corporate actions were synced before its factors and readiness were computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.documents import (
    get_json_value,
    pushdown_barrier,
    with_parsed_json,
)
from closebook.functions.text import strip
from closebook.operators.ledger import SUCCESSFUL_STATUSES, get_latest_runs
from closebook.operators.ordering import with_row_number
from closebook.session import materialize

SYNC_JOB_NAME = "sync_corporate_action_events"
COUNTED_OUTCOMES = ("SUCCESS", "WARNING", "MISSING", "NOT_REQUIRED")


def get_latest_syncs(ledger: DataFrame) -> DataFrame:
    """Return the latest disclosure ``sync_status`` per ``trade_date``. A later failure supersedes a success."""
    syncs = get_latest_runs(ledger.filter(f"job_name = '{SYNC_JOB_NAME}'"))
    return syncs.selectExpr(
        "target_date AS trade_date", "ingest_run_id", "status AS sync_status"
    )


def run_sync_preflight(
    dates: DataFrame, ledger: DataFrame, required: bool = True
) -> DataFrame:
    """Return the preflight result for each date. A sync that found no events ends in a warning and counts as ready."""
    normalized_status = F.coalesce(
        F.nullif(F.upper(strip("sync_status")), F.lit("")), F.lit("MISSING")
    )
    is_ready = F.expr(f"coalesce(sync_status IN {SUCCESSFUL_STATUSES}, false)")
    return dates.join(get_latest_syncs(ledger), "trade_date", "left").select(
        F.expr("trade_date AS target_date"),
        F.lit(SYNC_JOB_NAME).alias("preflight_check_name"),
        (normalized_status if required else F.lit("NOT_REQUIRED")).alias(
            "preflight_status"
        ),
        (is_ready if required else F.lit(True)).alias("preflight_ready"),
        "ingest_run_id",
    )


def extract_logged_checks(log: DataFrame) -> DataFrame:
    """Extract the preflight checks from the metadata of result entries, with one row per entry."""
    status = F.coalesce(
        F.upper(get_json_value("string", "preflight_status")), F.lit("MISSING")
    )
    checks = with_parsed_json(
        log.filter("status <> 'RUNNING' AND metadata IS NOT NULL"), "metadata"
    ).select(
        "log_id",
        F.expr("coalesce(CAST(target_date AS STRING), '-') AS date_label"),
        "job_name",
        pushdown_barrier(
            strip(get_json_value("string", "preflight_check_name")).alias("check_name"),
            status.alias("preflight_status"),
            F.to_json(get_json_value("variant", "preflight_ready"))
            .eqNullSafe("true")
            .alias("ready"),
        ),
    )
    return checks.filter("check_name <> ''").distinct()


def build_check_report(log: DataFrame) -> DataFrame:
    """Build a report of the logged checks, with ``line_no`` ordered by date, job and check name."""
    order_by = ["date_label", "job_name", "check_name", "log_id"]
    numbered = with_row_number(
        materialize(extract_logged_checks(log)), [], order_by, "line_no"
    )
    return numbered.selectExpr(
        "log_id",
        "line_no",
        "date_label",
        "job_name",
        "check_name",
        "preflight_status",
        "ready",
    )


def count_check_outcomes(log: DataFrame) -> DataFrame:
    """Count the logged checks by outcome for each date, plus an ``ALL`` total row that is always present."""
    outcome_counts = (
        F.expr(f"count_if(preflight_status = '{name}') AS {name.lower()}")
        for name in COUNTED_OUTCOMES
    )
    by_date = (
        extract_logged_checks(log)
        .groupBy("date_label")
        .agg(F.expr("count(*) AS checks"), *outcome_counts)
    )
    overall = by_date.selectExpr(
        "'ALL'", *(f"coalesce(sum({name}), 0)" for name in by_date.columns[1:])
    )
    return by_date.union(overall)
