"""A streaming job over the run log that tracks which runs are finished, in progress or missing a start entry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from closebook.operators.ledger import extract_run_facts, compute_run_states
from closebook.plans.context import JobContext
from closebook.session import materialize
from closebook.sources.tables import RUN_LOG, Table
from closebook.streaming.runner import StreamJob

# Run ids are sequential, so a batch of recent runs falls into very few id_block partitions.
_ID_BLOCK_EXPR = "ingest_run_id DIV 20000 AS id_block"
# Stored with each state to merge later entries: the log ids it was derived from, and its partition key.
INTERNAL_COLUMNS = ("first_log_id", "result_log_id", "id_block")

RUN_STATES = Table(
    "run_state",
    "ingest_run_id bigint, job_name string, state string, started_at timestamp, finished_at timestamp, "
    f"result_status string, duration_seconds double, {', '.join(f'{name} bigint' for name in INTERNAL_COLUMNS)}",
    folders=("id_block",),
)


def _upsert_run_states(context: JobContext, entries: DataFrame) -> None:
    batch_states_df = materialize(
        compute_run_states(extract_run_facts(entries)).selectExpr("*", _ID_BLOCK_EXPR)
    )
    id_blocks = [
        row.id_block for row in batch_states_df.select("id_block").distinct().collect()
    ]
    stored_df = context.warehouse.read(RUN_STATES, within={"id_block": id_blocks}).join(
        batch_states_df, "ingest_run_id", "left_semi"
    )
    merged_df = compute_run_states(batch_states_df.unionByName(stored_df)).selectExpr(
        "*", _ID_BLOCK_EXPR
    )
    context.warehouse.upsert(RUN_STATES, merged_df, ["ingest_run_id"])


def run_monitor_job() -> StreamJob:
    """Build the job that matches start and result entries in any order and with any delay, using only table state."""
    return StreamJob(
        "run_monitor", RUN_LOG, "logged_at", RUN_STATES, _upsert_run_states
    )
