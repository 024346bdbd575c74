"""Record the runs of one command invocation. Each run gets a ledger row, plus start and result entries in the run log.

Writes are append-only and ids come from the warehouse's single id allocator, so concurrent invocations are safe.
Finishing a run appends a second version of its ledger row, which supersedes the first on read.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from closebook.session import run_concurrently
from closebook.sources.tables import LEDGER, RUN_LOG
from closebook.sources.warehouse import Warehouse


class RunJournal:
    """Records the runs of one batch in the ledger and the run log."""

    def __init__(self, warehouse: Warehouse, run_mode: str) -> None:
        # Seed data, or another tool that appends to the log, may have used ids that the allocator never issued.
        (max_ledger_run_id,), (max_logged_run_id, max_log_id, max_batch_id) = (
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.highest(LEDGER, "ingest_run_id"),
                lambda: warehouse.highest(
                    RUN_LOG, "ingest_run_id", "log_id", "batch_id"
                ),
            )
        )
        max_ids = {
            "ingest_run_id": max(max_ledger_run_id, max_logged_run_id),
            "log_id": max_log_id,
            "batch_id": max_batch_id,
        }
        self._warehouse = warehouse
        self._run_mode = run_mode
        self._ids = warehouse.id_source(max_ids)
        self.batch_id = self._ids.take(batch_id=1)["batch_id"]

    def next_run_id(self) -> int:
        """Return an id greater than every existing run id and no greater than any future one."""
        return self._ids.take()["ingest_run_id"]

    def start(self, now: datetime, runs: Sequence[Mapping[str, object]]) -> list[dict]:
        """Record the runs (job, date and attempt) as ``RUNNING`` with increasing ids, and return their ledger rows."""
        first_ids = self._ids.take(ingest_run_id=len(runs), log_id=len(runs))
        initial_state = {"status": "RUNNING", "started_at": now, "created_at": now}
        started_rows = [
            {**run, **initial_state, "ingest_run_id": run_id}
            for run_id, run in enumerate(runs, first_ids["ingest_run_id"])
        ]
        self._book(now, started_rows, first_ids["log_id"])
        return started_rows

    def finish(self, now: datetime, runs: Sequence[Mapping[str, object]]) -> None:
        """Record the runs as finished. Each row must hold its outcome; ``artifacts`` and ``details`` go to the log."""
        self._book(
            now,
            [{**run, "finished_at": now} for run in runs],
            self._ids.take(log_id=len(runs))["log_id"],
        )

    def _book(self, now: datetime, runs: Sequence[dict], first_log_id: int) -> None:
        def build_log_entry(log_id: int, run: dict) -> dict:
            metadata = {
                "run_mode": self._run_mode,
                "attempt_no": run["attempt_no"],
                **run.get("details", {}),
            }
            log_fields = {
                "message": run.get("error_message"),
                "metadata": json.dumps(metadata, default=str),
            }
            return {
                **run,
                **log_fields,
                "log_id": log_id,
                "batch_id": self.batch_id,
                "logged_at": now,
            }

        if runs:
            self._warehouse.book(
                RUN_LOG,
                (
                    build_log_entry(*id_and_run)
                    for id_and_run in enumerate(runs, first_log_id)
                ),
            )
            self._warehouse.book(LEDGER, runs)
