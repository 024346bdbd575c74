"""The shared job context, and run tracking in the ledger and the run log."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from closebook.config import Settings
from closebook.operators.preflight import SYNC_JOB_NAME
from closebook.plans.journal import RunJournal
from closebook.session import create_local_df
from closebook.sources.layout import date_partition_path
from closebook.sources.tables import Table
from closebook.sources.warehouse import Warehouse

SUCCESS = "SUCCESS"
WARNING = "WARNING"
FAILED = "FAILED"


class Job(NamedTuple):
    """A job's name and data domain, as recorded in the ledger."""

    name: str
    domain: str


SYNC_CALENDAR = Job("sync_market_calendar", "CALENDAR")
SYNC_INSTRUMENTS = Job("sync_instrument_master", "INSTRUMENT")
INGEST_PRICES = Job("ingest_daily_price_raw", "DAILY_PRICE")
INGEST_INDEX = Job("ingest_index_daily", "INDEX")
VALIDATE = Job("validate_daily_market_data", "DAILY_PRICE")
BUILD_FACTORS = Job("build_price_adjustment_factor", "ADJUSTED")
BUILD_ADJUSTED = Job("build_daily_price_adjusted", "ADJUSTED")
BUILD_UNIVERSE = Job("build_universe_snapshot", "UNIVERSE")
BUILD_FEATURES = Job("build_feature_snapshot", "FEATURE")
UPDATE_READINESS = Job("update_research_ready_status", "READINESS")
SYNC_ACTIONS = Job(SYNC_JOB_NAME, "CORPORATE_ACTION")
RESTATE = Job("restate_adjusted_prices", "ADJUSTED")
IMPORT_FACTORS = Job("import_adjustment_factors", "ADJUSTED")
EXPORT_PANEL = Job("export_research_panel", "FEATURE")


class JobOutcome(NamedTuple):
    """The result of a job for one date."""

    status: str
    row_count: int | None = None
    message: str | None = None


@dataclass
class JobRun:
    """One job invocation, with its outcome per date and the rows written to each table.

    Each date's ``artifacts`` (partition paths written) and ``details`` are recorded in the run log with its outcome.
    """

    job: Job
    outcomes: dict[date, JobOutcome] = field(default_factory=dict)
    written: dict[Table, DataFrame] = field(default_factory=dict)
    artifacts: dict[date, list[str]] = field(default_factory=dict)
    details: dict[date, dict] = field(default_factory=dict)

    @property
    def failed_dates(self) -> list[date]:
        return sorted(
            day for day, outcome in self.outcomes.items() if outcome.status == FAILED
        )

    def row_count(self, day: date) -> int:
        """Return the row count reported for a date, or 0 if the job did not run for it."""
        return self.outcomes[day].row_count if day in self.outcomes else 0


def worst_status(statuses: Collection[str]) -> str:
    """Return the most severe status, or ``WARNING`` if there are no statuses."""
    if FAILED in statuses:
        return FAILED
    return WARNING if WARNING in statuses or not statuses else SUCCESS


@dataclass
class JobContext:
    """The warehouse, settings and clock of a run.

    ``on_start`` is a progress callback, invoked with each job and its dates once they are recorded as running.
    In streaming runs, ``micro_batch`` identifies the current micro-batch and is stable across replays. If
    ``last_counted_sync`` is set, the sync check ignores later run ids, so dates can be evaluated as of an earlier time.
    ``fresh_state`` holds the state recorded by :func:`~closebook.plans.staleness.mark_prices_fresh` in this batch.
    """

    warehouse: Warehouse
    settings: Settings = field(default_factory=Settings)
    clock: Callable[[], datetime] = lambda: datetime.now(UTC)
    attempt_no: int = 1
    on_start: Callable[[Job, list[date]], None] | None = None
    micro_batch: str | None = None
    last_counted_sync: int | None = None
    fresh_state: frozenset[str] | None = field(default=None, init=False, repr=False)
    _journal: RunJournal | None = field(default=None, init=False, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def dates_frame(self, dates: Collection[date]) -> DataFrame:
        """Return the dates as a DataFrame with a single ``trade_date`` column."""
        return create_local_df(
            self.spark, ((day,) for day in dates), {"trade_date": "date"}
        )

    def overriding(self, **sections: Mapping[str, object]) -> JobContext:
        """Return a copy of this context with settings overridden. Its runs are logged in separate batches."""
        return replace(self, settings=self.settings.overriding(sections))

    def artifacts(
        self,
        table: Table,
        written_dates: Mapping[date, Collection[date]],
        name: str | None = None,
    ) -> dict[date, list[str]]:
        """Map each run date to the partition paths of the dates it wrote."""
        paths = self.warehouse.folders(
            table, set().union(*written_dates.values()), name=name
        )
        segments = {
            run_date: {f"/{date_partition_path(table, day)}/" for day in days}
            for run_date, days in written_dates.items()
        }
        return {
            run_date: [
                path
                for path in paths
                if any(segment in f"{path}/" for segment in segments[run_date])
            ]
            for run_date in segments
        }

    @contextmanager
    def batch(self, run_mode: str) -> Iterator[RunJournal]:
        """Group the block's runs into one run log batch, reusing the enclosing batch if there is one."""
        outer_journal = self._journal
        self._journal = outer_journal or RunJournal(self.warehouse, run_mode)
        try:
            yield self._journal
        finally:
            self._journal = outer_journal
            if outer_journal is None:
                self.fresh_state = None

    @contextmanager
    def booked(self, job: Job, dates: Collection[date | None]) -> Iterator[JobRun]:
        """Record a ``RUNNING`` run per date, then finish each with the outcome set inside the block.

        An exception marks the runs ``FAILED`` and is re-raised. If the process is killed, they stay ``RUNNING``.
        """
        run = JobRun(job)
        days = sorted(set(dates), key=lambda day: day or date.min)
        job_fields = {
            "job_name": job.name,
            "data_domain": job.domain,
            "attempt_no": self.attempt_no,
        }
        with self.batch("manual") as journal:
            started_rows = dict(
                zip(
                    days,
                    journal.start(
                        self.clock(),
                        [{**job_fields, "target_date": day} for day in days],
                    ),
                )
            )

            def build_final_row(day: date | None, outcome: JobOutcome) -> dict:
                result = dict(zip(("status", "row_count", "error_message"), outcome))
                return (
                    started_rows[day]
                    | result
                    | {
                        "artifacts": run.artifacts.get(day),
                        "details": run.details.get(day, {}),
                    }
                )

            try:
                if self.on_start:
                    self.on_start(job, days)
                yield run
            except Exception as error:
                journal.finish(
                    self.clock(),
                    [
                        build_final_row(day, JobOutcome(FAILED, None, str(error)))
                        for day in days
                    ],
                )
                raise
            journal.finish(
                self.clock(), [build_final_row(day, run.outcomes[day]) for day in days]
            )
