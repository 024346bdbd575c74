"""Catch up on a backlog of dates, with the same result as running them sequentially.

Instead of looping over dates, :mod:`~closebook.plans.batching` splits them into as few *batches* as possible, and each
step runs once per batch. A typical backlog is a single batch, regardless of its length.

The dates, their batches and the instrument master's history are persisted before the first step runs. An interrupted
catch-up resumes from that plan, because the tables used for planning have changed since.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from closebook.functions.dates import parse_date_range, days_between, to_trade_date
from closebook.operators import readiness
from closebook.operators.ledger import get_latest_runs
from closebook.plans import batching, staleness
from closebook.plans.context import FAILED, UPDATE_READINESS, JobContext, JobOutcome
from closebook.plans.daily import (
    DAILY_JOBS,
    DailyFeeds,
    PrecomputedInputs,
    StepOutcomes,
    run_steps,
    build_step_report,
)
from closebook.session import create_local_df, materialize
from closebook.sources import tables
from closebook.sources.tables import Table

DEFAULT_WINDOW_DAYS = 30

PLAN_TABLE = Table(
    "catchup_plan",
    "request string, first_run_id bigint, batch_no int, target_date date",
    sliced_by="target_date",
    is_small=True,
)
PLAN_INSTRUMENTS_TABLE = Table(
    "catchup_instrument_history",
    "instrument_id bigint, symbol string, market_code string, asset_type string, name_kr string, "
    "listing_status string, is_tradable boolean, valid_from date, valid_to date",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _CatchUpPlan:
    batches: list[list[date]]
    first_run_id: int

    @property
    def dates(self) -> list[date]:
        return [day for batch in self.batches for day in batch]


def catch_up(
    context: JobContext,
    start: date | str | None = None,
    end: date | str | None = None,
    *,
    dates: Iterable[date | str] | None = None,
) -> DataFrame:
    """Run the given ``dates``, or the pending dates in a range, in ascending order until a step fails.

    When called again with the same arguments after an interruption, only the unfinished steps are run.
    """
    explicit_dates = (
        None if dates is None else sorted({to_trade_date(day) for day in dates})
    )
    request_key = repr(
        (*parse_date_range(start, end), explicit_dates, context.settings.catchup)
    )
    outcomes: StepOutcomes = {}
    with context.batch("catchup") as journal:
        plan = _load_unfinished_plan(context, request_key)
        if plan:
            feeds, finished_steps, precomputed = (
                DailyFeeds(context, plan.dates),
                _load_finished_steps(context, plan),
                None,
            )
        else:
            pending_dates = (
                select_dates_to_run(context, start, end)
                if explicit_dates is None
                else explicit_dates
            )
            if not pending_dates:
                return build_step_report(context.spark, outcomes)
            feeds, finished_steps = DailyFeeds(context, pending_dates), {}
            plan, precomputed = _store_plan(
                context, request_key, feeds, pending_dates, journal.next_run_id()
            )

        staleness.withdraw_readiness(
            context,
            [
                day
                for day in plan.dates
                if (day, UPDATE_READINESS) not in finished_steps
            ],
        )
        for batch in plan.batches:
            outcomes |= run_steps(
                context,
                feeds,
                batch,
                context.warehouse.read(PLAN_INSTRUMENTS_TABLE),
                finished_steps,
                precomputed,
            )
            if any(outcome.status == FAILED for outcome in outcomes.values()):
                break
    context.warehouse.clear(PLAN_TABLE, plan.dates)
    return build_step_report(context.spark, outcomes)


def select_dates_to_run(
    context: JobContext, start: date | str | None = None, end: date | str | None = None
) -> list[date]:
    """Return the open dates in a range selected by the catch-up policy, or all weekdays if the calendar is unreadable.

    ``end`` defaults to today and ``start`` to 30 days before ``end``.
    """
    end_date = to_trade_date(end or context.clock())
    start_date, end_date = parse_date_range(
        start or end_date - timedelta(days=DEFAULT_WINDOW_DAYS), end_date
    )
    read = context.warehouse.read
    fallback_reason = "there is none"
    if context.warehouse.exists(tables.CALENDAR):
        try:
            calendar = materialize(read(tables.CALENDAR))
        except (PySparkException, Py4JJavaError) as error:
            fallback_reason = str(error)
        else:
            state_dfs = read(tables.READINESS, start_date, end_date), read(
                tables.LEDGER, start_date, end_date
            )
            pending_dates = readiness.catchup_dates(
                calendar, *state_dfs, start_date, end_date, context.settings.catchup
            )
            return sorted(
                row.trade_date
                for row in pending_dates.selectExpr("trade_date").collect()
            )
    log.warning(
        "Catching up on all weekdays, as the calendar cannot be read: %s",
        fallback_reason,
    )
    return days_between(start_date, end_date, weekdays_only=True)


def _store_plan(
    context: JobContext,
    request_key: str,
    feeds: DailyFeeds,
    dates: Sequence[date],
    run_id: int,
) -> tuple[_CatchUpPlan, PrecomputedInputs]:
    warehouse = context.warehouse
    master_history = warehouse.overwrite(
        PLAN_INSTRUMENTS_TABLE, batching.project_master_history(context, feeds, dates)
    )
    batches, precomputed = batching.plan_batches(context, feeds, dates, master_history)
    plan = _CatchUpPlan(batches, run_id)
    rows = (
        (request_key, plan.first_run_id, batch_no, day)
        for batch_no, batch in enumerate(plan.batches, 1)
        for day in batch
    )
    warehouse.overwrite(
        PLAN_TABLE, create_local_df(context.spark, rows, PLAN_TABLE.columns)
    )
    return plan, precomputed


def _load_unfinished_plan(context: JobContext, request_key: str) -> _CatchUpPlan | None:
    """Return the stored plan if it matches ``request_key``. A plan left by a different request is discarded."""
    rows = sorted(context.warehouse.read(PLAN_TABLE).collect())
    if not rows or rows[0].request != request_key:
        context.warehouse.clear(PLAN_TABLE, [row.target_date for row in rows])
        return None
    batches = [
        [row.target_date for row in batch]
        for _, batch in groupby(rows, key=lambda row: row.batch_no)
    ]
    return _CatchUpPlan(batches, rows[0].first_run_id)


def _load_finished_steps(context: JobContext, plan: _CatchUpPlan) -> StepOutcomes:
    """Return the outcomes of the plan's finished steps. Steps still running or that raised have a null row count."""
    jobs_by_name = {job.name: job for job in DAILY_JOBS}
    plan_runs = context.warehouse.read_slices(tables.LEDGER, plan.dates).filter(
        f"ingest_run_id >= {plan.first_run_id} AND job_name IN {tuple(jobs_by_name)}"
    )
    return {
        (run.target_date, jobs_by_name[run.job_name]): JobOutcome(
            run.status, run.row_count, run.error_message
        )
        for run in get_latest_runs(plan_runs).filter("row_count IS NOT NULL").collect()
    }
