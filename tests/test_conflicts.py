"""Tests that concurrent writes cause no lost updates or duplicates, and all succeed on the small shared tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pytest

from closebook.plans import staleness
from closebook.plans.context import JobContext
from closebook.session import run_concurrently
from closebook.sources.tables import RAW_PRICES, READINESS
from closebook.sources.warehouse import Warehouse, WriteConflict
from tests import builders as make
from tests.builders import bar, day, create_df, values


class ConcurrentWriteWarehouse(Warehouse):
    """Simulates a concurrent write by running the ``rival`` callback once between staging and publishing a change."""

    rival: Callable[[], object] | None = None

    def publish(self, *changes):
        concurrent_write, self.rival = self.rival, None
        if concurrent_write:
            concurrent_write()
        return super().publish(*changes)


def load(warehouse: Warehouse, offset: int, close: float) -> None:
    warehouse.replace(
        RAW_PRICES,
        create_df(warehouse.spark, RAW_PRICES, [bar(1, day(offset), close)]),
        [day(offset)],
    )


@pytest.fixture
def writers(spark, tmp_path):
    def create_writers(
        rows_by_table: dict, lazy: bool = False
    ) -> tuple[ConcurrentWriteWarehouse, Warehouse]:
        seed_dir = make.write_tables(tmp_path, rows_by_table)
        writer = ConcurrentWriteWarehouse(
            spark, str(tmp_path / "warehouse"), seed_dir, lazy=lazy
        )
        return writer, Warehouse(spark, writer.root)

    return create_writers


def test_concurrent_inserts_of_same_date_do_not_create_duplicates(writers):
    writer, other_writer = writers({})
    writer.rival = partial(load, other_writer, 0, 1)
    with pytest.raises(WriteConflict):
        load(writer, 0, 2)
    assert values(other_writer.read(RAW_PRICES), "close") == [1]


def test_concurrent_initial_writes_do_not_duplicate_seed_rows(writers):
    writer, other_writer = writers({RAW_PRICES: [bar(1, day(0), 1)]})
    writer.rival = partial(load, other_writer, 40, 2)
    with pytest.raises(WriteConflict):
        load(writer, 80, 3)
    assert values(other_writer.read(RAW_PRICES), "close") == [1, 2]


def test_seed_copy_does_not_restore_concurrently_deleted_rows(writers):
    writer, other_writer = writers({RAW_PRICES: [bar(1, day(0), 1)]}, lazy=True)
    writer.rival = partial(other_writer.clear, RAW_PRICES, [day(0)])
    with pytest.raises(WriteConflict):
        load(writer, 1, 2)
    assert other_writer.read(RAW_PRICES).isEmpty()


def test_writes_to_different_month_partitions_do_not_conflict(writers):
    writer, other_writer = writers(
        {RAW_PRICES: [bar(1, day(0), 1), bar(1, day(40), 2)]}, lazy=True
    )
    writer.rival = partial(load, other_writer, 1, 3)
    load(writer, 41, 4)
    assert values(other_writer.read(RAW_PRICES), "close") == [1, 2, 3, 4]


def test_withdraw_readiness_retries_on_latest_rows_after_conflict(writers):
    writer, other_writer = writers(
        {READINESS: [make.readiness_row(day(n), True) for n in range(3)]}
    )
    writer.rival = partial(
        staleness.withdraw_readiness, JobContext(other_writer), [day(0)]
    )
    staleness.withdraw_readiness(JobContext(writer), [day(1)])
    assert values(other_writer.read(READINESS), "trade_date", "research_ready") == [
        (day(n), n == 2) for n in range(3)
    ]


def test_concurrent_withhold_calls_all_succeed(spark, seeded):
    context = seeded({READINESS: [make.readiness_row(day(n), True) for n in range(5)]})
    writer_contexts = [
        JobContext(Warehouse(spark, context.warehouse.root)) for _ in range(4)
    ]
    run_concurrently(
        spark,
        *(
            partial(staleness.withhold, ctx, [day(n)])
            for n, ctx in enumerate(writer_contexts)
        ),
    )
    readiness = values(
        context.warehouse.read(READINESS), "trade_date", "research_ready"
    )
    assert readiness == [(day(n), n == 4) for n in range(5)]
    assert staleness.get_queued_dates(context, staleness.LOOKBACK) == [
        day(n) for n in range(4)
    ]


def test_error_without_write_conflict_is_not_retried(seeded):
    attempts = []

    def fail() -> None:
        attempts.append(1)
        raise OSError("disk")

    with pytest.raises(OSError, match="disk"):
        seeded().warehouse.retrying(READINESS, fail)
    assert len(attempts) == 1
