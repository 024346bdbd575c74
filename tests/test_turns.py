"""Tests for concurrent warehouse access across processes: no lost updates and no reads of a partial swap."""

from __future__ import annotations

import subprocess
import sys
from collections.abc import Callable
from contextlib import ExitStack, suppress
from functools import partial
from pathlib import Path

import pytest

from closebook.plans import staleness
from closebook.queries.runs import Stopped
from closebook.sources.files import Files
from closebook.sources.tables import LEDGER, RAW_PRICES, READINESS
from closebook.sources.warehouse import Warehouse, WriteConflict
from tests import builders as make
from tests import rival
from tests.builders import day, values
from tests.test_conflicts import load
from tests.test_recovery import FailingRenameFileSystem

MOVES = [
    ("a/old", "_swaps/a0"),
    ("_swaps/a", "a/new"),
    ("b/old", "_swaps/b0"),
    ("_swaps/b", "b/new"),
]


class InterleavingFileSystem(Files):
    """File system that runs ``callback`` once, just before the first access to a path containing ``path_fragment``."""

    def __init__(
        self, spark, path_fragment: str, callback: Callable[[], object]
    ) -> None:
        super().__init__(spark)
        self._part = path_fragment
        self._waiting = [callback]

    def _locate(self, path: str):
        if self._waiting and self._part in path:
            self._waiting.pop()()
        return super()._locate(path)


@pytest.fixture
def root(tmp_path) -> str:
    for source, _ in MOVES:
        (tmp_path / source).parent.mkdir(exist_ok=True)
        (tmp_path / source).touch()
    return str(tmp_path)


def list_stored_names(root: str) -> list[str]:
    assert not list(Path(root).glob("_pending/*"))
    return [path.name for path in sorted(Path(root).glob("[ab]/*"))]


@pytest.mark.parametrize(("offset", "closes"), [(0, [1]), (40, [1, 2])])
def test_detects_conflicting_write_between_check_and_swap(
    spark, tmp_path, offset, closes
):
    fast_writer = Warehouse(spark, str(tmp_path))
    slow_writer = Warehouse(
        spark,
        fast_writer.root,
        files=InterleavingFileSystem(
            spark, "/_pending/1.", partial(load, fast_writer, 0, 1)
        ),
    )
    with pytest.raises(WriteConflict) if offset == 0 else suppress():
        load(slow_writer, offset, 2)
    assert values(fast_writer.read(RAW_PRICES), "close") == closes


def test_reader_does_not_see_partial_swap(spark, tmp_path):
    def crash_during_swap() -> None:
        with suppress(Stopped):
            load(
                Warehouse(
                    spark,
                    str(tmp_path),
                    files=FailingRenameFileSystem(spark, {2: Stopped}),
                ),
                0,
                2,
            )

    load(Warehouse(spark, str(tmp_path)), 0, 1)
    reader = Warehouse(
        spark,
        str(tmp_path),
        files=InterleavingFileSystem(spark, "market_code=", crash_during_swap),
    )
    assert values(reader.read(RAW_PRICES), "close") == [2]


def test_concurrent_warehouse_creation_succeeds(spark, tmp_path):
    create_warehouse = partial(Warehouse, spark, str(tmp_path), buckets=2)
    Warehouse(
        spark,
        str(tmp_path),
        buckets=2,
        files=InterleavingFileSystem(spark, "/*", create_warehouse),
    )


def test_concurrent_processes_preserve_all_runs_and_invalidated_dates(seeded):
    num_processes = 2
    dates = [
        day(offset) for offset in range(num_processes * rival.DATES_PER_WRITER + 1)
    ]
    context = seeded(
        {READINESS: [make.readiness_row(trade_date, True) for trade_date in dates]}
    )
    command = [sys.executable, "-m", rival.__name__, context.warehouse.root]
    start_process = partial(
        subprocess.Popen,
        cwd=Path(__file__).parents[1],
        stdin=subprocess.PIPE,
        stdout=subprocess.PIPE,
    )
    with ExitStack() as stack:
        processes = [
            stack.enter_context(start_process([*command, str(writer_id)]))
            for writer_id in range(num_processes)
        ]
        for process in processes:
            stack.callback(process.kill)
            assert process.stdout.readline() == b"ready\n"
        for process in processes:
            process.stdin.write(b"go\n")
            process.stdin.flush()
        assert [process.wait(300) for process in processes] == num_processes * [0]
    read = context.warehouse.read
    assert values(read(READINESS).filter("research_ready"), "trade_date") == dates[-1:]
    assert staleness.get_queued_dates(context, staleness.LOOKBACK) == dates[:-1]
    assert values(read(LEDGER), "target_date") == dates[:-1]
    assert values(read(LEDGER), "ingest_run_id") == list(range(1, len(dates)))
