"""Missing partition tests: an externally deleted partition never reads as empty, and jobs rebuild it where possible."""

from __future__ import annotations

from pathlib import Path
from uuid import uuid4

import pytest

from closebook import cli
from closebook.plans import catchup, loads, losses
from closebook.queries.runs import Stopped
from closebook.sources import layout, tables
from closebook.sources.feeds import ACTION_FEED
from closebook.sources.tables import EVENTS, INSTRUMENTS, RAW_PRICES, READINESS, Table
from closebook.sources.warehouse import MissingPartitionsError, Warehouse
from tests import builders as make
from tests.builders import bar, day, create_df, values
from tests.test_conflicts import load
from tests.test_recovery import FailingRenameFileSystem

FIRST_MONTH_PARTITION = layout.date_partition_path(RAW_PRICES, day(0))
DATES = [day(0), day(1)]


def remove_partitions(warehouse: Warehouse, table: Table, pattern: str) -> None:
    (partition_dir,) = Path(warehouse.root, table.name).glob(pattern)
    partition_dir.rename(Path(warehouse.root, f"_elsewhere-{uuid4().hex}"))


@pytest.fixture
def without_first_month(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.overwrite(
        RAW_PRICES,
        create_df(spark, RAW_PRICES, [bar(1, day(0), 1), bar(1, day(40), 2)]),
    )
    remove_partitions(warehouse, RAW_PRICES, f"market_code=*/{FIRST_MONTH_PARTITION}")
    return warehouse


def test_only_operations_on_missing_partition_fail(spark, without_first_month):
    warehouse = without_first_month
    for operation in (
        lambda: warehouse.read(RAW_PRICES),
        lambda: warehouse.read(RAW_PRICES, day(0)),
        lambda: warehouse.read(RAW_PRICES, None, day(40)),
        lambda: warehouse.read_slices(RAW_PRICES, [day(1)]),
        lambda: Warehouse.sandbox(spark, warehouse.root).read(RAW_PRICES),
        lambda: load(warehouse, 1, 3),
        lambda: warehouse.upsert(
            RAW_PRICES, create_df(spark, RAW_PRICES, [bar(1, day(1))]), ["trade_date"]
        ),
        lambda: warehouse.append(
            RAW_PRICES, create_df(spark, RAW_PRICES, [bar(1, day(1))])
        ),
    ):
        with pytest.raises(MissingPartitionsError, match=FIRST_MONTH_PARTITION):
            operation()
    load(warehouse, 41, 4)
    assert values(warehouse.read(RAW_PRICES, day(40)), "close") == [2, 4]


def test_full_overwrite_clears_missing_partitions(spark, without_first_month):
    without_first_month.overwrite(
        RAW_PRICES, create_df(spark, RAW_PRICES, [bar(1, day(80), 3)])
    )
    assert values(without_first_month.read(RAW_PRICES), "close") == [3]


def test_cli_clears_missing_partitions_only_with_write_off_flag(
    without_first_month, capsys
):
    command = ["--warehouse", without_first_month.root, "lost-folders"]
    assert cli.main(command) == 0 and FIRST_MONTH_PARTITION in capsys.readouterr().out
    assert without_first_month.lost_folders(RAW_PRICES)
    assert cli.main([*command, "--write-off"]) == 0
    assert values(without_first_month.read(RAW_PRICES), "close") == [2]


@pytest.mark.parametrize(("error", "closes"), [(OSError, [1]), (Stopped, [1, 2])])
def test_partition_is_tracked_only_if_interrupted_swap_was_completed(
    spark, tmp_path, error, closes
):
    warehouse = Warehouse(spark, str(tmp_path))
    load(warehouse, 0, 1)
    with pytest.raises(error):
        load(
            Warehouse(
                spark, warehouse.root, files=FailingRenameFileSystem(spark, {2: error})
            ),
            40,
            2,
        )
    assert values(warehouse.read(RAW_PRICES), "close") == closes
    warehouse.clear(RAW_PRICES, [day(0)])
    assert not warehouse.lost_folders(RAW_PRICES)
    remove_partitions(warehouse, RAW_PRICES, "market_code=*")
    assert len(warehouse.lost_folders(RAW_PRICES)) == len(closes)


def test_non_rebuildable_partitions_require_restore_and_ids_are_not_reused(
    spark, seeded
):
    split = {
        "symbol": "000001",
        "event_type": "SPLIT",
        "announce_date": day(99),
        "ratio": 2,
    }
    context = seeded(
        {tables.SECURITY_FEED: [make.payload("corporate_actions", day(99), [split])]}
    )
    warehouse = context.warehouse
    warehouse.overwrite(
        INSTRUMENTS, create_df(spark, INSTRUMENTS, [make.instrument(1)])
    )
    warehouse.overwrite(
        EVENTS, create_df(spark, EVENTS, [make.event(1, "SPLIT", day(0), 2)])
    )
    other_universe = [
        {"universe_name": "other", "snapshot_date": day(0), "instrument_id": 1}
    ]
    warehouse.overwrite(
        tables.UNIVERSE, create_df(spark, tables.UNIVERSE, other_universe)
    )
    remove_partitions(warehouse, EVENTS, "year=*")
    remove_partitions(warehouse, tables.UNIVERSE, "universe_name=*")
    assert values(losses.write_off_replaceable(context), "remedy") == 2 * [
        losses.RESTORE
    ]
    assert values(losses.lost_folders(context), "table_name") == [
        EVENTS.name,
        tables.UNIVERSE.name,
    ]
    with pytest.raises(MissingPartitionsError):
        loads.sync_actions(context, loads.parse_feed(context, ACTION_FEED))
