"""Tests that writes are atomic: an error, crash or constraint violation leaves either the old or the new rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from closebook.operators.constraints import (
    CONSTRAINTS,
    ENFORCED_TABLES,
    ConstraintError,
)
from closebook.plans import builds, loads
from closebook.plans.context import JobContext
from closebook.queries.runs import Stopped
from closebook.sources import tables
from closebook.sources.feeds import INSTRUMENT_FEED
from closebook.sources.files import Files
from closebook.sources.tables import INSTRUMENTS, RAW_PRICES
from closebook.sources.warehouse import Warehouse
from tests import builders as make
from tests.builders import bar, day, create_df, values


class FailingRenameFileSystem(Files):
    """File system that fails selected renames. ``errors`` maps a 1-based call number to the exception to raise."""

    def __init__(self, spark, errors: dict[int, type[BaseException]]) -> None:
        super().__init__(spark)
        self._errors, self._moves = errors, 0

    def move(self, source: str, target: str) -> None:
        self._moves += 1
        if self._moves in self._errors:
            raise self._errors[self._moves]("the storage went away")
        super().move(source, target)


@pytest.mark.parametrize("lazy", [False, True])
@pytest.mark.parametrize(("error", "close"), [(OSError, 5000), (Stopped, 7)])
def test_interrupted_partition_swap_loses_no_rows(spark, tmp_path, lazy, error, close):
    seed_dir = make.write_tables(
        tmp_path, {RAW_PRICES: [bar(1, day(0)), bar(1, day(40))]}
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed_dir, lazy=lazy)
    warehouse.replace(
        RAW_PRICES, create_df(spark, RAW_PRICES, [bar(1, day(1))]), [day(1)]
    )
    failing_warehouse = Warehouse(
        spark, warehouse.root, files=FailingRenameFileSystem(spark, {2: error})
    )
    with pytest.raises(error):
        failing_warehouse.replace(
            RAW_PRICES, create_df(spark, RAW_PRICES, [bar(1, day(1), 7)]), [day(1)]
        )
    stored_rows = values(warehouse.read(RAW_PRICES), "trade_date", "close")
    assert stored_rows == [(day(0), 5000), (day(1), close), (day(40), 5000)]


@pytest.mark.parametrize(
    ("error", "ids", "status"), [(OSError, [5], "FAILED"), (Stopped, [5, 6], "RUNNING")]
)
def test_instrument_master_and_dependent_tables_commit_atomically(
    spark, seeded, error, ids, status
):
    pages = [
        make.payload(
            "instrument_master", day(n), [make.instrument_record(n, is_etf=True)]
        )
        for n in (5, 8)
    ]
    context = seeded({INSTRUMENTS: [make.instrument(5)], tables.SECURITY_FEED: pages})
    root = context.warehouse.root
    parsed_feed = loads.parse_feed(context, INSTRUMENT_FEED)
    loads.sync_instruments(context, parsed_feed.only([day(5)]))
    failing_context = JobContext(
        Warehouse(spark, root, files=FailingRenameFileSystem(spark, {4: error}))
    )
    with pytest.raises(error):
        loads.sync_instruments(failing_context, parsed_feed.only([day(8)]))
    read = Warehouse(spark, root).read
    for table in (tables.ETF_METADATA, tables.LISTING_HISTORY, INSTRUMENTS):
        assert values(read(table), "instrument_id") == ids
    expected_message = "the storage went away" if error is OSError else None
    assert values(read(tables.LEDGER, day(8)), "status", "error_message") == [
        (status, expected_message)
    ]


def test_warehouse_supports_hadoop_only_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./data", tmp_path.as_uri()
    )
    context = JobContext(Warehouse(spark, "viewfs://remote/data/warehouse", buckets=1))
    for close in (1, 2):
        context.warehouse.replace(
            RAW_PRICES, create_df(spark, RAW_PRICES, [bar(1, day(0), close)]), [day(0)]
        )
        builds.build_adjusted(context, [day(0)], from_events=True)
    assert values(
        context.warehouse.read(tables.ADJUSTED_PRICES, day(0)), "adj_close"
    ) == [2]
    assert values(context.warehouse.read(tables.LEDGER), "ingest_run_id", "status") == [
        (1, "SUCCESS"),
        (2, "SUCCESS"),
    ]


def test_read_raises_for_missing_partition_but_not_for_empty_one(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.overwrite(INSTRUMENTS, create_df(spark, INSTRUMENTS)).isEmpty()
    assert warehouse.read(INSTRUMENTS).isEmpty()
    Path(tmp_path, INSTRUMENTS.name, "scope=all").rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError, match="lost"):
        warehouse.read(INSTRUMENTS)


def test_publish_does_not_overwrite_concurrent_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.overwrite(
        INSTRUMENTS, create_df(spark, INSTRUMENTS, [make.instrument(1)])
    )
    staged_write = warehouse.prepare(
        INSTRUMENTS, create_df(spark, INSTRUMENTS, [make.instrument(2)])
    )
    warehouse.overwrite(
        INSTRUMENTS, create_df(spark, INSTRUMENTS, [make.instrument(3)])
    )
    with pytest.raises(RuntimeError, match="another writer"):
        warehouse.publish(staged_write)
    assert values(warehouse.read(INSTRUMENTS), "instrument_id") == [3]


@pytest.mark.parametrize("table", ENFORCED_TABLES, ids=lambda table: table.name)
def test_write_rejects_duplicate_key_and_null_required_column(spark, tmp_path, table):
    sample_values = {
        "string": "x",
        "date": day(0),
        "timestamp": make.NOW,
        "boolean": True,
    }
    valid_row = {
        name: sample_values.get(data_type, 1)
        for name, data_type in table.columns.items()
    }
    required_columns = [
        name for name in table.columns if name not in CONSTRAINTS[table].optional
    ]
    warehouse = Warehouse(spark, str(tmp_path), buckets=1)
    key = CONSTRAINTS[table].keys[0]
    original_files = warehouse.overwrite(
        table, create_df(spark, table, [valid_row])
    ).inputFiles()
    with pytest.raises(
        ConstraintError, match=rf"{table.name} breaks unique\({','.join(key)}\)"
    ):
        warehouse.upsert(table, create_df(spark, table, [valid_row, valid_row]), key)
    with pytest.raises(ConstraintError, match="breaks required"):
        warehouse.overwrite(
            table, create_df(spark, table, [{**valid_row, required_columns[-1]: None}])
        )
    with pytest.raises(ValueError, match="stored key"):
        warehouse.append(table, create_df(spark, table, [valid_row]))
    assert warehouse.read(table).inputFiles() == original_files


def test_seed_duplicates_do_not_block_merge_but_new_duplicates_are_rejected(
    spark, seeded
):
    duplicates = [make.instrument(1), make.instrument(2, symbol="000001")]
    page = make.payload("instrument_master", day(0), [make.instrument_record(3)])
    context = seeded({INSTRUMENTS: duplicates, tables.SECURITY_FEED: [page]})
    with pytest.raises(ConstraintError, match="symbol,market_code,asset_type"):
        context.warehouse.overwrite(
            INSTRUMENTS, create_df(spark, INSTRUMENTS, duplicates)
        )
    loads.sync_instruments(context, loads.parse_feed(context, INSTRUMENT_FEED))
    assert values(context.warehouse.read(INSTRUMENTS), "instrument_id") == [1, 2, 3]
