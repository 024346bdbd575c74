"""Tests for warehouse reads and writes, including failed and repeated writes."""

from __future__ import annotations

import re
from datetime import date
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from closebook.session import get_checkpoint_dir
from closebook.sources.files import Files
from closebook.sources.tables import EVENTS, RAW_PRICES, UNIVERSE, Table
from closebook.sources.warehouse import Warehouse, open_tables
from tests.builders import bar, day, create_df, values

NOTES = Table(
    "note",
    "series string, day date, text string",
    ("series", "year", "month"),
    "day",
    "series",
)
# The last two names map to the same partition directory once sanitized.
SERIES = ("a", "b/c", "b c")
CHANGE_STRATEGY = st.tuples(
    st.sampled_from(["replace", "replace", "clear", "append", "upsert", "rewrite"]),
    st.sampled_from(SERIES),
    st.sets(st.sampled_from([None, day(0), day(1), day(40)]), min_size=1),
)


@pytest.mark.parametrize("lazy", [False, True])
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(CHANGE_STRATEGY, min_size=3, max_size=7))
def test_write_sequence_matches_in_memory_model(spark, seeded, lazy, changes):
    model = [
        {"series": series, "day": row_date, "text": "seed"}
        for series in SERIES
        for row_date in (None, day(0), day(1))
    ]
    warehouse = seeded({NOTES: model}).warehouse
    warehouse = Warehouse.sandbox(spark, warehouse.seed) if lazy else warehouse
    for step, (action, series, days) in enumerate(changes):
        rows = [
            {"series": series, "day": row_date, "text": str(step)} for row_date in days
        ]
        unaffected_rows = [
            row for row in model if row["series"] != series or row["day"] not in days
        ]
        if action == "replace":
            warehouse.replace(NOTES, create_df(spark, NOTES, rows), days, name=series)
            model = unaffected_rows + rows
        elif action == "clear":
            warehouse.clear(NOTES, days, name=series)
            model = unaffected_rows
        elif action == "append":
            warehouse.append(NOTES, create_df(spark, NOTES, rows))
            model = model + rows
        elif action == "upsert":
            warehouse.upsert(NOTES, create_df(spark, NOTES, rows), ["series", "day"])
            model = unaffected_rows + rows
        else:
            warehouse.overwrite(NOTES, warehouse.read(NOTES))
    reopened = Warehouse(spark, warehouse.root, warehouse.seed)
    expected_df = create_df(spark, NOTES, model)
    assert values(reopened.read(NOTES), *NOTES.columns) == values(
        expected_df, *NOTES.columns
    )
    if not lazy:
        parquet_df = spark.read.parquet(f"{warehouse.root}/note")
        assert values(parquet_df, "true_series", "day", "text") == values(
            expected_df, *NOTES.columns
        )
    in_range_df = expected_df.filter(f"series = 'a' AND day >= '{day(1)}'")
    assert values(reopened.read(NOTES, day(1), name="a"), *NOTES.columns) == values(
        in_range_df, *NOTES.columns
    )


def test_replace_preserves_other_dates_in_month_partition(spark, seeded):
    warehouse = seeded().warehouse
    initial_rows = [bar(1, day(0)), bar(2, day(0), market_code="KONEX"), bar(1, day(1))]
    warehouse.replace(
        RAW_PRICES, create_df(spark, RAW_PRICES, initial_rows), [day(0), day(1)]
    )
    warehouse.append(RAW_PRICES, create_df(spark, RAW_PRICES, [bar(1, day(40), 9)]))
    april_files = warehouse.read_slices(RAW_PRICES, [day(40)]).inputFiles()
    warehouse.replace(
        RAW_PRICES, create_df(spark, RAW_PRICES, [bar(1, day(0), 7)]), [day(0)]
    )
    for df in (
        warehouse.read(RAW_PRICES),
        spark.read.parquet(f"{warehouse.root}/daily_price_raw"),
    ):
        assert values(df, "trade_date", "close") == [
            (day(0), 7),
            (day(1), 5000),
            (day(40), 9),
        ]
    assert warehouse.read_slices(RAW_PRICES, [day(40)]).inputFiles() == april_files


def test_sanitizes_partition_names_and_preserves_column_values(spark, seeded):
    warehouse = seeded().warehouse
    markets = [None, "", " KOSPI ", "../x", "코스피"]
    warehouse.overwrite(
        RAW_PRICES,
        create_df(
            spark, RAW_PRICES, [bar(1, day(0), market_code=code) for code in markets]
        ),
    )
    assert values(warehouse.read(RAW_PRICES), "market_code") == markets
    partition_names = {
        re.search("market_code=([^/]*)", path)[1]
        for path in warehouse.folders(RAW_PRICES, [day(0)])
    }
    assert partition_names == {"__HIVE_DEFAULT_PARTITION__", "KOSPI", "___x", "___"}


def test_replace_rejects_rows_outside_target_dates(spark, seeded):
    warehouse = seeded().warehouse
    warehouse.overwrite(RAW_PRICES, create_df(spark, RAW_PRICES, [bar(1, day(40))]))
    with pytest.raises(PySparkException, match="outside"):
        warehouse.replace(
            RAW_PRICES, create_df(spark, RAW_PRICES, [bar(2, day(41))]), [day(0)]
        )
    assert values(warehouse.read(RAW_PRICES), "instrument_id") == [1]


def test_partitions_by_market_and_month_and_prunes_on_read(spark, seeded):
    warehouse = seeded().warehouse
    rows = [bar(1, date(2025, 12, 30), market_code="007"), bar(1, day(0))]
    stored_df = warehouse.overwrite(RAW_PRICES, create_df(spark, RAW_PRICES, rows))
    assert {
        re.search("daily_price_raw/(.*)/", path)[1] for path in stored_df.inputFiles()
    } == {
        "market_code=007/year=2025/month=12",
        "market_code=KOSPI/year=2026/month=03",
    }
    assert values(stored_df, "market_code") == ["007", "KOSPI"]
    march_df = warehouse.read(RAW_PRICES, day(0), day(5))
    assert len(march_df.inputFiles()) == march_df.count() == 1


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k")
    skewed_df = session.range(0, 90_000, 1, 12).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 20)) AS series",
        "DATE '2025-01-02' AS day",
        "md5(string(id)) AS text",
    )
    Warehouse(session, str(tmp_path)).overwrite(NOTES, skewed_df)
    rows_per_file_df = (
        session.read.parquet(str(tmp_path / NOTES.name))
        .groupBy("_metadata.file_path")
        .count()
    )
    row_counts = values(rows_per_file_df, "count")
    assert sum(row_counts) == 90_000 and max(row_counts) <= 15_000


def test_snapshot_replaces_only_matching_name_and_date(spark, seeded):
    warehouse = seeded().warehouse
    for name, snapshot_date, instrument_id in [
        ("core", day(0), 1),
        ("core", day(1), 2),
        ("wide", day(0), 3),
        ("core", day(0), 4),
    ]:
        row = {
            "snapshot_date": snapshot_date,
            "instrument_id": instrument_id,
            "universe_name": name,
        }
        warehouse.replace(
            UNIVERSE, create_df(spark, UNIVERSE, [row]), [snapshot_date], name=name
        )
    assert values(warehouse.read(UNIVERSE), "instrument_id") == [2, 3, 4]
    (snapshot_file,) = warehouse.read_slices(
        UNIVERSE, [day(0)], name="core"
    ).inputFiles()
    assert f"/universe_name=core/snapshot_date={day(0)}/" in snapshot_file


def test_missing_table_or_empty_write_reads_as_empty(spark, seeded):
    warehouse = seeded().warehouse
    assert warehouse.read(EVENTS).dtypes == list(EVENTS.columns.items())
    assert warehouse.read_slices(RAW_PRICES, []).isEmpty()
    warehouse.replace(RAW_PRICES, create_df(spark, RAW_PRICES), [day(0)])
    assert warehouse.read(RAW_PRICES, day(0), day(0)).isEmpty()


def test_failed_write_is_not_visible_to_readers(spark, seeded):
    warehouse = seeded({RAW_PRICES: [bar(1, day(0))]}).warehouse
    stored_df = warehouse.overwrite(RAW_PRICES, warehouse.read(RAW_PRICES))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        warehouse.replace(
            RAW_PRICES,
            stored_df.withColumn("close", 1 / (stored_df.volume - 100)),
            [day(0)],
        )
    assert values(warehouse.read(RAW_PRICES), "close") == [5000]


def test_rejects_non_empty_directory_that_is_not_a_warehouse(spark, tmp_path):
    (tmp_path / "daily_price_raw").mkdir()
    with pytest.raises(ValueError, match="neither a warehouse nor empty"):
        Warehouse(spark, str(tmp_path))


def test_persists_seed_and_rejects_mismatched_seed(spark, seeded, tmp_path):
    root = seeded({RAW_PRICES: [bar(1, day(0))]}).warehouse.root
    assert Warehouse(spark, root).read(RAW_PRICES).count() == 1
    with pytest.raises(ValueError, match="created with"):
        Warehouse(spark, root, str(tmp_path))


def test_sandbox_reads_source_warehouse_without_modifying_it(spark, seeded):
    source = seeded({RAW_PRICES: [bar(1, day(0))]}).warehouse
    source.append(RAW_PRICES, create_df(spark, RAW_PRICES, [bar(2, day(1))]))
    sandbox = Warehouse.sandbox(spark, source.root)
    sandbox.replace(
        RAW_PRICES, create_df(spark, RAW_PRICES, [bar(3, day(0))]), [day(0)]
    )
    assert values(sandbox.read(RAW_PRICES), "instrument_id") == [2, 3]
    assert values(
        open_tables(spark, source.root).read(RAW_PRICES), "instrument_id"
    ) == [1, 2]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs, path = Files(spark), str(tmp_path / "1.json")
    fs.create_text(path, "첫째")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "첫째"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
