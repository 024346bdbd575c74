"""Storage layout tests: with default settings on a large dataset, small reads and writes touch little data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from closebook.plans import builds, loads
from closebook.plans.context import JobContext
from closebook.sources import layout, measures, tables
from closebook.sources.tables import (
    ADJUSTED_PRICES,
    EVENTS,
    FACTORS,
    RAW_PRICES,
    UNIVERSE,
    Table,
)
from closebook.sources.warehouse import Warehouse
from closebook.streaming import bars
from tests import builders as make
from tests.builders import bar, day, create_df, values
from tests.plans import explain_plan

INSTRUMENTS = 16_000
DATES = [day(n) for n in range(10)]


def replicate_for_instruments(
    table: Table, rows: list[dict], *id_columns: str
) -> pa.Table:
    copies = make.to_arrow_table(table, rows).take(
        np.tile(np.arange(len(rows)), INSTRUMENTS)
    )
    for name in id_columns:
        copies = copies.set_column(
            copies.column_names.index(name),
            name,
            [np.arange(INSTRUMENTS).repeat(len(rows))],
        )
    return copies


def list_table_files(warehouse: Warehouse, table: Table) -> set[str]:
    return {path.removeprefix("file://") for path in warehouse.read(table).inputFiles()}


def count_rows_in_files(files: set[str]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> JobContext:
    seed = tmp_path_factory.mktemp("large")
    generated = {
        RAW_PRICES: replicate_for_instruments(
            RAW_PRICES, [bar(0, dt) for dt in DATES], "instrument_id"
        ),
        tables.INSTRUMENTS: replicate_for_instruments(
            tables.INSTRUMENTS, [make.instrument(0)], "instrument_id"
        ),
        EVENTS: replicate_for_instruments(
            EVENTS, [make.event(0, "SPLIT", day(-9), 3)], "instrument_id", "event_id"
        ),
    }
    for table, rows in generated.items():
        pq.write_table(rows, table.path_in(str(seed)))
    late_split = {
        "symbol": "000000",
        "event_type": "SPLIT",
        "effective_date": day(0),
        "ratio": 2,
    }
    make.write_tables(
        seed,
        {
            tables.SECURITY_FEED: [
                make.payload("corporate_actions", day(20), [late_split])
            ]
        },
    )
    context = JobContext(
        Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), str(seed))
    )
    for table in (RAW_PRICES, EVENTS):
        context.warehouse.overwrite(table, context.warehouse.read(table))
    run = builds.build_factors(context, DATES)
    assert {
        (run.row_count(dt), run.details[dt]["derived_event_count_total"])
        for dt in DATES
    } == {2 * (16_000,)}
    builds.build_adjusted(context, DATES)
    return context


def test_bucket_count_scales_with_size():
    assert [
        layout.choose_bucket_count(size)
        for size in (0, 1024, 1025, 10**4, 10**6, 10**9)
    ] == [1, 1, 2, 16, 64, 8192]


def test_single_date_read_scans_few_extra_rows(large):
    assert (
        INSTRUMENTS
        <= count_scanned_rows(
            large.warehouse.read_slices(RAW_PRICES, [day(4)]).select("close")
        )
        < 21_000
    )


@pytest.mark.parametrize(
    "table", [RAW_PRICES, FACTORS, ADJUSTED_PRICES], ids=lambda table: table.name
)
def test_files_are_sorted_by_date_and_instrument(large, table):
    for file in list_table_files(large.warehouse, table):
        keys = pq.ParquetFile(file).read(["trade_date", "instrument_id"])
        assert keys == keys.sort_by(
            [("trade_date", "ascending"), ("instrument_id", "ascending")]
        )


def test_one_streamed_bar_rewrites_one_bucket(spark, large):
    job = bars.latest_features_job()
    job.apply_batch(large, large.warehouse.read_slices(RAW_PRICES, DATES[:1]))
    files_before = list_table_files(large.warehouse, job.result)
    job.apply_batch(large, create_df(spark, RAW_PRICES, [bar(7, day(1))]))
    assert (
        0
        < count_rows_in_files(
            list_table_files(large.warehouse, job.result) - files_before
        )
        < INSTRUMENTS / 14
    )


def test_max_id_uses_parquet_footer_statistics_when_available(spark, large, tmp_path):
    path_and_schema = (
        f"{large.warehouse.root}/{RAW_PRICES.name}",
        layout.data_file_schema(RAW_PRICES),
    )
    plan = explain_plan(
        measures.read_all_files(
            measures.footer_session(spark), *path_and_schema
        ).selectExpr("max(volume)")
    )
    assert "ReadSchema: struct<max(volume):bigint>" in plan
    assert large.warehouse.highest(RAW_PRICES, "volume", "instrument_id") == [
        100,
        INSTRUMENTS - 1,
    ]
    pq.write_table(
        pa.table({"id": [3, 9, 4]}), tmp_path / "bare.parquet", write_statistics=False
    )
    assert measures.get_max_values_from_footers(
        spark, str(tmp_path), "id bigint", ["id"]
    ) == [9]


def test_write_metrics_count_and_sum_many_dates_exactly(spark):
    df = spark.range(0, 30_000, 1, 7).selectExpr(
        f"DATE '{day(0)}' + int(sqrt(id)) AS day", "int(id * 70001) AS size"
    )
    expected = values(
        df.groupBy("day").agg({"*": "count", "size": "sum"}),
        "day",
        "`count(1)`",
        "`sum(size)`",
    )
    metrics = measures.WriteMetrics([dt for dt, _, _ in expected], summed="size")
    metrics.watch(df, "day").write.format("noop").mode("append").save()
    counts, sums = metrics.totals()
    assert sorted((dt, counts[dt], sums[dt]) for dt in counts) == expected


def test_new_date_is_appended_and_reloaded_date_rewrites_only_its_file(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    file_sets = []
    for dt in (day(0), day(1), day(1)):
        warehouse.replace(RAW_PRICES, create_df(spark, RAW_PRICES, [bar(1, dt)]), [dt])
        file_sets.append(list_table_files(warehouse, RAW_PRICES))
    assert [len(files) for files in file_sets] == [1, 2, 2] and file_sets[
        1
    ] & file_sets[2] == file_sets[0]


@pytest.mark.parametrize("table", [RAW_PRICES, UNIVERSE], ids=lambda table: table.name)
def test_open_ended_date_range_prunes_partitions(spark, tmp_path, table):
    warehouse = Warehouse(spark, str(tmp_path))
    dates = [date(2024, 12, 31), day(-2), day(0), day(400)]
    rows = [
        {**bar(1, day(0)), table.sliced_by: dt, "universe_name": "core"}
        for dt in (None, *dates)
    ]
    warehouse.overwrite(table, create_df(spark, table, rows))
    for date_range, expected in [
        ((day(0), None), dates[2:]),
        ((None, day(-2)), dates[:2]),
        ((day(999), None), []),
    ]:
        df = warehouse.read(table, *date_range)
        assert (values(df, table.sliced_by), len(df.inputFiles())) == (
            expected,
            len(expected),
        )
