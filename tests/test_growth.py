"""Scalability tests: data that grows with the bar count avoids the driver, single tasks and unnecessary shuffles."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from closebook.config import FeatureSpec
from closebook.operators import bars, changes, features, validation
from closebook.plans import builds, panel, staleness
from closebook.queries import research
from closebook.sources import tables
from closebook.streaming import bars as bar_streams
from tests.builders import (
    bar,
    day,
    event,
    create_df,
    instrument,
    readiness_row,
    values,
    write_tables,
)
from tests.plans import explain_plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write in a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def extract_join_keys(plans: list[str], join_operator: str) -> list[str]:
    return re.findall(rf"\) {join_operator}.*\nLeft keys \[\d+]: (.*)", "".join(plans))


@pytest.fixture
def long_market(spark, tmp_path, monkeypatch) -> str:
    """Write bars and size tasks to give three per core. Instrument n starts with n % 7 equal closes."""
    rows = [
        bar(n, day(offset), 100 if offset < n % 7 else 200 + offset)
        for n in range(700)
        for offset in range(6)
    ]
    data_dir = write_tables(tmp_path, {tables.RAW_PRICES: rows, tables.EVENTS: []})
    task_bytes = Path(tables.RAW_PRICES.path_in(data_dir)).stat().st_size // (
        3 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr("closebook.operators.rolling.TASK_INPUT_BYTES", task_bytes)
    return data_dir


@pytest.fixture
def compared_rows(monkeypatch) -> list[int]:
    """Capture the row count of each input to a snapshot comparison."""
    counts = []
    original_compare = changes._side_by_side

    def compare_spy(**sides):
        counts.extend(df.count() for df in sides.values())
        return original_compare(**sides)

    monkeypatch.setattr(changes, "_side_by_side", compare_spy)
    return counts


def make_snapshots(spark, overrides: dict) -> changes.Snapshots:
    """Build snapshots of 20 instruments on three dates, applying overrides keyed by (instrument, date)."""
    defaults = {"included_flag": True, "ret_5d": 0.5}
    keys = [(n, day(offset)) for n in range(20) for offset in range(3)]
    rows = [
        {
            "instrument_id": n,
            "snapshot_date": dt,
            **defaults,
            **overrides.get((n, dt), {}),
        }
        for n, dt in keys
    ]
    snapshot_tables = tables.UNIVERSE, tables.feature_table(FeatureSpec())
    return changes.Snapshots(
        *(create_df(spark, table, rows) for table in snapshot_tables)
    )


def partitions_per_core(df: DataFrame) -> float:
    return df.rdd.getNumPartitions() / df.sparkSession.sparkContext.defaultParallelism


def test_check_stream_does_not_broadcast_keys_based_on_file_size(
    spark, seeded, written_plans, monkeypatch
):
    monkeypatch.setattr("closebook.operators.relational.MAX_BROADCAST_KEYS", 10)
    context = seeded()
    job = bar_streams.daily_checks_job()
    for first_id in (0, 15):
        context.micro_batch = f"from-{first_id}"
        job.apply_batch(
            context,
            create_df(
                spark, tables.RAW_PRICES, [bar(first_id + n, day(0)) for n in range(20)]
            ),
        )
    assert values(context.warehouse.read(job.result), "price_rows", "surplus_rows") == [
        (40, 5)
    ]
    assert extract_join_keys(written_plans, "SortMergeJoin") and not extract_join_keys(
        written_plans, "BroadcastHashJoin"
    )


def test_total_return_parallelism_scales_with_input_size(spark, long_market):
    series = research.total_return_series(spark, long_market)
    assert values(series.filter("instrument_id = 5"), "return_index") == pytest.approx(
        [*5 * [100], 205]
    )
    assert partitions_per_core(series) >= 3


def test_keys_are_exploded_after_final_shuffle_without_loss(spark):
    dates = [None, date(1969, 12, 31), *map(day, range(130))]
    rows = [{**bar(n, day(0)), "trade_date": dt} for n in (None, 1, 1) for dt in dates]
    keys = bars.get_traded_keys(create_df(spark, tables.RAW_PRICES, rows))
    assert values(keys, *bars.BAR_KEY) == [(n, dt) for n in (None, 1) for dt in dates]
    assert explain_plan(keys).index("Generate") < explain_plan(keys).index("Exchange")


def test_outdated_dates_with_prices_are_found_without_reading_snapshots(
    spark, seeded, monkeypatch
):
    dates = [day(0), day(1), day(2)]
    tables_read = set()
    context = seeded(
        {
            tables.RAW_PRICES: [bar(1, dt) for dt in dates],
            tables.INSTRUMENTS: [instrument(1)],
        }
    )
    warehouse = context.warehouse
    read = context.warehouse.read_scope
    adjusted = builds.build_adjusted(context, dates, from_events=True).written[
        tables.ADJUSTED_PRICES
    ]
    builds.build_universe(context, dates, adjusted)
    warehouse.overwrite(
        tables.EVENTS, create_df(spark, tables.EVENTS, [event(1, "SPLIT", day(1), 2)])
    )
    monkeypatch.setattr(
        warehouse,
        "read_scope",
        lambda scope, *args: tables_read.add(scope.table) or read(scope, *args),
    )
    stale = staleness.find_stale_rows(context)
    assert (
        staleness.find_outdated_dates(context, stale) == dates[1:]
        and tables.UNIVERSE not in tables_read
    )
    warehouse.clear(tables.ADJUSTED_PRICES, [day(2)])
    assert (
        staleness.find_outdated_dates(context, stale) == dates[1:]
        and tables.UNIVERSE in tables_read
    )


def test_snapshot_diff_compares_only_changed_instruments(spark, compared_rows):
    overrides = {
        (3, day(1)): {"ret_5d": None, "ret_20d": 0.5},
        (4, day(2)): {"included_flag": False},
    }
    diff_df = changes.diff_snapshots(
        make_snapshots(spark, {}), make_snapshots(spark, overrides), FeatureSpec()
    )
    expected = [(3, "features", ["ret_5d", "ret_20d"]), (4, "left", [])]
    assert values(diff_df, "instrument_id", "change", "changed_features") == expected
    assert compared_rows == [6, 6, 6, 6]


def test_feature_change_count_compares_only_changed_dates(spark, compared_rows):
    updated = make_snapshots(
        spark, {(3, day(1)): {"ret_5d": 0.6}, (4, day(1)): {"instrument_id": 99}}
    )
    counts = changes.count_feature_changes(
        make_snapshots(spark, {}).features, updated.features, FeatureSpec()
    )
    assert values(counts, *counts.columns) == [(day(1), 1, 1, 1)]
    assert compared_rows == [20, 20]


def test_duplicates_are_counted_exactly_without_distinct(spark):
    ids = [-(2**63), -65, -1, 0, 63, 63, 64, 2**63 - 1, 2**63 - 1, None]
    counts = validation.price_counts(
        create_df(spark, tables.RAW_PRICES, [bar(n, day(0)) for n in ids])
    )
    assert values(counts, *counts.columns) == [(day(0), 10, 3, 0, 0)]
    assert "distinct" not in explain_plan(counts)


def test_panel_export_uses_sort_merge_joins(spark, seeded, written_plans):
    member = {
        "instrument_id": 1,
        "snapshot_date": day(0),
        "included_flag": True,
        "universe_name": "all",
    }
    spec = FeatureSpec()
    seed = dict.fromkeys(
        (tables.UNIVERSE, tables.feature_table(spec)),
        [{**member, "feature_set_name": spec.name}],
    )
    seed |= dict.fromkeys(
        (tables.RAW_PRICES, tables.ADJUSTED_PRICES), [bar(1, day(0), adj_close=7.0)]
    )
    context = seeded({**seed, tables.READINESS: [readiness_row(day(0), True)]})
    assert values(
        panel.export_panel(context, "all", spec).panel, "adj_close", "volume"
    ) == [(7, 100)]
    assert len(extract_join_keys(written_plans, "SortMergeJoin")) == 3


def test_filtering_features_to_universe_adds_no_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    prices = [
        bar(n, day(offset), adj_close=100.0 + offset)
        for n in (1, 2)
        for offset in range(80)
    ]
    memberships = [
        (1, day(5), True),
        (1, day(5), True),
        (1, day(6), False),
        (1, day(75), True),
        (1, None, True),
    ]
    rows = [
        dict(zip(("instrument_id", "snapshot_date", "included_flag"), membership))
        for membership in memberships
    ]
    adjusted = create_df(session, tables.ADJUSTED_PRICES, prices)
    universe = create_df(session, tables.UNIVERSE, rows)
    features_df = features.compute_snapshot_features(adjusted, universe)
    assert values(features_df, "snapshot_date", "ret_5d") == [
        (day(5), 105 / 100 - 1),
        (day(75), 175 / 170 - 1),
    ]
    assert explain_plan(features_df).index("Window") < explain_plan(features_df).index(
        "Exchange"
    )


def test_rewrite_derives_partition_columns_after_shuffle(spark, seeded, written_plans):
    warehouse = seeded().warehouse
    table = tables.ADJUSTED_PRICES
    df = create_df(
        spark,
        table,
        [
            bar(n, day(offset), asset_type="ETF")
            for n in range(50)
            for offset in (0, 1, 40)
        ],
    )
    written_df = warehouse.publish(warehouse.prepare(table, df, buckets=2))[table]
    assert (written_df.count(), len(written_df.inputFiles())) == (150, 4)
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", written_plans[-1])
    assert not re.search("year|month|bucket|true_asset_type", shuffle_input)


@pytest.mark.parametrize("limit", [0, 50])
def test_long_history_upsert_uses_sort_merge_join_only_as_fallback(
    spark, seeded, written_plans, monkeypatch, limit
):
    monkeypatch.setattr("closebook.operators.relational.MAX_BROADCAST_KEYS", limit)
    warehouse = seeded().warehouse
    table = bar_streams.CURRENT_BARS
    dates = [None, *map(day, range(150))]
    existing = {(n, dt): 1 for n in (None, 1, 2) for dt in dates}
    updates = {(n, dt): 2 for n in (None, 1) for dt in dates[::2]}
    for closes in (existing, updates):
        rows = [
            {**bar(n, day(0), close), "trade_date": dt}
            for (n, dt), close in closes.items()
        ]
        warehouse.upsert(table, create_df(spark, table, rows), bars.BAR_KEY)
    expected = [(*key, close) for key, close in (existing | updates).items()]
    assert values(warehouse.read(table), *bars.BAR_KEY, "close") == expected
    assert bool(extract_join_keys(written_plans, "SortMergeJoin")) == (limit == 0)
