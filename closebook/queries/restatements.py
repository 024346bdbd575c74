"""Sandboxed queries that build from a given factor version or restate data after late events and reloaded bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import changes
from closebook.operators.adjustment import AS_KNOWN_VERSION
from closebook.operators.freshness import IS_MATERIAL_CHANGE
from closebook.plans import builds, loads, rebuild, staleness
from closebook.plans.context import JobContext, JobRun
from closebook.queries.inputs import sandbox
from closebook.session import alongside, run_concurrently, stage_as_parquet
from closebook.sources import tables
from closebook.sources.feeds import ACTION_FEED, INDEX_FEED, PRICE_FEED


def build_from_factor_version(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = AS_KNOWN_VERSION,
    name: str = "core/as-known",
) -> DataFrame:
    """Build the universe and its features from one stored factor version, persisting each intermediate table."""
    default_context = sandbox(spark, data_dir)
    name_override = {"name": name}
    version_context = default_context.overriding(
        adjustment={"factor_version": version},
        universe=name_override,
        features=name_override,
    )
    dates = builds.get_traded_dates(default_context)
    read = default_context.warehouse.read
    spec = version_context.settings.features
    builds.build_factors(default_context, dates)
    with version_context.batch("rebuild"):
        builds.build_factors(version_context, dates)
        adjusted = builds.build_adjusted(version_context, dates).written[
            tables.ADJUSTED_PRICES
        ]
        builds.build_snapshots(version_context, dates, adjusted)
    join_keys = ["snapshot_date", "instrument_id"]
    price_cols = ["adjustment_version", "adjustment_factor", "adj_close"]
    return (
        read(tables.UNIVERSE, name=name)
        .join(
            adjusted.selectExpr(
                "trade_date AS snapshot_date", "instrument_id", *price_cols
            ),
            join_keys,
        )
        .join(read(tables.feature_table(spec), name=name), join_keys, "left")
        .select(
            *join_keys,
            "universe_name",
            *price_cols,
            "included_flag",
            "exclusion_reason",
            *spec.columns,
        )
    )


def restate_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build factors and adjusted prices, sync disclosures, and return the materially restated bars."""
    context = sandbox(spark, data_dir)
    with context.batch("restate"):
        dates = builds.get_traded_dates(context)
        with alongside(
            spark, lambda: loads.parse_feed(context, ACTION_FEED)
        ) as feed_future:
            builds.build_factors(context, dates)
            builds.build_adjusted(context, dates)
        loads.sync_actions(context, feed_future.result())
        stale_bars = rebuild.restate(context)
    return stale_bars.filter(IS_MATERIAL_CHANGE).selectExpr(
        "instrument_id",
        "trade_date",
        "old_factor",
        "adjustment_factor AS new_factor",
        "old_event_count",
        "event_count AS new_event_count",
        "adj_close AS new_adj_close",
    )


def rerun_restated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync disclosures, rebuild the affected dates, and return the changed universe and feature rows."""
    context = sandbox(spark, data_dir)
    with context.batch("restate"):
        with alongside(
            spark, lambda: loads.parse_feed(context, ACTION_FEED)
        ) as feed_future:
            _build_derived_tables(context)
            old_snapshots = _copy_snapshots(context)
        loads.sync_actions(context, feed_future.result())
        rebuild.rerun_queued(context)
    return changes.diff_snapshots(
        old_snapshots, _read_snapshots(context), context.settings.features
    )


def restate_reloaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the price and index feeds into a fully built history and report the changes per date."""
    context = sandbox(spark, data_dir)

    def read_status_notes(name: str) -> DataFrame:
        return context.warehouse.read(tables.READINESS).selectExpr(
            "trade_date", f"status_note AS {name}"
        )

    with context.batch("restate"):
        dates = builds.get_expected_dates(context)
        runs = [builds.validate(context, dates), *_build_derived_tables(context)]
        old_features = stage_as_parquet(_read_snapshots(context).features, "features")
        builds.update_readiness(context, dates, runs=runs)
        old_notes = stage_as_parquet(read_status_notes("old_note"), "old-notes")
        loads.ingest_prices(context, loads.parse_feed(context, PRICE_FEED))
        loads.ingest_index(context, loads.parse_feed(context, INDEX_FEED))
        reloaded_dates = context.dates_frame(
            staleness.get_queued_dates(context, staleness.LOADED)
        )
        rebuild.rerun_queued(context)
    change_counts = changes.count_feature_changes(
        old_features, _read_snapshots(context).features, context.settings.features
    )
    return (
        reloaded_dates.selectExpr("trade_date", f"'{staleness.LOADED}' AS cause")
        .join(change_counts, "trade_date", "full")
        .fillna(
            {"cause": staleness.LOOKBACK, **dict.fromkeys(change_counts.columns[1:], 0)}
        )
        .join(old_notes, "trade_date", "left")
        .join(read_status_notes("new_note"), "trade_date", "left")
    )


def _build_derived_tables(context: JobContext) -> list[JobRun]:
    """Write factors, adjusted prices and snapshots for all dates, and return the price and feature job runs."""
    dates = builds.get_traded_dates(context)
    with staleness.building_prices(context):
        factor_run = builds.build_factors(context, dates)
        adjusted_run = builds.build_adjusted(context, dates, factor_run=factor_run)
    return [
        adjusted_run,
        builds.build_snapshots(
            context, dates, adjusted_run.written[tables.ADJUSTED_PRICES]
        ),
    ]


def _copy_snapshots(context: JobContext) -> changes.Snapshots:
    universe, features = _read_snapshots(context)
    copies = run_concurrently(
        context.spark,
        lambda: stage_as_parquet(universe, "universe"),
        lambda: stage_as_parquet(features, "features"),
    )
    return changes.Snapshots(*copies)


def _read_snapshots(context: JobContext) -> changes.Snapshots:
    read = context.warehouse.read
    settings = context.settings
    features = read(
        tables.feature_table(settings.features), name=settings.features.name
    )
    return changes.Snapshots(
        read(tables.UNIVERSE, name=settings.universe.name), features
    )
