"""Input loaders shared by the query modules."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import adjustment, bars, features, instruments, universe
from closebook.operators.relational import semi_join_keys
from closebook.plans.context import JobContext
from closebook.sources import tables
from closebook.sources.feeds import Feed
from closebook.sources.payloads import (
    ParsedFeed,
    select_valid_records,
    select_feed_payloads,
    parse_entries,
)
from closebook.sources.warehouse import Warehouse, open_tables


def read(spark: SparkSession, data_dir: str, table: tables.Table) -> DataFrame:
    """Read a table from the export or warehouse in ``data_dir``."""
    return open_tables(spark, data_dir).read(table)


def sandbox(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> JobContext:
    """Create a sandbox context seeded from ``data_dir``. ``run_date`` freezes its clock at midnight UTC on that date."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    if run_date is None:
        return JobContext(warehouse)
    return JobContext(warehouse, clock=lambda: datetime.combine(run_date, time(), UTC))


def read_payloads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the landed payloads of a feed."""
    return select_feed_payloads(read(spark, data_dir, feed.table), feed)


def read_valid_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the valid records of a feed, from both clean and failed loads."""
    return select_valid_records(
        parse_entries(read_payloads(spark, data_dir, feed), feed), feed
    )


def clean_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the records from a feed's clean loads."""
    return ParsedFeed.parse(read(spark, data_dir, feed.table), feed).clean_records()


def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a roster from the current instrument master."""
    return instruments.build_current_roster(read(spark, data_dir, tables.INSTRUMENTS))


def load_adjusted_bars(
    spark: SparkSession,
    data_dir: str,
    last_column: str = "close",
    of: DataFrame | None = None,
) -> DataFrame:
    """Load adjusted bars with the raw columns up to ``last_column``, optionally filtered to the instruments in ``of``."""
    raw_prices = read(spark, data_dir, tables.RAW_PRICES)
    events = read(spark, data_dir, tables.EVENTS)
    if of is None:
        return adjustment.build_adjusted_bars(raw_prices, events, last_column)
    candidates = semi_join_keys(raw_prices, of.selectExpr("instrument_id"))
    return bars.filter_by_instruments(
        adjustment.build_adjusted_bars(candidates, events, last_column), of
    )


def load_universe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the default universe for every date, including excluded rows."""
    return universe.build_universe_snapshots(
        load_adjusted_bars(spark, data_dir, "turnover"), load_roster(spark, data_dir)
    )


def load_screened_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every bar of the active instruments with its default universe membership and core features."""
    return features.with_features(load_universe_snapshots(spark, data_dir))


def load_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the core features for members of the default universe."""
    return load_screened_bars(spark, data_dir).filter("included_flag")
