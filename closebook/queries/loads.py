"""Load the landed feeds. Each query runs a job in a sandbox and returns the resulting table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.dates import in_dates
from closebook.operators.calendar import collect_distinct_dates
from closebook.operators.instruments import INSTRUMENT_KEY
from closebook.plans import loads
from closebook.plans.context import JobContext, JobRun
from closebook.queries.inputs import sandbox
from closebook.sources import tables
from closebook.sources.feeds import (
    ACTION_FEED,
    CALENDAR_FEED,
    INDEX_FEED,
    INSTRUMENT_FEED,
    PRICE_FEED,
)
from closebook.sources.tables import Table

RUN_DATE = date(2025, 7, 1)


def sync_market_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all clean calendar loads and return the calendar with each date marked as inserted, updated or kept."""
    context = sandbox(spark, data_dir)
    run = loads.sync_calendar(context, loads.parse_feed(context, CALENDAR_FEED))
    return run.written[tables.CALENDAR].drop("created_at", "updated_at")


def sync_weekday_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | str = "2025-06-20",
    end: date | str = "2025-12-31",
) -> DataFrame:
    """Return the calendar after filling a date range using the weekday rule and recomputing all links between dates."""
    return loads.sync_weekday_calendar(sandbox(spark, data_dir), start, end).drop(
        "created_at", "updated_at"
    )


def _sync_instruments(spark: SparkSession, data_dir: str, run_date: date) -> JobRun:
    context = sandbox(spark, data_dir, run_date)
    return loads.sync_instruments(context, loads.parse_feed(context, INSTRUMENT_FEED))


def _with_natural_key(run: JobRun, table: Table, *columns: str) -> DataFrame:
    natural_keys = run.written[tables.INSTRUMENTS].selectExpr(
        "instrument_id", *INSTRUMENT_KEY
    )
    written_df = run.written[table].selectExpr(
        "instrument_id", *columns, "merge_action"
    )
    return natural_keys.join(written_df, "instrument_id").drop("instrument_id")


def sync_instrument_master(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert all clean instrument loads and return the instrument master. Existing instruments keep their IDs."""
    return (
        _sync_instruments(spark, data_dir, run_date)
        .written[tables.INSTRUMENTS]
        .selectExpr(
            *INSTRUMENT_KEY,
            "instrument_id",
            "name_kr",
            "listing_status",
            "is_tradable",
            "base_currency",
            "listing_date",
            "delisting_date",
            "merge_action",
        )
    )


def sync_listing_history(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the listing periods after the instrument sync, identified by symbol, market and asset type."""
    run = _sync_instruments(spark, data_dir, run_date)
    return _with_natural_key(
        run,
        tables.LISTING_HISTORY,
        "effective_from",
        "listing_status",
        "effective_to",
        "note",
    )


def sync_etf_metadata(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ETF metadata after the instrument sync, identified by symbol, market and asset type."""
    attributes = (
        "underlying_index",
        "category",
        "leverage_type",
        "management_company",
        "expense_ratio",
    )
    return _with_natural_key(
        _sync_instruments(spark, data_dir, run_date), tables.ETF_METADATA, *attributes
    )


def _read_after_load(context: JobContext, run: JobRun, table: Table) -> DataFrame:
    is_newly_loaded = in_dates("trade_date", collect_distinct_dates(run.written[table]))
    return (
        context.warehouse.read(table)
        .drop("ingested_at")
        .withColumn("newly_loaded", is_newly_loaded)
    )


def ingest_daily_price_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all clean price loads, overwriting their dates, and return the full raw price table."""
    context = sandbox(spark, data_dir)
    return _read_after_load(
        context,
        loads.ingest_prices(context, loads.parse_feed(context, PRICE_FEED)),
        tables.RAW_PRICES,
    )


def ingest_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all clean index loads, overwriting their dates, and return the full index table."""
    context = sandbox(spark, data_dir)
    return _read_after_load(
        context,
        loads.ingest_index(context, loads.parse_feed(context, INDEX_FEED)),
        tables.INDEX_BARS,
    )


def sync_corporate_action_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all clean disclosure loads and return every stored event, marked as inserted, updated or kept."""
    context = sandbox(spark, data_dir)
    run = loads.sync_actions(context, loads.parse_feed(context, ACTION_FEED))
    changed_events = (
        run.written[tables.EVENTS]
        .filter("merge_action <> 'kept'")
        .selectExpr("event_id", "merge_action")
    )
    return (
        context.warehouse.read(tables.EVENTS)
        .join(changed_events, "event_id", "left")
        .selectExpr(
            "IF(merge_action = 'inserted', NULL, event_id) AS stored_event_id",
            "instrument_id",
            "event_type",
            "source",
            "announce_date",
            "ex_date",
            "effective_date",
            "ratio_value",
            "cash_value",
            "coalesce(merge_action, 'kept') AS merge_action",
        )
    )
