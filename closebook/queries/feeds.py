"""Inspect the landed feeds without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import actions, feed_audit, instruments
from closebook.operators.relational import union_all
from closebook.plans import loads
from closebook.queries import inputs
from closebook.queries.inputs import read
from closebook.session import materialize
from closebook.sources import tables
from closebook.sources.feeds import (
    ACTION_FEED,
    ARRIVAL_ORDER_COLUMNS,
    CALENDAR_FEED,
    FEEDS,
    INDEX_FEED,
    INSTRUMENT_FEED,
    PRICE_FEED,
    Feed,
)
from closebook.sources.payloads import (
    select_valid_records,
    parse_entries,
    explode_payloads,
)


def feed_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed payload with its record count or rejection reason."""
    return union_all(
        feed_audit.summarize_payloads(inputs.read_payloads(spark, data_dir, feed), feed)
        for feed in FEEDS
    )


def unwrap_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from each valid payload's list or envelope as key-sorted JSON, without validating them."""
    elements = union_all(
        explode_payloads(inputs.read_payloads(spark, data_dir, feed), feed)
        for feed in FEEDS
    )
    return elements.filter("is_record").selectExpr(
        "api_name", *ARRIVAL_ORDER_COLUMNS, "to_json(element) AS record"
    )


def feed_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records quarantined for failing normalization, with all their missing and malformed fields."""
    quarantined = loads.rebuild_quarantine(inputs.sandbox(spark, data_dir)).filter(
        "reason = 'bad_record'"
    )
    return quarantined.selectExpr(
        "api_name",
        "payload_id",
        "position",
        "request_date",
        "missing_fields",
        "malformed_fields",
        "record",
    )


def feed_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types of each load to detect schema drift."""
    return union_all(
        feed_audit.profile_record_keys(
            inputs.read_payloads(spark, data_dir, feed), feed
        )
        for feed in FEEDS
    )


def feed_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's counts and the status it would have if ingested."""
    master = read(spark, data_dir, tables.INSTRUMENTS)
    entries_by_feed = {
        feed: parse_entries(inputs.read_payloads(spark, data_dir, feed), feed)
        for feed in FEEDS
    }
    return union_all(
        feed_audit.evaluate_load_status(entries, feed, master)
        for feed, entries in entries_by_feed.items()
    )


def _select_feed_columns(records: DataFrame, feed: Feed) -> DataFrame:
    return records.selectExpr("payload_id", "position", "request_date", *feed.columns)


def normalize_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid price records as typed rows, including those from failed loads, and quarantine the rest."""
    context = inputs.sandbox(spark, data_dir)
    parsed = loads.parse_feed(context, PRICE_FEED)
    loads.update_quarantine(context, parsed)
    return _select_feed_columns(
        select_valid_records(parsed.entries, PRICE_FEED), PRICE_FEED
    )


def normalize_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid instrument records as typed rows."""
    return _select_feed_columns(
        inputs.read_valid_records(spark, data_dir, INSTRUMENT_FEED), INSTRUMENT_FEED
    )


def normalize_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid index records as typed rows."""
    return _select_feed_columns(
        inputs.read_valid_records(spark, data_dir, INDEX_FEED), INDEX_FEED
    )


def normalize_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid calendar records as typed rows."""
    return _select_feed_columns(
        inputs.read_valid_records(spark, data_dir, CALENDAR_FEED), CALENDAR_FEED
    )


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid disclosure records as typed rows, with their source labels unchanged."""
    return _select_feed_columns(
        inputs.read_valid_records(spark, data_dir, ACTION_FEED), ACTION_FEED
    )


def unmapped_feed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and disclosure keys that match no instrument, with the reason for each."""
    prices, disclosures = (
        inputs.read_valid_records(spark, data_dir, feed)
        for feed in (PRICE_FEED, ACTION_FEED)
    )
    return feed_audit.find_unmapped_symbols(
        prices, disclosures, read(spark, data_dir, tables.INSTRUMENTS)
    )


def map_price_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the records from clean price loads to active instruments. Unmatched records get a null instrument."""
    records = inputs.clean_records(spark, data_dir, PRICE_FEED)
    return instruments.match_price_records(records, inputs.load_roster(spark, data_dir))


def map_event_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from clean disclosure loads that match an instrument, as classified events before merging."""
    records = inputs.clean_records(spark, data_dir, ACTION_FEED)
    matched = instruments.match_disclosures(
        records, read(spark, data_dir, tables.INSTRUMENTS)
    )
    return actions.build_disclosure_events(matched).drop("raw_payload")


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars that each clean load would write per market and per index family."""
    prices = map_price_symbols(spark, data_dir).filter("instrument_id IS NOT NULL")
    indexes = inputs.clean_records(spark, data_dir, INDEX_FEED)
    return feed_audit.count_loaded_rows_by(prices, "market_code").union(
        feed_audit.count_loaded_rows_by(indexes, "index_family")
    )


def unmapped_price_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first unmapped keys of each clean price load."""
    return feed_audit.sample_unmapped_keys(map_price_symbols(spark, data_dir))


def price_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that the clean price loads would insert, delete or update on dates that are already stored."""
    matched = materialize(map_price_symbols(spark, data_dir))
    return feed_audit.diff_reloaded_bars(
        matched, read(spark, data_dir, tables.RAW_PRICES)
    )


def classify_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every event label in the feed and the event table, and flag whether it affects adjustment factors."""
    disclosures = inputs.read_valid_records(spark, data_dir, ACTION_FEED)
    return feed_audit.summarize_event_labels(
        disclosures, read(spark, data_dir, tables.EVENTS)
    )
