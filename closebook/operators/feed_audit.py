"""Read-only reports on landed feeds: payload profiling, dry-run load results, unmapped keys and reload diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.event_types import FACTOR_TYPES, canonical_event_type
from closebook.operators.bars import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    get_latest_bars,
    filter_traded_markets,
)
from closebook.operators.instruments import (
    INSTRUMENT_KEY,
    IS_ACTIVE,
    match_disclosures,
    match_price_records,
    build_current_roster,
)
from closebook.operators.relational import get_latest_by_arrival, lookup_join, union_all
from closebook.sources.feeds import (
    ACTION_FEED,
    INDEX_FEED,
    INSTRUMENT_FEED,
    PRICE_FEED,
    Feed,
)
from closebook.sources.payloads import aggregate_load_counts, explode_payloads

# Number of unmapped price keys to show in a load's warning, and in its error when no records were mapped.
SAMPLE_SIZE = 10
ALL_UNMAPPED_SAMPLE_SIZE = 5


def summarize_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return each payload's outcome with its counts of records and dropped elements."""
    elements = explode_payloads(payloads, feed)
    counts = elements.groupBy(
        "api_name", "payload_id", "request_date", "outcome", "refusal_message"
    ).agg(
        F.expr("count_if(is_record) AS record_count"),
        F.expr("count(position) - count_if(is_record) AS dropped_count"),
    )
    return counts.selectExpr(
        "api_name",
        "payload_id",
        "request_date",
        "outcome",
        "record_count",
        "dropped_count",
        "refusal_message",
    )


def profile_record_keys(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Count values by JSON type for each load and JSON key, and report when the API first sent the key."""
    typed_values = (
        explode_payloads(payloads, feed)
        .selectExpr(
            "api_name",
            "request_date",
            "explode(try_variant_get(element, '$', 'map<string,variant>')) AS (json_key, value)",
        )
        .selectExpr("*", "schema_of_variant(value) AS json_type")
        .selectExpr(
            "*",
            """CASE WHEN json_type = 'STRING' THEN IF(CAST(value AS STRING) = '', 'empty', 'text')
                    WHEN json_type = 'VOID' THEN 'empty'
                    WHEN json_type IN ('BIGINT', 'DOUBLE') OR json_type LIKE 'DECIMAL%' THEN 'number'
                    ELSE 'other' END AS kind""",
        )
    )
    type_count_exprs = (
        F.expr(f"count_if(kind = '{kind}') AS {kind}_values")
        for kind in ("empty", "text", "number", "other")
    )
    counts = typed_values.groupBy("api_name", "request_date", "json_key").agg(
        F.expr("count(*) AS records"), *type_count_exprs
    )
    return counts.selectExpr(
        "*",
        f"json_key IN {tuple(feed.aliases)} AS is_alias",
        "min(request_date) OVER (PARTITION BY api_name, json_key) AS first_seen",
    )


def evaluate_load_status(
    entries: DataFrame, feed: Feed, master: DataFrame
) -> DataFrame:
    """Return each load's counts and the status its job would report, without writing anything."""
    is_loadable_sql = "verdict = 'good'"
    if feed.api_name == PRICE_FEED.api_name:
        entries = match_price_records(entries, build_current_roster(master))
    elif feed.api_name == ACTION_FEED.api_name:
        entries = match_disclosures(entries, master)
    if "instrument_id" in entries.columns:
        is_loadable_sql += " AND instrument_id IS NOT NULL"
    is_etf_sql = "is_etf" if feed.api_name == INSTRUMENT_FEED.api_name else "false"
    empty_load_status = (
        "FAILED"
        if feed.api_name in (PRICE_FEED.api_name, INDEX_FEED.api_name)
        else "WARNING"
    )
    counts = aggregate_load_counts(
        entries,
        F.expr(f"count_if({is_loadable_sql}) AS loadable"),
        F.expr(f"count_if({is_etf_sql}) AS funds"),
    )
    return counts.selectExpr(
        "api_name",
        "request_date",
        "payloads",
        "bad_payloads",
        "records",
        "bad_records",
        "IF(is_clean, loadable, 0) AS row_count",
        "IF(is_clean, funds, 0) AS etf_count",
        f"""CASE WHEN NOT is_clean THEN 'FAILED'
                 WHEN loadable = 0 THEN '{empty_load_status}'
                 WHEN api_name = '{PRICE_FEED.api_name}' AND loadable < records THEN 'WARNING'
                 ELSE 'SUCCESS' END AS status""",
    )


def count_loaded_rows_by(records: DataFrame, partition_col: str) -> DataFrame:
    """Count each load's records per partition value (market or index family)."""
    grouped = records.groupBy(
        "api_name", "request_date", F.expr(f"{partition_col} AS folder_key")
    )
    return grouped.agg(F.expr("count(*) AS row_count"))


def find_unmapped_symbols(
    price_records: DataFrame, disclosures: DataFrame, master: DataFrame
) -> DataFrame:
    """Find keys in either feed that match no instrument, with the ``reason``. Records are aggregated before joining."""
    feed_keys = (
        union_all(
            [
                price_records.selectExpr("api_name", "request_date", *INSTRUMENT_KEY),
                disclosures.selectExpr("api_name", "request_date", "symbol"),
            ]
        )
        .groupBy("api_name", *INSTRUMENT_KEY)
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(request_date) AS first_request_date"),
            F.expr("max(request_date) AS last_request_date"),
        )
    )
    known_symbols = master.selectExpr("symbol", "true AS symbol_known").distinct()
    master_keys = master.groupBy(*INSTRUMENT_KEY).agg(
        F.expr(f"bool_or({IS_ACTIVE}) AS key_active")
    )
    reason_sql = f"""CASE WHEN symbol_known IS NULL THEN 'unknown_symbol'
                      WHEN api_name = '{ACTION_FEED.api_name}' OR key_active THEN NULL
                      WHEN NOT key_active THEN 'not_active'
                      ELSE 'other_market_or_type' END AS reason"""
    return (
        lookup_join(
            lookup_join(feed_keys, known_symbols, ["symbol"]),
            master_keys,
            INSTRUMENT_KEY,
        )
        .selectExpr(
            "api_name",
            *INSTRUMENT_KEY,
            reason_sql,
            "records",
            "first_request_date",
            "last_request_date",
        )
        .filter("reason IS NOT NULL")
    )


def sample_unmapped_keys(matched_records: DataFrame) -> DataFrame:
    """Return each load's first unmapped price keys in arrival order, with its total unmapped record count."""
    totals = matched_records.groupBy("request_date").agg(
        F.expr("count_if(instrument_id IS NULL) AS unmapped_records"),
        F.expr("count(instrument_id) AS mapped"),
    )
    arrival_window = Window.partitionBy("request_date").orderBy(
        "payload_id", "position"
    )
    return (
        matched_records.filter("instrument_id IS NULL")
        .withColumn("sample_no", F.row_number().over(arrival_window))
        .filter(f"sample_no <= {SAMPLE_SIZE}")
        .join(F.broadcast(totals), "request_date")
        .filter(f"mapped > 0 OR sample_no <= {ALL_UNMAPPED_SAMPLE_SIZE}")
        .selectExpr("request_date", "sample_no", *INSTRUMENT_KEY, "unmapped_records")
    )


def summarize_event_labels(disclosures: DataFrame, events: DataFrame) -> DataFrame:
    """Return each distinct event label with its counts, its stored canonical type and the type used for factors."""
    return (
        events.selectExpr("event_type AS label", "true AS stored")
        .union(disclosures.selectExpr("event_type", "false"))
        .groupBy("label")
        .agg(
            F.expr("count_if(stored) AS stored_events"),
            F.expr("count_if(NOT stored) AS feed_records"),
        )
        .withColumn("canonical_type", canonical_event_type("label"))
        .withColumn("factor_type", canonical_event_type("canonical_type"))
        .selectExpr(
            "label",
            "canonical_type",
            "factor_type",
            f"factor_type IN {FACTOR_TYPES} AS affects_factor",
            "stored_events",
            "feed_records",
        )
    )


def diff_reloaded_bars(matched_records: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Return the bars that loading the matched price records would add, drop or change on already stored dates."""
    values_sql = f"struct({', '.join(BAR_VALUE_COLUMNS)})"
    incoming = filter_traded_markets(matched_records).filter(
        "instrument_id IS NOT NULL"
    )
    existing = _filter_to_matching_dates(filter_traded_markets(raw_bars), incoming)
    old = get_latest_bars(existing).selectExpr(*BAR_KEY, f"{values_sql} AS old")
    new = get_latest_by_arrival(
        _filter_to_matching_dates(incoming, existing), BAR_KEY
    ).selectExpr(*BAR_KEY, f"{values_sql} AS new")
    changed_fields_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in BAR_VALUE_COLUMNS
    )
    return (
        old.join(new, list(BAR_KEY), "full")
        .selectExpr(
            "trade_date",
            "instrument_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' ELSE 'changed' END AS change",
            f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({changed_fields_sql}))) AS changed_fields",
            "old.close AS old_close",
            "new.close AS new_close",
        )
        .filter("change <> 'changed' OR size(changed_fields) > 0")
    )


def _filter_to_matching_dates(df: DataFrame, other: DataFrame) -> DataFrame:
    return df.join(
        F.broadcast(other.selectExpr("trade_date").distinct()),
        "trade_date",
        "left_semi",
    )
