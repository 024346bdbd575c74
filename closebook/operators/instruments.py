"""Maintain the instrument master, listing history and ETF metadata, and map feed symbols to instrument ids.

Operators that filter by the master take a *roster*: master rows with ``valid_from`` and ``valid_to``. The current
master is a roster that is valid on every date. A catch-up run uses a point-in-time roster with one version per change
(SCD Type 2), so many dates can be built at once while each sees the master as of that date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.dates import is_valid_on, utc_date
from closebook.operators.ordering import with_row_number
from closebook.operators.relational import (
    get_latest_by_arrival,
    lookup_join,
    union_all,
    upsert,
)
from closebook.session import run_concurrently, materialize
from closebook.sources.feeds import ARRIVAL_ORDER_COLUMNS

INSTRUMENT_KEY = ("symbol", "market_code", "asset_type")
ATTRIBUTE_COLUMNS = (
    "name_kr",
    "listing_status",
    "is_tradable",
    "listing_date",
    "delisting_date",
)

# Default values set during a sync.
BASE_CURRENCY = "KRW"
DEFAULT_LEVERAGE = "NORMAL"
LISTING_NOTE = "synced_from_krx_provider"

IS_ACTIVE = "is_tradable AND listing_status = 'ACTIVE'"
# Aggregate that selects the preferred instrument: active first, then tradable, then common stock, then the lowest id.
PREFERRED_ID_SQL = "min(struct(listing_status <> 'ACTIVE', NOT is_tradable, asset_type <> 'COMMON', instrument_id)).instrument_id"


def filter_active(instruments: DataFrame) -> DataFrame:
    """Return the master or roster rows that are tradable and whose status is exactly ``ACTIVE``."""
    return instruments.filter(IS_ACTIVE)


def get_preferred_by_symbol(master: DataFrame) -> DataFrame:
    """Return the preferred instrument id for each symbol, falling back to inactive instruments."""
    return master.groupBy("symbol").agg(F.expr(f"{PREFERRED_ID_SQL} AS instrument_id"))


def build_current_roster(master: DataFrame) -> DataFrame:
    """Return the master as a roster valid on every date. Backfills that use it have survivorship bias."""
    return master.selectExpr(
        "*", "CAST(NULL AS DATE) AS valid_from", "CAST(NULL AS DATE) AS valid_to"
    )


def _collapse_to_versions(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse consecutive observations with the same attributes into one row per version.

    The input must have at most one row per key and ``request_date``. A null ``request_date`` marks the initial state.
    ``valid_to`` is the first date of the next version.
    """
    date_window = Window.partitionBy(*keys).orderBy("request_date")
    attributes = F.expr(f"struct({', '.join(ATTRIBUTE_COLUMNS)})")
    return (
        observations.withColumn(
            "changed", ~attributes.eqNullSafe(F.lag(attributes).over(date_window))
        )
        .withColumn("version_no", F.count_if("changed").over(date_window).cast("int"))
        .groupBy(*keys, "version_no", *ATTRIBUTE_COLUMNS)
        .agg(
            F.expr("max(IF(changed, request_date, NULL)) AS valid_from"),
            F.expr("count(request_date) AS days_seen"),
        )
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("version_no")),
        )
        .selectExpr(
            *keys,
            "version_no",
            "valid_from",
            "valid_to",
            *ATTRIBUTE_COLUMNS,
            "days_seen",
        )
    )


def _get_daily_observations(records: DataFrame) -> DataFrame:
    latest = get_latest_by_arrival(records, [*INSTRUMENT_KEY, "request_date"])
    return latest.selectExpr(*INSTRUMENT_KEY, *ATTRIBUTE_COLUMNS, "request_date")


def build_change_history(records: DataFrame) -> DataFrame:
    """Build each instrument's version history from the daily lists. Absence from a list does not close a version."""
    return _collapse_to_versions(_get_daily_observations(records), INSTRUMENT_KEY)


def build_master_history(master: DataFrame, records: DataFrame) -> DataFrame:
    """Build the master's version history by applying the daily lists in date order. New keys have a null id."""
    keys = [*INSTRUMENT_KEY, "instrument_id"]
    observations = _get_daily_observations(records).join(
        master.selectExpr(*keys), list(INSTRUMENT_KEY), "left"
    )
    return _collapse_to_versions(
        union_all([observations, master.selectExpr(*keys, *ATTRIBUTE_COLUMNS)]), keys
    )


def build_point_in_time_roster(history: DataFrame, master: DataFrame) -> DataFrame:
    """Convert a master history to a roster. New keys get their id from ``master``, or a placeholder if unassigned."""
    assigned_ids = master.groupBy(*INSTRUMENT_KEY).agg(
        F.expr("min(instrument_id) AS given_id")
    )
    instrument_id = F.coalesce("instrument_id", "given_id", F.xxhash64(*INSTRUMENT_KEY))
    return (
        history.join(assigned_ids, list(INSTRUMENT_KEY), "left")
        .withColumn("instrument_id", instrument_id)
        .drop("given_id")
    )


def resolve_placeholder_ids(matched: DataFrame, master: DataFrame) -> DataFrame:
    """Replace placeholder ids with the ids since assigned in ``master``. Only rows with a placeholder are joined."""
    is_placeholder = F.col("instrument_id").eqNullSafe(F.xxhash64(*INSTRUMENT_KEY))
    assigned_ids = master.groupBy(*INSTRUMENT_KEY).agg(
        F.expr("min(instrument_id) AS instrument_id")
    )
    resolved = lookup_join(
        matched.filter(is_placeholder).drop("instrument_id"),
        assigned_ids,
        INSTRUMENT_KEY,
    )
    return matched.filter(~is_placeholder).unionByName(resolved)


def with_active_count(dates: DataFrame, roster: DataFrame) -> DataFrame:
    """Add an ``active_instruments`` count to a DataFrame with one row per ``trade_date``.

    The roster is first aggregated to one net change per date, so the window size is bounded by the number of dates.
    """
    net_changes = (
        filter_active(roster)
        .selectExpr(
            "stack(2, valid_from, 1, valid_to, IF(valid_to IS NULL, 0, -1)) AS (trade_date, change)"
        )
        .groupBy("trade_date")
        .agg(F.sum("change").alias("change"))
    )
    running_total = F.expr(
        "coalesce(sum(change) OVER (ORDER BY trade_date NULLS FIRST), 0)"
    )
    return (
        union_all([dates, net_changes])
        .withColumn("active_instruments", running_total)
        .filter("change IS NULL")
        .drop("change")
    )


def match_price_records(records: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the ``instrument_id`` active for each record's exact key on its request date, or null if there is none."""
    by_key = filter_active(roster).groupBy(*INSTRUMENT_KEY, "valid_from", "valid_to")
    ids = by_key.agg(F.expr("min(instrument_id) AS instrument_id"))
    return lookup_join(
        records, ids, INSTRUMENT_KEY, where=is_valid_on("request_date")
    ).drop("valid_from", "valid_to")


def match_disclosures(records: DataFrame, master: DataFrame) -> DataFrame:
    """Add the preferred ``instrument_id`` for each record's symbol, or null for an unknown symbol."""
    return lookup_join(records, get_preferred_by_symbol(master), ["symbol"])


def get_unmatched_records(matched: DataFrame) -> DataFrame:
    """Return the source position and key of each unmatched record. Disclosures have a null market and asset type."""
    key_columns = (
        name if name in matched.columns else f"CAST(NULL AS STRING) AS {name}"
        for name in INSTRUMENT_KEY
    )
    return matched.filter("instrument_id IS NULL").selectExpr(
        "api_name", *ARRIVAL_ORDER_COLUMNS, *key_columns
    )


def merge_master(
    stored: DataFrame,
    records: DataFrame,
    now: datetime,
    reserved_ids: DataFrame | None = None,
) -> DataFrame:
    """Upsert instrument records by symbol, market and asset type, so a market transfer creates a new instrument.

    Existing instruments keep their id. New ones get ids above all those in ``stored`` and ``reserved_ids``. The single
    join is materialized, so the result is cheap to reuse and no longer depends on the stored files.
    """
    used_ids = union_all(
        df.selectExpr("instrument_id")
        for df in (stored, reserved_ids)
        if df is not None
    )
    timestamp = F.lit(now)
    incoming = get_latest_by_arrival(records, INSTRUMENT_KEY).select(
        *INSTRUMENT_KEY, *ATTRIBUTE_COLUMNS, timestamp.alias("updated_at")
    )
    on_insert = {
        "instrument_id": F.expr("bigint(NULL)"),
        "base_currency": F.lit(BASE_CURRENCY),
        "created_at": timestamp,
    }
    merged, max_id = run_concurrently(
        stored.sparkSession,
        lambda: materialize(upsert(stored, incoming, INSTRUMENT_KEY, on_insert)),
        lambda: used_ids.selectExpr("coalesce(max(instrument_id), 0)").first()[0],
    )
    numbered = with_row_number(
        merged.filter("merge_action = 'inserted'"), [], INSTRUMENT_KEY, "instrument_id"
    )
    inserted = numbered.withColumn("instrument_id", F.col("instrument_id") + max_id)
    return merged.filter("merge_action <> 'inserted'").unionByName(inserted)


def merge_listing_history(
    stored: DataFrame, records: DataFrame, master: DataFrame, now: datetime
) -> DataFrame:
    """Upsert listing periods by instrument and start date. ``master`` must already contain the records' instruments.

    A period starts on the listing date or, if that is null, on the date the instrument was added to the master. A new
    status updates the period in place, while a new listing date inserts a period and keeps the old one.
    """
    keys = ["instrument_id", "effective_from"]
    ids = master.select(
        *INSTRUMENT_KEY, "instrument_id", utc_date("created_at").alias("registered_on")
    )
    periods = lookup_join(
        get_latest_by_arrival(records, [*INSTRUMENT_KEY, "listing_date"]),
        ids,
        INSTRUMENT_KEY,
        "inner",
    ).selectExpr(
        "instrument_id",
        "coalesce(listing_date, registered_on) AS effective_from",
        "market_code",
        "listing_status",
        "delisting_date AS effective_to",
        f"'{LISTING_NOTE}' AS note",
        *ARRIVAL_ORDER_COLUMNS,
    )
    on_insert = {
        "listing_history_id": F.shiftrightunsigned(F.xxhash64(*keys), 1),
        "created_at": F.lit(now),
    }
    return upsert(
        stored,
        get_latest_by_arrival(periods, keys).drop(*ARRIVAL_ORDER_COLUMNS),
        keys,
        on_insert,
    )


def merge_etf_metadata(
    stored: DataFrame, records: DataFrame, master: DataFrame, now: datetime
) -> DataFrame:
    """Upsert ETF metadata from the records flagged ``is_etf``, regardless of asset type."""
    etf_records = get_latest_by_arrival(records.filter("is_etf"), INSTRUMENT_KEY)
    incoming = etf_records.join(
        master.selectExpr(*INSTRUMENT_KEY, "instrument_id"), list(INSTRUMENT_KEY)
    ).selectExpr(
        "instrument_id",
        "underlying_index",
        "etf_category AS category",
        f"coalesce(leverage_type, '{DEFAULT_LEVERAGE}') AS leverage_type",
        "management_company",
        "expense_ratio",
    )
    timestamped = incoming.withColumn("updated_at", F.lit(now))
    return upsert(stored, timestamped, ["instrument_id"], {"created_at": F.lit(now)})


def merge_listing_periods(listing_history: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's overlapping listing periods into disjoint half-open intervals ``[valid_from, valid_to)``."""
    start_window = Window.partitionBy(*keys).orderBy("effective_from")
    max_previous_end = F.max("last_day").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_date = "DATE '9999-12-31'"
    return (
        listing_history.filter("effective_to IS NULL OR effective_to >= effective_from")
        .groupBy(*keys, "effective_from")
        .agg(F.expr(f"max(coalesce(effective_to, {max_date})) AS last_day"))
        .withColumn("after_gap", F.col("effective_from") > max_previous_end)
        .withColumn("span", F.count_if("after_gap").over(start_window))
        .groupBy(*keys, "span")
        .agg(
            F.expr("min(effective_from) AS valid_from"),
            F.expr(f"date_add(nullif(max(last_day), {max_date}), 1) AS valid_to"),
        )
        .drop("span")
    )
