"""Raw price and index bars: convert feed records to table rows and deduplicate them to the latest version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.config import INDEX_FAMILIES, TRADED_MARKETS
from closebook.operators.day_sets import pack_days, unpack_days
from closebook.operators.relational import first_per_key, semi_join_keys
from closebook.operators.rolling import repartition_by_instrument
from closebook.session import materialize
from closebook.sources.tables import INDEX_BARS, RAW_PRICES

BAR_KEY = ("instrument_id", "trade_date")
BAR_SOURCE = "KRX"
BAR_VALUE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "turnover",
    "market_cap",
    "shares_outstanding",
)
# The latest version of a bar is the one that sorts last by these columns (ascending, nulls first).
VERSION_ORDER = ("ingested_at", "market_code", *BAR_VALUE_COLUMNS, "data_source")
_VERSION_STRUCT = f"struct({', '.join(VERSION_ORDER)})"


def filter_traded_markets(bars: DataFrame) -> DataFrame:
    """Filter to the markets that the daily jobs read."""
    return bars.filter(f"market_code IN {TRADED_MARKETS}")


def filter_index_families(index_bars: DataFrame) -> DataFrame:
    """Filter to the index families that the daily jobs read."""
    return index_bars.filter(f"index_family IN {INDEX_FAMILIES}")


def to_price_bars(matched_records: DataFrame, now: datetime) -> DataFrame:
    """Convert matched price records to raw bars. Duplicates and invalid prices are kept for validation to report."""
    return RAW_PRICES.conform(
        _with_ingestion_metadata(
            matched_records.filter("instrument_id IS NOT NULL"), now
        )
    )


def to_index_bars(records: DataFrame, now: datetime) -> DataFrame:
    """Convert index records of any family to the index bar schema."""
    return INDEX_BARS.conform(_with_ingestion_metadata(records, now))


def _with_ingestion_metadata(records: DataFrame, now: datetime) -> DataFrame:
    return records.withColumns(
        {"data_source": F.lit(BAR_SOURCE), "ingested_at": F.lit(now)}
    )


def get_latest_bars(raw_bars: DataFrame, through: str = VERSION_ORDER[-1]) -> DataFrame:
    """Return the latest version of each bar per instrument and date, for the traded markets.

    The result has at most one row per instrument and date, which bounds the size of every downstream window partition.

    ``through`` is the last column of ``VERSION_ORDER`` that the caller needs. Later columns only break ties between
    versions that are identical to that caller, so they are pruned and never read or shuffled.
    """
    num_order_cols = VERSION_ORDER.index(through) + 1
    pruned_bars = filter_traded_markets(raw_bars).drop(*VERSION_ORDER[num_order_cols:])
    return first_per_key(
        pruned_bars, BAR_KEY, [F.desc(name) for name in VERSION_ORDER[:num_order_cols]]
    )


def filter_by_instruments(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Filter deduplicated bars to the instruments present in ``instruments``.

    Uses an inner join because Spark would push a semi join below the deduplication, sending all of an instrument's
    duplicates to one task and causing skew. An inner join is not pushed down.
    """
    return bars.join(
        instruments.selectExpr("instrument_id").distinct(), "instrument_id"
    )


def find_duplicate_keys(raw_bars: DataFrame) -> DataFrame:
    """Find duplicated (instrument, date) keys, with ``versions``, ``distinct_closes`` and ``first_ingested_at``."""
    key_counts = (
        filter_traded_markets(raw_bars)
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("count(DISTINCT close) AS distinct_closes"),
            F.expr("min(ingested_at) AS first_ingested_at"),
        )
    )
    return key_counts.filter("versions > 1")


def with_version_counts(latest_bars: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add the counts from :func:`find_duplicate_keys` to the latest bars, defaulting to a single version."""
    joined = latest_bars.join(duplicate_keys, list(BAR_KEY), "left").fillna(
        1, ["versions", "distinct_closes"]
    )
    return joined.withColumn(
        "first_ingested_at", F.coalesce("first_ingested_at", "ingested_at")
    )


def get_superseded_bars(raw_bars: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return all rows for the duplicate keys except one copy of each key's latest version."""
    versions = semi_join_keys(
        filter_traded_markets(raw_bars), duplicate_keys.selectExpr(*BAR_KEY)
    )
    # Exact duplicates need a generated row ID to tell them apart. Checkpoint so that the IDs stay stable.
    versions_with_id = materialize(
        versions.withColumn("copy_id", F.monotonically_increasing_id())
    )
    latest_ids = versions_with_id.groupBy(*BAR_KEY).agg(
        F.expr(f"max_by(copy_id, {_VERSION_STRUCT}) AS copy_id")
    )
    return versions_with_id.join(
        latest_ids.selectExpr("copy_id"), "copy_id", "left_anti"
    ).drop("copy_id")


def get_traded_keys(raw_bars: DataFrame) -> DataFrame:
    """Return the distinct (instrument, date) keys that have a bar in a traded market.

    The keys are shuffled as bitmaps, and the result is partitioned by instrument for downstream joins and windows.
    """
    packed_keys = pack_days(
        filter_traded_markets(raw_bars).selectExpr(*BAR_KEY), "trade_date"
    )
    return unpack_days(
        repartition_by_instrument(packed_keys.repartition("instrument_id")),
        "trade_date",
    )


def get_index_closes(
    index_bars: DataFrame, series_col: str = "index_family"
) -> DataFrame:
    """Return one close per date and family (or name), by lowest index code, then latest load, then highest close."""
    order_by = ["index_code", F.desc("ingested_at"), F.desc("close")]
    deduplicated = first_per_key(index_bars, [series_col, "trade_date"], order_by)
    return deduplicated.selectExpr(series_col, "trade_date", "index_code", "close")
