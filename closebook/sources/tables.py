"""Schemas and partition layouts for all tables. Reads always use these explicit schemas, never schema inference."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from closebook.config import FeatureSpec

# Partition layout for tables that are always overwritten in full.
SINGLE_PARTITION = ("scope",)
BY_MONTH = ("year", "month")


@dataclass(frozen=True)
class Table:
    """A Parquet table definition.

    Attributes:
        schema: The column definitions as DDL, separated by a comma and a space.
        folders: The partition columns. ``year`` and ``month`` are derived from ``sliced_by``, and ``bucket`` from
            ``instrument_id``.
        sliced_by: The date column used to overwrite rows one date at a time.
        named_by: The column, if any, that identifies independent series such as universes or factor versions.
        is_small: Whether the calendar bounds the row count, so one task can validate and write without a shuffle.
        takes_bookings: Whether the table receives small appends from concurrent commands.
        version_key: For tables updated by appending new row versions, the key columns shared by all versions of a row.
            Reads return the version with the highest ``version_order``.
    """

    name: str
    schema: str
    folders: tuple[str, ...] = SINGLE_PARTITION
    sliced_by: str | None = None
    named_by: str | None = None
    is_small: bool = False
    takes_bookings: bool = False
    version_key: tuple[str, ...] = ()
    version_order: str | None = None

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to SQL type, in schema order."""
        return dict(column.split(" ") for column in self.schema.split(", "))

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the table's columns in schema order, cast to their declared types, then any ``extra_columns``."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ),
            *extra_columns,
        )

    def path_in(self, folder: str) -> str:
        """Return the path of this table's Parquet file or directory within the export directory ``folder``."""
        return f"{folder.rstrip('/')}/{self.name}.parquet"


_AUDIT_COLUMNS = "created_at timestamp, updated_at timestamp"
_OHLC_COLUMNS = "open double, high double, low double, close double"
BAR_COLUMNS = (
    f"trade_date date, instrument_id bigint, market_code string, {_OHLC_COLUMNS}, volume bigint, turnover double, "
    "market_cap double, shares_outstanding bigint"
)
_PAYLOAD_COLUMNS = "payload_id bigint, api_name string, request_date date, fetched_at timestamp, payload string"
_FEED_POSITION_COLUMNS = (
    "api_name string, request_date date, payload_id bigint, position int"
)
BY_MARKET_AND_MONTH = ("market_code", *BY_MONTH)
_BY_LOAD = (("api_name", "request_date"), "request_date", "api_name")

# Landing tables for API responses, and quarantine tables for rejected and unmapped records.

SECURITY_FEED = Table("security_feed", _PAYLOAD_COLUMNS, *_BY_LOAD)
MARKET_FEED = Table("market_feed", _PAYLOAD_COLUMNS, *_BY_LOAD)
# Refetched pages for each feed table, and the original pages they replaced once landed.
CORRECTIONS = {
    feed: Table(
        f"{feed.name}_correction",
        f"correction_id bigint, {_PAYLOAD_COLUMNS}",
        *_BY_LOAD,
    )
    for feed in (SECURITY_FEED, MARKET_FEED)
}
REPLACED_PAGES = Table(
    "replaced_page", f"correction_id bigint, {_PAYLOAD_COLUMNS}", *_BY_LOAD
)
FEED_REJECTS = Table(
    "feed_reject",
    f"{_FEED_POSITION_COLUMNS}, reason string, refusal_message string, missing_fields array<string>, "
    "malformed_fields array<string>, record string",
    folders=("api_name", "request_date"),
    sliced_by="request_date",
    named_by="api_name",
)
UNMAPPED_RECORDS = Table(
    "unmapped_record",
    f"{_FEED_POSITION_COLUMNS}, symbol string, market_code string, asset_type string",
    folders=("api_name", *BY_MONTH),
    sliced_by="request_date",
    named_by="api_name",
)

# Calendar, instruments and corporate actions.

CALENDAR = Table(
    "market_calendar",
    "trade_date date, is_open boolean, market_scope string, open_time string, close_time string, "
    f"is_half_day boolean, prev_trade_date date, next_trade_date date, {_AUDIT_COLUMNS}",
    is_small=True,
)
INSTRUMENTS = Table(
    "instrument_master",
    "instrument_id bigint, symbol string, name_kr string, market_code string, asset_type string, "
    "listing_status string, is_tradable boolean, base_currency string, listing_date date, delisting_date date, "
    + _AUDIT_COLUMNS,
)
LISTING_HISTORY = Table(
    "instrument_listing_history",
    "listing_history_id bigint, instrument_id bigint, market_code string, listing_status string, "
    "effective_from date, effective_to date, note string, created_at timestamp",
)
ETF_METADATA = Table(
    "etf_metadata",
    "instrument_id bigint, underlying_index string, category string, leverage_type string, "
    f"management_company string, expense_ratio decimal(10,4), {_AUDIT_COLUMNS}",
)
EVENTS = Table(
    "corporate_action_event",
    "event_id bigint, instrument_id bigint, event_type string, announce_date date, ex_date date, "
    "effective_date date, ratio_value decimal(20,10), cash_value decimal(20,4), source string, raw_payload string, "
    + _AUDIT_COLUMNS,
    folders=(*BY_MONTH, "bucket"),
    sliced_by="announce_date",
)

# Daily panels.

RAW_PRICES = Table(
    "daily_price_raw",
    f"{BAR_COLUMNS}, data_source string, ingested_at timestamp",
    BY_MARKET_AND_MONTH,
    "trade_date",
)
SUPERSEDED_PRICES = Table(
    "daily_price_superseded", f"{RAW_PRICES.schema}, compaction string", ("compaction",)
)
QUARANTINED_PRICES = Table(
    "daily_price_quarantine",
    f"{RAW_PRICES.schema}, reasons array<string>",
    ("market_code",),
    "trade_date",
)
PASSED_PRICES = Table(
    "daily_price_passed", RAW_PRICES.schema, ("market_code",), "trade_date"
)
INDEX_BARS = Table(
    "index_daily",
    f"trade_date date, index_code string, index_name string, index_family string, {_OHLC_COLUMNS}, volume bigint, "
    "turnover double, data_source string, ingested_at timestamp",
    folders=("index_family", *BY_MONTH),
    sliced_by="trade_date",
)
# Factors and adjusted bars both store the product of the applied events' ratios and the event count.
# Comparing these with the stored events identifies stale rows. An ``imported`` factor is not derived from events.
FACTORS = Table(
    "price_adjustment_factor",
    "instrument_id bigint, trade_date date, factor_version string, cumulative_factor decimal(20,10), "
    "oversize_factor double, derived_from_event_count int, created_at timestamp, imported boolean",
    folders=("factor_version", *BY_MONTH, "bucket"),
    sliced_by="trade_date",
    named_by="factor_version",
)
ADJUSTED_PRICES = Table(
    "daily_price_adjusted",
    "trade_date date, instrument_id bigint, asset_type string, adj_open double, adj_high double, adj_low double, "
    "adj_close double, adjustment_factor double, adjustment_version string, source_price_type string, "
    "built_at timestamp, market_code string, turnover double, event_count int, imported boolean",
    folders=("asset_type", *BY_MONTH, "bucket"),
    sliced_by="trade_date",
)

# Snapshots.

UNIVERSE = Table(
    "universe_snapshot",
    "snapshot_date date, instrument_id bigint, universe_name string, symbol string, name_kr string, "
    "market_code string, asset_type string, included_flag boolean, exclusion_reason string",
    folders=("universe_name", "snapshot_date"),
    sliced_by="snapshot_date",
    named_by="universe_name",
)


def feature_table(spec: FeatureSpec) -> Table:
    """Build the feature snapshot table definition for the given feature set."""
    measures_ddl = ", ".join(f"{name} double" for name in spec.measures)
    return Table(
        "feature_snapshot",
        f"snapshot_date date, instrument_id bigint, feature_set_name string, {measures_ddl}, {spec.breakout} boolean, "
        "relative_strength_vs_benchmark double",
        folders=("feature_set_name", "snapshot_date"),
        sliced_by="snapshot_date",
        named_by="feature_set_name",
    )


# Operations.

CHECK_RESULTS = Table(
    "data_validation_result",
    "target_date date, data_domain string, check_name string, run_id bigint, result string, observed bigint, "
    "detail string, created_at timestamp",
    sliced_by="target_date",
    is_small=True,
)
READINESS = Table(
    "research_ready_status",
    "trade_date date, reference_ready boolean, raw_ready boolean, validated boolean, adjusted_ready boolean, "
    "feature_ready boolean, research_ready boolean, status_note string, updated_at timestamp",
    sliced_by="trade_date",
    is_small=True,
)
LEDGER = Table(
    "ingestion_run",
    "ingest_run_id bigint, job_name string, data_domain string, target_date date, status string, attempt_no int, "
    "started_at timestamp, finished_at timestamp, row_count bigint, error_message string, created_at timestamp",
    folders=BY_MONTH,
    sliced_by="target_date",
    takes_bookings=True,
    version_key=("ingest_run_id", "job_name"),
    version_order="finished_at",
)
RUN_LOG = Table(
    "run_log",
    "log_id bigint, batch_id bigint, ingest_run_id bigint, job_name string, data_domain string, target_date date, "
    "attempt_no int, status string, logged_at timestamp, row_count bigint, message string, "
    "artifacts array<string>, metadata string",
    folders=BY_MONTH,
    sliced_by="target_date",
    takes_bookings=True,
)
