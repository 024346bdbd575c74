"""Definitions of the five source API feeds: their landing tables and record schemas."""

from __future__ import annotations

from dataclasses import dataclass

from closebook.config import EnvelopeSpec
from closebook.sources.tables import MARKET_FEED, SECURITY_FEED, Table

# Columns that sort records by arrival order. Deduplication keeps the latest record for each key.
ARRIVAL_ORDER_COLUMNS = ("request_date", "payload_id", "position")


@dataclass(frozen=True)
class Field:
    """A record field. ``aliases`` are its JSON keys in priority order; the first is also its column name."""

    kind: str
    aliases: tuple[str, ...]
    required: bool
    default: str | bool | None = None

    @property
    def name(self) -> str:
        return self.aliases[0]


@dataclass(frozen=True)
class Feed:
    """A source API feed. With ``keeps_source``, raw JSON is retained for all records, not just rejected ones."""

    api_name: str
    table: Table
    fields: tuple[Field, ...]
    envelope: EnvelopeSpec | None = None
    keeps_source: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def aliases(self) -> list[str]:
        return [alias for field in self.fields for alias in field.aliases]


def required(field_type: str, *aliases: str) -> Field:
    """Define a required field. Records that lack it are rejected."""
    return Field(field_type, aliases, required=True)


def optional(
    field_type: str, *aliases: str, default: str | bool | None = None
) -> Field:
    """Define an optional field. Records with a malformed value are still rejected."""
    return Field(field_type, aliases, required=False, default=default)


# The aliases below are the field names used by the exchange, the broker and the disclosure system.

_PRICE_FIELDS = (
    required("number", "open", "open_price"),
    required("number", "high", "high_price"),
    required("number", "low", "low_price"),
    required("number", "close", "close_price"),
)

CALENDAR_FEED = Feed(
    "calendar_range",
    MARKET_FEED,
    (
        required("date", "trade_date", "date", "trd_dd"),
        required("flag", "is_open", "open_flag"),
        optional("text", "market_scope", "market", default="KRX"),
        optional("time", "open_time", "market_open"),
        optional("time", "close_time", "market_close"),
        optional("flag", "is_half_day", "half_day", default=False),
        optional("date", "prev_trade_date", "prev_open_date"),
        optional("date", "next_trade_date", "next_open_date"),
    ),
)

INSTRUMENT_FEED = Feed(
    "instrument_master",
    SECURITY_FEED,
    (
        required("text", "symbol", "ticker", "isu_cd", "short_code"),
        required("text", "name_kr", "name", "kor_name", "itms_nm"),
        required("text", "market_code", "market", "mrkt"),
        required("text", "asset_type", "asset", "instrument_type"),
        required("text", "listing_status", "status"),
        required("flag", "is_tradable", "tradable", "trade_flag"),
        optional("date", "listing_date", "list_date"),
        optional("date", "delisting_date", "delist_date"),
        optional("flag", "is_etf", "etf_flag", default=False),
        optional("text", "underlying_index"),
        optional("text", "etf_category", "category"),
        optional("text", "leverage_type"),
        optional("text", "management_company", "manager"),
        optional("decimal(10,4)", "expense_ratio"),
    ),
)

PRICE_FEED = Feed(
    "daily_price",
    SECURITY_FEED,
    (
        required("date", "trade_date", "date", "trd_dd"),
        required("text", "symbol", "ticker", "isu_cd"),
        required("text", "market_code", "market", "mrkt"),
        optional("text", "asset_type", "asset", default="COMMON"),
        *_PRICE_FIELDS,
        required("integer", "volume", "vol"),
        optional("number", "turnover", "trd_value"),
        optional("number", "market_cap", "mkt_cap"),
        optional("integer", "shares_outstanding", "listed_shares"),
    ),
)

INDEX_FEED = Feed(
    "index_daily",
    MARKET_FEED,
    (
        required("date", "trade_date", "date", "trd_dd"),
        required("text", "index_code", "idx_cd", "code"),
        required("text", "index_name", "name", "idx_nm"),
        required("text", "index_family", "family", "idx_family"),
        *_PRICE_FIELDS,
        optional("integer", "volume", "vol"),
        optional("number", "turnover", "trd_value"),
    ),
)

ACTION_FEED = Feed(
    "corporate_actions",
    SECURITY_FEED,
    (
        required("text", "symbol", "ticker", "stock_code", "stck_cd"),
        required("text", "event_type", "action_type", "report_nm", "report_name"),
        optional("date", "announce_date", "disclosure_date", "rcept_dt"),
        optional("date", "ex_date", "ex_dividend_date", "bas_dt"),
        optional("date", "effective_date", "payment_date", "stlm_dt"),
        optional(
            "decimal(20,10)", "ratio_value", "ratio", "stock_ratio", "split_ratio"
        ),
        optional("decimal(20,4)", "cash_value", "amount", "cash_amt", "div_amt"),
    ),
    envelope=EnvelopeSpec(),
    keeps_source=True,
)

FEEDS = (CALENDAR_FEED, INSTRUMENT_FEED, PRICE_FEED, INDEX_FEED, ACTION_FEED)
