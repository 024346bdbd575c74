"""Row and table builders for tests. All symbols, names and prices are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from closebook.sources.tables import Table

LONG_AGO = datetime(2020, 1, 1, 23, 30, tzinfo=UTC)
NOW = datetime(2026, 3, 9, 12, tzinfo=UTC)
MONDAY = date(2026, 3, 2)

_AUDIT_VALUES = {"created_at": LONG_AGO, "updated_at": LONG_AGO}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(20,4)": pa.decimal128(20, 4),
    "decimal(20,10)": pa.decimal128(20, 10),
}
_ids = count(1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=offset)


def at(base_date: date, hours: float = 9) -> datetime:
    return datetime.combine(base_date, time(), UTC) + timedelta(hours=hours)


def bar(
    instrument_id: int, trade_date: date, close: float = 5000.0, **overrides
) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), float(close))
    defaults = {
        "market_code": "KOSPI",
        "volume": 100,
        "turnover": 5e8,
        "data_source": "KRX",
        "ingested_at": at(trade_date),
    }
    return {
        "instrument_id": instrument_id,
        "trade_date": trade_date,
        **prices,
        **defaults,
        **overrides,
    }


def index_bar(trade_date: date, close: float = 2500.0, **overrides) -> dict:
    return bar(
        0,
        trade_date,
        close,
        **{
            "index_code": "0001",
            "index_name": "Main",
            "index_family": "KOSPI",
            **overrides,
        },
    )


def instrument(instrument_id: int, **overrides) -> dict:
    identity = {
        "symbol": f"{instrument_id:06d}",
        "name_kr": f"회사 {instrument_id}",
        "base_currency": "KRW",
    }
    listing = {
        "market_code": "KOSPI",
        "asset_type": "COMMON",
        "listing_status": "ACTIVE",
        "is_tradable": True,
    }
    return {
        "instrument_id": instrument_id,
        **identity,
        **listing,
        **_AUDIT_VALUES,
        **overrides,
    }


def event(
    instrument_id: int,
    event_type: str,
    effective_date: date | None,
    ratio=None,
    cash=None,
    **overrides,
) -> dict:
    amounts = {
        name: None if value is None else Decimal(str(value))
        for name, value in [("ratio_value", ratio), ("cash_value", cash)]
    }
    identity = {
        "event_id": next(_ids),
        "instrument_id": instrument_id,
        "event_type": event_type,
        "source": "DART",
    }
    return {
        **identity,
        "effective_date": effective_date,
        **amounts,
        **_AUDIT_VALUES,
        **overrides,
    }


def calendar_day(trade_date: date, is_open: bool = True, **overrides) -> dict:
    return {
        "trade_date": trade_date,
        "is_open": is_open,
        "market_scope": "KRX",
        "is_half_day": False,
        **_AUDIT_VALUES,
        **overrides,
    }


def readiness_row(trade_date: date, ready: bool) -> dict:
    flags = (
        "reference_ready",
        "raw_ready",
        "validated",
        "adjusted_ready",
        "feature_ready",
        "research_ready",
    )
    return {"trade_date": trade_date, **dict.fromkeys(flags, ready), **_AUDIT_VALUES}


def ledger_run(target_date: date | None, status: str = "SUCCESS", **overrides) -> dict:
    job = {
        "job_name": "sync_corporate_action_events",
        "data_domain": "CORPORATE_ACTION",
        "attempt_no": 1,
    }
    return {
        "ingest_run_id": next(_ids),
        **job,
        "target_date": target_date,
        "status": status,
        "started_at": LONG_AGO,
        **_AUDIT_VALUES,
        **overrides,
    }


def payload(api_name: str, request_date: date, content, **overrides) -> dict:
    """Build a raw API payload row. Strings and ``None`` are stored as is; other content is serialized to JSON."""
    text = (
        content
        if content is None or isinstance(content, str)
        else json.dumps(content, default=str)
    )
    metadata = {
        "payload_id": next(_ids),
        "api_name": api_name,
        "request_date": request_date,
    }
    return {**metadata, "fetched_at": at(request_date), "payload": text, **overrides}


def instrument_record(instrument_id: int, **overrides) -> dict:
    api_fields = (
        "symbol",
        "name_kr",
        "market_code",
        "asset_type",
        "listing_status",
        "is_tradable",
    )
    return {
        **{name: instrument(instrument_id)[name] for name in api_fields},
        **overrides,
    }


def price_record(
    instrument_id: int, trade_date: date, close: float = 5000.0, **overrides
) -> dict:
    api_fields = (
        "trade_date",
        "market_code",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "turnover",
    )
    return {
        "symbol": f"{instrument_id:06d}",
        **{name: bar(0, trade_date, close)[name] for name in api_fields},
        **overrides,
    }


def index_record(trade_date: date, close: float = 2500.0, **overrides) -> dict:
    api_fields = (
        "trade_date",
        "index_code",
        "index_name",
        "index_family",
        "open",
        "high",
        "low",
        "close",
    )
    return {
        **{name: index_bar(trade_date, close)[name] for name in api_fields},
        **overrides,
    }


def to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def create_df(
    spark: SparkSession, table: Table, rows: Iterable[dict] = ()
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Iterable[dict]]) -> str:
    for table, rows in rows_by_table.items():
        pq.write_table(to_arrow_table(table, rows), table.path_in(str(data_dir)))
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples sorted nulls first, or as a flat sorted list for a single column."""
    rows = list(
        zip(
            *(
                column.to_pylist()
                for column in df.selectExpr(*columns).toArrow().columns
            )
        )
    )
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
