"""DuckDB reference implementation of the daily run, one date and step at a time, used to verify the batched run."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

import pyarrow as pa

from closebook.queries.statements import with_shared_ctes
from tests.comparison import connect

_PARSED_SOURCES = {
    "sent_loads": "counted_loads",
    "sent_days": "calendar_records",
    "sent_listings": "instrument_records",
    "sent_prices": "price_records",
    "sent_indexes": "index_records",
}
_KEY_COLUMNS = "symbol, market_code, asset_type"
_ATTRIBUTE_COLUMNS = (
    "name_kr, listing_status, is_tradable, listing_date, delisting_date"
)


class SequentialReference:
    def __init__(self, data_dir: str) -> None:
        self._database = connect(data_dir, "TABLE")
        for table, cte_name in _PARSED_SOURCES.items():
            self._keep(table, f"FROM {cte_name}")
        self._keep(
            "built_features",
            "SELECT * EXCLUDE (symbol, bar_no, adj_close) FROM member_strength WHERE false",
        )

    def unready_dates(self, start: str, end: str) -> list[date]:
        result = self._database.execute(
            f"""SELECT trade_date FROM market_calendar LEFT JOIN research_ready_status USING (trade_date)
                WHERE is_open AND research_ready IS NOT TRUE AND trade_date BETWEEN '{start}' AND '{end}' ORDER BY 1"""
        )
        return [trade_date for (trade_date,) in result.fetchall()]

    def run(self, dates: Sequence[date]) -> list[tuple[date, int, str, int]]:
        """Run the steps for each date until one fails, returning each step's date, number, status and row count."""
        report = []
        for run_date in dates:
            for step_no, (status, row_count) in enumerate(
                self._steps(f"DATE '{run_date}'"), 1
            ):
                report.append((run_date, step_no, status, row_count))
                if status == "FAILED":
                    return report
        return report

    def sync_actions(self, statuses: Mapping[date, str]) -> None:
        """Record a disclosure sync run with the given status for each date, and merge those dates' clean loads."""
        for run_date, status in statuses.items():
            run_columns = f"'sync_corporate_action_events' AS job_name, DATE '{run_date}' AS target_date, '{status}' AS status"
            new_run_sql = f"SELECT max(ingest_run_id) + 1 AS ingest_run_id, {run_columns} FROM ingestion_run"
            self._database.execute(f"INSERT INTO ingestion_run BY NAME {new_run_sql}")
        date_range_condition = (
            f"request_date BETWEEN '{min(statuses)}' AND '{max(statuses)}'"
        )
        self._keep("security_feed", f"FROM security_feed WHERE {date_range_condition}")
        merged_events_sql = "SELECT row_number() OVER () AS event_id, * FROM merged_events WHERE clean_only"
        self._keep("corporate_action_event", merged_events_sql)

    def table(self, sql: str) -> pa.Table:
        return pa.table(self._database.sql(sql))

    def _keep(self, table: str, sql: str) -> None:
        self._database.execute(
            f"CREATE OR REPLACE TABLE {table} AS {with_shared_ctes(sql)}"
        )

    def _count(self, from_clause: str) -> int:
        return self._database.execute(
            with_shared_ctes(f"SELECT count(*) FROM {from_clause}")
        ).fetchall()[0][0]

    def _is_unclean(self, api_name: str, date_literal: str) -> bool:
        return (
            self._count(
                f"sent_loads WHERE api_name = '{api_name}' AND request_date = {date_literal} AND NOT is_clean"
            )
            > 0
        )

    def _replace_dates(self, table: str, source_sql: str) -> int:
        self._keep(
            "fresh",
            f"SELECT *, 'KRX' AS data_source, now() AS ingested_at FROM ({source_sql})",
        )
        self._database.execute(
            f"DELETE FROM {table} WHERE trade_date IN (SELECT trade_date FROM fresh)"
        )
        self._database.execute(f"INSERT INTO {table} BY NAME FROM fresh")
        return self._count("fresh")

    def _steps(self, date_literal: str) -> Iterator[tuple[str, int]]:
        request_filter = f"WHERE request_date = {date_literal}"
        failed_result = ("FAILED", 0)

        if self._is_unclean("calendar_range", date_literal):
            yield failed_result
        self._keep(
            "market_calendar",
            f"SELECT trade_date FROM market_calendar UNION SELECT trade_date FROM sent_days {request_filter}",
        )
        row_count = self._count(f"sent_days {request_filter}")
        yield "SUCCESS" if row_count else "WARNING", row_count

        if self._is_unclean("instrument_master", date_literal):
            yield failed_result
        self._keep(
            "latest",
            f"FROM sent_listings {request_filter} QUALIFY arrival = max(arrival) OVER (PARTITION BY {_KEY_COLUMNS})",
        )
        self._keep(
            "instrument_master",
            f"""SELECT instrument_id, {_KEY_COLUMNS}, {_ATTRIBUTE_COLUMNS} FROM instrument_master ANTI JOIN latest USING ({_KEY_COLUMNS})
                UNION ALL
                SELECT instrument_id, {_KEY_COLUMNS}, {_ATTRIBUTE_COLUMNS}
                FROM latest JOIN (SELECT instrument_id, {_KEY_COLUMNS} FROM instrument_master) USING ({_KEY_COLUMNS})
                UNION ALL
                SELECT (SELECT max(instrument_id) FROM instrument_master) + row_number() OVER (), {_KEY_COLUMNS}, {_ATTRIBUTE_COLUMNS}
                FROM latest ANTI JOIN instrument_master USING ({_KEY_COLUMNS})""",
        )
        row_count = self._count(f"sent_listings {request_filter}")
        yield "SUCCESS" if row_count else "WARNING", row_count

        if self._is_unclean("daily_price", date_literal):
            yield failed_result
        row_count = self._replace_dates(
            "daily_price_raw",
            f"""SELECT trade_date, active_master.instrument_id, market_code, open, high, low, close, volume, turnover,
                    market_cap, shares_outstanding
                FROM sent_prices JOIN active_master USING ({_KEY_COLUMNS}) {request_filter}""",
        )
        yield (
            "FAILED"
            if not row_count
            else (
                "WARNING"
                if row_count < self._count(f"sent_prices {request_filter}")
                else "SUCCESS"
            )
        ), row_count

        if self._is_unclean("index_daily", date_literal):
            yield failed_result
        metadata_columns = "payload_id, position, request_date, is_clean, arrival"
        row_count = self._replace_dates(
            "index_daily",
            f"SELECT * EXCLUDE ({metadata_columns}) FROM sent_indexes {request_filter}",
        )
        yield "SUCCESS" if row_count else "FAILED", row_count

        trade_date_filter = f"WHERE trade_date = {date_literal}"
        row_count = self._count(f"traded_rows {trade_date_filter}")
        expected_count = self._count("active_master")
        index_count = self._count(
            f"index_daily {trade_date_filter} AND index_family IN ('KOSPI', 'KOSDAQ', 'KOSPI200', 'SECTOR')"
        )
        has_warning = (
            not row_count or not index_count or row_count * 10 < expected_count * 9
        )
        yield (
            "FAILED"
            if self._count(f"price_faults {trade_date_filter} AND fails")
            else "WARNING" if has_warning else "SUCCESS"
        ), row_count

        row_count = self._count(f"current_bars {trade_date_filter}")
        sync_count = self._count(f"newest_syncs {trade_date_filter} AND synced")
        yield (
            "FAILED" if not row_count else "SUCCESS" if sync_count else "WARNING"
        ), row_count
        yield "SUCCESS", row_count
        row_count = self._count(f"universe_rows WHERE snapshot_date = {date_literal}")
        yield "SUCCESS" if row_count else "FAILED", row_count

        features_sql = f"SELECT * EXCLUDE (symbol, bar_no, adj_close) FROM member_strength WHERE snapshot_date = {date_literal}"
        self._keep("built_features", f"FROM built_features UNION ALL {features_sql}")
        row_count = self._count(f"built_features WHERE snapshot_date = {date_literal}")
        yield "SUCCESS" if row_count else "FAILED", row_count
        yield (
            "SUCCESS"
            if sync_count and self._count(f"market_calendar {trade_date_filter}")
            else "WARNING"
        ), 1
