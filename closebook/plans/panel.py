"""Publish the research panel, a wide table that contains only research-ready dates."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.config import FeatureSpec
from closebook.functions.dates import parse_date_range, not_in_dates
from closebook.operators.bars import get_latest_bars
from closebook.operators.calendar import collect_distinct_dates
from closebook.operators.relational import hint_shuffle_join, union_all
from closebook.plans.context import (
    EXPORT_PANEL,
    SUCCESS,
    WARNING,
    JobContext,
    JobOutcome,
)
from closebook.session import create_local_df
from closebook.sources import tables
from closebook.sources.measures import WriteMetrics
from closebook.sources.tables import Table

WITHHELD_DATES_TABLE = Table(
    "research_panel_withheld",
    "snapshot_date date, status_note string, panel_name string",
    sliced_by="snapshot_date",
    named_by="panel_name",
    is_small=True,
)
UNGRADED_NOTE = "not_graded"

_PANEL_KEY = ["instrument_id", "snapshot_date"]
_IDENTIFIER_COLUMNS = ("symbol", "name_kr", "market_code", "asset_type")
_PRICE_COLUMNS = ("adj_open", "adj_high", "adj_low", "adj_close")
_SIZE_COLUMNS = ("volume", "turnover", "market_cap")


class PanelExport(NamedTuple):
    """The exported rows, and the withheld dates with their ``status_note``."""

    panel: DataFrame
    withheld: DataFrame


def get_panel_table(spec: FeatureSpec) -> Table:
    """Return the panel table definition for a feature set. Its ``panel_name`` is ``<universe>/<feature set>``."""
    columns_by_table = {
        tables.UNIVERSE: _IDENTIFIER_COLUMNS,
        tables.ADJUSTED_PRICES: _PRICE_COLUMNS,
        tables.RAW_PRICES: _SIZE_COLUMNS,
    }
    columns_by_table[tables.feature_table(spec)] = spec.columns
    columns_ddl = ", ".join(
        f"{name} {table.columns[name]}"
        for table, names in columns_by_table.items()
        for name in names
    )
    schema = (
        f"snapshot_date date, instrument_id bigint, {columns_ddl}, panel_name string"
    )
    return Table(
        "research_panel",
        schema,
        ("panel_name", *tables.BY_MONTH),
        "snapshot_date",
        "panel_name",
    )


def export_panel(
    context: JobContext,
    universe: str,
    features: FeatureSpec,
    start: date | str | None = None,
    end: date | str | None = None,
) -> PanelExport:
    """Publish a universe's members with their prices, unadjusted size columns and features for ready dates in a range.

    Reads stored data without rebuilding it. Every date in the range is overwritten, so re-exporting creates no
    duplicates and removes dates that are no longer ready. Dates outside the range are left unchanged.
    """
    warehouse = context.warehouse
    date_range = parse_date_range(start, end)
    panel_name = f"{universe}/{features.name}"
    panel_table = get_panel_table(features)
    feature_table = tables.feature_table(features)
    readiness_by_date = {
        row.trade_date: row
        for row in warehouse.read(tables.READINESS, *date_range).collect()
    }
    dataset_names = {
        feature_table: features.name,
        panel_table: panel_name,
        WITHHELD_DATES_TABLE: panel_name,
    }
    stored_dates_df = union_all(
        warehouse.read(table, *date_range, name=dataset_names[table]).select(
            "snapshot_date"
        )
        for table in dataset_names
    )
    has_no_status = (
        not_in_dates("snapshot_date", [day for day in readiness_by_date if day])
        | F.col("snapshot_date").isNull()
    )
    dates = sorted(
        {
            *readiness_by_date,
            *collect_distinct_dates(
                stored_dates_df.filter(has_no_status), "snapshot_date"
            ),
        }
    )
    ready_dates = {
        day for day, readiness in readiness_by_date.items() if readiness.research_ready
    }
    status_notes = {
        day: (
            readiness_by_date[day].status_note
            if day in readiness_by_date
            else UNGRADED_NOTE
        )
        for day in dates
        if day not in ready_dates
    }

    def select_bar_columns(bars_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return hint_shuffle_join(
            bars_df.selectExpr("instrument_id", "trade_date AS snapshot_date", *columns)
        )

    with context.booked(EXPORT_PANEL, dates) as run:
        members_df = warehouse.read_slices(
            tables.UNIVERSE, ready_dates, name=universe
        ).filter("included_flag")
        raw_bars_df = get_latest_bars(
            warehouse.read_slices(tables.RAW_PRICES, ready_dates),
            through=_SIZE_COLUMNS[-1],
        )
        joined_df = (
            warehouse.read_slices(feature_table, ready_dates, name=features.name)
            .join(
                hint_shuffle_join(members_df.select(*_PANEL_KEY, *_IDENTIFIER_COLUMNS)),
                _PANEL_KEY,
            )
            .join(
                select_bar_columns(
                    warehouse.read_slices(tables.ADJUSTED_PRICES, ready_dates),
                    _PRICE_COLUMNS,
                ),
                _PANEL_KEY,
                "left",
            )
            .join(select_bar_columns(raw_bars_df, _SIZE_COLUMNS), _PANEL_KEY, "left")
        )
        metrics = WriteMetrics(dates)
        panel_df = warehouse.replace(
            panel_table,
            joined_df.withColumn("panel_name", F.lit(panel_name)),
            dates,
            name=panel_name,
            tally=metrics,
        )
        notes_df = create_local_df(
            context.spark,
            ((*date_and_note, panel_name) for date_and_note in status_notes.items()),
            WITHHELD_DATES_TABLE.columns,
        )
        withheld_df = warehouse.replace(
            WITHHELD_DATES_TABLE, notes_df, dates, name=panel_name
        )
        row_counts, _ = metrics.totals()
        for day in dates:
            run.outcomes[day] = JobOutcome(
                SUCCESS if day in ready_dates else WARNING,
                row_counts[day],
                status_notes.get(day),
            )
    return PanelExport(panel_df.drop("panel_name"), withheld_df.drop("panel_name"))
