"""Recover from partitions deleted externally, for example by a misconfigured retention rule or an incomplete restore.

Bars can be reloaded from the landed responses, and data derived from them under the current settings can be rebuilt.
Everything else must be restored from a backup: the responses, the instrument master, events, the ledger, and the rows
of other factor versions, universes and feature sets.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from closebook.plans import staleness
from closebook.plans.context import JobContext
from closebook.session import create_local_df
from closebook.sources import layout, tables
from closebook.sources.tables import Table

# Recovery actions: run a catch-up, process the rerun queue, or restore from a backup.
RELOAD = "reload"
REBUILD = "rebuild"
RESTORE = "restore"
_REPORT_COLUMNS = {
    "table_name": "string",
    "folder": "string",
    "first_date": "date",
    "last_date": "date",
    "remedy": "string",
}


class _DataLoss(NamedTuple):
    table: Table
    folder: str
    dates: list[date]
    remedy: str


def lost_folders(context: JobContext) -> DataFrame:
    """Report every missing partition in the daily jobs' tables, with its date range and ``remedy``.

    This only lists directories; it reads no rows and changes nothing.
    """
    return _build_loss_report(context, _find_data_losses(context))


def write_off_replaceable(context: JobContext) -> DataFrame:
    """Mark recoverable missing partitions as empty, and report all missing partitions.

    The affected dates are marked not ready first. Dates with missing bars are left for a catch-up, since a rerun would
    evaluate them on the remaining bars only; the others are queued for a rerun. Factors are rebuilt from events, so any
    imported factors must be imported again. Safe to retry after an interruption.
    """
    losses = _find_data_losses(context)
    reload_dates = {
        day for loss in losses if loss.remedy == RELOAD for day in loss.dates
    }
    rebuild_dates = {
        day for loss in losses if loss.remedy == REBUILD for day in loss.dates
    }
    staleness.withdraw_readiness(context, reload_dates | rebuild_dates)
    staleness.enqueue(context, staleness.LOADED, rebuild_dates - reload_dates)
    for table, (name, _) in _get_recoverable_tables(context).items():
        context.warehouse.write_off(table, name=name)
    return _build_loss_report(context, losses)


def _get_recoverable_tables(context: JobContext) -> dict[Table, tuple[str | None, str]]:
    """Map each table that jobs can repopulate to the dataset name they write under, if any, and its recovery action."""
    settings = context.settings
    return {
        tables.RAW_PRICES: (None, RELOAD),
        tables.INDEX_BARS: (None, RELOAD),
        tables.FACTORS: (settings.adjustment.factor_version, REBUILD),
        tables.ADJUSTED_PRICES: (None, REBUILD),
        tables.UNIVERSE: (settings.universe.name, REBUILD),
        tables.feature_table(settings.features): (settings.features.name, REBUILD),
    }


def _find_data_losses(context: JobContext) -> list[_DataLoss]:
    declared_tables = [
        table for table in vars(tables).values() if isinstance(table, Table)
    ]
    default_recovery = dict.fromkeys(
        [*declared_tables, *tables.CORRECTIONS.values(), staleness.RERUN_QUEUE_TABLE],
        (None, RESTORE),
    )
    losses = []
    for table, (name, table_remedy) in (
        default_recovery | _get_recoverable_tables(context)
    ).items():
        remedy_by_path = dict.fromkeys(context.warehouse.lost_folders(table), RESTORE)
        if remedy_by_path:
            remedy_by_path |= dict.fromkeys(
                context.warehouse.lost_folders(table, name=name), table_remedy
            )
        losses += [
            _DataLoss(table, path, layout.parse_partition_dates(table, path), remedy)
            for path, remedy in remedy_by_path.items()
        ]
    return losses


def _build_loss_report(context: JobContext, losses: list[_DataLoss]) -> DataFrame:
    rows = (
        (table.name, path, min(dates, default=None), max(dates, default=None), remedy)
        for table, path, dates, remedy in losses
    )
    return create_local_df(context.spark, rows, _REPORT_COLUMNS)
