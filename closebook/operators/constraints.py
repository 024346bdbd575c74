"""Table constraints that Parquet does not enforce: not-null, unique key and foreign key.

The audit counts violations in any table. Not-null and unique constraints are also enforced on writes to
``ENFORCED_TABLES``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.config import FeatureSpec
from closebook.operators.instruments import INSTRUMENT_KEY
from closebook.operators.relational import union_all
from closebook.sources import tables
from closebook.sources.tables import Table


class TableConstraints(NamedTuple):
    """A table's unique keys and nullable columns. All other columns are required."""

    keys: list[tuple[str, ...]]
    optional: tuple[str, ...]


CONSTRAINTS = {
    tables.CALENDAR: TableConstraints(
        [("trade_date",)],
        ("open_time", "close_time", "prev_trade_date", "next_trade_date"),
    ),
    tables.INSTRUMENTS: TableConstraints(
        [("instrument_id",), INSTRUMENT_KEY], ("listing_date", "delisting_date")
    ),
    tables.LISTING_HISTORY: TableConstraints(
        [("instrument_id", "effective_from")], ("effective_to", "note")
    ),
    tables.ETF_METADATA: TableConstraints(
        [("instrument_id",)],
        ("underlying_index", "category", "management_company", "expense_ratio"),
    ),
    tables.EVENTS: TableConstraints(
        [("event_id",)],
        (
            "announce_date",
            "ex_date",
            "effective_date",
            "ratio_value",
            "cash_value",
            "raw_payload",
        ),
    ),
    tables.RAW_PRICES: TableConstraints(
        [], ("turnover", "market_cap", "shares_outstanding")
    ),
    tables.READINESS: TableConstraints([("trade_date",)], ("status_note",)),
    tables.LEDGER: TableConstraints(
        [("ingest_run_id",)],
        ("target_date", "finished_at", "row_count", "error_message"),
    ),
    tables.INDEX_BARS: TableConstraints([], ("volume", "turnover")),
    tables.RUN_LOG: TableConstraints(
        [], ("target_date", "row_count", "message", "artifacts", "metadata")
    ),
    **dict.fromkeys(
        tables.CORRECTIONS, TableConstraints([("payload_id",)], ("payload",))
    ),
    **dict.fromkeys(
        tables.CORRECTIONS.values(),
        TableConstraints([("correction_id",)], ("payload",)),
    ),
    tables.FACTORS: TableConstraints(
        [("instrument_id", "trade_date", "factor_version")],
        ("cumulative_factor", "oversize_factor", "imported"),
    ),
    tables.CHECK_RESULTS: TableConstraints(
        [("target_date", "data_domain", "check_name", "run_id")], ("run_id", "detail")
    ),
    tables.ADJUSTED_PRICES: TableConstraints(
        [("instrument_id", "trade_date")], ("turnover", "event_count", "imported")
    ),
    tables.UNIVERSE: TableConstraints(
        [("universe_name", "snapshot_date", "instrument_id")], ("exclusion_reason",)
    ),
    tables.feature_table(FeatureSpec()): TableConstraints(
        [("feature_set_name", "snapshot_date", "instrument_id")],
        tuple(FeatureSpec().columns),
    ),
}
ENFORCED_TABLES = (
    tables.CALENDAR,
    tables.INSTRUMENTS,
    tables.LISTING_HISTORY,
    tables.ETF_METADATA,
    tables.FACTORS,
    tables.CHECK_RESULTS,
    tables.READINESS,
)


class ConstraintError(ValueError):
    """Raised when a write violates a constraint. The table is left unchanged."""


def enforce_constraints(table: Table, df: DataFrame) -> DataFrame:
    """Add checks that fail the write job on a duplicate key or a null in a required column.

    If a ``merge_action`` column is present, violations among existing rows are left to the audit, so that one bad
    seed row does not block every later merge.
    """
    if table not in ENFORCED_TABLES:
        return df
    df = df.coalesce(1) if table.is_small else df
    unique_keys = CONSTRAINTS[table].keys
    first_col = next(iter(table.columns))
    action_sql = "merge_action" if "merge_action" in df.columns else "'inserted'"
    count_cols = {f"_copies{i}": ",".join(key) for i, key in enumerate(unique_keys)}
    violation_conditions = {
        "required": f"{action_sql} <> 'kept' AND ({_missing_required_sql(table)})"
    }
    violation_conditions |= {
        f"unique({key})": f"{action_sql} = 'inserted' AND {name} > 1"
        for name, key in count_cols.items()
    }
    when_clauses = (
        f"WHEN {condition} THEN raise_error('{table.name} breaks {constraint}')"
        for constraint, condition in violation_conditions.items()
    )
    with_key_counts = df.selectExpr(
        "*",
        *(
            f"count(*) OVER (PARTITION BY {key}) AS {name}"
            for name, key in count_cols.items()
        ),
    )
    return with_key_counts.withColumn(
        first_col, F.expr(f"CASE {' '.join(when_clauses)} ELSE {first_col} END")
    ).drop(*count_cols)


@contextmanager
def refusals() -> Iterator[None]:
    """Re-raise a job failure from :func:`enforce_constraints` as a :class:`ConstraintError` naming the constraint."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(r"\[USER_RAISED_EXCEPTION] (\w+ breaks \S+)", str(error)):
            raise ConstraintError(f"a row for {match[1]}") from error
        raise


def count_constraint_violations(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Count the violating rows for each table and constraint.

    ``required`` counts rows with a null in a required column, ``unique(...)`` counts rows beyond the first for each
    key, and ``known_instrument`` counts rows whose instrument is not in the instrument master. Bars and log entries
    may contain duplicates; the daily checks report duplicate bars by date. A missing table has no violations.
    """
    known_instruments = read_table(tables.INSTRUMENTS).selectExpr("instrument_id")
    reports = []
    for table, (unique_keys, _) in CONSTRAINTS.items():
        df = read_table(table)
        violations = {
            "required": df.selectExpr(
                f"IF({_missing_required_sql(table)}, 1, 0) AS count"
            )
        }
        for key in unique_keys:
            violations[f"unique({','.join(key)})"] = df.groupBy(*key).agg(
                F.expr("count(*) - 1 AS count")
            )
        if "instrument_id" in table.columns and table != tables.INSTRUMENTS:
            violations["known_instrument"] = (
                df.groupBy("instrument_id")
                .count()
                .join(known_instruments, "instrument_id", "left_anti")
            )
        for constraint, counts in violations.items():
            label_exprs = (
                f"'{table.name}' AS table_name",
                f"'{constraint}' AS constraint_name",
            )
            reports.append(
                counts.selectExpr(*label_exprs, "coalesce(sum(count), 0) AS violations")
            )
    return union_all(reports)


def _missing_required_sql(table: Table) -> str:
    required_exprs = [
        name for name in table.columns if name not in CONSTRAINTS[table].optional
    ]
    if table == tables.FACTORS:
        required_exprs.append("coalesce(cumulative_factor, oversize_factor)")
    return " OR ".join(f"{expr} IS NULL" for expr in required_exprs)
