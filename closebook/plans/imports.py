"""Import external adjustment factors, such as vendor-supplied or manually corrected ones, into the factor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from closebook.functions.dates import in_dates
from closebook.operators import adjustment
from closebook.operators.bars import BAR_KEY
from closebook.operators.calendar import collect_distinct_dates
from closebook.plans import staleness
from closebook.plans.builds import FACTOR_KEY
from closebook.plans.context import (
    FAILED,
    IMPORT_FACTORS,
    SUCCESS,
    JobContext,
    JobOutcome,
)
from closebook.session import create_local_df, stage_as_parquet
from closebook.sources import tables

# Maps each per-batch violation count column to the constraint it checks.
_VIOLATION_CONSTRAINTS = {
    "repeated_keys": f"unique({','.join(FACTOR_KEY)})",
    "unknown_instruments": "known_instrument",
    "unusable_rows": "required",
}
_REPORT_COLUMNS = {
    "trade_date": "date",
    **dict.fromkeys(("offered_rows", *_VIOLATION_CONSTRAINTS), "bigint"),
    "status": "string",
}


def import_factors(
    context: JobContext, source_df: DataFrame, version: str
) -> DataFrame:
    """Upsert ``source_df`` (``instrument_id``, ``trade_date``, ``cumulative_factor``) under ``version``, per date.

    All rows for a date are rejected if it has a duplicate instrument, an instrument missing from the master, a null
    key, or a factor that is not finite and positive. Other dates are unaffected. The report contains each date's counts
    and status, plus the count and sum of its stored factors after the import.

    Imported factors are not derived from events, so restatements leave them unchanged. Dates whose adjusted prices were
    built from this version are marked not ready and queued for a rerun, as are dates whose lookback includes them.
    """
    warehouse = context.warehouse
    key_exprs = "CAST(instrument_id AS bigint)", "CAST(trade_date AS date)"
    source_df = stage_as_parquet(
        source_df.selectExpr(
            *key_exprs, "double(cumulative_factor) AS adjustment_factor"
        ),
        "offered-factors",
    )
    counts_by_date = {
        row.trade_date: row
        for row in _count_batch_violations(
            source_df, warehouse.read(tables.INSTRUMENTS)
        ).collect()
    }
    with context.booked(IMPORT_FACTORS, counts_by_date) as run:
        run.outcomes = {
            day: _evaluate_batch(counts) for day, counts in counts_by_date.items()
        }
        if accepted_dates := [
            day for day, outcome in run.outcomes.items() if outcome.status == SUCCESS
        ]:
            adjusted_df = warehouse.read_slices(tables.ADJUSTED_PRICES, accepted_dates)
            affected_df = adjusted_df.filter(F.col("adjustment_version") == version)
            staleness.invalidate_before_change(
                context, staleness.IMPORTED, collect_distinct_dates(affected_df)
            )
            accepted_df = source_df.filter(
                in_dates("trade_date", accepted_dates)
            ).withColumn("event_count", F.lit(0))
            factors_df = adjustment.to_factor_rows(
                accepted_df, version, context.clock(), imported=True
            )
            warehouse.upsert(tables.FACTORS, factors_df, FACTOR_KEY)

    report_df = create_local_df(
        context.spark,
        ((*counts_by_date[day], run.outcomes[day].status) for day in counts_by_date),
        _REPORT_COLUMNS,
    )
    stored_df = adjustment.decode_factor_rows(
        warehouse.read_slices(tables.FACTORS, counts_by_date, name=version)
    )
    totals_df = stored_df.groupBy("trade_date").agg(
        F.expr("count(*) AS stored_rows"),
        F.expr("sum(cumulative_factor) AS factor_sum"),
    )
    return report_df.join(totals_df, "trade_date", "left").fillna(
        0, ["stored_rows", "factor_sum"]
    )


def _count_batch_violations(source_df: DataFrame, master_df: DataFrame) -> DataFrame:
    has_key = "instrument_id IS NOT NULL AND trade_date IS NOT NULL"
    is_valid = (
        f"{has_key} AND adjustment_factor > 0 AND adjustment_factor < double('inf')"
    )
    key_counts_df = source_df.groupBy(*BAR_KEY).agg(
        F.expr("count(*) AS offers"),
        F.expr(f"count_if(({is_valid}) IS NOT TRUE) AS unusable"),
    )
    known_ids_df = master_df.selectExpr("instrument_id", "true AS is_known").distinct()
    return (
        key_counts_df.join(known_ids_df, "instrument_id", "left")
        .groupBy("trade_date")
        .agg(
            F.expr("sum(offers) AS offered_rows"),
            F.expr("count_if(offers > 1) AS repeated_keys"),
            F.expr("count_if(is_known IS NULL) AS unknown_instruments"),
            F.expr("sum(unusable) AS unusable_rows"),
        )
    )


def _evaluate_batch(counts: Row) -> JobOutcome:
    violations = [
        f"{constraint}: {counts[name]} {name.replace('_', ' ')}"
        for name, constraint in _VIOLATION_CONSTRAINTS.items()
        if counts[name]
    ]
    return (
        JobOutcome(FAILED, 0, f"breaks {'; '.join(violations)}")
        if violations
        else JobOutcome(SUCCESS, counts.offered_rows)
    )
