"""Streaming jobs over raw bars.

Per-bar state is kept in tables rather than in the state store, because it never expires and a batch needs only the
few dates or instruments that it affects.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import FeatureSpec
from closebook.functions.dates import utc_date, week_start
from closebook.operators import adjustment, features, validation
from closebook.operators.bars import BAR_KEY, get_latest_bars, filter_traded_markets
from closebook.operators.calendar import collect_distinct_dates
from closebook.operators.instruments import filter_active
from closebook.operators.relational import hint_shuffle_join
from closebook.operators.rolling import instrument_window
from closebook.plans.context import JobContext
from closebook.session import materialize
from closebook.sources.tables import BY_MONTH, EVENTS, INSTRUMENTS, RAW_PRICES, Table
from closebook.streaming.runner import StreamJob

_COUNT_COLUMNS = ("price_rows", *validation.VIOLATION_COUNT_COLUMNS, "late_rows")
_ADDITIVE_COUNT_COLUMNS = tuple(
    name for name in _COUNT_COLUMNS if name != "surplus_rows"
)

KEY_COUNTS = Table(
    "daily_check_key_count",
    f"trade_date date, instrument_id bigint, {', '.join(f'{name} bigint' for name in _ADDITIVE_COUNT_COLUMNS)}, last_batch string",
    BY_MONTH,
    "trade_date",
)
LIVE_CHECKS = Table(
    "daily_check_live",
    f"trade_date date, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, status string",
    sliced_by="trade_date",
)
CURRENT_BARS = Table("daily_price_current", RAW_PRICES.schema, BY_MONTH, "trade_date")
WEEKLY_TOTALS = Table(
    "weekly_market_total",
    "market_code string, week_start date, bars bigint, instruments bigint, volume bigint, turnover double",
    sliced_by="week_start",
)


def _update_checks(context: JobContext, batch: DataFrame) -> None:
    warehouse = context.warehouse
    batch_counts_df = materialize(
        filter_traded_markets(batch)
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("price_rows"),
            F.sum(validation.count_negative_values()).alias("negative_cells"),
            F.count_if(validation.violates_ohlc()).alias("bad_ohlc_rows"),
            F.count_if(utc_date("ingested_at") > F.col("trade_date")).alias(
                "late_rows"
            ),
        )
    )
    dates = collect_distinct_dates(batch_counts_df)
    stored_df = hint_shuffle_join(
        warehouse.read_slices(KEY_COUNTS, dates).selectExpr(
            *BAR_KEY, "struct(*) AS stored"
        )
    )
    batch_id = F.lit(context.micro_batch)
    unapplied_df = batch_counts_df.join(stored_df, list(BAR_KEY), "left").filter(
        ~F.col("stored.last_batch").eqNullSafe(batch_id)
    )
    updated_counts = {
        name: F.expr(f"{name} + coalesce(stored.{name}, 0)")
        for name in _ADDITIVE_COUNT_COLUMNS
    }
    warehouse.upsert(
        KEY_COUNTS,
        unapplied_df.withColumns({**updated_counts, "last_batch": batch_id}),
        BAR_KEY,
    )

    key_counts_df = warehouse.read_slices(KEY_COUNTS, dates).selectExpr(
        "*", "price_rows - 1 AS surplus_rows"
    )
    totals_df = key_counts_df.groupBy("trade_date").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS)
    )
    expected_count = F.lit(filter_active(warehouse.read(INSTRUMENTS)).count())
    meets_coverage = validation.meets_min_coverage(
        "price_rows", expected_count, context.settings.validation.minimum_coverage
    )
    status = (
        F.when(F.expr(validation.HAS_VIOLATIONS), "FAILED")
        .when(meets_coverage, "SUCCESS")
        .otherwise("WARNING")
    )
    warehouse.replace(LIVE_CHECKS, totals_df.withColumn("status", status), dates)


def daily_checks_job() -> StreamJob:
    """Build the job that maintains data-quality counts and status per date. Duplicates are detected across batches."""
    return StreamJob(
        "daily_checks", RAW_PRICES, "ingested_at", LIVE_CHECKS, _update_checks
    )


def _update_weekly_totals(context: JobContext, batch: DataFrame) -> None:
    warehouse = context.warehouse
    dates = collect_distinct_dates(filter_traded_markets(batch))
    warehouse.replace(
        CURRENT_BARS,
        get_latest_bars(warehouse.read_slices(CURRENT_BARS, dates).union(batch)),
        dates,
    )
    week_starts = {day - timedelta(days=day.weekday()) for day in dates}
    week_dates = [
        monday + timedelta(days=offset) for monday in week_starts for offset in range(7)
    ]
    totals_df = (
        warehouse.read_slices(CURRENT_BARS, week_dates)
        .groupBy("market_code", week_start("trade_date").alias("week_start"))
        .agg(
            F.expr("count(*) AS bars"),
            F.expr("count(DISTINCT instrument_id) AS instruments"),
            F.expr("sum(volume) AS volume"),
            F.expr("sum(turnover) AS turnover"),
        )
    )
    warehouse.replace(WEEKLY_TOTALS, totals_df, week_starts)


def weekly_totals_job() -> StreamJob:
    """Build the job that maintains weekly volume and turnover per market. Corrections supersede the original bars."""
    return StreamJob(
        "weekly_totals", RAW_PRICES, "ingested_at", WEEKLY_TOTALS, _update_weekly_totals
    )


def recent_bars_table(spec: FeatureSpec) -> Table:
    """Return the feature stream's state table, which holds the latest version of each instrument's recent bars."""
    return Table(f"recent_bar_{spec.name}", RAW_PRICES.schema, ("bucket",))


def _latest_features_table(spec: FeatureSpec) -> Table:
    measures_ddl = ", ".join(f"{name} double" for name in ("adj_close", *spec.measures))
    schema = f"instrument_id bigint, trade_date date, {measures_ddl}, {spec.breakout} boolean"
    return Table(f"latest_feature_{spec.name}", schema, ("bucket",))


def _update_features(context: JobContext, batch: DataFrame, spec: FeatureSpec) -> None:
    warehouse = context.warehouse
    recent_table = recent_bars_table(spec)
    affected_ids_df = materialize(
        filter_traded_markets(batch).select("instrument_id").distinct()
    )
    bars_df = warehouse.read_instruments(recent_table, affected_ids_df).unionByName(
        batch
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("instrument_id").orderBy(F.desc("trade_date"))
    )
    lookback_df = (
        get_latest_bars(bars_df)
        .withColumn("age", recency_rank)
        .filter(f"age <= {spec.bars_needed}")
    )
    recent_df = warehouse.upsert(recent_table, lookback_df, ["instrument_id"])

    with_factors_df = adjustment.with_factors(
        recent_df,
        adjustment.filter_adjusting_events(
            warehouse.read_instruments(EVENTS, affected_ids_df)
        ),
    )
    features_df = features.with_features(
        adjustment.apply_factors(with_factors_df), spec
    )
    next_trade_date = F.lead("trade_date").over(instrument_window())
    latest_df = features_df.withColumn("following", next_trade_date).filter(
        "following IS NULL"
    )
    warehouse.upsert(_latest_features_table(spec), latest_df, ["instrument_id"])


def latest_features_job(spec: FeatureSpec = FeatureSpec()) -> StreamJob:
    """Build the job that maintains the features of each instrument's latest bar.

    A batch recomputes and rewrites only the affected instruments, and retains only as many bars for each as the longest
    window needs. Older bars are never needed again, since later ones can be corrected but not deleted.
    """
    table = _latest_features_table(spec)
    return StreamJob(
        table.name,
        RAW_PRICES,
        "ingested_at",
        table,
        partial(_update_features, spec=spec),
    )
