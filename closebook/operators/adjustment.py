"""Price adjustment for splits and share issues.

Prices are forward-adjusted: from an event's date onward they are multiplied by its ratio, and earlier bars never
change. Events are first aggregated into a few factor intervals per instrument, so adjusting the bars takes one join
and no sort by date.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.dates import is_valid_on, utc_date
from closebook.functions.event_types import affects_factor, canonical_event_type
from closebook.operators.actions import get_dated_events
from closebook.operators.bars import (
    BAR_KEY,
    get_latest_bars,
    filter_traded_markets,
    get_traded_keys,
)
from closebook.operators.ordering import running_product, running_sum, with_running
from closebook.operators.relational import semi_join_keys, hint_shuffle_join
from closebook.operators.rolling import repartition_by_instrument

AS_KNOWN_VERSION = "as_known"
FACTOR_DECIMAL_PLACES = 10
PRICE_COLUMNS = ("open", "high", "low", "close")


def _is_adjusting_event() -> Column:
    return F.expr("coalesce(ratio_value > 0, false)") & affects_factor("event_type")


def _round_factor(factor: Column) -> Column:
    """Round half up, first rounding to 15 significant digits so floating-point error cannot round a tie down."""
    return F.round(
        F.format_string("%.14e", factor).cast("double"), FACTOR_DECIMAL_PLACES
    )


def filter_adjusting_events(events_df: DataFrame) -> DataFrame:
    """Return dated events with a positive ratio and a type that affects prices. Duplicates are not removed."""
    return get_dated_events(events_df).filter(_is_adjusting_event())


def compute_daily_ratios(adjusting_events_df: DataFrame) -> DataFrame:
    """Compute the combined ``ratio`` and number of ``events`` per instrument and event date."""
    return adjusting_events_df.groupBy("instrument_id", "event_date").agg(
        F.product(F.expr("CAST(ratio_value AS DOUBLE)")).alias("ratio"),
        F.expr("count(*) AS events"),
    )


def build_factor_intervals(adjusting_events_df: DataFrame) -> DataFrame:
    """Build each instrument's ``[valid_from, valid_to)`` intervals with their cumulative factor and event count."""
    date_window = Window.partitionBy("instrument_id").orderBy("event_date")
    return compute_daily_ratios(adjusting_events_df).select(
        "instrument_id",
        F.expr("event_date AS valid_from"),
        F.lead("event_date").over(date_window).alias("valid_to"),
        _round_factor(F.product("ratio").over(date_window)).alias("adjustment_factor"),
        F.sum("events").over(date_window).cast("int").alias("event_count"),
    )


def join_factor_intervals(bars_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """As-of join each bar to the instrument's interval containing its ``trade_date``. Unmatched bars get nulls."""
    join_condition = F.expr("instrument_id = step_instrument") & is_valid_on(
        "trade_date"
    )
    joined_df = bars_df.join(
        intervals_df.withColumnRenamed("instrument_id", "step_instrument"),
        join_condition,
        "left",
    )
    return joined_df.drop("step_instrument", "valid_from", "valid_to")


def with_factors(bars_df: DataFrame, adjusting_events_df: DataFrame) -> DataFrame:
    """Add the cumulative ``adjustment_factor`` and ``event_count`` of adjusting events up to each ``trade_date``."""
    return join_factor_intervals(
        bars_df, build_factor_intervals(adjusting_events_df)
    ).withColumns(
        {
            "adjustment_factor": F.expr("coalesce(adjustment_factor, 1D)"),
            "event_count": F.expr("coalesce(event_count, 0)"),
        }
    )


def with_stored_factors(
    bars_df: DataFrame, factors_df: DataFrame, built_dates_df: DataFrame | None = None
) -> DataFrame:
    """Add ``adjustment_factor``, ``event_count`` and ``imported`` from one stored factor version.

    Dates with no factors were never built, so their bars are dropped. On other dates, a bar without a factor defaults
    to 1 and is flagged as ``factor_missing``. Pass ``built_dates_df`` to avoid a second scan of the factors.
    """
    built_dates_df = F.broadcast(
        factors_df.selectExpr("trade_date").distinct()
        if built_dates_df is None
        else built_dates_df
    )
    decoded_df = decode_factor_rows(factors_df).selectExpr(
        *BAR_KEY, "cumulative_factor", "derived_from_event_count", "imported"
    )
    joined_df = bars_df.join(built_dates_df, "trade_date", "left_semi").join(
        hint_shuffle_join(decoded_df), list(BAR_KEY), "left"
    )
    return joined_df.selectExpr(
        *bars_df.columns,
        "coalesce(cumulative_factor, 1D) AS adjustment_factor",
        "cumulative_factor IS NULL AS factor_missing",
        "coalesce(derived_from_event_count, 0) AS event_count",
        "imported IS TRUE AS imported",
    )


def apply_factors(bars_df: DataFrame) -> DataFrame:
    """Add the adjusted OHLC prices and the asset type derived from the market code. Volume is not adjusted."""
    price_exprs = (
        f"{price} * adjustment_factor AS adj_{price}" for price in PRICE_COLUMNS
    )
    return bars_df.selectExpr(
        "*", *price_exprs, "IF(market_code = 'ETF', 'ETF', 'COMMON') AS asset_type"
    )


def build_adjusted_bars(
    raw_df: DataFrame, events_df: DataFrame, through: str = "shares_outstanding"
) -> DataFrame:
    """Return the latest bars with adjusted prices and their raw columns up to ``through``, in schema order.

    Keeping raw and adjusted prices in the same row avoids a join downstream.
    """
    return apply_factors(
        with_factors(
            repartition_by_instrument(get_latest_bars(raw_df, through)),
            filter_adjusting_events(events_df),
        )
    )


def adjust_with_stored_factors(
    raw_df: DataFrame, factors_df: DataFrame, built_dates_df: DataFrame | None = None
) -> DataFrame:
    """Adjust the latest bars using one stored factor version, retaining turnover. See :func:`with_stored_factors`."""
    return apply_factors(
        with_stored_factors(
            get_latest_bars(raw_df, "turnover"), factors_df, built_dates_df
        )
    )


def to_factor_rows(
    factors_df: DataFrame, version: str, now: datetime, imported: bool = False
) -> DataFrame:
    """Convert to the factor table schema. Factors that overflow the decimal column go in ``oversize_factor``."""
    decimal_factor = "try_cast(adjustment_factor AS DECIMAL(20, 10))"
    return factors_df.selectExpr(
        *BAR_KEY,
        f"{decimal_factor} AS cumulative_factor",
        f"IF({decimal_factor} IS NULL, adjustment_factor, NULL) AS oversize_factor",
        "event_count AS derived_from_event_count",
    ).withColumns(
        {
            "factor_version": F.lit(version),
            "created_at": F.lit(now),
            "imported": F.lit(imported),
        }
    )


def decode_factor_rows(factors_df: DataFrame) -> DataFrame:
    """Cast the factor table's ``cumulative_factor`` to double, falling back to ``oversize_factor``."""
    factor = F.expr("coalesce(CAST(cumulative_factor AS DOUBLE), oversize_factor)")
    return factors_df.withColumn("cumulative_factor", factor).drop("oversize_factor")


def to_adjusted_price_rows(
    adjusted_df: DataFrame, version: str, now: datetime
) -> DataFrame:
    """Convert to the adjusted price table schema. Market and turnover are included so snapshots need no raw bars."""
    price_columns = (f"adj_{price}" for price in PRICE_COLUMNS)
    lineage_columns = (
        "adjustment_factor",
        "event_count",
        "imported" if "imported" in adjusted_df.columns else "false AS imported",
    )
    projected_df = adjusted_df.selectExpr(
        *BAR_KEY,
        "asset_type",
        *price_columns,
        *lineage_columns,
        "market_code",
        "turnover",
    )
    return projected_df.withColumns(
        {
            "adjustment_version": F.lit(version),
            "source_price_type": F.lit("RAW"),
            "built_at": F.lit(now),
        }
    )


def compute_point_in_time_factors(raw_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compute factors without look-ahead bias, using only bars ingested and events stored by each trade date."""
    known_date = F.greatest("event_date", utc_date("created_at"))
    on_time_keys_df = get_traded_keys(
        raw_df.filter(utc_date("ingested_at") <= F.col("trade_date"))
    )
    return with_factors(
        on_time_keys_df,
        filter_adjusting_events(events_df).withColumn("event_date", known_date),
    )


def compute_factors_for_version(
    raw_df: DataFrame, events_df: DataFrame, version: str
) -> DataFrame:
    """Compute factors for the traded keys: point-in-time for ``AS_KNOWN_VERSION``, otherwise from all events."""
    if version == AS_KNOWN_VERSION:
        return compute_point_in_time_factors(raw_df, events_df)
    return with_factors(get_traded_keys(raw_df), filter_adjusting_events(events_df))


def compute_factors_as_of(events_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute each instrument's factor as of ``cutoff_date``, with its event counts and next adjusting event date."""
    event_date = F.expr("coalesce(effective_date, ex_date)")
    adjustment_dates_df = events_df.select(
        "instrument_id",
        "ratio_value",
        F.when(_is_adjusting_event(), event_date).alias("adjusts_on"),
    )
    is_applied = F.col("adjusts_on") <= cutoff_date
    cumulative_factor = F.product(
        F.when(is_applied, F.col("ratio_value").cast("double")).otherwise(1.0)
    )
    return adjustment_dates_df.groupBy("instrument_id").agg(
        F.count("*").alias("stored_events"),
        _round_factor(cumulative_factor).alias("cumulative_factor"),
        F.count_if(is_applied).alias("applied_events"),
        F.min(F.when(~is_applied, F.col("adjusts_on"))).alias("next_event_date"),
    )


def build_event_audit_trail(
    events_df: DataFrame, instruments_df: DataFrame, cutoff_date: date | str
) -> DataFrame:
    """List the given instruments' events up to ``cutoff_date`` with a sequence number, applied flag and running factor."""
    audit_trail_df = (
        semi_join_keys(
            get_dated_events(events_df, cutoff_date),
            instruments_df.selectExpr("instrument_id").distinct(),
        )
        .withColumns(
            {
                "canonical_type": canonical_event_type("event_type"),
                "applied": _is_adjusting_event(),
            }
        )
        .drop("raw_payload")
    )
    return with_running(
        audit_trail_df,
        ["instrument_id"],
        [F.asc_nulls_last("effective_date"), F.asc_nulls_last("ex_date"), "event_id"],
        event_no=running_sum(F.lit(1)),
        running_factor=running_product(
            F.expr("IF(applied, CAST(ratio_value AS DOUBLE), 1D)")
        ),
    ).selectExpr(
        "event_id",
        "instrument_id",
        "CAST(event_no AS INT) AS event_no",
        "event_date",
        "canonical_type",
        "applied",
        "running_factor",
    )


def backward_adjust_bars(raw_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Back-adjust prices and volumes to the share basis of each instrument's last bar, as price charts do."""
    last_bar_dates_df = (
        filter_traded_markets(raw_df)
        .groupBy("instrument_id")
        .agg(F.expr("max(trade_date) AS last_bar"))
    )
    date_desc_window = Window.partitionBy("instrument_id").orderBy(F.desc("event_date"))
    intervals_df = (
        compute_daily_ratios(filter_adjusting_events(events_df))
        .join(last_bar_dates_df, "instrument_id")
        .filter("event_date <= last_bar")
        .select(
            "instrument_id",
            F.lead("event_date").over(date_desc_window).alias("valid_from"),
            F.expr("event_date AS valid_to"),
            F.product("ratio").over(date_desc_window).alias("later_ratio"),
        )
    )
    bars_df = join_factor_intervals(
        repartition_by_instrument(get_latest_bars(raw_df, "volume")), intervals_df
    ).fillna(1.0, "later_ratio")
    price_exprs = (
        f"try_divide({price}, later_ratio) AS back_{price}" for price in PRICE_COLUMNS
    )
    return bars_df.selectExpr(
        *BAR_KEY, "later_ratio", *price_exprs, "volume * later_ratio AS back_volume"
    )
