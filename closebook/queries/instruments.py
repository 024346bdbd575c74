"""Queries for instruments, corporate actions and alternative price adjustment methods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.dates import to_trade_date
from closebook.operators import actions, adjustment, bars, instruments, lineage
from closebook.operators.relational import lookup_join
from closebook.plans import builds
from closebook.queries import inputs
from closebook.queries.inputs import read
from closebook.sources.feeds import INSTRUMENT_FEED
from closebook.sources.tables import EVENTS, FACTORS, INSTRUMENTS, RAW_PRICES


def active_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently active, tradable instruments used by loads, coverage checks and the universe."""
    return instruments.filter_active(read(spark, data_dir, INSTRUMENTS)).drop(
        "created_at", "updated_at"
    )


def preferred_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instrument that each unqualified symbol, such as one in a disclosure, resolves to."""
    return instruments.get_preferred_by_symbol(read(spark, data_dir, INSTRUMENTS))


def instrument_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each instrument's version history from the daily lists, since the master is overwritten in place."""
    return instruments.build_change_history(
        inputs.clean_records(spark, data_dir, INSTRUMENT_FEED)
    )


def instrument_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's lineage across market transfers and relistings."""
    return lineage.build_lineages(read(spark, data_dir, INSTRUMENTS))


def doubled_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events stored under identical or corrected dates, which would be double-counted."""
    return actions.find_duplicate_events(read(spark, data_dir, EVENTS))


def events_as_of(
    spark: SparkSession, data_dir: str, *, cut_off: date | str = "2025-05-30"
) -> DataFrame:
    """Return the events effective as of the cutoff date, for instruments that have bars."""
    traded_ids = (
        bars.filter_traded_markets(read(spark, data_dir, RAW_PRICES))
        .selectExpr("instrument_id")
        .distinct()
    )
    events = actions.get_dated_events(read(spark, data_dir, EVENTS), cut_off)
    return lookup_join(events, traded_ids, ["instrument_id"], "left_semi").drop(
        "raw_payload", "created_at", "updated_at"
    )


def cumulative_factor(
    spark: SparkSession, data_dir: str, *, cut_off: date | str = "2025-05-30"
) -> DataFrame:
    """Return the factor as of the cutoff date and its next change date for every instrument that has events."""
    return adjustment.compute_factors_as_of(
        read(spark, data_dir, EVENTS), to_trade_date(cut_off)
    )


def factor_event_trail(
    spark: SparkSession, data_dir: str, *, cut_off: date | str = "2025-05-30"
) -> DataFrame:
    """Return the event-level audit trail of each active instrument's factor as of the cutoff date."""
    active_df = instruments.filter_active(read(spark, data_dir, INSTRUMENTS))
    return adjustment.build_event_audit_trail(
        read(spark, data_dir, EVENTS), active_df, cut_off
    )


def adjust_with_known_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closing prices with stored point-in-time factors, which reflect only what was known on each trade date."""
    version = adjustment.AS_KNOWN_VERSION
    context = inputs.sandbox(spark, data_dir).overriding(
        adjustment={"factor_version": version}
    )
    builds.build_factors(context, builds.get_traded_dates(context))
    adjusted = adjustment.adjust_with_stored_factors(
        context.warehouse.read(RAW_PRICES),
        context.warehouse.read(FACTORS, name=version),
    )
    return adjusted.selectExpr(
        "trade_date",
        "instrument_id",
        "adjustment_factor",
        "factor_missing",
        "adj_close",
    )


def backward_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price and volume history back-adjusted to the current share basis."""
    return adjustment.backward_adjust_bars(
        read(spark, data_dir, RAW_PRICES), read(spark, data_dir, EVENTS)
    )
