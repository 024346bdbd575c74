"""Detect stored factors and adjusted bars that are stale with respect to the current events.

A row's *state* is its key plus the ``old_factor`` and ``old_event_count`` it was built from. That pair is an exact
fingerprint of the instrument's events up to the row's date: any two event sets that share it produce the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.numbers import EPSILON
from closebook.operators.adjustment import (
    filter_adjusting_events,
    decode_factor_rows,
    with_factors,
)
from closebook.operators.bars import BAR_KEY

# Differences within the tolerance are still restated, but do not block a date.
IS_MATERIAL_CHANGE = (
    f"abs(adjustment_factor - old_factor) > {EPSILON} OR event_count <> old_event_count"
)
_STATE_DIFFERS = "adjustment_factor <> old_factor OR event_count <> old_event_count"


def factor_states(factors: DataFrame, version: str) -> DataFrame:
    """Return the states of a version's stored factors, excluding imported ones, which are not derived from events."""
    derived = (
        decode_factor_rows(factors)
        .filter(F.col("factor_version") == version)
        .filter("imported IS NOT TRUE")
    )
    state_columns = (
        "cumulative_factor AS old_factor",
        "derived_from_event_count AS old_event_count",
    )
    return derived.selectExpr(*BAR_KEY, *state_columns, "false AS is_bar")


def bar_states(adjusted: DataFrame, version: str) -> DataFrame:
    """Return the states of a version's stored adjusted bars, excluding those built from imported factors."""
    derived = adjusted.filter(F.col("adjustment_version") == version).filter(
        "imported IS NOT TRUE"
    )
    state_columns = "adjustment_factor AS old_factor", "event_count AS old_event_count"
    return derived.selectExpr(*BAR_KEY, *state_columns, "true AS is_bar")


def find_stale_instruments(states: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ids of instruments with at least one stale state.

    The event count never decreases over time, so a state that is correct on its first and last date is correct in
    between. Only those two dates are shuffled out of the task that reads an instrument's rows.
    """
    endpoints = F.array(F.min("trade_date"), F.max("trade_date")).alias("ends")
    spans = states.groupBy("instrument_id", "old_factor", "old_event_count").agg(
        endpoints
    )
    return (
        _filter_stale_states(spans.withColumn("trade_date", F.explode("ends")), events)
        .select("instrument_id")
        .distinct()
    )


def find_stale_keys(states: DataFrame, events: DataFrame) -> DataFrame:
    """Return each stale key with its stored state and its expected ``adjustment_factor`` and ``event_count``.

    ``factor_is_stale`` and ``bar_is_stale`` flag which row is stale. If both are, the bar's stored state is returned.
    """
    stale_by_key = _filter_stale_states(states, events).groupBy(
        *BAR_KEY, "adjustment_factor", "event_count"
    )
    old_state = (
        F.expr(f"max_by({name}, is_bar) AS {name}")
        for name in ("old_factor", "old_event_count")
    )
    return stale_by_key.agg(
        *old_state,
        F.expr("bool_or(NOT is_bar) AS factor_is_stale"),
        F.expr("bool_or(is_bar) AS bar_is_stale"),
    )


def find_invalidated_keys(
    keys: DataFrame, old_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return the keys whose state under ``old_events`` would be stale under ``new_events``."""
    renames = {"adjustment_factor": "old_factor", "event_count": "old_event_count"}
    return _filter_stale_states(
        with_factors(keys, filter_adjusting_events(old_events)).withColumnsRenamed(
            renames
        ),
        new_events,
    )


def _filter_stale_states(states: DataFrame, events: DataFrame) -> DataFrame:
    return with_factors(states, filter_adjusting_events(events)).filter(_STATE_DIFFERS)
