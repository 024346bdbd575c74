"""Normalization of free-text corporate action labels to canonical event types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.text import strip

# Aliases of each canonical type, matched after stripping and upper-casing the label.
EVENT_ALIASES = {
    "SPLIT": ("STOCK_SPLIT", "액면분할"),
    "REVERSE_SPLIT": ("STOCK_CONSOLIDATION", "액면병합"),
    "BONUS_ISSUE": ("무상증자",),
    "RIGHTS_ISSUE": ("유상증자",),
    "DIVIDEND_CASH": ("CASH_DIVIDEND", "DIVIDEND", "현금배당"),
    "DIVIDEND_STOCK": ("STOCK_DIVIDEND", "주식배당"),
}

# Event types whose ratio contributes to the price adjustment factor. Dividends are stored but never affect it.
FACTOR_TYPES = ("SPLIT", "REVERSE_SPLIT", "BONUS_ISSUE", "RIGHTS_ISSUE")


def canonical_event_type(label: Column | str) -> Column:
    """Map a label to its canonical type, falling back to the label as an ASCII identifier, then to ``UNKNOWN``.

    This is not idempotent: ``stock split`` becomes ``STOCK_SPLIT`` when it is stored, and then ``SPLIT`` when factors
    are built from the stored value.
    """
    key = F.upper(strip(label))
    pairs = ", ".join(
        f"'{alias}', '{event_type}'"
        for event_type, aliases in EVENT_ALIASES.items()
        for alias in aliases
    )
    identifier = F.btrim(F.regexp_replace(key, "[^A-Za-z0-9_]+", "_"), F.lit("_"))
    return F.coalesce(
        F.try_element_at(F.expr(f"map({pairs})"), key),
        F.nullif(identifier, F.lit("")),
        F.lit("UNKNOWN"),
    )


def affects_factor(label: Column | str) -> Column:
    """Return whether events with this label affect the price adjustment factor."""
    return canonical_event_type(label).isin(*FACTOR_TYPES)
