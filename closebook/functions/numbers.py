"""Comparisons of computed doubles that tolerate floating-point error.

Spark's ``round`` converts every value to a decimal and back, which costs more than the upstream window functions. These
expressions use only double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Returns are compared at this precision, so a 1e-16 residual from a split adjustment does not count as a price change.
COMPARISON_DECIMALS = 9
EPSILON = 10.0**-COMPARISON_DECIMALS


def round_for_comparison(expr: str, decimals: int = COMPARISON_DECIMALS) -> Column:
    """Round the SQL expression ``expr`` half away from zero, for ranking and comparison."""
    scaled = f"(({expr}) * 1e{decimals})"
    tie_rounded_toward_zero = f"({scaled} - rint({scaled})) * signum({scaled}) = 0.5D"
    return F.expr(
        f"(rint({scaled}) + IF({tie_rounded_toward_zero}, signum({scaled}), 0)) / 1e{decimals}"
    )


def exceeds(expr: str, threshold: float) -> Column:
    """Return whether the SQL expression ``expr`` is greater than ``threshold`` after rounding."""
    return round_for_comparison(expr) > threshold
