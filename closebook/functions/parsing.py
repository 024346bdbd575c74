"""Strict parsers for string fields in feeds.

Each takes the name of a stripped string column and returns null for malformed values. Input is validated with regular
expressions because Spark's casts alone are too lenient: they accept ``7d`` as a number and ``2025-06`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted boolean strings, compared in lower case.
TRUE_VALUES = ("1", "true", "y", "yes", "t")
FALSE_VALUES = ("0", "false", "n", "no", "f")

# Accepted formats, in order: a decimal with optional sign and exponent; yyyy-M-d or yyyy/M/d; yyyyMMdd; H:m or H:m:s.
NUMBER_PATTERN = r"^[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"
SEPARATED_DATE_PATTERN = r"^(?!0000)\d{4}([-/])\d\d?\1\d\d?\z"
COMPACT_DATE_PATTERN = r"^(?!0000)\d{8}\z"
TIME_PATTERN = r"^([01]?\d|2[0-3])(:[0-5]?\d){1,2}\z"


def parse_number(text: str) -> Column:
    """Parse a finite double."""
    value = f"try_cast({text} AS DOUBLE)"
    return F.expr(
        f"IF({text} RLIKE r'{NUMBER_PATTERN}' AND abs({value}) < double('inf'), {value}, NULL)"
    )


def parse_decimal(text: str, decimal_type: str) -> Column:
    """Parse a value as ``decimal_type``, rounding half up. Values that overflow the type become null."""
    # Tiny values round to zero at any scale, and rescaling something like 1e-999999999 would take minutes.
    safe_text = f"IF(abs(try_cast({text} AS DOUBLE)) < 1e-40, '0', {text})"
    return F.expr(
        f"IF({text} RLIKE r'{NUMBER_PATTERN}', try_cast({safe_text} AS {decimal_type}), NULL)"
    )


def parse_integer(text: str) -> Column:
    """Parse a number and truncate it toward zero. Casting via decimal preserves precision for counts above 2**53."""
    return parse_decimal(text, "decimal(38,19)").try_cast("bigint")


def parse_flag(text: str) -> Column:
    """Parse a boolean, ignoring case."""
    return F.expr(
        f"CASE WHEN lower({text}) IN {TRUE_VALUES} THEN true WHEN lower({text}) IN {FALSE_VALUES} THEN false END"
    )


def parse_date(text: str) -> Column:
    """Parse a valid calendar date."""
    return F.expr(f"""try_cast(CASE
            WHEN {text} RLIKE r'{SEPARATED_DATE_PATTERN}' THEN replace({text}, '/', '-')
            WHEN {text} RLIKE r'{COMPACT_DATE_PATTERN}'
                THEN concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))
        END AS DATE)""")


def parse_time(text: str) -> Column:
    """Parse a time of day into an ``HH:mm:ss`` string."""
    parts = ", ".join(
        f"lpad(split_part({text}, ':', {part}), 2, '0')" for part in (1, 2, 3)
    )
    return F.expr(f"IF({text} RLIKE r'{TIME_PATTERN}', concat_ws(':', {parts}), NULL)")
