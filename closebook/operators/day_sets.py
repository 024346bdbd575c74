"""Bitmap encoding of date sets, so that bar keys are shuffled as one row per 64 days instead of one per day.

A packed row has a ``day_block`` index and a ``day_bits`` bitmap with one bit per date. A null date has a null block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_block(date_col: str) -> Column:
    """Return the index of the 64-day block that contains the date."""
    return F.expr(f"shiftright(unix_date({date_col}), 6)")


def _day_bit(date_col: str) -> Column:
    return F.expr(f"shiftleft(1L, coalesce(unix_date({date_col}) & 63, 0))")


def bitmap_contains_day(bitmap: Column, date_col: str) -> Column:
    """Return whether the date's bit is set in ``bitmap``, which must be the bitmap for that date's block."""
    return bitmap.bitwiseAND(_day_bit(date_col)) != 0


def pack_days(keys: DataFrame, date_col: str) -> DataFrame:
    """Deduplicate the keys and pack ``date_col`` into one bitmap per block."""
    grouped = keys.groupBy(
        *keys.drop(date_col).columns, day_block(date_col).alias("day_block")
    )
    return grouped.agg(F.bit_or(_day_bit(date_col)).alias("day_bits"))


def unpack_days(packed_keys: DataFrame, date_col: str) -> DataFrame:
    """Explode packed rows into one row per date, with the date in ``date_col``."""
    return (
        packed_keys.selectExpr("*", "explode(sequence(0, 63)) AS day_bit")
        .filter("getbit(day_bits, day_bit) = 1")
        .withColumn(date_col, F.expr("date_from_unix_date(day_block * 64 + day_bit)"))
        .drop("day_block", "day_bits", "day_bit")
    )
