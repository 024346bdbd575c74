"""Date expressions and validation of job date arguments. All are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_trade_date(value: date | str) -> date:
    """Convert a date, a datetime or an ISO string of either to a date. Raise ``ValueError`` for anything else."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, date):
        raise ValueError(f"not a date: {value!r}")
    return value.date() if isinstance(value, datetime) else value


def parse_date_range(
    start: date | str | None, end: date | str | None
) -> tuple[date | None, date | None]:
    """Parse the optional bounds of an inclusive date range. Raise ``ValueError`` if ``start`` is after ``end``."""
    start_date, end_date = (
        None if value is None else to_trade_date(value) for value in (start, end)
    )
    if start_date and end_date and start_date > end_date:
        raise ValueError(f"the start {start_date} is after the end {end_date}")
    return start_date, end_date


def days_between(
    start: date | str, end: date | str, *, weekdays_only: bool = False
) -> list[date]:
    """Return the dates in an inclusive range, in ascending order."""
    start_date, end_date = parse_date_range(start, end)
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if not weekdays_only or day.weekday() < 5]


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months (may be negative)."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def in_dates(column: str, dates: Iterable[date | str]) -> Column:
    """Return a predicate that is true where ``column`` is one of ``dates``."""
    date_literals = ", ".join(f"DATE '{to_trade_date(day)}'" for day in dates)
    return F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)


def not_in_dates(column: str, dates: Collection[date]) -> Column:
    """Return the negation of :func:`in_dates`.

    Parquet can prune row groups with a long ``IN`` list but not with ``NOT IN``, so the predicate lists the missing
    days between the given dates instead, unless those outnumber the dates.
    """
    sorted_dates = sorted(map(to_trade_date, dates))
    if not sorted_dates or (sorted_dates[-1] - sorted_dates[0]).days >= 2 * len(
        sorted_dates
    ):
        return ~in_dates(column, sorted_dates)
    gap_dates = sorted(
        set(days_between(sorted_dates[0], sorted_dates[-1])).difference(sorted_dates)
    )
    return ~in_range(column, sorted_dates[0], sorted_dates[-1]) | in_dates(
        column, gap_dates
    )


def in_range(column: str, start: date | str | None, end: date | str | None) -> Column:
    """Return a predicate that is true where ``column`` is in the inclusive range. ``None`` means unbounded."""
    start_date, end_date = parse_date_range(start, end)
    bounds = [
        f"{column} {operator} DATE '{day}'"
        for operator, day in ((">=", start_date), ("<=", end_date))
        if day
    ]
    return F.expr(" AND ".join(bounds) or "true")


def is_valid_on(date_col: str) -> Column:
    """Return a predicate for ``valid_from <= date_col < valid_to``. A null bound means unbounded."""
    return F.expr(
        f"(valid_from IS NULL OR valid_from <= {date_col}) AND (valid_to IS NULL OR {date_col} < valid_to)"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"
    )


def week_start(date_col: str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.expr(f"date_sub({date_col}, weekday({date_col}))")


def year_partition(date_col: str) -> Column:
    """Return the four-digit year partition value."""
    return F.expr(f"lpad(CAST(year({date_col}) AS STRING), 4, '0')")


def month_partition(date_col: str) -> Column:
    """Return the two-digit month partition value."""
    return F.expr(f"lpad(CAST(month({date_col}) AS STRING), 2, '0')")
