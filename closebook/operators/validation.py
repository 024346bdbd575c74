"""Daily data quality checks, computed for all dates from one shared aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.config import ValidationSpec
from closebook.operators.bars import filter_index_families, filter_traded_markets
from closebook.operators.instruments import with_active_count
from closebook.operators.relational import union_all

CHECK_DOMAIN = "DAILY_PRICE"
NON_NEGATIVE_COLUMNS = ("open", "high", "low", "close", "volume")
# A date fails if any of these counts is above zero.
VIOLATION_COUNT_COLUMNS = ("surplus_rows", "negative_cells", "bad_ohlc_rows")
PRICE_COUNT_COLUMNS = {
    "trade_date": "date",
    **dict.fromkeys(("price_rows", *VIOLATION_COUNT_COLUMNS), "bigint"),
}
HAS_VIOLATIONS = f"{' + '.join(VIOLATION_COUNT_COLUMNS)} > 0"


def count_negative_values(columns: Sequence[str] = NON_NEGATIVE_COLUMNS) -> Column:
    """Count the negative values in each row, ignoring nulls."""
    return F.expr(" + ".join(f"IF({column} < 0, 1, 0)" for column in columns))


def violates_ohlc() -> Column:
    """Return true if a bar's high is below, or its low is above, any of its other OHLC prices."""
    return F.expr("high < greatest(open, close, low) OR low > least(open, close, high)")


def meets_min_coverage(
    count_col: str, expected_count: Column, min_coverage: float
) -> Column:
    """Return true if ``count_col / expected_count`` is at least ``min_coverage``; false if no rows are expected."""
    return F.coalesce(
        F.try_divide(count_col, expected_count) >= min_coverage, F.lit(False)
    )


def price_counts(raw_bars: DataFrame) -> DataFrame:
    """Count ``price_rows`` and violations per date for the traded markets, including duplicate rows.

    Distinct instruments are tracked in a bitmap, so up to 64 consecutive IDs are shuffled as one row.
    """
    block_counts = (
        filter_traded_markets(raw_bars)
        .groupBy("trade_date", F.expr("shiftright(instrument_id, 6) AS id_block"))
        .agg(
            F.expr("count(*) AS price_rows"),
            F.expr(
                "bit_count(bit_or(shiftleft(1L, int(instrument_id & 63)))) AS instruments"
            ),
            F.sum(count_negative_values()).alias("negative_cells"),
            F.count_if(violates_ohlc()).alias("bad_ohlc_rows"),
        )
    )
    counts = block_counts.selectExpr(
        "*", "price_rows - coalesce(instruments, 0) AS surplus_rows"
    )
    return counts.groupBy("trade_date").agg(
        *(F.sum(name).alias(name) for name in ("price_rows", *VIOLATION_COUNT_COLUMNS))
    )


def _build_check(
    name: str,
    observed_col: str,
    pass_condition: Column,
    severity: str,
    *detail: Column | str,
) -> Column:
    detail_parts = (F.lit(part) for part in detail)
    return F.struct(
        F.lit(name).alias("check_name"),
        F.when(pass_condition, "PASS").otherwise(severity).alias("result"),
        F.col(observed_col).alias("observed"),
        F.concat_ws(" ", observed_col, *detail_parts).alias("detail"),
    )


def _build_checks(spec: ValidationSpec) -> Column:
    """Build the array of check results from a date's counts."""

    def check_min_rows(name: str, count_col: str, description: str) -> Column:
        detail = f"{description}; the minimum is {spec.minimum_rows}"
        return _build_check(
            name, count_col, F.col(count_col) >= spec.minimum_rows, "WARN", detail
        )

    def check_no_violations(name: str, count_col: str, description: str) -> Column:
        return _build_check(name, count_col, F.col(count_col) == 0, "FAIL", description)

    expected_count = F.col("active_instruments")
    meets_coverage = meets_min_coverage(
        "price_rows", expected_count, spec.minimum_coverage
    )
    ratio = F.expr(
        "IF(coverage_ratio IS NULL, 'undefined', format_string('%.4f', bround(coverage_ratio, 4)))"
    )
    coverage_detail = (
        "price rows for",
        expected_count,
        "active instruments: ratio",
        ratio,
        f"(minimum {spec.minimum_coverage})",
    )
    warning_checks = F.array(
        check_min_rows("minimum_row_count", "price_rows", "price rows"),
        check_min_rows("index_minimum_row_count", "index_rows", "index rows"),
        _build_check(
            "expected_coverage", "price_rows", meets_coverage, "WARN", *coverage_detail
        ),
    )
    error_checks = F.array(
        check_no_violations(
            "no_duplicate_keys", "surplus_rows", "rows repeat an instrument"
        ),
        check_no_violations(
            "non_negative_columns", "negative_cells", "negative prices or volumes"
        ),
        check_no_violations(
            "ohlc_relationship",
            "bad_ohlc_rows",
            "rows with prices outside low and high",
        ),
    )
    return F.concat(
        warning_checks,
        F.when(F.col("price_rows") > 0, error_checks).otherwise(F.array()),
    )


def run_checks(
    dates: DataFrame,
    raw_bars: DataFrame,
    index_bars: DataFrame,
    roster: DataFrame,
    spec: ValidationSpec = ValidationSpec(),
    precomputed_counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per date and check, with the date's overall ``date_status`` and ``coverage_ratio``.

    Every date gets three warning-level checks: minimum price rows, minimum index rows, and coverage of the active
    instruments. Dates with price rows also get three error-level checks. ``precomputed_counts`` holds the
    :func:`price_counts` of additional dates, which must be excluded from ``raw_bars``.
    """
    index_counts = filter_index_families(index_bars).selectExpr(
        "trade_date", "1 AS index_rows"
    )
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("price_rows", "index_rows", *VIOLATION_COUNT_COLUMNS)
    ]
    extra_counts = [] if precomputed_counts is None else [precomputed_counts]
    counts = (
        union_all(
            [
                dates.selectExpr("trade_date", "true AS wanted"),
                price_counts(raw_bars),
                index_counts,
                *extra_counts,
            ]
        )
        .groupBy("trade_date")
        .agg(F.expr("bool_or(wanted) AS wanted"), *totals)
        .filter("wanted")
    )
    return (
        with_active_count(counts, roster)
        .withColumn("coverage_ratio", F.try_divide("price_rows", "active_instruments"))
        .withColumn("checks", _build_checks(spec))
        .selectExpr(
            "trade_date AS target_date",
            "inline(checks)",
            """CASE WHEN array_contains(checks.result, 'FAIL') THEN 'FAILED'
                    WHEN array_contains(checks.result, 'WARN') THEN 'WARNING'
                    ELSE 'SUCCESS' END AS date_status""",
            "coverage_ratio",
        )
    )


def with_rule_violations(raw_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing the rules each stored row violates; it is empty for valid rows."""
    closed_dates = F.broadcast(
        calendar.filter("NOT is_open").selectExpr("trade_date", "true AS closed")
    )
    rules = {
        "negative_value": count_negative_values() > 0,
        "ohlc_relationship": violates_ohlc(),
        "zero_price": F.expr("open = 0 OR high = 0 OR low = 0 OR close = 0"),
        "closed_date": F.col("closed"),
    }
    violations = F.concat_ws(
        ",", *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    reasons = F.when(violations == "", F.array()).otherwise(F.split(violations, ","))
    return (
        raw_bars.join(closed_dates, "trade_date", "left")
        .withColumn("reasons", reasons)
        .drop("closed")
    )
