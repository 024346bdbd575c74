"""Build the derived tables over the full stored history. Each query runs a job in a sandbox and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import in_dates
from closebook.operators.adjustment import decode_factor_rows
from closebook.plans import builds
from closebook.plans.context import SUCCESS, WARNING
from closebook.queries.inputs import sandbox
from closebook.sources import tables


def validate_daily_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on every open or traded date and return each result with the date's overall status."""
    context = sandbox(spark, data_dir)
    checks = builds.validate(context, builds.get_expected_dates(context)).written[
        tables.CHECK_RESULTS
    ]
    return checks.selectExpr(
        "target_date", "check_name", "result", "observed", "date_status", "detail"
    )


def build_price_adjustment_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative factor per traded instrument and date. ``run_status`` is a warning for unsynced dates."""
    context = sandbox(spark, data_dir)
    run = builds.build_factors(context, builds.get_traded_dates(context))
    has_warning = in_dates(
        "trade_date",
        (day for day, outcome in run.outcomes.items() if outcome.status == WARNING),
    )
    factors = decode_factor_rows(run.written[tables.FACTORS]).drop(
        "created_at", "imported"
    )
    return factors.withColumn(
        "run_status", F.when(has_warning, WARNING).otherwise(SUCCESS)
    )


def build_daily_price_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current bar with prices adjusted for splits and share issues."""
    context = sandbox(spark, data_dir)
    run = builds.build_adjusted(
        context, builds.get_traded_dates(context), from_events=True
    )
    return run.written[tables.ADJUSTED_PRICES].drop(
        "built_at", "market_code", "turnover", "event_count", "imported"
    )


def build_universe_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the investable universe for every date. Excluded instruments are retained with their exclusion reason."""
    context = sandbox(spark, data_dir)
    return builds.build_universe(context, builds.get_traded_dates(context)).written[
        tables.UNIVERSE
    ]


def build_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, volatility, liquidity, breakout and relative strength features per universe member and date."""
    context = sandbox(spark, data_dir)
    run = builds.build_features(context, builds.get_traded_dates(context))
    return run.written[tables.feature_table(context.settings.features)]


def update_research_ready_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readiness table after evaluating every open or traded date on outputs derived from its stored bars."""
    context = sandbox(spark, data_dir)
    dates = builds.get_expected_dates(context)
    builds.update_readiness(
        context, dates, outputs=builds.derive_outputs(context, dates)
    )
    return context.warehouse.read(tables.READINESS).drop("updated_at")
