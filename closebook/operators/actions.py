"""Corporate actions: upsert disclosures into the event table, compute sync counts, and detect duplicate events."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.dates import in_range
from closebook.functions.event_types import canonical_event_type
from closebook.operators.ordering import with_new_ids
from closebook.operators.relational import get_latest_by_arrival, lookup_join, upsert
from closebook.sources.feeds import ARRIVAL_ORDER_COLUMNS

# Key comparison is null-safe. Dates are part of the key, so a corrected date creates a second event.
EVENT_KEY = (
    "instrument_id",
    "event_type",
    "source",
    "announce_date",
    "ex_date",
    "effective_date",
)
DISCLOSURE_SOURCE = "DART"
UNMAPPED_SAMPLE_SIZE = 10


def get_dated_events(
    events_df: DataFrame, end_date: date | str | None = None
) -> DataFrame:
    """Return events that have an ``event_date`` (effective date, else ex-date), optionally up to ``end_date``."""
    dated_df = events_df.selectExpr(
        "*", "coalesce(effective_date, ex_date) AS event_date"
    )
    return dated_df.filter("event_date IS NOT NULL").filter(
        in_range("event_date", None, end_date)
    )


def build_disclosure_events(disclosures_df: DataFrame) -> DataFrame:
    """Convert disclosures mapped to an instrument into events with canonical types and arrival order columns."""
    classified_df = disclosures_df.withColumn(
        "event_type", canonical_event_type("event_type")
    )
    return classified_df.filter("instrument_id IS NOT NULL").selectExpr(
        "instrument_id",
        "event_type",
        f"'{DISCLOSURE_SOURCE}' AS source",
        "announce_date",
        "ex_date",
        "effective_date",
        "ratio_value",
        "cash_value",
        "record AS raw_payload",
        *ARRIVAL_ORDER_COLUMNS,
    )


def merge_events(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    now: datetime,
    max_id: int | None = None,
) -> DataFrame:
    """Upsert disclosure events into the existing events.

    The latest record for each key overwrites the ratio, cash value and payload of all existing rows with that key.
    If ``existing_df`` is a subset of the table, pass the full table's ``max_id`` so that new IDs are assigned above it.
    """
    existing_ids = existing_df if max_id is None else max_id

    def prepare_inserts(inserts_df: DataFrame) -> DataFrame:
        return with_new_ids(inserts_df, "event_id", EVENT_KEY, existing_ids).withColumn(
            "created_at", F.lit(now)
        )

    latest_df = (
        get_latest_by_arrival(incoming_df, EVENT_KEY)
        .drop(*ARRIVAL_ORDER_COLUMNS)
        .withColumn("updated_at", F.lit(now))
    )
    return upsert(existing_df, latest_df, EVENT_KEY, prepare_inserts)


def compute_daily_sync_counts(
    disclosures_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Compute sync counts for all request dates at once, as if they were synced into ``existing_df`` sequentially.

    A new key counts as an insert on the first date it appears. Every other mapped record counts as an update.
    """
    incoming_df = build_disclosure_events(disclosures_df)
    type_counts_df = (
        incoming_df.groupBy("request_date", "event_type")
        .count()
        .groupBy("request_date")
        .agg(
            F.expr("sum(count) AS mapped"),
            F.expr("sort_array(collect_list(struct(event_type, count))) AS types"),
        )
    )
    first_seen_df = incoming_df.groupBy(*EVENT_KEY).agg(
        F.expr("min(request_date) AS request_date")
    )
    new_keys_df = lookup_join(
        first_seen_df,
        existing_df.selectExpr(*EVENT_KEY).distinct(),
        EVENT_KEY,
        "left_anti",
    )
    insert_counts_df = new_keys_df.groupBy("request_date").agg(
        F.expr("count(*) AS inserted")
    )
    unmapped_sample_df = (
        disclosures_df.filter("instrument_id IS NULL")
        .selectExpr("request_date", "symbol")
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("request_date").orderBy("symbol")),
        )
        .filter(f"place <= {UNMAPPED_SAMPLE_SIZE}")
        .groupBy("request_date")
        .agg(F.expr("sort_array(collect_list(symbol)) AS sample"))
    )
    daily_counts_df = disclosures_df.groupBy("request_date").agg(
        F.expr("count_if(instrument_id IS NULL) AS skipped_unmapped_count")
    )
    for summary_df in (type_counts_df, insert_counts_df, unmapped_sample_df):
        daily_counts_df = daily_counts_df.join(summary_df, "request_date", "left")
    return daily_counts_df.selectExpr(
        "request_date",
        "coalesce(mapped, 0) AS mapped_count",
        "coalesce(inserted, 0) AS inserted_count",
        "coalesce(mapped, 0) - coalesce(inserted, 0) AS updated_count",
        "skipped_unmapped_count",
        "coalesce(transform(types, t -> concat(t.event_type, '=', t.count)), array()) AS event_type_counts",
        "coalesce(sample, array()) AS unmapped_sample",
    )


def find_duplicate_events(events_df: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Find likely duplicates: events with the same instrument, type and amounts on nearby dates.

    Consecutive dates at most ``max_gap_days`` apart belong to the same group (gaps and islands). Events are aggregated
    by date first, so groups are built over dates without comparing events pairwise.
    """
    match_columns = ["instrument_id", "canonical_type", "ratio_value", "cash_value"]
    candidates_df = (
        get_dated_events(events_df)
        .filter("ratio_value IS NOT NULL OR cash_value IS NOT NULL")
        .withColumn("canonical_type", canonical_event_type("event_type"))
    )
    date_window = Window.partitionBy(*match_columns).orderBy("event_date")
    group_window = Window.partitionBy(*match_columns, "chain")
    duplicate_groups_df = (
        candidates_df.groupBy(*match_columns, "event_date")
        .agg(
            F.expr("min(event_id) AS oldest"),
            F.expr("max(event_id) AS newest"),
            F.expr("count(*) AS events"),
        )
        .withColumn(
            "after_gap",
            F.datediff("event_date", F.lag("event_date").over(date_window))
            > max_gap_days,
        )
        .withColumn("chain", F.count_if("after_gap").over(date_window))
        .select(
            *match_columns,
            "event_date",
            F.min("oldest").over(group_window).alias("group_id"),
            F.max("newest").over(group_window).alias("newest_id"),
            F.sum("events").over(group_window).alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return lookup_join(
        candidates_df, duplicate_groups_df, [*match_columns, "event_date"], "inner"
    ).selectExpr(
        "event_id",
        "instrument_id",
        "canonical_type",
        "event_date",
        "group_id",
        "group_size",
        "event_id = newest_id AS is_newest",
    )
