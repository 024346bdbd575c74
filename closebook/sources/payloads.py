"""Parse landed JSON payloads into typed records, recording a reason for every rejected payload or record.

A *load* is all payloads for one API and request date. It is *clean* if all its payloads and records are valid.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions import parsing
from closebook.functions.dates import in_dates
from closebook.functions.documents import (
    get_json_value,
    pushdown_barrier,
    with_parsed_json,
)
from closebook.functions.text import strip
from closebook.session import stage_as_parquet
from closebook.sources.feeds import ARRIVAL_ORDER_COLUMNS, Feed, Field
from closebook.sources.measures import WriteMetrics

# Codegen emits one method per step. Parsing all fields at once would make the method too large for the JVM to compile.
_FIELDS_PER_STEP = 4
_PARSERS = {
    "number": parsing.parse_number,
    "integer": parsing.parse_integer,
    "flag": parsing.parse_flag,
    "date": parsing.parse_date,
    "time": parsing.parse_time,
}
# SQL predicates that select the entries included in each per-load count.
_LOAD_COUNT_CONDITIONS = {
    "bad_payloads": "verdict = 'bad_payload'",
    "records": "verdict IN ('good', 'bad_record')",
    "bad_records": "verdict = 'bad_record'",
}


def select_feed_payloads(landing_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter a landing table to one API, repartitioning if there are fewer input files than cores.

    JSON compresses so well that a single small file can take minutes to parse.
    """
    payloads_df = landing_df.filter(F.col("api_name") == feed.api_name)
    num_cores = landing_df.sparkSession.sparkContext.defaultParallelism
    return (
        payloads_df.repartition(num_cores, "payload_id")
        if len(landing_df.inputFiles()) < num_cores
        else payloads_df
    )


def explode_payloads(payloads_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode each payload into one row per array element, or one row with a null ``position`` if it has none.

    A payload is a JSON array, or an object with an array under ``data`` or the envelope's list key. ``outcome`` is
    ``ok``, ``invalid_json``, ``refused`` (unsuccessful envelope status, with a ``refusal_message``) or ``bad_shape``.
    ``is_record`` is true for JSON objects; loads drop all other elements.
    """
    envelope = feed.envelope
    list_keys = [None, envelope.list_key, "data"] if envelope else [None, "data"]
    refusal_message = F.lit(None).cast("string")
    if envelope and envelope.success_values:
        error_messages = [
            F.nullif(get_json_value("string", key), F.lit(""))
            for key in ("message", "msg")
        ]
        is_refused = ~get_json_value("string", envelope.status_key).isin(
            *envelope.success_values
        )
        refusal_message = F.when(
            is_refused, F.coalesce(*error_messages, F.lit("unknown error"))
        )
    parsed_df = with_parsed_json(payloads_df, "payload").withColumns(
        {
            "refusal_message": refusal_message,
            "elements": F.coalesce(
                *(get_json_value("array<variant>", key) for key in list_keys)
            ),
        }
    )
    outcome_sql = """CASE WHEN document IS NULL THEN 'invalid_json'
                      WHEN refusal_message IS NOT NULL THEN 'refused'
                      WHEN elements IS NULL THEN 'bad_shape'
                      ELSE 'ok' END AS outcome"""
    metadata_columns = ["api_name", "request_date", "payload_id", "refusal_message"]
    # Compute the outcome before the explode to avoid copying the full document into every exploded row.
    return (
        parsed_df.selectExpr(
            *metadata_columns,
            outcome_sql,
            "IF(refusal_message IS NULL, elements, NULL) AS elements",
        )
        .selectExpr(
            *metadata_columns,
            "outcome",
            "posexplode_outer(elements) AS (position, element)",
        )
        .selectExpr(
            "*",
            "try_variant_get(element, '$', 'struct<any_key: string>') IS NOT NULL AS is_record",
        )
    )


def _coalesce_aliases_sql(field: Field, template: str) -> str:
    """Build SQL that evaluates ``template`` for the first alias whose value is not missing, null or empty."""
    branches = " ".join(
        f"WHEN sent.{alias} <> '' THEN {template.format(alias)}"
        for alias in field.aliases
    )
    return f"CASE {branches} END"


def _extract_field_text(field: Field) -> Column:
    raw_text = F.expr(_coalesce_aliases_sql(field, "sent.{}"))
    return raw_text if field.kind == "text" else strip(raw_text)


def _parse_field_value(field: Field) -> Column:
    text_col = f"{field.name}_text"
    if field.kind == "text":
        # Reject booleans, arrays and objects. Cast to string, they equal their own JSON; a quoted string never does.
        looks_like_json = f"substr({text_col}, 1, 1) IN ('[', '{{') OR {text_col} IN ('true', 'false')"
        path_sql = _coalesce_aliases_sql(field, "'$.{}'")
        return F.expr(
            f"IF(({looks_like_json}) AND to_json(variant_get(element, {path_sql})) = {text_col}, NULL, {text_col})"
        )
    return (
        _PARSERS[field.kind](text_col)
        if field.kind in _PARSERS
        else parsing.parse_decimal(text_col, field.kind)
    )


def _with_parsed_fields(elements_df: DataFrame, feed: Feed) -> DataFrame:
    """Add each field's extracted ``<name>_text`` and its typed value, which is null if the text is malformed."""
    alias_schema = ", ".join(f"{alias}: string" for alias in feed.aliases)
    df = elements_df.selectExpr(
        "*", f"try_variant_get(element, '$', 'struct<{alias_schema}>') AS sent"
    )
    for start in range(0, len(feed.fields), _FIELDS_PER_STEP):
        batch = feed.fields[start : start + _FIELDS_PER_STEP]
        text_df = df.withColumns(
            {f"{field.name}_text": _extract_field_text(field) for field in batch}
        )
        df = text_df.select(
            "*",
            pushdown_barrier(
                *(_parse_field_value(field).alias(field.name) for field in batch)
            ),
        )
    return df


def parse_entries(payloads_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse payloads in one pass into *entries*, from which valid records, rejects and load counts are derived.

    ``verdict`` is ``good``, ``bad_record``, ``bad_payload``, or ``dropped`` for an empty array or a non-object
    element. A bad record lists its ``missing_fields`` and ``malformed_fields`` and keeps its JSON in ``record``.
    """
    sorted_fields = sorted(feed.fields, key=lambda field: field.name)
    missing_sql = ", ".join(
        f"IF({f.name}_text IS NULL, '{f.name}', NULL)"
        for f in sorted_fields
        if f.required
    )
    malformed_sql = ", ".join(
        f"IF({f.name}_text IS NOT NULL AND {f.name} IS NULL, '{f.name}', NULL)"
        for f in sorted_fields
    )
    defaults = {
        f.name: F.coalesce(f.name, F.lit(f.default))
        for f in feed.fields
        if f.default is not None
    }
    validated_df = (
        _with_parsed_fields(explode_payloads(payloads_df, feed), feed)
        .selectExpr(
            "*",
            f"concat_ws(',', {missing_sql}) AS missing",
            f"concat_ws(',', {malformed_sql}) AS malformed",
        )
        .withColumns(defaults)
        .selectExpr(
            "*",
            """CASE WHEN outcome <> 'ok' THEN 'bad_payload'
                    WHEN sent IS NULL THEN 'dropped'
                    WHEN missing <> '' OR malformed <> '' THEN 'bad_record'
                    ELSE 'good' END AS verdict""",
        )
    )
    keep_source_condition = (
        "verdict IN ('good', 'bad_record')"
        if feed.keeps_source
        else "verdict = 'bad_record'"
    )
    output_exprs = [
        "verdict",
        "outcome",
        "refusal_message",
        "IF(verdict = 'bad_record', array_remove(split(missing, ','), ''), NULL) AS missing_fields",
        "IF(verdict = 'bad_record', array_remove(split(malformed, ','), ''), NULL) AS malformed_fields",
        f"IF({keep_source_condition}, to_json(element), NULL) AS record",
        *feed.columns,
    ]
    return validated_df.select(
        "api_name", *ARRIVAL_ORDER_COLUMNS, pushdown_barrier(*map(F.expr, output_exprs))
    )


def select_valid_records(entries_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid typed records with their arrival order columns, whether or not their load is clean."""
    source_columns = ["record"] if feed.keeps_source else []
    return entries_df.filter("verdict = 'good'").selectExpr(
        "api_name", *ARRIVAL_ORDER_COLUMNS, *feed.columns, *source_columns
    )


def select_rejects(entries_df: DataFrame) -> DataFrame:
    """Return the invalid payloads and records in the quarantine table's schema."""
    return entries_df.filter("verdict IN ('bad_payload', 'bad_record')").selectExpr(
        "api_name",
        *ARRIVAL_ORDER_COLUMNS,
        "IF(verdict = 'bad_payload', outcome, verdict) AS reason",
        "refusal_message",
        "missing_fields",
        "malformed_fields",
        "record",
    )


def aggregate_load_counts(entries_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the total and invalid payloads and records per load, and compute any ``extra_aggs``."""
    counts_df = entries_df.groupBy("api_name", "request_date").agg(
        F.expr("count_if(coalesce(position, 0) = 0) AS payloads"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _LOAD_COUNT_CONDITIONS.items()
        ),
        *extra_aggs,
    )
    return counts_df.selectExpr("*", "bad_payloads + bad_records = 0 AS is_clean")


@dataclass(frozen=True)
class LoadSummary:
    """Record and error counts for one request date. The defaults represent a missing load."""

    records: int = 0
    bad_payloads: int = 0
    bad_records: int = 0

    @property
    def is_clean(self) -> bool:
        return self.bad_payloads + self.bad_records == 0


@dataclass(frozen=True)
class ParsedFeed:
    """A feed parsed once and staged as Parquet, for jobs that must know which loads are clean before using any."""

    feed: Feed
    entries: DataFrame
    loads: dict[date, LoadSummary]

    @classmethod
    def parse(
        cls, landing_df: DataFrame, feed: Feed, dates: Collection[date] | None = None
    ) -> ParsedFeed:
        """Parse and stage the loads for the given request dates (default: all), collecting counts during the write.

        A date with no payloads gets an empty load.
        """
        if dates is None:
            request_dates_df = (
                landing_df.filter(F.col("api_name") == feed.api_name)
                .select("request_date")
                .dropna()
            )
            dates = [day for (day,) in request_dates_df.distinct().collect()]
        entries_df = parse_entries(
            select_feed_payloads(
                landing_df.filter(in_dates("request_date", dates)), feed
            ),
            feed,
        )
        metrics = [WriteMetrics(dates) for _ in _LOAD_COUNT_CONDITIONS]
        for metric, condition in zip(metrics, _LOAD_COUNT_CONDITIONS.values()):
            entries_df = metric.watch(
                entries_df, f"IF({condition}, request_date, NULL)"
            )
        entries_df = stage_as_parquet(entries_df, feed.api_name)
        counts = {
            name: metric.totals()[0]
            for name, metric in zip(_LOAD_COUNT_CONDITIONS, metrics)
        }
        return cls(
            feed,
            entries_df,
            {
                day: LoadSummary(**{name: counts[name][day] for name in counts})
                for day in sorted(dates)
            },
        )

    def only(self, dates: Collection[date]) -> ParsedFeed:
        """Filter the feed to the given request dates, using an empty load for any date with no payloads."""
        loads = {day: self.loads.get(day, LoadSummary()) for day in sorted(dates)}
        return ParsedFeed(
            self.feed, self.entries.filter(in_dates("request_date", loads)), loads
        )

    @property
    def clean_dates(self) -> list[date]:
        """The request dates whose load is clean, including empty loads."""
        return [day for day, load in self.loads.items() if load.is_clean]

    @property
    def usable_dates(self) -> list[date]:
        """The request dates whose load is clean and has records."""
        return [
            day for day, load in self.loads.items() if load.is_clean and load.records
        ]

    def clean_records(self) -> DataFrame:
        """Return the records from clean loads."""
        return select_valid_records(
            self.entries.filter(in_dates("request_date", self.usable_dates)), self.feed
        )
