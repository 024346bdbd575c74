"""Table partition layout, and partition pruning by date, name or instrument.

``year`` and ``month`` are derived from the table's date column, and ``bucket`` from a hash of ``instrument_id``. String
partition values are slugified to be path-safe, and the original value is stored in the data files as ``true_<column>``.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.config import TRADED_MARKETS
from closebook.functions.dates import (
    days_between,
    first_of_month,
    month_partition,
    year_partition,
)
from closebook.functions.text import slugify_value, slugify
from closebook.sources.tables import SINGLE_PARTITION, Table

# Spark's partition directory value for nulls and empty strings.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Holds small appends for any date, one file each, until they are compacted into their monthly partitions.
RECENT_PARTITION = "year=recent/month=recent"
_KNOWN_SAFE_VALUES = ("COMMON", *TRADED_MARKETS)

SMALL_BUCKET_INSTRUMENTS = 1024
_TARGET_BUCKET_COUNT = 64
# One month of adjusted prices for this many instruments is about one full-size Parquet file.
_MAX_BUCKET_INSTRUMENTS = 1 << 17


def choose_bucket_count(
    num_instruments: int, small_bucket_size: int = SMALL_BUCKET_INSTRUMENTS
) -> int:
    """Choose a power-of-two bucket count for a table with the given number of instruments.

    Updating one instrument rewrites its whole bucket, so buckets hold at most ``small_bucket_size`` instruments until
    there are 64 buckets. After that, buckets grow to the target file size before the count increases again.
    """
    min_buckets = max(
        min(num_instruments / small_bucket_size, _TARGET_BUCKET_COUNT),
        num_instruments / _MAX_BUCKET_INSTRUMENTS,
        1,
    )
    return 1 << (ceil(min_buckets) - 1).bit_length()


def instrument_bucket(buckets: int) -> Column:
    """Return the hash bucket of ``instrument_id`` as a string column."""
    return F.expr(f"CAST({_bucket_sql(buckets)} AS STRING)")


def with_partition_columns(
    table: Table, df: DataFrame, buckets: int, known_paths: Iterable[str] = ()
) -> DataFrame:
    """Add the table's partition columns to ``df``.

    Slugifying requires a regular expression, so it is skipped for values already known to be path-safe: the common
    markets and asset types, and the partition values in ``known_paths``.
    """
    string_cols = _string_partition_columns(table)
    joined_paths = "/".join(known_paths)
    known_values = {
        value
        for column in string_cols
        for value in re.findall(f"{column}=([^/]+)", joined_paths)
    }
    safe_values = sorted(
        value
        for value in known_values.union(_KNOWN_SAFE_VALUES)
        if value == slugify_value(value)
    )
    columns = {f"true_{column}": F.col(column) for column in string_cols}
    columns |= {
        name: F.when(F.col(name).isin(safe_values), F.col(name)).otherwise(
            slugify(name)
        )
        for name in string_cols
    }
    if "month" in table.folders:
        columns |= {
            "year": year_partition(table.sliced_by),
            "month": month_partition(table.sliced_by),
        }
    if "bucket" in table.folders:
        columns["bucket"] = instrument_bucket(buckets)
    if table.folders == SINGLE_PARTITION:
        columns[SINGLE_PARTITION[0]] = F.lit("all")
    return df.withColumns(columns)


def partition_hash(table: Table, buckets: int | None) -> Column:
    """Return an integer hash of a row's partition values, which is much more compact than the partition path."""
    derived_exprs = {
        "year": f"year({table.sliced_by})",
        "month": f"month({table.sliced_by})",
        "bucket": _bucket_sql(buckets),
        SINGLE_PARTITION[0]: "0",
    }
    return F.expr(
        f"hash({', '.join(derived_exprs.get(column, column) for column in table.folders)})"
    )


def partitioned_schema(table: Table) -> str:
    """Return the DDL schema of the output of :func:`with_partition_columns`."""
    extra_columns = [f"true_{column}" for column in _string_partition_columns(table)]
    extra_columns += [column for column in table.folders if column not in table.columns]
    return ", ".join([table.schema, *(f"{name} string" for name in extra_columns)])


def data_file_schema(table: Table) -> str:
    """Return the DDL schema of the non-partition columns, which come first in each of the table's data files."""
    return ", ".join(
        f"{name} {data_type}"
        for name, data_type in table.columns.items()
        if name not in table.folders
    )


def logical_column_exprs(table: Table) -> list[str]:
    """Return SQL expressions that select the table's logical columns from its partitioned schema."""
    return [
        f"true_{name} AS {name}" if name in _string_partition_columns(table) else name
        for name in table.columns
    ]


@dataclass(frozen=True)
class PartitionScope:
    """A subset of a table's partitions.

    Attributes:
        paths: The selected paths for each filtered partition level. The ``year`` level covers both year and month.
        start: With ``end``, an open-ended date range, whose partitions cannot be enumerated in advance.
    """

    table: Table
    paths: Mapping[str, list[str]] = field(default_factory=dict)
    start: date | None = None
    end: date | None = None

    @classmethod
    def of(
        cls,
        table: Table,
        dates: Collection[date | None] | None = None,
        name: str | None = None,
        partition_filters: Mapping[str, Collection] | None = None,
    ) -> PartitionScope:
        """Build the scope of the partitions that match ``dates``, ``name`` and the values in ``partition_filters``."""
        values = {
            **(partition_filters or {}),
            **({} if name is None else {table.named_by: [name]}),
        }
        paths = {
            level: {build_partition_path({level: value}) for value in values[level]}
            for level in values
        }
        if dates is not None:
            paths[_date_partition_level(table)] = {
                date_partition_path(table, day) for day in dates
            }
        return cls(
            table,
            {level: sorted(paths[level]) for level in table.folders if level in paths},
        )

    @classmethod
    def around(cls, table: Table, partitions: Collection[str]) -> PartitionScope:
        """Build the smallest scope that contains all the given partition paths."""
        parts = [re.split("/(?!month=)", partition) for partition in partitions]
        return cls(
            table,
            {
                level: sorted({path[n] for path in parts})
                for n, level in enumerate(_partition_levels(table))
            },
        )

    @property
    def is_empty(self) -> bool:
        return not all(self.paths.values())

    @property
    def is_open(self) -> bool:
        return (
            bool(self.start or self.end)
            and _date_partition_level(self.table) in self.table.folders
        )

    def pattern(self, down_to_dates: bool = False) -> str:
        """Build a partition glob relative to the table root. ``down_to_dates`` stops it at the year or date level."""
        globs = []
        for level, columns in _partition_levels(self.table).items():
            if down_to_dates and level == _date_partition_level(self.table):
                return "/".join([*globs, f"{level}=*"])
            recent = (
                [RECENT_PARTITION]
                if level == "year" and self.table.takes_bookings
                else []
            )
            globs += (
                [build_glob(self.paths[level] + recent)]
                if level in self.paths
                else [f"{name}=*" for name in columns]
            )
        return "/".join(globs)

    def closed(self, date_partitions: Iterable[str]) -> PartitionScope:
        """Resolve the open-ended date range to explicit paths, given the existing year or date partitions."""
        values = {path.rpartition("=")[2] for path in date_partitions}
        first, last = self.start or date.min, self.end or date.max
        if "month" in self.table.folders:
            days = [
                date(int(year), month, 1)
                for year in values
                if year.isdigit()
                for month in range(1, 13)
            ]
            first = first_of_month(first)
        else:
            days = [
                date.fromisoformat(value) for value in values - {_NULL_PARTITION_VALUE}
            ]
        selected_dates = [
            self.start or self.end,
            *(day for day in days if first <= day <= last),
        ]
        return PartitionScope(
            self.table,
            {**self.paths, **PartitionScope.of(self.table, selected_dates).paths},
        )

    def in_any_bucket(self) -> PartitionScope:
        """Return this scope without its bucket filter, for a copy of the table that may be bucketed differently."""
        return replace(
            self,
            paths={
                level: paths for level, paths in self.paths.items() if level != "bucket"
            },
        )

    def covers(self, other: PartitionScope) -> bool:
        """Return whether this scope contains every partition of ``other``."""
        return all(
            level in other.paths and {*other.paths[level]} <= {*paths}
            for level, paths in self.paths.items()
        )

    def overlaps(self, other: PartitionScope) -> bool:
        """Return whether the two scopes share a partition."""
        return all(
            {*paths} & {*other.paths[level]}
            for level, paths in self.paths.items()
            if level in other.paths
        )

    def condition(self) -> str:
        """Build a SQL predicate that matches the rows in these partitions. The rows must have partition columns."""
        predicates = ["true"]
        month_matches = [
            re.fullmatch(r"year=(\d{4})/month=(\d+)", path)
            for path in self.paths.get("year", ())
        ]
        if month_matches and all(month_matches):
            # Unlike the partition path predicate, this date range is pushed down to the Parquet scan.
            first, last = (
                match.expand(r"DATE '\1-\2-01'")
                for match in (month_matches[0], month_matches[-1])
            )
            predicates.append(
                f"{self.table.sliced_by} >= {first} AND {self.table.sliced_by} <= last_day({last})"
            )
        for level, paths in self.paths.items():
            columns = _partition_levels(self.table)[level]
            parts = (
                f"'{name}=' || coalesce(nullif(string({name}), ''), '{_NULL_PARTITION_VALUE}')"
                for name in columns
            )
            predicates.append(
                f"concat_ws('/', {', '.join(parts)}) IN ({', '.join(map(repr, ['', *paths]))})"
            )
        return " AND ".join(predicates)


def date_partition_path(table: Table, day: date | None) -> str:
    """Build the date part of a partition path: year and month for monthly tables, otherwise the date itself."""
    if "month" in table.folders:
        return build_partition_path(
            {"year": day and f"{day.year:04d}", "month": day and f"{day.month:02d}"}
        )
    return build_partition_path({table.sliced_by: day})


def parse_partition_dates(table: Table, partition_path: str) -> list[date]:
    """Return the dates a partition path covers, or an empty list if the table is not partitioned by date."""
    values = dict(part.split("=") for part in partition_path.split("/"))
    if values.get("month", "").isdigit():
        month_start = date(int(values["year"]), int(values["month"]), 1)
        return days_between(
            month_start, first_of_month(month_start, 1) - timedelta(days=1)
        )
    day = values.get(table.sliced_by, _NULL_PARTITION_VALUE)
    return [] if day == _NULL_PARTITION_VALUE else [date.fromisoformat(day)]


def build_partition_path(values: Mapping[str, object]) -> str:
    """Build a Hive-style partition path from a mapping of columns to values."""
    slugs = {
        column: "" if value is None else slugify_value(str(value))
        for column, value in values.items()
    }
    return "/".join(
        f"{column}={value or _NULL_PARTITION_VALUE}" for column, value in slugs.items()
    )


def build_glob(paths: Iterable[str]) -> str:
    """Build a glob that matches exactly the given paths."""
    return "{" + ",".join(sorted(set(paths))) + "}"


def _bucket_sql(buckets: int | None) -> str:
    return f"pmod(xxhash64(instrument_id), {buckets})"


def _string_partition_columns(table: Table) -> list[str]:
    return [column for column in table.folders if table.columns.get(column) == "string"]


def _partition_levels(table: Table) -> dict[str, tuple[str, ...]]:
    return {
        name: ("year", "month") if name == "year" else (name,)
        for name in table.folders
        if name != "month"
    }


def _date_partition_level(table: Table) -> str | None:
    return "year" if "year" in table.folders else table.sliced_by
