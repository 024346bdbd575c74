"""Plain partitioned Parquet tables under one root directory::

    daily_price_raw/market_code=KOSPI/year=2025/month=06/part-....parquet

Writes are copy-on-write. Spark writes the new rows, plus the rows retained from the affected files, to a staging
directory. A new date affects no existing file and is simply added. The files are then swapped as described in
:mod:`~closebook.sources.swaps`, so a table holds either its old or its new rows no matter when a job fails or is
killed. Files are sorted by date and instrument, which lets Parquet skip data outside the requested dates.

Any number of threads and processes may log runs concurrently with :meth:`Warehouse.book`. All other writes use
optimistic concurrency: a change is rejected if its partitions were modified after it was staged, and
:meth:`Warehouse.retrying` retries it. A DataFrame references a snapshot of the files taken between swaps and is valid
until they are replaced, so stage any rows that are needed for longer.

A partition directory is kept even when emptied, and is created together with an empty marker directory under the
table's ``_folders``. A marker without its partition therefore indicates data loss, and reading or writing that
partition raises an error.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache
from itertools import accumulate, islice
from typing import NamedTuple, TypeVar

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.functions.dates import days_between, in_range, in_dates
from closebook.operators.constraints import (
    ENFORCED_TABLES,
    enforce_constraints,
    refusals,
)
from closebook.operators.relational import (
    first_per_key,
    semi_join_keys,
    union_all,
    anti_join_keys,
)
from closebook.session import (
    create_local_df,
    new_scratch_dir,
    stage_as_parquet,
    apply_performance_defaults,
)
from closebook.sources import layout, swaps
from closebook.sources.files import TEMP_SUFFIX, Files
from closebook.sources.ids import IdAllocator
from closebook.sources.layout import PartitionScope
from closebook.sources.measures import (
    WriteMetrics,
    get_max_values_from_footers,
    get_max_values,
)
from closebook.sources.tables import INSTRUMENTS, SINGLE_PARTITION, RAW_PRICES, Table

T = TypeVar("T")

_METADATA_FILE = "_warehouse.json"
# Marker files in a table's root record that it no longer reads from the seed, which partitions have been copied from
# the seed so far, and its bucket count.
_STARTED = "_table_started"
_COPIED = "_copied-"
_BUCKETS = "_buckets-"
_PARTITION_MARKERS_DIR = "_folders"
_WRITE_OPTIONS = {
    # Parquet skips whole row groups and pages, so keep both small enough to span only a few dates.
    "parquet.block.row.count.limit": 1 << 17,
    "parquet.page.row.count.limit": 1 << 11,
    # The v2 delta encodings store sorted ids and symbols in a few bits each.
    "parquet.writer.version": "v2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


class WriteConflict(RuntimeError):
    """A change was refused, and has changed nothing, because another writer came in between."""


class MissingPartitionsError(FileNotFoundError):
    """Partitions of a table are missing. Restore them, or accept the data loss with :meth:`Warehouse.write_off`."""


class Export:
    """A read-only directory with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._files = Files(spark)
        apply_performance_defaults(spark)

    def exists(self, table: Table) -> bool:
        """Return whether the export contains the table."""
        return self._files.exists(table.path_in(self._folder))

    def highest(self, table: Table, *columns: str) -> list[int]:
        """Return the maximum of each id column, or 0. Externally written files require a scan."""
        return get_max_values(self.read(table), columns)

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self._spark.read.schema(table.schema).parquet(
            table.path_in(self._folder)
        )

    def read_scope(self, scope: PartitionScope) -> DataFrame:
        """Read the scope's whole table, since an export has no partitions to prune."""
        return self.read(scope.table)


def open_tables(spark: SparkSession, folder: str) -> Export | Warehouse:
    """Open ``folder`` as a warehouse if it has warehouse metadata, otherwise as an export."""
    is_warehouse = Files(spark).exists(f"{folder.rstrip('/')}/{_METADATA_FILE}")
    return Warehouse(spark, folder) if is_warehouse else Export(spark, folder)


@dataclass(frozen=True)
class StagedChange:
    """An uncommitted change to a scope, staged in ``folder`` to replace ``old_files``.

    It is valid only while the scope contains just the files in ``seen`` and no other writer has copied the ``copied``
    partitions from the seed.
    """

    scope: PartitionScope
    folder: str
    old_files: list[str]
    notes: Mapping[str, str]
    seen: list[str]
    copied: PartitionScope | None
    copied_before: list[PartitionScope]

    @property
    def table(self) -> Table:
        return self.scope.table


class _TableMarkers(NamedTuple):
    started: bool
    copied: list[PartitionScope]
    buckets: int | None


class Warehouse:
    """Reads and writes the tables under ``root``, which must be an existing warehouse, an empty directory or a new path.

    ``seed`` is an optional export or warehouse that provides the initial data. It is never modified: a table is copied
    here on its first write, or only the affected partitions if ``lazy`` is set. ``buckets`` overrides the initial
    bucket count of tables. These settings are persisted when the warehouse is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | None = None,
        buckets: int | None = None,
        *,
        lazy: bool | None = None,
        files: Files | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = files or Files(spark)
        self._turns = swaps.Turns(self._files, self.root)
        settings = {
            "seed": seed and self._files.absolute(seed),
            "buckets": buckets,
            "lazy": lazy,
        }
        self.seed, self._first_buckets, self._is_lazy = self._remember(settings)
        self._seed_tables = open_tables(spark, self.seed) if self.seed else None
        self._read_mark = cache(self._files.read_text)
        self._instruments = 0
        apply_performance_defaults(spark)

    @classmethod
    def sandbox(cls, spark: SparkSession, seed: str | None = None) -> Warehouse:
        """Create a warehouse in shared scratch space to run jobs on ``seed`` without modifying or fully copying it."""
        return cls(spark, new_scratch_dir(spark, "warehouse"), seed, lazy=True)

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written or exists in the seed."""
        swaps.finish_pending(self._files, self.root, table.name)
        return self._files.exists(self._path(table)) or self._is_seeded(table)

    def folders(
        self, table: Table, dates: Collection[date], *, name: str | None = None
    ) -> list[str]:
        """List this warehouse's partition directories that may contain the dates, optionally for one ``name``."""
        return self._files.paths(
            f"{self._path(table)}/{PartitionScope.of(table, dates, name).pattern()}"
        )

    def state(self, *tables: Table) -> frozenset[str]:
        """Return the tables' data and marker file paths. Files are immutable, so equal states imply equal rows."""
        files = [
            f"{self._path(table)}/{file}"
            for table in tables
            for file in self._data_files(PartitionScope(table))
        ]
        return frozenset(files).union(
            *(self._files.paths(f"{self._path(table)}/_*") for table in tables)
        )

    def filed_dates(self, table: Table, start: date) -> set[date]:
        """Return the dates from ``start`` onward whose daily partition has a data file, and so is known to have rows.

        Runs no Spark job. Tables partitioned by month and rows still in the seed are not covered.
        """
        if table.sliced_by not in table.folders:
            return set()
        scope = PartitionScope(table, start=start)
        files = self._between_swaps(
            table, lambda: self._data_files(self._closed(scope, self._path(table)))
        )
        return {
            day
            for file in files
            for day in layout.parse_partition_dates(table, file.rpartition("/")[0])
        }

    def lost_folders(self, table: Table, *, name: str | None = None) -> list[str]:
        """List externally deleted partitions, optionally for one ``name``, as paths relative to the table root."""
        return self._between_swaps(
            table, lambda: self._lost(PartitionScope.of(table, None, name))
        )

    def write_off(self, table: Table, *, name: str | None = None) -> None:
        """Accept the data loss in :meth:`lost_folders` by recreating those partitions empty."""
        self._files.make_folders(self._path(table), self.lost_folders(table, name=name))

    def buckets(self, table: Table) -> int | None:
        """Return the table's bucket count, or None if it is not bucketed. New tables are sized by instrument count."""
        if "bucket" not in table.folders:
            return None
        return (
            self._marks(table).buckets
            or self._first_buckets
            or layout.choose_bucket_count(self._market_size())
        )

    def highest(self, table: Table, *columns: str) -> list[int]:
        """Return the maximum of each id column, or 0, without scanning stored rows. Replaced seed rows may count."""
        max_values = [[0] * len(columns)]
        if not self._marks(table).started and self._is_seeded(table):
            max_values.append(self._seed_tables.highest(table, *columns))
        if self._files.exists(self._path(table)):
            self._refuse_lost(PartitionScope(table))
            max_values.append(
                get_max_values_from_footers(
                    self.spark,
                    self._path(table),
                    layout.data_file_schema(table),
                    columns,
                )
            )
        return [max(values) for values in zip(*max_values)]

    def id_source(self, max_ids: Mapping[str, int]) -> IdAllocator:
        """Return the id allocator shared by all commands on this warehouse."""
        return IdAllocator(self._files, f"{self.root}/_ids", max_ids)

    def read(
        self,
        table: Table,
        start: date | None = None,
        end: date | None = None,
        *,
        name: str | None = None,
        within: Mapping[str, Collection] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by date range and ``name``. A missing table reads as empty.

        Partitions outside the range are pruned, even if it is open-ended. ``within`` lists the partition values to read.
        """
        if start and end:
            scope = PartitionScope.of(table, days_between(start, end), name, within)
        else:
            scope = replace(
                PartitionScope.of(table, None, name, within), start=start, end=end
            )
        return self.read_scope(
            scope, in_range(table.sliced_by, start, end) & _name_predicate(table, name)
        )

    def read_slices(
        self, table: Table, dates: Collection[date | None], *, name: str | None = None
    ) -> DataFrame:
        """Read the rows for exactly these dates, optionally for one ``name``."""
        return self.read_scope(
            PartitionScope.of(table, dates, name),
            _dates_predicate(table, dates) & _name_predicate(table, name),
        )

    def read_instruments(
        self, table: Table, instruments_df: DataFrame, *date_range: date | None
    ) -> DataFrame:
        """Read rows for the distinct ``instrument_id`` values from their buckets only, optionally in a date range."""
        buckets = self._marks(table).buckets or self._first_buckets or 1
        within = None
        if buckets > 1:
            buckets_df = instruments_df.select(
                layout.instrument_bucket(buckets)
            ).distinct()
            within = {"bucket": [bucket for (bucket,) in buckets_df.collect()]}
        return semi_join_keys(
            self.read(table, *date_range, within=within), instruments_df
        )

    def read_beside(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` would be written to. The result may include other rows."""
        return self.read_scope(
            PartitionScope.around(
                table, _get_partition_date_ranges(table, df, self.buckets(table))
            )
        )

    def read_scope(
        self, scope: PartitionScope, predicate: Column | str = "true"
    ) -> DataFrame:
        """Read the scope's rows that match ``predicate``. Matching rows outside the scope may be included."""
        table = scope.table

        def read_snapshot() -> tuple[DataFrame | None, DataFrame | None]:
            markers = self._marks(table)
            stored_df = self._scan(scope)
            if table.folders != SINGLE_PARTITION:
                self._refuse_lost(scope)
            elif stored_df is None and markers.started:
                raise MissingPartitionsError(
                    f"{self._path(table)} has lost the folder with its rows"
                )
            return stored_df, self._borrowed(scope, markers)

        stored_df, seed_df = self._turns.undisturbed(table.name, read_snapshot)
        source_dfs = [
            source_df for source_df in (stored_df, seed_df) if source_df is not None
        ]
        df = union_all(
            source_dfs or [create_local_df(self.spark, [], table.columns)]
        ).where(predicate)
        if table.version_key and stored_df is not None:
            return first_per_key(df, table.version_key, [F.desc(table.version_order)])
        return df

    def overwrite(
        self, table: Table, df: DataFrame, *, notes: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the rows read back from storage.

        ``notes`` lists extra columns, such as the merge action for each row. They are written and returned with the
        rows but are not part of the table schema.
        """
        return self.publish(self.prepare(table, df, notes=notes))[table]

    def prepare(
        self,
        table: Table,
        df: DataFrame,
        *,
        notes: Sequence[str] = (),
        buckets: int | None = None,
    ) -> StagedChange:
        """Stage an :meth:`overwrite` without committing it, optionally with a different bucket count."""
        scope = PartitionScope(table)
        df = enforce_constraints(table, table.conform(df, *notes))
        change = self._stage(
            scope, df, self._data_files(scope, df), None, buckets=buckets, notes=notes
        )
        self._files.make_folders(self._staged_path(change), self._lost(scope))
        return change

    def read_staged(self, change: StagedChange) -> DataFrame:
        """Read the rows of a staged change. The result is valid until the change is published."""
        return self._read_back(change, self._staged_path(change))

    def publish(self, *changes: StagedChange) -> dict[Table, DataFrame]:
        """Atomically commit changes to one or more tables and return the rows of the changed partitions."""
        with swaps.SWAPPING:
            while True:
                next_version = self._turns.newest() + 1
                for change in filter(self._is_overtaken, changes):
                    raise WriteConflict(
                        f"another writer has changed {self._path(change.table)} meanwhile"
                    )
                moves = [move for change in changes for move in self._moves(change)]
                if swaps.swap(
                    self._files,
                    self.root,
                    [change.table.name for change in changes],
                    moves,
                    next_version,
                ):
                    return {
                        change.table: self._read_published(change) for change in changes
                    }

    def retrying(
        self, table: Table, operation: Callable[[], T], max_attempts: int = 8
    ) -> T:
        """Calls ``work``, which reads a small table and may change it, again if it fails while another writer does so.

        The work must start from a new read each time. An error with the table unchanged is its own, and is raised.
        """
        for _ in range(max_attempts - 1):
            files_before = self._data_files(PartitionScope(table))
            try:
                return operation()
            except Exception:
                if self._data_files(PartitionScope(table)) == files_before:
                    raise
        return operation()

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` as new files. Tables with enforced keys must use :meth:`upsert` instead."""
        if table in ENFORCED_TABLES:
            raise ValueError(f"appending to {table.name} could repeat a stored key")
        change = self._stage(
            PartitionScope.around(table, []),
            table.conform(df),
            [],
            lambda existing_df: existing_df,
        )
        self._refuse_lost(
            PartitionScope.around(
                table, self._found(PartitionScope(table), self._staged_path(change))
            )
        )
        self.publish(change)

    def book(self, table: Table, rows: Iterable[Mapping[str, object]]) -> None:
        """Append a few driver-side rows as one new file, without a Spark job or conflicts with other writers."""
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist(list(rows), _arrow_schema(table)), buffer)
        path = (
            f"{self._path(table)}/{layout.RECENT_PARTITION}/{uuid.uuid4().hex}.parquet"
        )
        self._files.create(path, buffer.getvalue().to_pybytes())

    def replace(
        self,
        table: Table,
        df: DataFrame,
        dates: Collection[date | None],
        *,
        name: str | None = None,
        only: Column | None = None,
        notes: Sequence[str] = (),
        tally: WriteMetrics | None = None,
    ) -> DataFrame:
        """Overwrite the given dates, optionally for one ``name``, with ``df`` and return the rows read back.

        ``only`` is an additional predicate on the rows to replace. A listed date with no rows in ``df`` ends up empty,
        and all other rows are retained. An input row outside the replaced set fails the write. ``tally`` collects row
        counts during the write.
        """
        df = table.conform(df, *notes)
        if not dates:
            return df.where("false")
        predicate = (
            _dates_predicate(table, dates)
            & _name_predicate(table, name)
            & (F.lit(True) if only is None else only)
        )
        out_of_scope_error = F.raise_error(
            f"a row for {table.name} lies outside of what it replaces"
        )
        validated_date = F.when(predicate, F.col(table.sliced_by)).otherwise(
            out_of_scope_error
        )
        validated_df = enforce_constraints(table, df).withColumn(
            table.sliced_by, validated_date
        )
        scope = PartitionScope.of(table, dates, name)

        def filter_retained(existing_df: DataFrame) -> DataFrame:
            return existing_df.where(~predicate.eqNullSafe(True))

        scope_files = self._data_files(scope, df)
        affected_files = self._holding(table, scope_files, predicate)
        # A daily partition can only retain rows of another name that sanitizes to the same path. Parquet footer
        # statistics can rule those out without a scan.
        may_stay = (
            _other_name_predicate(table, name)
            if table.sliced_by in table.folders and only is None
            else "true"
        )
        change = self._stage(
            scope,
            validated_df,
            affected_files,
            filter_retained,
            may_stay=may_stay,
            seen=scope_files,
            notes=notes,
            tally=tally,
        )
        return self.publish(change)[table].where(predicate)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        *,
        notes: Sequence[str] = (),
        tally: WriteMetrics | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by ``keys`` and return the upserted rows as written.

        A row must have the same partition and date as the rows it replaces. Only files that may match are rewritten.
        """
        df = enforce_constraints(table, table.conform(df, *notes))
        if not self.exists(table):
            return self.publish(
                self._stage(
                    PartitionScope(table), df, [], None, notes=notes, tally=tally
                )
            )[table]
        with refusals():
            updates_df = stage_as_parquet(
                tally.watch(df, table.sliced_by) if tally else df, table.name
            )
        buckets = self.buckets(table)
        if partition_ranges := _get_partition_date_ranges(table, updates_df, buckets):
            scope = PartitionScope.around(table, partition_ranges)
            scope_files = self._data_files(scope, updates_df)
            candidate_files = [
                file
                for file in scope_files
                if file.rpartition("/")[0] in partition_ranges
            ]
            affected_files = self._holding_span(
                table,
                candidate_files,
                {day for bounds in partition_ranges.values() for day in bounds},
            )

            def filter_retained(existing_df: DataFrame) -> DataFrame:
                return anti_join_keys(
                    existing_df, updates_df.select(*keys), table.sliced_by
                )

            self.publish(
                self._stage(
                    scope,
                    updates_df.drop(*notes),
                    affected_files,
                    filter_retained,
                    seen=scope_files,
                    buckets=buckets,
                )
            )
        return updates_df

    def clear(
        self, table: Table, dates: Collection[date | None], *, name: str | None = None
    ) -> None:
        """Delete the rows for the given dates, optionally for one ``name``."""
        scope = PartitionScope.of(table, dates, name)
        if (
            self._data_files(scope)
            or self._borrowed(scope, self._marks(table)) is not None
        ):
            self.replace(
                table, create_local_df(self.spark, [], table.columns), dates, name=name
            )

    def _scan(
        self,
        scope: PartitionScope,
        base_path: str | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> DataFrame | None:
        """Read the scope's partitions in this warehouse, or return None if none exist."""
        base_path = base_path or self._path(scope.table)
        scope = self._closed(scope, base_path)
        return (
            self._load(scope.table, base_path, [scope.pattern()], notes or {})
            if self._found(scope, base_path)
            else None
        )

    def _closed(self, scope: PartitionScope, base_path: str) -> PartitionScope:
        if not scope.is_open:
            return scope
        return scope.closed(
            self._files.paths(f"{base_path}/{scope.pattern(down_to_dates=True)}")
        )

    def _found(self, scope: PartitionScope, base_path: str) -> set[str]:
        """Return the scope's partitions that exist under ``base_path``."""
        scope, depth = self._closed(scope, base_path), len(scope.table.folders)
        paths = (
            []
            if scope.is_empty
            else self._files.paths(f"{base_path}/{scope.pattern()}")
        )
        return {"/".join(path.split("/")[-depth:]) for path in paths}

    def _lost(self, scope: PartitionScope) -> list[str]:
        expected_partitions = self._found(
            scope, f"{self._path(scope.table)}/{_PARTITION_MARKERS_DIR}"
        )
        return sorted(
            expected_partitions
            and expected_partitions - self._found(scope, self._path(scope.table))
        )

    def _refuse_lost(self, scope: PartitionScope) -> None:
        # Partitions briefly appear missing while a swap is rolled back, so confirm the loss between swaps.
        if self._lost(scope) and (
            missing := self._between_swaps(scope.table, lambda: self._lost(scope))
        ):
            raise MissingPartitionsError(
                f"{self._path(scope.table)} has lost {len(missing)} of its folders, the first is {missing[0]}"
            )

    def _between_swaps(self, table: Table, read_fn: Callable[[], T]) -> T:
        def recover_and_read() -> T:
            swaps.finish_pending(self._files, self.root, table.name)
            return read_fn()

        return self._turns.undisturbed(table.name, recover_and_read)

    def _load(
        self,
        table: Table,
        base_path: str,
        paths: Sequence[str],
        notes: Mapping[str, str],
    ) -> DataFrame:
        schema = ", ".join(
            [layout.partitioned_schema(table), *map(" ".join, notes.items())]
        )
        partitioned_df = (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{path}" for path in paths))
        )
        return partitioned_df.selectExpr(*layout.logical_column_exprs(table), *notes)

    def _read_published(self, change: StagedChange) -> DataFrame:
        return self._between_swaps(
            change.table, lambda: self._read_back(change, self._path(change.table))
        )

    def _read_back(self, change: StagedChange, base_path: str) -> DataFrame:
        df = self._scan(change.scope, base_path, change.notes)
        return (
            create_local_df(self.spark, [], {**change.table.columns, **change.notes})
            if df is None
            else df
        )

    def _borrowed(
        self, scope: PartitionScope, markers: _TableMarkers
    ) -> DataFrame | None:
        """Read a superset of the scope's rows not yet copied from the seed, or return None if there can be none."""
        table = scope.table
        if (
            markers.started
            or scope.is_empty
            or any(copied_scope.covers(scope) for copied_scope in markers.copied)
        ):
            return None
        if not self._is_seeded(table):
            return None
        seed_df = self._seed_tables.read_scope(scope.in_any_bucket())
        not_copied = " AND ".join(
            f"({copied_scope.condition()}) IS NOT TRUE"
            for copied_scope in markers.copied
        )
        return (
            _filter_by_partition(table, seed_df, markers.buckets, not_copied)
            if not_copied
            else seed_df
        )

    def _data_files(
        self, scope: PartitionScope, df: DataFrame | None = None
    ) -> list[str]:
        """List the scope's files relative to the table root, excluding any :meth:`book` added after ``df`` was read."""
        table = scope.table
        swaps.finish_pending(self._files, self.root, table.name)
        paths = (
            []
            if scope.is_empty
            else self._files.paths(f"{self._path(table)}/{scope.pattern()}/[!_.]*")
        )
        files = [_relative_file_path(table, path) for path in paths]
        if df is None or not table.takes_bookings:
            return files
        input_files = {_relative_file_path(table, path) for path in df.inputFiles()}
        return [
            file
            for file in files
            if file in input_files or not file.startswith(layout.RECENT_PARTITION)
        ]

    def _holding(self, table: Table, files: list[str], predicate: Column) -> list[str]:
        """Prune ``files`` to those with a row matching ``predicate``.

        The scan only pays off for monthly partitions, which grow one date at a time. Other tables are not pruned.
        """
        if not files or "month" not in table.folders:
            return files
        matching_files_df = (
            self._load(table, self._path(table), files, {})
            .where(predicate)
            .select("_metadata.file_path")
            .distinct()
        )
        return sorted(
            _relative_file_path(table, path) for (path,) in matching_files_df.collect()
        )

    def _holding_span(
        self, table: Table, files: list[str], dates: Collection[date | None]
    ) -> list[str]:
        """Prune ``files`` to those with a row in the range of ``dates``. Fully covered months need no scan."""
        sorted_dates = sorted(filter(None, dates))

        def is_fully_covered(file: str) -> bool:
            partition_dates = layout.parse_partition_dates(
                table, file.rpartition("/")[0]
            )
            return (
                bool(partition_dates and sorted_dates)
                and sorted_dates[0] <= partition_dates[0]
                and partition_dates[-1] <= sorted_dates[-1]
            )

        covered_files = set(filter(is_fully_covered, files))
        remaining_files = [file for file in files if file not in covered_files]
        return sorted(
            covered_files.union(
                self._holding(
                    table, remaining_files, _date_range_predicate(table, dates)
                )
            )
        )

    def _stage(
        self,
        scope: PartitionScope,
        df: DataFrame,
        old_files: list[str],
        filter_retained: Callable[[DataFrame], DataFrame] | None,
        *,
        may_stay: Column | str = "true",
        seen: list[str] | None = None,
        buckets: int | None = None,
        notes: Sequence[str] = (),
        tally: WriteMetrics | None = None,
    ) -> StagedChange:
        """Write ``df`` to a staging directory, with the rows ``filter_retained`` keeps from ``old_files`` and the seed.

        Only rows matching ``may_stay`` are read from ``old_files``. ``seen`` lists all of the scope's files when
        ``old_files`` is just a subset.
        """
        table = scope.table
        markers = self._marks(scope.table)
        buckets = buckets or self.buckets(scope.table)
        if filter_retained:
            self._refuse_lost(scope)
        note_types = {name: df.schema[name].dataType.simpleString() for name in notes}
        scope_to_copy = (
            scope if self._is_lazy and self._is_seeded(table) else PartitionScope(table)
        )
        seed_df = self._borrowed(scope_to_copy, markers) if filter_retained else None
        copied_scope = None if seed_df is None else scope_to_copy
        change = StagedChange(
            scope,
            f"_swaps/{uuid.uuid4().hex}",
            old_files,
            note_types,
            seen or old_files,
            copied_scope,
            markers.copied,
        )
        existing_dfs = (
            [self._load(table, self._path(table), old_files, {}).where(may_stay)]
            if filter_retained and old_files
            else []
        )
        if seed_df is not None:
            existing_dfs.append(
                _filter_by_partition(table, seed_df, buckets, scope_to_copy.condition())
            )
        output_df = df.withColumn("_is_new", F.lit(True))
        if existing_dfs:
            output_df = union_all([output_df, filter_retained(union_all(existing_dfs))])

        # Unlike a repartition, a rebalance splits a skewed partition across many tasks.
        rebalanced_df = output_df.withColumn(
            "_folder", layout.partition_hash(table, buckets)
        ).hint("rebalance", "_folder")
        related_paths = [*old_files, *scope.paths.get(table.named_by, ())]
        partitioned_df = layout.with_partition_columns(
            table,
            output_df.coalesce(1) if table.is_small else rebalanced_df.drop("_folder"),
            buckets,
            related_paths,
        )
        if tally:
            partitioned_df = tally.watch(
                partitioned_df, f"IF(_is_new, {table.sliced_by}, NULL)"
            )
        sort_columns = dict.fromkeys(
            [
                *table.folders,
                *filter(table.columns.get, (table.sliced_by, "instrument_id")),
            ]
        )
        staging_path = self._staged_path(change)
        with refusals():
            writer = (
                partitioned_df.drop("_is_new")
                .sortWithinPartitions(*sort_columns)
                .write.options(**_WRITE_OPTIONS)
            )
            writer.parquet(staging_path, partitionBy=list(table.folders))

        if not markers.started and not scope_to_copy.paths:
            self._files.create_text(f"{staging_path}/{_STARTED}", "")
        elif seed_df is not None:
            self._files.create_text(
                f"{staging_path}/{_COPIED}{uuid.uuid4().hex}",
                json.dumps(scope_to_copy.paths),
            )
        if buckets != markers.buckets:
            self._files.create_text(f"{staging_path}/{_BUCKETS}{buckets}", "")
        return change

    def _is_overtaken(self, change: StagedChange) -> bool:
        """Whether publishing the change would now undo or double another writer's rows. New bookings do neither."""
        current_files = set(self._data_files(change.scope))
        added_files = [
            file
            for file in current_files.difference(change.seen)
            if not file.startswith(layout.RECENT_PARTITION)
        ]
        if added_files or not current_files.issuperset(change.old_files):
            return True
        if change.copied is None:
            return False
        markers = self._marks(change.table)
        newly_copied_scopes = (
            scope for scope in markers.copied if scope not in change.copied_before
        )
        return markers.started or any(map(change.copied.overlaps, newly_copied_scopes))

    def _moves(self, change: StagedChange) -> list[swaps.Move]:
        """Plan the renames that back up the old files and move the staged ones in. New directories are moved whole."""
        table = change.table
        staging_path = self._staged_path(change)
        new_files = [
            _relative_file_path(table, path)
            for path in self._files.paths(
                f"{staging_path}/{PartitionScope(table).pattern()}/[!_.]*"
            )
        ]
        if table.folders == SINGLE_PARTITION and not new_files:
            self._files.make_folders(
                staging_path,
                [layout.build_partition_path({SINGLE_PARTITION[0]: "all"})],
            )
        partitions = sorted(self._found(PartitionScope(table), staging_path))
        partition_markers = [
            f"{_PARTITION_MARKERS_DIR}/{partition}" for partition in partitions
        ]
        self._files.make_folders(staging_path, partition_markers)
        marker_names = [
            path.rpartition("/")[2] for path in self._files.paths(f"{staging_path}/_*")
        ]
        replaced_files = list(change.old_files)
        current_buckets = (
            any(marker.startswith(_BUCKETS) for marker in marker_names)
            and self._marks(table).buckets
        )
        if current_buckets and f"{_BUCKETS}{current_buckets}" not in marker_names:
            replaced_files.append(f"{_BUCKETS}{current_buckets}")
        if table.takes_bookings:
            # Otherwise a concurrent book() could create the table directory just before the staged one is moved there.
            self._files.make_folders(self.root, [table.name])

        is_missing = cache(lambda path: not self._files.exists(f"{self.root}/{path}"))
        prefixes_per_path = (
            accumulate([table.name, *path.split("/")], "{}/{}".format)
            for path in [*new_files, *partitions, *partition_markers, *marker_names]
        )
        target_paths = dict.fromkeys(
            path
            for prefixes in prefixes_per_path
            for path in islice(filter(is_missing, prefixes), 1)
        )
        backup_moves = [
            (f"{table.name}/{file}", f"{change.folder}/replaced-{index}")
            for index, file in enumerate(replaced_files)
        ]
        return backup_moves + [
            (f"{change.folder}/{path}", path) for path in target_paths
        ]

    def _marks(self, table: Table) -> _TableMarkers:
        """Read the table's marker files. Every read starts here, so this also recovers any interrupted swap."""
        swaps.finish_pending(self._files, self.root, table.name)
        paths = {
            path.rpartition("/")[2]: path
            for path in self._files.paths(f"{self._path(table)}/_*")
        }
        copied_scopes = [
            PartitionScope(table, json.loads(self._read_mark(paths[name])))
            for name in paths
            if name.startswith(_COPIED)
        ]
        bucket_counts = (
            int(name.removeprefix(_BUCKETS))
            for name in paths
            if name.startswith(_BUCKETS)
        )
        return _TableMarkers(
            _STARTED in paths, copied_scopes, next(bucket_counts, None)
        )

    def _market_size(self) -> int:
        """Return the approximate instrument count. It changes slowly, so the first non-zero result is cached."""
        self._instruments = (
            self._instruments
            or self.read(INSTRUMENTS).count()
            or self.read(RAW_PRICES)
            .select(F.approx_count_distinct("instrument_id"))
            .first()[0]
        )
        return self._instruments

    def _remember(self, settings: Mapping[str, object]) -> list:
        path = f"{self.root}/{_METADATA_FILE}"
        if not self._files.exists(path):
            # Another process may be creating the warehouse concurrently, so ignore its temporary metadata file.
            existing_paths = [
                entry
                for entry in self._files.paths(f"{self.root}/*")
                if not entry.endswith(TEMP_SUFFIX)
            ]
            if existing_paths and not self._files.exists(path):
                raise ValueError(f"{self.root} is neither a warehouse nor empty")
            self._files.first_text(path, json.dumps(settings))
        stored_settings = json.loads(self._files.read_text(path))
        for key, value in settings.items():
            if value not in (None, stored_settings.get(key)):
                raise ValueError(
                    f"the warehouse {self.root} was created with {key} {stored_settings.get(key)}, not {value}"
                )
        return [stored_settings.get(key) for key in settings]

    def _path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _staged_path(self, change: StagedChange) -> str:
        return f"{self.root}/{change.folder}/{change.table.name}"

    def _is_seeded(self, table: Table) -> bool:
        return self._seed_tables is not None and self._seed_tables.exists(table)


def _get_partition_date_ranges(
    table: Table, df: DataFrame, buckets: int | None
) -> dict[str, tuple[date | None, date | None]]:
    """Map each partition that ``df`` would be written to onto the min and max date of its rows in ``df``."""
    date_expr = table.sliced_by or "date(NULL)"
    by_partition = layout.with_partition_columns(table, df, buckets).groupBy(
        *table.folders
    )
    range_rows = by_partition.agg(
        F.expr(f"min({date_expr})"), F.expr(f"max({date_expr})")
    ).collect()
    return {
        layout.build_partition_path(dict(zip(table.folders, row))): row[-2:]
        for row in range_rows
    }


def _date_range_predicate(table: Table, dates: Collection[date | None]) -> Column:
    if not table.sliced_by:
        return F.lit(True)
    sorted_dates = sorted(filter(None, dates))
    is_in_range = (
        in_range(table.sliced_by, sorted_dates[0], sorted_dates[-1])
        if sorted_dates
        else F.lit(False)
    )
    return is_in_range | F.col(table.sliced_by).isNull()


def _filter_by_partition(
    table: Table, df: DataFrame, buckets: int | None, condition: str
) -> DataFrame:
    return (
        layout.with_partition_columns(table, df, buckets)
        .where(condition)
        .selectExpr(*layout.logical_column_exprs(table))
    )


def _relative_file_path(table: Table, file: str) -> str:
    return "/".join(file.split("/")[-len(table.folders) - 1 :])


def _name_predicate(table: Table, name: str | None) -> Column:
    return F.lit(True) if name is None else F.col(table.named_by) == name


def _other_name_predicate(table: Table, name: str | None) -> Column:
    return F.lit(False) if name is None else ~F.col(table.named_by).eqNullSafe(name)


def _dates_predicate(table: Table, dates: Collection[date | None]) -> Column:
    matches_date = in_dates(table.sliced_by, sorted(filter(None, dates)))
    return (
        matches_date | F.col(table.sliced_by).isNull()
        if None in dates
        else matches_date
    )


@cache
def _arrow_schema(table: Table) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(table.schema))
