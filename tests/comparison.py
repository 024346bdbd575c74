"""Helpers for comparing Spark results with SQL results and with each other, ignoring row and column order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closebook.queries.statements import load_partial_statement


def connect(data_dir: str, relation_type: str = "VIEW") -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the Parquet tables in ``data_dir`` registered as views or tables."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE {relation_type} {path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a self-contained SQL statement against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def run_partial(name: str, data_dir: str) -> pa.Table:
    """Run the named partial SQL statement, which computes part of a query's result."""
    return run_sql(load_partial_statement(name), data_dir)


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64())
    if pa.types.is_list(column.type):
        return pc.binary_join(column.cast(pa.list_(pa.string())), "\x1f")
    return column


def _normalize_and_sort(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    normalized = pa.table(
        {name: _normalize_column(table[name]) for name in sorted(table.column_names)}
    )
    sort_columns = sorted(
        normalized.column_names,
        key=lambda name: pa.types.is_floating(normalized[name].type),
    )
    return normalized.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, within floating-point tolerance."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-8, atol=1e-9, equal_nan=True
            )
        else:
            is_equal = pc.fill_null(pc.equal(left, right), True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first:\n"
            f"{actual.slice(mismatches[0], 1).to_pylist()}\n{expected.slice(mismatches[0], 1).to_pylist()}"
        )
