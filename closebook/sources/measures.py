"""Table statistics that avoid a data scan by using observed write metrics or Parquet footers."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import lru_cache
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebook.sources.files import Files

_EPOCH = date(1970, 1, 1)
_MAX_SAMPLED_FILES = 200


class WriteMetrics:
    """Collect per-date row counts during one write, and optionally per-date sums of a non-negative int column.

    Observed metrics do not support grouping. However, a histogram with a bin for each of ``dates`` never merges bins,
    so its counts are exact. Sums of the ``summed`` column are reconstructed from one such histogram per bit.
    """

    def __init__(self, dates: Collection[date], summed: str | None = None) -> None:
        self._observation = Observation()
        self._dates = len(dates)
        self._summed = summed

    def watch(self, df: DataFrame, date_expr: str) -> DataFrame:
        """Attach the observation to ``df``, counting rows by the SQL expression ``date_expr`` and skipping nulls.

        Do not shuffle the result: only tasks in a job's final stage are counted exactly once.
        """
        epoch_day = f"CAST(unix_date({date_expr}) AS DOUBLE)"
        bit_exprs = [
            f"IF(getbit({self._summed}, {bit}) = 1, {epoch_day}, NULL)"
            for bit in range(31)
            if self._summed
        ]
        histograms = ", ".join(
            f"histogram_numeric({expr}, {self._dates + 2})"
            for expr in (epoch_day, *bit_exprs)
        )
        return df.observe(
            self._observation, F.expr(f"to_json(array({histograms})) AS histograms")
        )

    def totals(self) -> tuple[Counter[date], Counter[date]]:
        """Return per-date row counts and sums once the write completes. No write is needed if ``dates`` was empty."""
        count_bins, *bit_bins = (
            json.loads(self._observation.get["histograms"]) if self._dates else [None]
        )
        row_counts, sums = Counter(), Counter()
        for counter, weight, bins in [
            (row_counts, 1, count_bins),
            *((sums, 1 << bit, bins) for bit, bins in enumerate(bit_bins)),
        ]:
            for date_bin in bins or ():
                counter[
                    _EPOCH + timedelta(days=round(date_bin["x"]))
                ] += weight * round(date_bin["y"])
        return row_counts, sums


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files, extrapolating from an evenly spaced sample if there are many."""
    paths = sorted(df.inputFiles())
    sampled_paths = [
        unquote(path) for path in paths[:: len(paths) // _MAX_SAMPLED_FILES + 1]
    ]
    return (
        sum(map(Files(df.sparkSession).size, sampled_paths))
        * len(paths)
        // max(len(sampled_paths), 1)
    )


def get_max_values(df: DataFrame, columns: Sequence[str]) -> list[int]:
    """Return the maximum of each ID column, or 0 if it has no values."""
    return [value or 0 for value in df.select(*map(F.max, columns)).collect()[0]]


def get_max_values_from_footers(
    spark: SparkSession, directory: str, schema: str, columns: Sequence[str]
) -> list[int]:
    """Compute :func:`get_max_values` from Parquet footers, falling back to a scan if any file lacks statistics.

    Spark looks up column statistics by position, not by name, so every file must begin with exactly ``schema``.
    """
    try:
        return get_max_values(
            read_all_files(footer_session(spark), directory, schema), columns
        )
    except (PySparkException, Py4JJavaError):
        return get_max_values(read_all_files(spark, directory, schema), columns)


def read_all_files(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    """Recursively read all Parquet files under a directory, without inferring partition columns."""
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(directory)
    )


@lru_cache(maxsize=8)
def footer_session(spark: SparkSession) -> SparkSession:
    """Return a session with Parquet aggregate pushdown. It is separate because pushdown needs the V2 reader."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session
