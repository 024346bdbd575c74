from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebook.operators.ordering import MAX_WINDOW_ROWS_SETTING
from closebook.plans.context import JobContext
from closebook.session import build_session
from closebook.sources.warehouse import Warehouse
from tests import odd_market
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny jobs, so tune the JVM to cut JIT compilation and memory allocation overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:+UseParallelGC -Xmn700m",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a non-UTC session whose window row limit is so low that even small groups count as oversized."""
    session = spark.newSession()
    session.conf.set(MAX_WINDOW_ROWS_SETTING, "3")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_market.generate_tables())


@pytest.fixture
def seeded(spark, tmp_path_factory):
    """Return a factory that creates a job context on a new warehouse seeded with the given rows."""

    def create_context(rows_by_table=None, **options) -> JobContext:
        seed_dir = write_tables(tmp_path_factory.mktemp("seed"), rows_by_table or {})
        return JobContext(
            Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), seed_dir),
            **options,
        )

    return create_context
