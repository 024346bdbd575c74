"""Spark session helpers, and the shared checkpoint directory that lets intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 16

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A daily run builds thousands of columns and compiles hundreds of stages, many of them more than once.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("closebook").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_performance_defaults(spark: SparkSession) -> None:
    """Set three options that only affect performance, unless the session already configures them."""
    cores = spark.sparkContext.defaultParallelism
    options = {
        # Tables are partitioned by date, and by default Spark launches one task per partition just to list its files.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        # With few cores, a small result still spans many output partitions, which a single task would write serially.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": f"{min(8 * cores, 1024)}k",
        # Loading ICU costs every new executor several seconds, and the JVM upper-cases event labels the same way.
        "spark.sql.icu.caseMappings.enabled": "false",
    }
    for key, value in options.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if checkpoint_dir is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="closebook-")
    if current_dir is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/closebook/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, for data that is read repeatedly or only in part."""
    staging_dir = new_scratch_dir(df.sparkSession, prefix)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        staging_dir
    )
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as one per date. Using Arrow avoids a Python worker."""
    row_list = list(rows)
    table = pa.table(
        {name: [row[index] for row in row_list] for index, name in enumerate(columns)}
    )
    return spark.createDataFrame(
        table, ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    )


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that small jobs share the cluster instead of queueing for it.

    All tasks finish before the results are returned or the first error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, task: Callable[[], T]) -> Iterator[Future[T]]:
    """Run an independent action concurrently with a ``with`` block. On exit, wait for it and raise if either failed."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(task))
        yield future
    future.result()
