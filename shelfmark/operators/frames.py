"""DataFrame utilities for materialization, partition sizing, unions and concurrent Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce, wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfmark.session import (
    new_scratch_path,
    setting,
    get_shared_folder,
    get_shuffle_partitions,
)

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6

# A Parquet table of up to ROW_GROUP_BYTES may be a single row group, which only one task can read.
WORTH_SPREADING_BYTES = 2**19
ROW_GROUP_BYTES = 2**27

# Target compressed bytes per partition. Parquet expands about tenfold when decoded into rows.
PARTITION_BYTES = 2**23

# Number of narrow rows that a task can sort or group in a small fraction of executor memory.
TASK_ROWS = 500_000

# This codec compresses id columns to about half the size that Spark's default codec does.
COMPACT_CODEC = "zstd"

# Without this setting, shuffle files stay on disk until garbage collection triggers their cleanup.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_tables: ContextVar[list[ScratchTable] | None] = ContextVar(
    "temporary_tables", default=None
)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. It is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def partition_count_by_size(table: DataFrame) -> int:
    """Return a size-based partition count for a shuffle that Spark must not coalesce.

    The count is raised to the default parallelism, then capped at the configured number of shuffle partitions.
    """
    target_partitions = max(
        table.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(table) // PARTITION_BYTES,
    )
    return min(target_partitions, get_shuffle_partitions(table.sparkSession))


def partition_count_by_rows(table: DataFrame, weight: float = 1.0) -> int:
    """Return a partition count that keeps rows per task constant as the table grows. Triggers a count.

    ``weight`` is a row's memory footprint relative to a narrow row.
    """
    return max(
        table.sparkSession.sparkContext.defaultParallelism,
        math.ceil(table.count() * weight / TASK_ROWS),
    )


@contextmanager
def bounded_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily limit task size, so scans and shuffles of about the table's size scale by adding tasks.

    Rows of ids compress so well that a split or partition of Spark's default size spills when sorted.
    """
    spark = table.sparkSession
    with (
        setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(max(get_shuffle_partitions(spark), partition_count_by_rows(table))),
        ),
        setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(PARTITION_BYTES),
        ),
        setting(spark, "spark.sql.files.maxPartitionBytes", str(PARTITION_BYTES)),
    ):
        yield


def repartition_if_small(table: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large tables have enough splits."""
    if WORTH_SPREADING_BYTES <= estimated_bytes(table) <= ROW_GROUP_BYTES:
        return table.repartition(
            table.sparkSession.sparkContext.defaultParallelism, key
        )
    return table


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class ScratchTable:
    """A temporary Parquet table in the shared folder. It generates its own path, so it cannot delete other data."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = new_scratch_path(spark, "step")
        if (tables := _temporary_tables.get()) is not None:
            tables.append(self)

    def write(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        rows.write.parquet(self.path, compression=compression)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path)

    def remove(self) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating lineage like ``checkpoint``.

    Downstream steps get column pruning, and Spark plans their joins from the actual size instead of
    an estimate, which would grow without bound in a loop.
    """
    return ScratchTable(rows.sparkSession).write(rows, compression)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. DataFrames that read them must not outlive it."""
    tables: list[ScratchTable] = []
    token = _temporary_tables.set(tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for table in tables:
            table.remove()


def settled(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to ``materialize`` its result and clean up intermediate tables and shuffle files."""

    @wraps(build)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result = ScratchTable(rows.sparkSession)
        with temporary_tables(), setting(
            rows.sparkSession, SHUFFLE_CLEANUP_CONF, "true"
        ):
            return result.write(build(rows, *args, **kwargs))

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lineage is preserved, so lost partitions are recomputed.

    The cache is populated eagerly so that Spark can plan joins from the actual size.
    """
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on each item concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
