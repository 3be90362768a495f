"""Cluster runtime utilities for parallelism, shared scratch storage and code serialization."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortkit.sources.folder import Folder

T = TypeVar("T")

MIN_BYTES_TO_REPARTITION = 512 << 10
BYTES_PER_TASK = 32 << 20
MAX_CONCURRENT_ACTIONS = 8

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a table has too few input files to use all cores.

    Always false for tiny tables, which would not benefit, and large ones, which the scan already splits.
    """
    # Count the files in the JVM to avoid transferring every path to Python.
    has_few_files = len(df._jdf.inputFiles()) < _default_parallelism(df)
    return (
        has_few_files
        and MIN_BYTES_TO_REPARTITION
        < _estimated_bytes(df)
        < _default_parallelism(df) * BYTES_PER_TASK
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work, but only if cores would otherwise be idle."""
    return df.repartition(_default_parallelism(df)) if is_underpartitioned(df) else df


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by ``keys`` ahead of an operation that fans out rows.

    The partition count is explicit because adaptive query execution would coalesce partitions by
    shuffle size, which is a poor estimate of the downstream work.
    """
    fits_one_wave = _estimated_bytes(df) < _default_parallelism(df) * BYTES_PER_TASK
    return df.repartition(
        (
            _default_parallelism(df)
            if fits_one_wave
            else get_shuffle_partitions(df.sparkSession)
        ),
        *keys,
    )


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count based on cluster parallelism rather than data size, without a shuffle.

    A global aggregate merges one partial result per partition in a single task. For sketches, which
    are large, that task's input would otherwise grow with the table.
    """
    return df.coalesce(
        max(_default_parallelism(df), get_shuffle_partitions(df.sparkSession))
    )


def new_shared_folder(spark: SparkSession, purpose: str) -> Folder:
    """An unused folder under ``spark.checkpoint.dir``, which every executor can reach.

    A session on one machine may leave that setting out; its warehouse folder is used instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = spark.conf.get("spark.sql.warehouse.dir")
    return Folder(spark, root) / f"cohortkit-{purpose}-{uuid.uuid4().hex}"


class ScratchTables:
    """Context manager for temporary tables on shared storage.

    Exiting the ``with`` block deletes the tables stored through this instance that have not been
    passed to :meth:`release` or :meth:`keep`. Any remaining tables are deleted on application exit.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``df`` as a Parquet table that survives executor loss.

        This truncates the lineage and gives downstream steps column pruning and accurate size statistics.
        """
        folder = new_shared_folder(df.sparkSession, "scratch")
        df.write.parquet(folder.path, compression=compression)
        folder.file_system.deleteOnExit(folder.hadoop_path)
        table = df.sparkSession.read.schema(df.schema).parquet(folder.path)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            folder = self._folders.pop(table)
            folder.file_system.cancelDeleteOnExit(folder.hadoop_path)
            folder.file_system.delete(folder.hadoop_path, True)

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table returned by :meth:`store` until the application exits."""
        del self._folders[table]
        return table


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a shared scratch table that is retained until the application exits."""
    return ScratchTables().store(df)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, for steps that materialize their results.

    Otherwise shuffle files accumulate until the JVM runs garbage collection. An existing session
    value for :data:`SHUFFLE_CLEANUP_SETTING` is left unchanged.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(min(len(actions), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def local_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, held in the JVM so that reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
