"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from clickloom.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# A lazy transformation for ``DataFrame.transform``.
Transform = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Session config key for the target average row count per sort or aggregation task.
TASK_ROWS_SETTING = "spark.clickloom.taskRows"
_DEFAULT_TASK_ROWS = 300_000

# These settings only affect performance and verbosity, never results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Codegen dominates jobs with many small steps. Isolated class loaders slow it down; caching avoids recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_folder_lock = threading.Lock()
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("clickloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks in a shuffle stage for this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count needed to sort ``row_count`` rows in bounded memory, or None if Spark's default suffices.

    Spark sizes partitions by a fixed setting and by compressed bytes, so rows per task otherwise grow with the table.
    """
    required_tasks = -(
        -row_count // int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    min_default_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return required_tasks if required_tasks > min_default_tasks else None


def repartition_by(
    df: DataFrame, columns: Sequence[str | Column], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``columns`` into ``num_partitions``, or let Spark choose the count if it is None."""
    return (
        df.repartition(num_partitions, *columns)
        if num_partitions
        else df.repartition(*columns)
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="clickloom-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so the result survives executor loss."""
    path = f"{_scratch_folder.get() or get_shared_folder(df.sparkSession)}/scratch-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[Transform]:
    """Delete tables materialized in this context on exit. Yields a ``materialize`` for results that must outlive it."""
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with files.temporary_folder(spark, get_shared_folder(spark)) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield materialize_in_outer_scope
        finally:
            _scratch_folder.reset(token)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared directory. This is slower to read than Parquet, but preserves partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed, and no files are left behind."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run ``action`` on each item in a thread pool and yield the results in input order.

    Jobs inherit the caller's job group, tags and scratch directory. Closing the iterator cancels pending actions.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        for future in futures:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def chain_transforms(transforms: Iterable[Transform]) -> Transform:
    """Compose transforms into a single transform that applies them in order."""
    transforms = list(transforms)

    def apply(df: DataFrame) -> DataFrame:
        for transform in transforms:
            df = transform(df)
        return df

    return apply


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
