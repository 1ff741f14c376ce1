"""Spark session setup, concurrent job execution and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

FILE_SETTINGS = {
    # Read up to 512 small files per task instead of 32, so that tables don't inherit the feeds' small-file problem.
    "spark.sql.files.openCostInBytes": "256k",
    # Unlike the default timestamp type, this one has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
SESSION_SETTINGS = {
    **FILE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full pipeline run generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
# Target on-disk bytes per task. Parquet rows expand about 30x when flattened and buffered for a sort.
TASK_BYTES = 8 * 1024 * 1024
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"
OPEN_COST = "spark.sql.files.openCostInBytes"
SMALL_FILES_PER_TASK = 512
# Without this, shuffle files stay on the executors until the application runs garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Results are the same in any other session."""
    builder = SparkSession.builder.appName("aisleflow").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def estimate_task_count(stored_bytes: int) -> int:
    return -(-stored_bytes // TASK_BYTES)


def tune_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Scale scan and shuffle partition counts with table size to keep the data per task bounded.

    Spark reads these settings at execution time, so they are not restored. A user-configured split size is preserved,
    and the partition count is only ever increased; adaptive query execution coalesces small partitions.
    """
    task_count = estimate_task_count(stored_bytes)
    if task_count > 1 and spark.conf.get(MAX_PARTITION_BYTES, None) is None:
        spark.conf.set(MAX_PARTITION_BYTES, TASK_BYTES)
        # At the default file open cost, a split this small would fit only a few small files.
        if spark.conf.get(OPEN_COST, None) in (None, FILE_SETTINGS[OPEN_COST]):
            spark.conf.set(OPEN_COST, TASK_BYTES // SMALL_FILES_PER_TASK)
    if task_count > int(
        spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS)
    ):
        spark.conf.set(INITIAL_PARTITIONS, task_count)


def tune_partitions_for_scan(scan: DataFrame) -> DataFrame:
    """Apply :func:`tune_partitions` to a plain file scan, using the size from Spark's file listing."""
    tune_partitions(
        scan.sparkSession,
        int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())),
    )
    return scan


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently and return their results. A failure is raised only after all jobs finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="aisleflow-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/aisleflow/{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so that it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage of iterative jobs and gives the planner accurate
    size statistics. Inside :func:`temporary_tables`, the result is deleted when the block exits.
    """
    return _store(_temporary_folders.get(), frame, label)


@contextmanager
def temporary_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables materialized in this block on exit. Their shuffle files are cleaned up after each write.

    Yields a function like :func:`materialize` for results that must outlive the block.
    """
    materialize_in_parent = partial(_store, _temporary_folders.get())
    temp_paths = []
    token = _temporary_folders.set(temp_paths)
    try:
        yield materialize_in_parent
    finally:
        _temporary_folders.reset(token)
        remove_scratch(spark, temp_paths)


def remove_scratch(spark: SparkSession, made: Iterable[str]) -> None:
    """Delete directories that the caller created at or below one of this application's :func:`scratch_folder` paths."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for folder in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), made):
        if f"/aisleflow/{spark.sparkContext.applicationId}/" not in folder.toString():
            raise ValueError(f"{folder} wasn't made by this application")
        folder.getFileSystem(hadoop_conf).delete(folder, True)


def _store(made: list[str] | None, frame: DataFrame, label: str) -> DataFrame:
    spark = frame.sparkSession
    folder = scratch_folder(spark, label)
    with default_settings(spark, {} if made is None else SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(folder)
    if made is not None:
        made.append(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that aren't already configured on the session."""
    missing = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with default_settings(spark, settings):
        previous = {key: spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous.items():
                spark.conf.set(key, value)
