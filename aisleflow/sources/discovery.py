"""Discover landed files that have not been ingested yet."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, unix_micros, xxhash64

from aisleflow.session import is_local_mode
from aisleflow.sources.spec import DEFAULT_FILES_PER_BATCH, IngestSpec
from aisleflow.tables.append import FILE_AGE_OPTIONS
from aisleflow.tables.files import Folder

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MAX_LISTING_TASKS = 500
MOST_GATHERED_FILES = DEFAULT_FILES_PER_BATCH
PARALLEL_LISTING_THRESHOLD_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)
# Leave headroom for hash buckets that exceed the target size.
MAX_DRIVER_LISTED_FILES = 2 * MOST_GATHERED_FILES


class LandedFile(NamedTuple):
    path: str
    length: int


class FileGroups:
    """A file listing split into hash buckets of up to roughly ``MOST_GATHERED_FILES``, collected one at a time.

    Files are only counted until a bucket is requested. The same aggregation computes ``newest_micros``, the latest
    modification time, which is None if the listing is empty.
    """

    def __init__(self, listing_df: DataFrame) -> None:
        self._listing = listing_df.select(*LandedFile._fields)
        file_count, self.newest_micros = listing_df.agg(
            count("*"), unix_micros(F.max("modificationTime"))
        ).first()
        self._count = -(-file_count // MOST_GATHERED_FILES)

    def __bool__(self) -> bool:
        return self._count > 0

    def __iter__(self) -> Iterator[tuple[LandedFile, ...]]:
        return filter(
            None,
            [self._only] if self._count == 1 else map(self._group, range(self._count)),
        )

    @cached_property
    def _only(self) -> tuple[LandedFile, ...]:
        return self._group(0)

    def _group(self, number: int) -> tuple[LandedFile, ...]:
        bucket_df = self._listing.filter(
            pmod(xxhash64("path"), lit(self._count)) == number
        )
        return tuple(sorted(LandedFile(*row) for row in bucket_df.collect()))


def discover_files(spark: SparkSession, spec: IngestSpec) -> DataFrame:
    """Stream the ``path``, ``modificationTime`` and ``length`` of the spec's non-empty files without opening them.

    The checkpoint tracks each path, so a file is discovered only once, even if it is overwritten later. Paths with a
    segment that starts with an underscore or a dot are skipped, so state can be stored inside the landing folder.
    """
    _limit_listing_tasks(spark)
    _use_driver_listing_if_mounted(spark, spec.source_path)
    options = {
        "recursiveFileLookup": True,
        **FILE_AGE_OPTIONS,
        **spec.discovery_options,
        "pathGlobFilter": spec.file_pattern,
        "cleanSource": "off",
    }
    if not spec.limits_bytes:
        options["maxFilesPerTrigger"] = spec.max_files_per_batch
    df = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**options)
        .load(spec.source_path)
    )
    return _exclude_hidden_files(df.drop("content"), spec.source_path)


def list_files(
    spark: SparkSession, folder: str, pattern: str = "*", recursive: bool = True
) -> DataFrame:
    """List the ``path``, ``modificationTime`` and ``length`` of the files :func:`discover_files` would find now."""
    reader = spark.read.options(recursiveFileLookup=recursive, pathGlobFilter=pattern)
    df = reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA)
    return _exclude_hidden_files(df.drop("content"), folder)


def coalesce_listing(listing_df: DataFrame) -> DataFrame:
    """Coalesce a listing to the default parallelism, since Spark partitions it as if the file contents were read."""
    return listing_df.coalesce(listing_df.sparkSession.sparkContext.defaultParallelism)


def _limit_listing_tasks(spark: SparkSession) -> None:
    """Cap listing parallelism. By default, Spark launches one task per file in a batch just to get its size.

    The setting is not restored, because a file stream keeps reading it from the session that defined the stream.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        num_tasks = (
            spark.sparkContext.defaultParallelism
            if is_local_mode(spark)
            else MAX_LISTING_TASKS
        )
        spark.conf.set(LISTING_TASKS_SETTING, num_tasks)


def _use_driver_listing_if_mounted(spark: SparkSession, folder: str) -> None:
    """Raise the parallel listing threshold so that files on a mounted file system are listed on the driver.

    Otherwise every scan launches a job to fetch each file's status, several times per batch. That helps when request
    latency is high, but on a mounted file system a status call costs no more than Spark's own path existence check.
    The setting stays in effect until a source that isn't mounted is read.
    """
    current_threshold = spark.conf.get(PARALLEL_LISTING_THRESHOLD_SETTING, None)
    raised_threshold = str(MAX_DRIVER_LISTED_FILES)
    is_mounted = Folder(spark, folder).path.startswith("file:")
    if is_mounted and current_threshold is None:
        spark.conf.set(PARALLEL_LISTING_THRESHOLD_SETTING, raised_threshold)
    elif not is_mounted and current_threshold == raised_threshold:
        spark.conf.unset(PARALLEL_LISTING_THRESHOLD_SETTING)


def _exclude_hidden_files(df: DataFrame, folder: str) -> DataFrame:
    """Drop hidden paths. Spark skips most underscore-prefixed names, but not ``_metadata`` or names with ``=``."""
    depth = Folder(df.sparkSession, folder).path.count("/")
    return df.filter(~col("path").rlike(rf"\A(?:[^/]*/){{{depth}}}.*/[_.]"))
