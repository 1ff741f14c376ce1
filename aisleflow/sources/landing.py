"""Restore archived files into a new landing folder so that ingestion can be replayed."""

from __future__ import annotations

import os
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substr,
    unix_micros,
)

from aisleflow.functions.lineage import LANDED_AT, SOURCE_FILE
from aisleflow.operators.joins import lookup_join
from aisleflow.session import forced_settings, materialize, scratch_folder
from aisleflow.sources.task_files import locate
from aisleflow.tables.files import Folder

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_BLOCK = 1_024
# A row can't span Arrow batches, so large files and blocks of long lines are sent to Python in chunks of this size.
CHUNK_BYTES = 512 * 1024
# With rows that large, the default batch size would load much of a task's input into memory at once.
ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024)
}


class LandingFolder:
    """A new folder in shared scratch storage. Executors write its files, whose mtimes are their landing times."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, scratch_folder(spark, "landing"))
        self.path = self._folder.path

    def subfolder(self, name: str) -> str:
        """Create a subfolder, so that it exists even if no file lands there, and return its path."""
        self._folder.make(name)
        return f"{self.path}/{name}"

    def land_lines(self, lines: DataFrame) -> int:
        """Write text files from rows of ``file_path``, ``line_no`` and ``line_text``, and return the file count.

        Lines are concatenated into blocks in parallel, so the task that writes a large file only has to copy blocks.
        """
        block_index = call_function("div", col("line_no"), lit(LINES_PER_BLOCK)).alias(
            "position"
        )
        sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))[
            "line_text"
        ]
        content = (
            concat(array_join(sorted_lines, "\n"), lit("\n"))
            .cast("binary")
            .alias("content")
        )
        return self._land(
            lines.groupBy("file_path", LANDED_AT, block_index).agg(content)
        )

    def land_files(self, files_df: DataFrame) -> int:
        """Write files from rows of ``file_path`` and ``content``, and return the file count."""
        return self._land(files_df.withColumn("position", lit(0)))

    def source_file(self) -> Column:
        """Return a bronze row's ``_source_file`` relative to this folder, matching its path in the archive."""
        return substr(SOURCE_FILE, lit(len(self.path) + 2)).alias(SOURCE_FILE)

    def _land(self, blocks_df: DataFrame) -> int:
        sorted_df = blocks_df.repartition("file_path").sortWithinPartitions(
            "file_path", LANDED_AT, "position"
        )
        chunks_df = _chunk_content(sorted_df).select(
            "file_path", unix_micros(LANDED_AT), "content"
        )
        written_df = chunks_df.mapInArrow(
            partial(_write_files, folder=self.path), "file_path string, micros bigint"
        )
        with forced_settings(blocks_df.sparkSession, ARROW_BATCH_SETTINGS):
            if not self.path.startswith("file:"):
                # Unless the file system is mounted locally, only the Hadoop client can set modification times.
                written_df = materialize(written_df, "landed")
                for file_path, micros in (
                    written_df.groupBy("file_path").max("micros").toLocalIterator()
                ):
                    self._folder.set_modified(file_path, micros // 1000)
            return written_df.count()


def split_into_landing_batches(lines: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split archived lines at the landing-time cutoffs into batches to be landed and ingested in order.

    An overwrite is deferred until at least the batch after the path's first version, so the first version is always
    the one ingested. The result therefore has one batch per period, plus a final batch containing only overwrites.
    """

    def period_index(time_col: str) -> Column:
        return sum(
            ((col(time_col) >= lit(cutoff)).cast("int") for cutoff in cutoffs), lit(0)
        )

    first_landed_df = lines.groupBy("file_path").agg(
        F.min(LANDED_AT).alias("first_landed_at")
    )
    versions_df = lookup_join(lines, first_landed_df, ["file_path"], "line_no")
    is_overwrite = (col(LANDED_AT) > col("first_landed_at")).cast("int")
    batch_index = greatest(
        period_index(LANDED_AT), period_index("first_landed_at") + is_overwrite
    )
    return [
        versions_df.filter(batch_index == index).select(*lines.columns)
        for index in range(len(cutoffs) + 2)
    ]


def first_versions(lines: DataFrame) -> DataFrame:
    """Return the lines of each path's earliest version."""
    return split_into_landing_batches(lines)[0]


def _chunk_content(df: DataFrame) -> DataFrame:
    """Split ``content`` into consecutive rows of at most ``CHUNK_BYTES``. Rows with empty content are preserved."""
    offsets = sequence(
        lit(1), greatest(octet_length("content"), lit(1)), lit(CHUNK_BYTES)
    )
    exploded_df = df.withColumn("_start", explode(offsets))
    return exploded_df.withColumn(
        "content", substr("content", "_start", lit(CHUNK_BYTES))
    ).drop("_start")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Stream sorted chunks to their files, holding one batch in memory at a time regardless of file size."""
    filesystem, root = locate(folder)
    chunks = (
        (file_path.as_py(), micros.as_py(), content.as_buffer())
        for batch in batches
        for file_path, micros, content in zip(*batch.columns)
    )
    for (file_path, micros), version_chunks in groupby(chunks, itemgetter(0, 1)):
        path = posixpath.normpath(posixpath.join(root, file_path))
        if not path.startswith(f"{root}/"):
            raise ValueError(
                f"The archived path {file_path!r} leaves the landing folder"
            )
        _write_file_atomically(
            filesystem, path, micros, map(itemgetter(2), version_chunks)
        )
        yield pa.record_batch({"file_path": [file_path], "micros": [micros]})


def _write_file_atomically(
    filesystem: fs.FileSystem, path: str, micros: int, chunks: Iterable[pa.Buffer]
) -> None:
    """Write to a hidden temp file and rename it, so a running ingest or retried task never sees a partial file."""
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    if isinstance(filesystem, fs.LocalFileSystem):
        os.utime(temp_path, ns=(1000 * micros, 1000 * micros))
    filesystem.move(temp_path, path)
