"""Streaming sources over append tables that process a backlog in size-limited steps.

Spark can limit a micro-batch only at file boundaries, which would split deliveries. The backlog is split at the source
tables' batch boundaries instead, and each step runs as a short query that reads only that step's batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import split
from pyspark.sql.types import StructType

from aisleflow.sources.discovery import list_files
from aisleflow.streaming.progress import CheckpointProgress
from aisleflow.tables import AppendTable

# Session config for the maximum stored bytes read per table in one step. A single larger batch may exceed it.
STEP_BYTES_SETTING = "spark.aisleflow.stepBytes"
STEP_BYTES = 256 * 1024**3
MOST_BATCHES_PER_STEP = 1_000

# The batch folders to read from each source table of a feed. An empty sequence selects all batches.
FeedStep = Sequence[Sequence[str]]


@dataclass(frozen=True)
class Feed:
    """Source tables with their expected schemas, and a function that combines their streams into one."""

    sources: tuple[tuple[AppendTable, StructType | None], ...]
    combine: Callable[..., DataFrame]

    @classmethod
    def of(cls, table: AppendTable, expected_schema: StructType | None = None) -> Feed:
        return cls(((table, expected_schema),), lambda df: df)

    @property
    def spark(self) -> SparkSession:
        return self.sources[0][0].spark

    def stored_bytes(self) -> int:
        return sum(_table_size_bytes(table) for table, _ in self.sources)

    def transform(self, transform_fn: Callable[[DataFrame], DataFrame]) -> Feed:
        return replace(
            self, combine=lambda *streams: transform_fn(self.combine(*streams))
        )

    def union(self, other: Feed) -> Feed:
        """Union two feeds by column name, filling missing columns with null."""

        def union_streams(*streams: DataFrame) -> DataFrame:
            left_streams = streams[: len(self.sources)]
            right_streams = streams[len(self.sources) :]
            return self.combine(*left_streams).unionByName(
                other.combine(*right_streams), allowMissingColumns=True
            )

        return Feed(self.sources + other.sources, union_streams)

    def stream(self, step: FeedStep = ()) -> DataFrame:
        source_folders = zip_longest(self.sources, step, fillvalue=())
        return self.combine(
            *(
                table.read_stream(schema, folders)
                for (table, schema), folders in source_folders
            )
        )

    def early_steps(self, progress: CheckpointProgress) -> Iterator[FeedStep]:
        """Yield every backlog step except the last, which is left to the regular run."""

        def iter_steps() -> Iterator[FeedStep]:
            step: FeedStep = [()] * len(self.sources)
            for next_folders in zip_longest(
                *(_backlog(table, progress) for table, _ in self.sources)
            ):
                step = [
                    folders or previous for folders, previous in zip(next_folders, step)
                ]
                yield step

        return (step for step, _ in pairwise(iter_steps()))


def _table_size_bytes(table: AppendTable) -> int:
    return (
        table.folder.size() if isinstance(table, AppendTable) and table.exists() else 0
    )


def _backlog(table: AppendTable, progress: CheckpointProgress) -> Iterator[list[str]]:
    """Yield unprocessed batch folders in steps, oldest first. Yield nothing if the table is within the byte limit."""
    step_bytes = int(table.spark.conf.get(STEP_BYTES_SETTING, str(STEP_BYTES)))
    if _table_size_bytes(table) <= step_bytes:
        return
    folder = split("path", "/")[table.folder.path.count("/") + 1].alias("folder")
    batches = progress.unseen(list_files(table.spark, table.folder.path)).groupBy(
        folder
    )
    batch_sizes = batches.agg(
        F.sum("length"), F.max("modificationTime").alias("written")
    ).orderBy("written", "folder")
    step, total_bytes = [], 0
    for name, size, _ in batch_sizes.toLocalIterator():
        if step and (
            total_bytes + size > step_bytes or len(step) == MOST_BATCHES_PER_STEP
        ):
            yield step
            step, total_bytes = [], 0
        step.append(name)
        total_bytes += size
    yield step
