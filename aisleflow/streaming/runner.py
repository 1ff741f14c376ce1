"""Start streaming queries that write each micro-batch to the target table exactly once."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypedDict, Unpack

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aisleflow.session import (
    FILE_SETTINGS,
    SHUFFLE_PARTITIONS,
    default_settings,
    tune_partitions,
    is_local_mode,
    estimate_task_count,
)
from aisleflow.streaming.feed import Feed
from aisleflow.streaming.progress import CheckpointProgress
from aisleflow.tables import AdoptedTable, AppendTable, BatchId, SnapshotTable
from aisleflow.tables.files import Folder
from aisleflow.tables.snapshot import CombineFn

log = logging.getLogger(__name__)

BatchTransform = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, BatchId], None]
BatchHook = Callable[[BatchId], None]

AQE_ENABLED = "spark.sql.adaptive.enabled"
STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_CHECKPOINTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
# State grows with the number of distinct keys, so keep it on disk in RocksDB.
STATE_SETTINGS = {
    STATE_STORE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
STREAM_SETTINGS = {
    **FILE_SETTINGS,
    # With an isolated class loader, every run would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # An idle stream would otherwise list its whole source a hundred times per second.
    "spark.sql.streaming.pollingDelay": "250ms",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per file rename.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# A query copies the session config at startup, so overrides are applied for one query at a time.
_start_lock = threading.Lock()


class RunOptions(TypedDict, total=False):
    """Options accepted by every streaming job; see :func:`start_stream`."""

    keep_running: bool
    after_batch: BatchHook | None


def start_stream(
    stream: DataFrame,
    table: AppendTable | SnapshotTable | AdoptedTable,
    write: BatchWriter,
    checkpoint: str,
    *,
    output_mode: str = "append",
    keep_running: bool = False,
    after_batch: BatchHook | None = None,
    least_partitions: int = 1,
) -> StreamingQuery:
    """Call ``write`` for each micro-batch not yet committed to ``table``. ``write`` must commit to that table last.

    Unless ``keep_running`` is set, the query stops after processing the input available at startup. ``after_batch`` is
    called after a batch is written and before the checkpoint commit; if it raises, the query fails and the next run
    replays that batch. A new checkpoint partitions its state using the session's shuffle partition count or
    ``least_partitions``, whichever is greater.
    """
    spark = stream.sparkSession
    progress = CheckpointProgress(spark, checkpoint)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch = BatchId(progress.writer(), batch_number)
        if table.holds(batch):
            # Stateful operators commit their state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            log.info("%s already holds batch %d", table.name, batch_number)
        else:
            with _inherit_aqe_setting(spark, batch_df.sparkSession):
                write(batch_df, batch)
            log.info("%s took batch %d", table.name, batch_number)
        if after_batch is not None:
            after_batch(batch)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if not keep_running:
        writer = writer.trigger(availableNow=True)
    with (
        _start_lock,
        default_settings(
            spark, _build_stream_settings(spark, progress.folder, keep_running)
        ),
        _min_shuffle_partitions(spark, least_partitions),
    ):
        return writer.foreachBatch(process_batch).start()


def follow(
    feed: Feed,
    table: AppendTable | SnapshotTable | AdoptedTable,
    write: BatchWriter,
    checkpoint: str,
    *,
    output_mode: str = "append",
    keep_running: bool = False,
    after_batch: BatchHook | None = None,
) -> StreamingQuery:
    """Start a query like :func:`start_stream`, first processing any large backlog in steps of whole batches.

    Blocks until the last step starts or an earlier step fails, in which case the failed query is returned.
    The state partition count is based on the size of the feed's tables on the first run.
    """
    stored_bytes = feed.stored_bytes()
    tune_partitions(feed.spark, stored_bytes)
    num_tasks = estimate_task_count(stored_bytes)

    def start_query(stream: DataFrame, keep_alive: bool) -> StreamingQuery:
        options = RunOptions(keep_running=keep_alive, after_batch=after_batch)
        return start_stream(
            stream,
            table,
            write,
            checkpoint,
            output_mode=output_mode,
            least_partitions=num_tasks,
            **options,
        )

    for step in feed.early_steps(CheckpointProgress(feed.spark, checkpoint)):
        query = start_query(feed.stream(step), keep_alive=False)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            return query
    return start_query(feed.stream(), keep_running)


def append_stream(
    source: Feed | DataFrame,
    table: AppendTable,
    checkpoint: str,
    **options: Unpack[RunOptions],
) -> StreamingQuery:
    """Append each micro-batch of a feed or streaming DataFrame to a table, creating the table if needed."""
    is_feed = isinstance(source, Feed)
    table.create((source.stream() if is_feed else source).schema)
    return (follow if is_feed else start_stream)(
        source, table, table.append, checkpoint, **options
    )


def merge_stream(
    feed: Feed,
    table: SnapshotTable,
    aggregate: BatchTransform,
    combine: CombineFn,
    checkpoint: str,
    *,
    output_mode: str = "append",
    **options: Unpack[RunOptions],
) -> StreamingQuery:
    """Aggregate each micro-batch to one row per key and merge it using ``combine``, creating the table if needed."""

    def merge_batch(batch_df: DataFrame, batch: BatchId) -> None:
        table.merge(aggregate(batch_df), combine, batch)

    table.create(aggregate(feed.stream()).schema)
    return follow(
        feed, table, merge_batch, checkpoint, output_mode=output_mode, **options
    )


def process_all_available(query: StreamingQuery) -> None:
    """Block until a running query has written all currently available input."""
    # The first wait may be ended by a file listing that began before the call; the second can't.
    query.processAllAvailable()
    query.processAllAvailable()


@contextmanager
def _inherit_aqe_setting(
    owner: SparkSession, stream_session: SparkSession
) -> Iterator[None]:
    """Temporarily use ``owner``'s AQE setting. Stateful streams disable AQE, but batch writes need it to size files."""
    original_value = stream_session.conf.get(AQE_ENABLED)
    stream_session.conf.set(AQE_ENABLED, owner.conf.get(AQE_ENABLED))
    try:
        yield
    finally:
        stream_session.conf.set(AQE_ENABLED, original_value)


@contextmanager
def _min_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    if int(spark.conf.get(SHUFFLE_PARTITIONS)) >= count:
        yield
        return
    original_value = spark.conf.get(SHUFFLE_PARTITIONS)
    with default_settings(spark, {SHUFFLE_PARTITIONS: original_value}):
        spark.conf.set(SHUFFLE_PARTITIONS, count)
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, original_value)


def _build_stream_settings(
    spark: SparkSession, checkpoint_folder: Folder, keep_running: bool
) -> dict[str, str]:
    settings = dict(STREAM_SETTINGS)
    if spark.conf.get(STATE_STORE_PROVIDER, None) in (
        None,
        STATE_SETTINGS[STATE_STORE_PROVIDER],
    ):
        # An availableNow run exits before Spark saves a background snapshot. With only changelogs in the checkpoint,
        # every later run would have to rebuild the state store by replaying all keys ever seen.
        settings |= STATE_SETTINGS | {
            CHANGELOG_CHECKPOINTING: str(keep_running).lower()
        }
    if checkpoint_folder.path.startswith("file:"):
        settings |= MOUNTED_CHECKPOINT_SETTINGS
    if is_local_mode(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
