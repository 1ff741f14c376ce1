"""Track the source files that are still pending after the current micro-batch."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, timestamp_micros, unix_micros

from aisleflow.sources.discovery import FileGroups, coalesce_listing, list_files
from aisleflow.sources.spec import IngestSpec
from aisleflow.streaming.progress import CheckpointProgress

MODIFICATION_TIME_COLUMN = "modificationTime"
UNFINISHED = "unfinished"


class FileBacklog:
    """Files pending after a micro-batch. Reuses the source listing of the ``earlier`` backlog until that is empty."""

    def __init__(
        self,
        spec: IngestSpec,
        progress: CheckpointProgress,
        batch: DataFrame,
        max_mtime_micros: int | None,
        earlier: FileBacklog | None,
    ) -> None:
        self.is_new = earlier is None or not earlier.files
        listing_args = (
            spec.source_path,
            spec.file_pattern,
            spec.discovery_flag("recursiveFileLookup", True),
        )
        self._source = (
            list_files(batch.sparkSession, *listing_args)
            if self.is_new
            else earlier._source
        )
        self._progress, self._batch = progress, batch
        candidates_df = coalesce_listing(self._source)
        if max_mtime_micros is not None and not spec.discovery_flag(
            "latestFirst", False
        ):
            # The stream reads in landing-time order, so unprocessed files older than this batch aren't pending.
            candidates_df = candidates_df.filter(
                col(MODIFICATION_TIME_COLUMN) >= timestamp_micros(lit(max_mtime_micros))
            )
        self._waiting = progress.unseen(candidates_df)
        self.files = FileGroups(self._waiting)

    def split_batch(self, number: int) -> tuple[DataFrame, DataFrame] | None:
        """Split the batch's files into complete and incomplete deliveries, or return None if all are complete.

        The split is persisted in the checkpoint so that replaying the batch gives the same result.
        """
        folder = self._progress.folder
        state_file = f"{UNFINISHED}/{number}"
        if not folder.has(state_file):
            folder.make(UNFINISHED)
            folder.create_text(
                state_file,
                json.dumps(self._shared_landing_times() if self.files else []),
            )
        incomplete_times = json.loads(folder.read_text(state_file))
        is_incomplete = unix_micros(MODIFICATION_TIME_COLUMN).isin(incomplete_times)
        return (
            (self._batch.filter(~is_incomplete), self._batch.filter(is_incomplete))
            if incomplete_times
            else None
        )

    def _shared_landing_times(self) -> list[int]:
        shared_times_df = self._batch.select(MODIFICATION_TIME_COLUMN).intersect(
            self._waiting.select(MODIFICATION_TIME_COLUMN)
        )
        return shared_times_df.agg(
            collect_list(unix_micros(MODIFICATION_TIME_COLUMN))
        ).first()[0]
