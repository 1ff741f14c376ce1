"""Read a streaming query's progress from its checkpoint."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from aisleflow.functions.lineage import decode_uri_path
from aisleflow.tables.files import Folder, escape_glob

# Each file source logs the input files of every batch as JSON lines.
SOURCE_LOG_GLOB = "sources/*/[0-9]*"


class CheckpointProgress:
    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.folder = Folder(spark, checkpoint)

    def writer(self) -> str:
        """Return the query ID, which is stable across restarts. The query must have started at least once."""
        return json.loads(self.folder.read_text("metadata"))["id"]

    def unseen(self, files: DataFrame) -> DataFrame:
        """Return the files whose ``path`` has not yet been assigned to a micro-batch."""
        if not self.folder.has_match(SOURCE_LOG_GLOB):
            return files
        logs = files.sparkSession.read.json(
            f"{escape_glob(self.folder.path)}/{SOURCE_LOG_GLOB}", "path string"
        )
        seen_paths = logs.select(
            regexp_replace(decode_uri_path("path"), r"\A(\w+):///", "$1:/").alias(
                "path"
            )
        )
        # Use a sort-merge join: a broadcast would collect the full path history again for every batch.
        return files.join(seen_paths.hint("merge"), "path", "anti")
