"""Append-only tables that are written one batch at a time."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from aisleflow.functions.schemas import is_subschema, get_field_types, evolve_schema
from aisleflow.functions.times import utc_day_number
from aisleflow.session import TASK_BYTES, tune_partitions_for_scan
from aisleflow.tables.files import escape_glob
from aisleflow.tables.table import BatchId, Table, schema_from_metadata

# By default, the file stream source stops tracking and ignores files that are a week older than the latest file.
FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Parquet files can only be split across tasks at row group boundaries.
ROW_GROUP_OPTIONS = {"parquet.block.size": str(TASK_BYTES)}
DRAFTS_DIR = "_drafts"
STAGED_DIR = "_staged"
SUPERSEDED_DIR = "_superseded"
DAY = "_day"


class AppendTable(Table):
    """An append-only table that writes each batch to a hidden directory and commits it with a rename.

    The rename makes the batch visible atomically, and the directory name identifies it, so replays are idempotent.
    """

    def create(self, schema: StructType) -> None:
        """Create an empty table, or register the table if it already exists."""
        if self.exists():
            self.register()
        else:
            self._describe(schema, after=None)

    def holds(self, batch: BatchId) -> bool:
        return self.folder.has(self._batch_folder(batch))

    def append(self, df: DataFrame, batch: BatchId, by_day: str | None = None) -> None:
        """Append a batch unless it is already committed. New columns and nested fields evolve the schema.

        If ``by_day`` is set, the batch is partitioned by that column's UTC day, for use with :meth:`read_days`.
        """
        if not self.holds(batch):
            self.folder.publish(self._draft(df, by_day), self._batch_folder(batch))

    def stage(self, df: DataFrame, batch: BatchId, part: str) -> None:
        """Stage a named part of a batch without making it visible. A part that is already staged is skipped."""
        if not self.folder.has(f"{self._staged(batch)}/{part}"):
            self.folder.make(self._staged(batch))
            self.folder.publish(self._draft(df), f"{self._staged(batch)}/{part}")

    def postpone(self, batch: BatchId) -> None:
        """Move a batch's staged parts to the next batch. Must be called before any part of the next batch is staged."""
        if self.folder.has(self._staged(batch)) and not self.folder.has(
            self._staged(batch.next)
        ):
            self.folder.publish(self._staged(batch), self._staged(batch.next))

    def release(self, batch: BatchId) -> None:
        """Atomically commit all staged parts of a batch. The batch is committed even if it has no parts."""
        self.folder.make(self._staged(batch))
        self.folder.publish(self._staged(batch), self._batch_folder(batch))

    def read(self) -> DataFrame:
        """Read all batches committed so far."""
        df = self._load(self.spark.read)
        return tune_partitions_for_scan(df) if self.exists() else df

    def read_stream(
        self,
        expected_schema: StructType | None = None,
        batch_folders: Collection[str] = (),
    ) -> DataFrame:
        """Stream the table or selected batches. Each micro-batch reads all new files, so batches are never split.

        A stream's schema is fixed at startup, so use ``expected_schema`` to declare required fields that may only
        appear later. If one arrives with a different type, the current run fails and the next run reads it.
        """
        pattern = _glob_any_of(batch_folders) if batch_folders else ""
        return self._load(
            self.spark.readStream.options(**FILE_AGE_OPTIONS), pattern, expected_schema
        )

    def read_batch(self, batch: BatchId) -> DataFrame:
        """Read a single committed batch."""
        return self._load(self.spark.read, self._batch_folder(batch))

    def read_written_by(self, writer: str) -> DataFrame:
        return self._read_matching(f"batch-{writer}-*")

    def read_days(self, days: Collection[int]) -> DataFrame:
        """Read the given epoch days from day-partitioned batches, without listing files in other partitions."""
        return self._read_matching(f"batch-*/{DAY}={_glob_any_of(days)}")

    def days_of(self, batch: BatchId) -> list[int]:
        """Return the epoch days of a day-partitioned batch from its directory names, without scanning data."""
        partition_dirs = self.folder.subfolders(
            self._batch_folder(batch), f"{DAY}=*[0-9]"
        )
        return sorted(int(name.removeprefix(f"{DAY}=")) for name in partition_dirs)

    def came_with(self, batch: BatchId) -> Column:
        """Return a predicate matching the rows of a batch. Filtering on it prunes files without opening them."""
        return col("_metadata.file_path").contains(
            f"/{self.folder.name_in_uri(self._batch_folder(batch))}/"
        )

    def refresh(self) -> None:
        """Refresh the session's cached file listing so that SQL queries see new batches.

        This lists the whole table, so jobs call it when they finish rather than after every batch.
        """
        self.spark.catalog.refreshTable(self.name)

    def unused_folders(self) -> list[str]:
        """List superseded directories and leftovers from failed writes. Includes any batch still being written."""
        unused = (
            f"{parent}/{name}"
            for parent in (DRAFTS_DIR, SUPERSEDED_DIR)
            for name in self.folder.subfolders(parent, "*")
        )
        return sorted(f"{self.folder.path}/{name}" for name in unused)

    def _draft(self, df: DataFrame, by_day: str | None = None) -> str:
        temp_dir = f"{DRAFTS_DIR}/{uuid.uuid4().hex}"
        writer = df.write
        if by_day:
            # Rebalance so that small partitions produce a single file and large ones are split across tasks.
            writer = (
                df.withColumn(DAY, utc_day_number(by_day))
                .hint("rebalance", DAY)
                .write.partitionBy(DAY)
            )
        writer.options(**ROW_GROUP_OPTIONS).parquet(f"{self.folder.path}/{temp_dir}")
        self._widen(df.schema)
        return temp_dir

    def _read_matching(self, pattern: str) -> DataFrame:
        if self.folder.has_match(pattern):
            return self._load(self.spark.read, pattern)
        return self.spark.read.schema(self.schema()).parquet().limit(0)

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        pattern: str = "",
        expected_schema: StructType | None = None,
    ) -> DataFrame:
        metadata = self._description.load()
        if metadata is None:
            return reader.table(self.name)
        schema = evolve_schema(
            schema_from_metadata(metadata), expected_schema or StructType()
        )
        return reader.schema(schema).parquet(
            f"{escape_glob(self.folder.path)}/{pattern}", recursiveFileLookup=True
        )

    def _widen(self, incoming_schema: StructType) -> None:
        metadata = self._description.load()
        stored_schema = schema_from_metadata(metadata) if metadata else StructType()
        if metadata and is_subschema(incoming_schema, stored_schema):
            return
        evolved_schema = evolve_schema(stored_schema, incoming_schema)
        if not is_subschema(incoming_schema, evolved_schema):
            raise TypeError(
                f"Rows of {incoming_schema.simpleString()} don't fit {self.name}, {stored_schema.simpleString()}"
            )
        field_types = get_field_types(evolved_schema)
        schema = StructType()
        for field in [
            *incoming_schema,
            *(
                field
                for field in stored_schema
                if field.name not in incoming_schema.names
            ),
        ]:
            schema.add(field.name, field_types[field.name], metadata=field.metadata)
        self._describe(schema, after=metadata)

    @staticmethod
    def _batch_folder(batch: BatchId) -> str:
        return f"batch-{batch.writer}-{batch.number:010d}"

    def _staged(self, batch: BatchId) -> str:
        return f"{STAGED_DIR}/{self._batch_folder(batch)}"


def _glob_any_of(names: Collection[object]) -> str:
    return "{" + ",".join(map(str, names)) + "}"
