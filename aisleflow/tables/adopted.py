"""Existing tables in the user's catalog, in any format, written through Spark's native writers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from aisleflow.operators.merge import ACTION, upsert_by_version
from aisleflow.session import materialize, temporary_tables
from aisleflow.tables.files import Folder, escape_glob
from aisleflow.tables.table import BatchId


class AdoptedTable:
    """Adapts an existing table to the interface that jobs use, without storing library metadata in the table.

    ``marker_dir`` records which batches have started and finished, making replays idempotent. Whether readers can see
    partial writes depends on the table format. ``keys`` and ``version`` are required for upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        marker_dir: str,
        keys: Sequence[str] = (),
        version: str = "",
    ) -> None:
        self.spark, self.name = spark, name
        self._notes = Folder(spark, marker_dir)
        self._keys = keys
        self._version = version

    def create(self, schema: StructType) -> None:
        """Validate that the table exists and has every column in ``schema``. Extra columns are written as null."""
        if missing := {name.lower() for name in schema.names} - {
            name.lower() for name in self.read().columns
        }:
            raise TypeError(
                f"{self.name} lacks the columns {', '.join(sorted(missing))}"
            )

    def holds(self, batch: BatchId) -> bool:
        return self._notes.has(_marker_name(batch, "finished"))

    def read(self) -> DataFrame:
        self.refresh()
        return self.spark.table(self.name)

    def read_stream(self, *_: object) -> DataFrame:
        return self.spark.readStream.table(self.name)

    def refresh(self) -> None:
        self.spark.catalog.refreshTable(self.name)

    def append(self, df: DataFrame, batch: BatchId) -> None:
        """Append a batch. When retrying an interrupted write, insert only the rows missing from the table."""
        if self.holds(batch):
            return
        existing = self._stored_beside(df)
        df = df.to(existing.schema.toNullable())
        if self._notes.has(_marker_name(batch, "begun")):
            df = df.exceptAll(existing)
        else:
            self._notes.create_text(_marker_name(batch, "begun"), "")
        df.write.insertInto(self.name)
        self._notes.create_text(_marker_name(batch, "finished"), "")

    def upsert(self, df: DataFrame, batch: BatchId) -> None:
        """Upsert rows, which must have unique keys. Rewrite the table if its format doesn't support ``MERGE``."""
        if self.holds(batch):
            return
        existing = self._stored_beside(df)
        df = df.to(existing.schema.toNullable())
        try:
            self._merge_rows(df)
        except PySparkException as error:
            if error.getCondition() != "UNSUPPORTED_FEATURE.TABLE_OPERATION":
                raise
            self._rewrite(
                upsert_by_version(existing, df, self._keys, self._version).drop(ACTION),
                batch,
            )
        self._notes.create_text(_marker_name(batch, "finished"), "")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the data and schema, keeping the format. ``df`` is materialized before the table is modified."""
        details = {
            name: value
            for name, value, _ in self.spark.sql(
                f"DESCRIBE EXTENDED {self.name}"
            ).collect()
        }
        write_options = (
            {"path": details["Location"]} if details.get("Type") == "EXTERNAL" else {}
        )
        with temporary_tables(self.spark):
            materialize(df, "replacement").write.saveAsTable(
                self.name, details.get("Provider"), "overwrite", **write_options
            )

    def _stored_beside(self, df: DataFrame) -> DataFrame:
        """Refresh and read the table in ``df``'s session. Each stream has its own session and cached file listings."""
        df.sparkSession.catalog.refreshTable(self.name)
        return df.sparkSession.table(self.name)

    def _merge_rows(self, df: DataFrame) -> None:
        merge_condition = reduce(
            and_,
            (col(f"source.{key}") == col(f"{self.name}.{key}") for key in self._keys),
        )
        is_same_or_newer = col(f"source.{self._version}") >= col(
            f"{self.name}.{self._version}"
        )
        merge_writer = df.alias("source").mergeInto(self.name, merge_condition)
        merge_writer.whenMatched(
            is_same_or_newer
        ).updateAll().whenNotMatched().insertAll().merge()

    def _rewrite(self, merged: DataFrame, batch: BatchId) -> None:
        """Overwrite the table from a staged snapshot of ``merged``, which a replay can use to repair a failed write."""
        snapshot_dir = _marker_name(batch, "rows")
        staging_dir = f"draft-{uuid.uuid4().hex}"
        if not self._notes.has(snapshot_dir):
            merged.write.parquet(f"{self._notes.path}/{staging_dir}")
            self._notes.publish(staging_dir, snapshot_dir)
        snapshot = merged.sparkSession.read.schema(merged.schema).parquet(
            escape_glob(f"{self._notes.path}/{snapshot_dir}")
        )
        snapshot.write.insertInto(self.name, overwrite=True)


def _marker_name(batch: BatchId, kind: str) -> str:
    return f"{batch.writer}-{batch.number:010d}-{kind}"
