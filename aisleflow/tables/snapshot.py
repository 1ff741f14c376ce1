"""Copy-on-write tables: serving tables that are fully overwritten, and keyed tables that batches are merged into."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, expr, lit
from pyspark.sql.types import StructType

from aisleflow.functions.schemas import quoted
from aisleflow.session import cached
from aisleflow.tables.files import escape_glob
from aisleflow.tables.table import (
    BatchId,
    TableMetadata,
    Namespace,
    Table,
    digest,
    schema_from_metadata,
    quote_sql_string,
)

PARTITION_COLUMN = "_slice"
DEFAULT_PARTITION = "whole"
EMPTY_PARTITION = "empty"

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def weekly_partition_expr(timestamp_col: str) -> str:
    """Return a weekly ``slice_by`` expression, suited to tables where batches mostly update recent rows."""
    return f"unix_seconds({timestamp_col}) div (7 * 86400)"


class SnapshotTable(Table):
    """A table that writes data to a new directory and commits it with a small metadata file.

    A failed write leaves the table unchanged, and readers get snapshot isolation. ``slice_by`` is the partition
    expression: an integer SQL expression over the key, such as a week number or a hash bucket. A merge reads and
    rewrites only the partitions that its batch affects. The expression is fixed when the table is first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: Namespace,
        name: str,
        path: str,
        slice_by: str | None,
    ) -> None:
        super().__init__(spark, namespace, name, path)
        self._slice_by = slice_by

    def create(self, schema: StructType) -> None:
        """Create an empty table, or register the table if it already exists."""
        if self.exists():
            self.register()
        else:
            self._commit(None, schema, {}, batch=None)

    def holds(self, batch: BatchId) -> bool:
        metadata = self._description.load()
        return (
            metadata is not None
            and metadata["batches"].get(batch.writer, -1) >= batch.number
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        metadata = self._description.load()
        if metadata is None:
            return self.spark.table(self.name)
        return self._read(metadata, metadata["slices"])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        metadata = self._description.load()
        self._commit(
            metadata,
            df.schema,
            self._write(df, self._layout(metadata)["slice_by"]),
            batch=None,
        )

    def merge(
        self, changes_df: DataFrame, combine_fn: CombineFn, batch: BatchId | None = None
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``combine_fn(their existing rows, changes_df)``.

        A missing table is created with the schema of ``changes_df``. Batches that are already committed are skipped.
        """
        if batch is not None and self.holds(batch):
            return
        if not self.exists():
            self.create(changes_df.schema)
        metadata = self._description.load()
        slice_by = metadata["slice_by"]
        existing_partitions = metadata["slices"]

        def rewrite_partitions(partitions: Collection[str]) -> None:
            merged_df = combine_fn(self._read(metadata, partitions), changes_df)
            unchanged = {
                name: folder
                for name, folder in existing_partitions.items()
                if name not in partitions
            }
            self._commit(
                metadata,
                merged_df.schema,
                unchanged | self._write(merged_df, slice_by),
                batch,
            )

        if not (slice_by and existing_partitions):
            rewrite_partitions(existing_partitions)
            return
        with cached(changes_df):
            if affected_partitions := changes_df.agg(
                collect_set(self._slice_of(slice_by).cast("string"))
            ).first()[0]:
                rewrite_partitions(set(affected_partitions))

    def folders_in_use(self) -> list[str]:
        """List the data directories referenced by the current snapshot."""
        metadata = self._description.load() or {"slices": {}}
        return sorted(
            f"{self.folder.path}/{folder}" for folder in metadata["slices"].values()
        )

    def unused_folders(self) -> list[str]:
        """List directories left by old snapshots and failed writes. Includes any snapshot still being written."""
        in_use, unused = set(self.folders_in_use()), []
        for data_dir in self.folder.subfolders("", "data-*"):
            data_path = f"{self.folder.path}/{data_dir}"
            partition_paths = {
                f"{data_path}/{name}"
                for name in self.folder.subfolders(data_dir, f"{PARTITION_COLUMN}=*")
            }
            unused += (
                partition_paths - in_use
                if in_use & {data_path, *partition_paths}
                else [data_path]
            )
        return sorted(unused)

    def _declare(self, metadata: TableMetadata, catalog_props: dict[str, str]) -> None:
        if metadata["slice_by"]:
            self._declare_view(metadata, catalog_props)
        else:
            self._declare_external(
                metadata,
                catalog_props,
                self._location(
                    metadata["slices"].get(DEFAULT_PARTITION, EMPTY_PARTITION)
                ),
            )

    def _declare_view(
        self, metadata: TableMetadata, catalog_props: dict[str, str]
    ) -> None:
        """Register partitions in an external backing table, and atomically replace the view over the current ones."""
        schema = schema_from_metadata(metadata)
        backing_table = f"{self.name}__slices_{digest(self.folder.path)}"
        if not self._lists_columns(catalog_props, schema):
            self.spark.sql(f"DROP TABLE IF EXISTS {backing_table}")
            self.spark.sql(
                f"CREATE TABLE {backing_table} ({schema.toDDL()}, _folder string) USING parquet "
                f"PARTITIONED BY (_folder) LOCATION {quote_sql_string(self._location(EMPTY_PARTITION))}"
            )
        locations = {
            quote_sql_string(name): quote_sql_string(f"{self.folder.path}/{name}")
            for name in metadata["slices"].values()
        }
        if locations:
            add_specs = (
                f"PARTITION (_folder = {name}) LOCATION {location}"
                for name, location in locations.items()
            )
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(add_specs)}"
            )
        from_clause = self._current_rows(backing_table, ", ".join(locations) or "''")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} {self._properties(metadata)} "
            f"AS SELECT {', '.join(map(quoted, schema.names))} FROM {from_clause}"
        )
        partitions = (
            self.spark.sql(f"SHOW PARTITIONS {backing_table}").collect()
            if catalog_props
            else []
        )
        if (
            stale_partitions := {
                quote_sql_string(unquote(name.partition("=")[2]))
                for (name,) in partitions
            }
            - locations.keys()
        ):
            drop_specs = ", ".join(
                f"PARTITION (_folder = {name})" for name in stale_partitions
            )
            self.spark.sql(f"ALTER TABLE {backing_table} DROP IF EXISTS {drop_specs}")

    def _current_rows(self, backing_table: str, folders_sql: str) -> str:
        """Build the view's FROM clause from the backing table and a SQL list of the current partition values."""
        return f"{backing_table} WHERE _folder IN ({folders_sql})"

    def _location(self, name: str) -> str:
        self.folder.make(name)
        return f"{self.folder.path}/{name}"

    def _read(self, metadata: TableMetadata, partitions: Collection[str]) -> DataFrame:
        return self._scan(
            metadata,
            [
                folder
                for name, folder in metadata["slices"].items()
                if name in partitions
            ],
        )

    def _scan(self, metadata: TableMetadata, folders: Collection[str]) -> DataFrame:
        paths = [escape_glob(f"{self.folder.path}/{folder}") for folder in folders]
        df = self.spark.read.schema(schema_from_metadata(metadata)).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer can prune it from joins and unions.
        return df if folders else df.limit(0)

    def _write(self, df: DataFrame, slice_by: str | None) -> dict[str, str]:
        """Write data to a new, uncommitted directory and return a mapping of partition to directory."""
        data_dir = f"data-{uuid.uuid4().hex[:12]}"
        if slice_by is None:
            df.write.parquet(f"{self.folder.path}/{data_dir}")
            return {DEFAULT_PARTITION: data_dir}
        # Rebalance so that small partitions produce a single file and large ones are split across tasks.
        partitioned_df = df.withColumn(PARTITION_COLUMN, self._slice_of(slice_by)).hint(
            "rebalance", PARTITION_COLUMN
        )
        partitioned_df.write.partitionBy(PARTITION_COLUMN).parquet(
            f"{self.folder.path}/{data_dir}"
        )
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{data_dir}/{name}"
            for name in self.folder.subfolders(data_dir, f"{PARTITION_COLUMN}=*")
        }

    def _commit(
        self,
        previous: TableMetadata | None,
        schema: StructType,
        partitions: dict[str, str],
        batch: BatchId | None,
    ) -> None:
        batches = (previous["batches"] if previous else {}) | (
            {batch.writer: batch.number} if batch else {}
        )
        self._describe(
            schema,
            after=previous,
            slices=partitions,
            batches=batches,
            **self._layout(previous),
        )

    def _layout(self, previous: TableMetadata | None) -> TableMetadata:
        """Return the data layout settings to store in the table metadata."""
        return {"slice_by": previous["slice_by"] if previous else self._slice_by}

    @staticmethod
    def _slice_of(slice_by: str) -> Column:
        return coalesce(expr(slice_by).cast("bigint"), lit(-1))
