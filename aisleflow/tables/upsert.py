"""Merge-on-read tables that keep the latest row per key. Upsert cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from aisleflow.functions.schemas import quoted
from aisleflow.operators.survivors import first_per_key
from aisleflow.tables.snapshot import DEFAULT_PARTITION, SnapshotTable
from aisleflow.tables.table import (
    BatchId,
    TableMetadata,
    Namespace,
    schema_from_metadata,
)

# A layer is compacted with the previous one unless that layer is more than this many times its size.
COMPACTION_RATIO = 3


class UpsertTable(SnapshotTable):
    """A table that stores each batch as a new *layer* and deduplicates by key on read.

    Reads return the row with the highest ``version`` for each key, breaking ties in favor of the newer layer.
    Layers of similar size are compacted, so the layer count and write amplification grow only logarithmically with
    table size. Layers are stored as snapshot partitions, oldest first.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: Namespace,
        name: str,
        path: str,
        keys: Sequence[str],
        version: str,
    ) -> None:
        super().__init__(spark, namespace, name, path, slice_by=None)
        self._keys, self._version = list(keys), version

    def upsert(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert rows, which must have unique keys. Create the table if needed, and skip already committed batches."""
        if batch is not None and self.holds(batch):
            return
        metadata = self._description.load()
        schema = schema_from_metadata(metadata) if metadata else df.schema
        layers = list(metadata["slices"].values()) if metadata else []
        latest_layers = [
            self._write(df.to(schema.toNullable()), None)[DEFAULT_PARTITION]
        ]
        while layers and self.folder.size(layers[-1]) <= COMPACTION_RATIO * sum(
            map(self.folder.size, latest_layers)
        ):
            latest_layers.insert(0, layers.pop())
        if len(latest_layers) > 1:
            latest_layers = [
                self._write(self._winners(metadata, latest_layers), None)[
                    DEFAULT_PARTITION
                ]
            ]
        self._commit(
            metadata,
            schema,
            {folder: folder for folder in layers + latest_layers},
            batch,
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest row for each key in ``keys_df``. Other keys are filtered out before deduplication."""
        metadata = self._description.load()
        folders = list(metadata["slices"].values())
        return self._winners(metadata, folders, keys_df) if folders else self.read()

    def _read(self, metadata: TableMetadata, partitions: Collection[str]) -> DataFrame:
        """Read the given layers. A single layer skips deduplication, which avoids a shuffle."""
        folders = [
            folder for name, folder in metadata["slices"].items() if name in partitions
        ]
        return (
            self._winners(metadata, folders)
            if len(folders) > 1
            else self._scan(metadata, folders)
        )

    def _winners(
        self,
        metadata: TableMetadata,
        folders: list[str],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        layer_dfs = [
            self._scan(metadata, [folder]).withColumn("_layer", lit(i))
            for i, folder in enumerate(folders)
        ]
        df = reduce(DataFrame.union, layer_dfs)
        if keys_df is not None:
            df = df.join(keys_df, self._keys, "left_semi").select(*df.columns)
        return first_per_key(
            df, self._keys, [desc(self._version), desc("_layer")]
        ).drop("_layer")

    def _layout(self, previous: TableMetadata | None) -> TableMetadata:
        return {"slice_by": None, "keys": self._keys, "version_column": self._version}

    def _declare(self, metadata: TableMetadata, catalog_props: dict[str, str]) -> None:
        self._declare_view(metadata, catalog_props)

    def _current_rows(self, backing_table: str, folders_sql: str) -> str:
        keys = ", ".join(map(quoted, self._keys))
        layer_index = f"array_position(array({folders_sql}), _folder)"
        row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {quoted(self._version)} DESC, {layer_index} DESC)"
        return f"(SELECT *, {row_number} AS _place FROM {super()._current_rows(backing_table, folders_sql)}) WHERE _place = 1"
