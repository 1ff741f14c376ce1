"""Base class for the library's own tables: a directory with versioned metadata, plus a Spark catalog entry."""

from __future__ import annotations

import hashlib
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from aisleflow.tables.files import Folder, VersionedDocument

VERSIONS_DIR = "_versions"
FOLDER_PROPERTY = "aisleflow.folder"
VERSION_PROPERTY = "aisleflow.version"
COLUMNS_PROPERTY = "aisleflow.columns"

TableMetadata = dict[str, Any]


class BatchId(NamedTuple):
    """Identifies a write, so that a table can detect replayed batches."""

    writer: str
    number: int

    @property
    def next(self) -> BatchId:
        return BatchId(self.writer, self.number + 1)


class Namespace(NamedTuple):
    """A catalog schema and the location to use when creating it."""

    name: str
    location: str


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def schema_from_metadata(metadata: TableMetadata) -> StructType:
    return StructType.fromJson(metadata["schema"])


class Table:
    """A table whose directory is the source of truth for its catalog entry, so it outlives an in-memory catalog."""

    def __init__(
        self, spark: SparkSession, namespace: Namespace, name: str, path: str
    ) -> None:
        self.spark = spark
        self.name = f"{namespace.name}.{name}"
        self.folder = Folder(spark, path)
        self._namespace = namespace
        self._description = VersionedDocument(self.folder.child(VERSIONS_DIR))

    def exists(self) -> bool:
        return self._description.load() is not None

    def schema(self) -> StructType:
        """Return the stored schema, or an empty schema if the table doesn't exist."""
        metadata = self._description.load()
        return schema_from_metadata(metadata) if metadata else StructType()

    def register(self) -> None:
        """Sync the catalog entry with the stored metadata. Required in new sessions that have no metastore."""
        if metadata := self._description.load():
            self._list(metadata, self._listed_properties())

    def _describe(
        self, schema: StructType, after: TableMetadata | None, **extra_metadata: Any
    ) -> None:
        """Commit the next version of the table metadata and sync it to the catalog."""
        catalog_props = self._listed_properties()
        metadata = self._description.save(
            {"schema": schema.toNullable().jsonValue(), **extra_metadata}, after
        )
        self._list(metadata, catalog_props)

    def _list(self, metadata: TableMetadata, catalog_props: dict[str, str]) -> None:
        if not catalog_props:
            name, location = self._namespace
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {quote_sql_string(location)}"
            )
        if catalog_props.get(VERSION_PROPERTY) != str(metadata["version"]):
            self._declare(metadata, catalog_props)

    def _declare(self, metadata: TableMetadata, catalog_props: dict[str, str]) -> None:
        self._declare_external(metadata, catalog_props, self.folder.path)

    def _listed_properties(self) -> dict[str, str]:
        """Return the table's catalog properties, if any. Raise if the name belongs to a table at another location."""
        if not self.spark.catalog.tableExists(self.name):
            return {}
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get(FOLDER_PROPERTY) != digest(self.folder.path):
            raise FileExistsError(
                f"The catalog already has a table {self.name} outside {self.folder.path}"
            )
        return properties

    def _properties(self, metadata: TableMetadata) -> str:
        # Store hashes, because Spark redacts property values that contain words such as "token".
        properties = {
            FOLDER_PROPERTY: digest(self.folder.path),
            COLUMNS_PROPERTY: digest(schema_from_metadata(metadata).json()),
            VERSION_PROPERTY: metadata["version"],
        }
        return (
            "TBLPROPERTIES ("
            + ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
            + ")"
        )

    def _declare_external(
        self, metadata: TableMetadata, catalog_props: dict[str, str], location: str
    ) -> None:
        """Point the catalog table at ``location``. It is external, so dropping it on a schema change keeps its data."""
        schema = schema_from_metadata(metadata)
        if self._lists_columns(catalog_props, schema):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(location)}"
            )
            self.spark.sql(f"ALTER TABLE {self.name} SET {self._properties(metadata)}")
            return
        if catalog_props:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {quote_sql_string(location)} {self._properties(metadata)}"
        )

    @staticmethod
    def _lists_columns(catalog_props: dict[str, str], schema: StructType) -> bool:
        return catalog_props.get(COLUMNS_PROPERTY) == digest(schema.json())
