"""Maps tables to storage paths under a root directory and to names in a catalog and schema."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from aisleflow.session import remove_scratch, scratch_folder
from aisleflow.tables.adopted import AdoptedTable
from aisleflow.tables.append import AppendTable
from aisleflow.tables.files import Folder, VersionedDocument
from aisleflow.tables.snapshot import SnapshotTable
from aisleflow.tables.table import VERSIONS_DIR, Namespace
from aisleflow.tables.upsert import UpsertTable

# Valid catalog, schema and table identifiers.
NAME_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"
SESSION_CATALOG = "spark_catalog"
DEFAULT_SCHEMA = "retail"


class InvalidName(ValueError):
    """Raised when a catalog, schema or table name isn't safe to use in SQL and paths."""


def check_name(kind: str, name: object) -> None:
    if not isinstance(name, str) or not re.fullmatch(NAME_PATTERN, name):
        raise InvalidName(f"The {kind} name {name!r} doesn't match {NAME_PATTERN}")


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables named ``catalog.schema.table`` and stored under ``root/catalog/schema/table``.

    ``prefix`` is prepended to schema names in SQL, so that several warehouses can share a catalog. ``adopted``
    maps the library's silver or gold table names to existing catalog tables to use instead.
    """

    spark: SparkSession
    root: str
    schema: str = DEFAULT_SCHEMA
    catalog: str = SESSION_CATALOG
    prefix: str = ""
    adopted: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        check_name("catalog", self.catalog)
        check_name("schema", self.schema)
        check_name("schema", self.prefix + self.schema)
        for part in (
            part for name in self.adopted.values() for part in name.split(".")
        ):
            check_name("table", part)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, with a unique prefix to avoid name collisions."""
        return cls(
            spark,
            scratch_folder(spark, "warehouse"),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    @classmethod
    @contextmanager
    def scratch_without_history(cls, spark: SparkSession) -> Iterator[Warehouse]:
        """Yield a :meth:`scratch` warehouse and delete its unreferenced data files when the block completes."""
        warehouse = cls.scratch(spark)
        yield warehouse
        remove_scratch(
            spark,
            [
                folder
                for table in warehouse.tables()
                for folder in table.unused_folders()
            ],
        )

    def within(self, catalog: str | None, schema: str | None) -> Warehouse:
        """Return a warehouse with the same root, overriding the catalog and schema if given."""
        return replace(
            self, catalog=catalog or self.catalog, schema=schema or self.schema
        )

    @property
    def namespace(self) -> str:
        """The qualified schema name. If the catalog has no Spark plugin, its name becomes part of the schema name."""
        if self.catalog == SESSION_CATALOG or self.spark.conf.get(
            f"spark.sql.catalog.{self.catalog}", None
        ):
            return f"{self.catalog}.{self.prefix}{self.schema}"
        return f"{SESSION_CATALOG}.{self.prefix}{self.catalog}__{self.schema}"

    def append_table(
        self, name: str, path: str | None = None
    ) -> AppendTable | AdoptedTable:
        return self._adopted(name) or AppendTable(
            self.spark, self._namespace(), name, path or self._path(name)
        )

    def snapshot_table(
        self, name: str, slice_by: str | None = None
    ) -> SnapshotTable | AdoptedTable:
        return self._adopted(name) or SnapshotTable(
            self.spark, self._namespace(), name, self._path(name), slice_by
        )

    def upsert_table(
        self, name: str, keys: Sequence[str], version_col: str
    ) -> UpsertTable | AdoptedTable:
        adopted_table = self._adopted(name, keys, version_col)
        return adopted_table or UpsertTable(
            self.spark, self._namespace(), name, self._path(name), keys, version_col
        )

    def tables(self) -> list[AppendTable | SnapshotTable]:
        """List the tables stored under this catalog and schema, including those not registered in the session."""
        warehouse = replace(self, adopted={})
        folder = Folder(self.spark, self._path(""))
        tables = []
        for name in sorted(folder.subfolders("", "*")):
            metadata = (
                VersionedDocument(folder.child(f"{name}/{VERSIONS_DIR}")).load() or {}
            )
            if "keys" in metadata:
                tables.append(
                    warehouse.upsert_table(
                        name, metadata["keys"], metadata["version_column"]
                    )
                )
            elif metadata:
                tables.append(
                    warehouse.snapshot_table(name)
                    if "slices" in metadata
                    else warehouse.append_table(name)
                )
        return tables

    def register_tables(self) -> None:
        """Register all stored tables in the session's catalog so that they can be queried with SQL."""
        for table in self.tables():
            table.register()

    def checkpoint(self, table: str) -> str:
        """Return the default checkpoint location for the stream that writes a table."""
        return self._path(f"_state/checkpoints/{table}")

    def schema_location(self, table: str) -> str:
        """Return the default schema location for a bronze table's source feed."""
        return self._path(f"_state/schemas/{table}")

    def _adopted(
        self, name: str, keys: Sequence[str] = (), version_col: str = ""
    ) -> AdoptedTable | None:
        """Validate a table name and return the existing catalog table that it maps to, if any."""
        check_name("table", name)
        if name not in self.adopted:
            return None
        return AdoptedTable(
            self.spark,
            self.adopted[name],
            self._path(f"_state/adopted/{name}"),
            keys,
            version_col,
        )

    def _namespace(self) -> Namespace:
        # Dropping a schema deletes its location, so keep that location separate from the table data.
        return Namespace(self.namespace, self._path("_state/managed"))

    def _path(self, name: str) -> str:
        return (
            f"{self.root.rstrip('/')}/" + f"{self.catalog}/{self.schema}/{name}".lower()
        )
