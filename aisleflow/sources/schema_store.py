"""Persist a feed's schema between runs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from aisleflow.functions.schemas import (
    is_subschema,
    get_leaf_field_types,
    evolve_schema,
)
from aisleflow.tables.files import Folder, VersionedDocument


class SchemaStore:
    """Versioned schema storage. Each change adds a numbered file, so the history shows when each field first appeared.

    Alongside the main schema, it stores rare variants (``rare_shapes``): field types seen in a minority of records.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._document = VersionedDocument(Folder(spark, location))

    def load(self) -> StructType:
        """Return the stored schema, or an empty schema if there is none."""
        return self._shapes_in(self._document.load())[0]

    def leaves(self) -> dict[str, str]:
        """Return the leaf field types of the main schema and its variants, keyed by field path."""
        return get_leaf_field_types(*self._shapes_in(self._document.load()))

    def add(self, observed_schema: StructType, *rare_schemas: StructType) -> StructType:
        """Merge new fields into the stored schema, record any new variants, and return the evolved schema."""
        document = self._document.load()
        stored_schemas = self._shapes_in(document)
        schemas = [
            evolve_schema(stored_schemas[0], observed_schema),
            *stored_schemas[1:],
        ]
        schemas += [
            rare
            for rare in rare_schemas
            if not any(is_subschema(rare, known) for known in schemas)
        ]
        if schemas != stored_schemas:
            schema_json, *rare_json = (schema.jsonValue() for schema in schemas)
            self._document.save(
                {"schema": schema_json, "rare_shapes": rare_json}, after=document
            )
        return schemas[0]

    @staticmethod
    def _shapes_in(document: dict | None) -> list[StructType]:
        if document is None:
            return [StructType()]
        return [
            StructType.fromJson(schema)
            for schema in (document["schema"], *document.get("rare_shapes", ()))
        ]
