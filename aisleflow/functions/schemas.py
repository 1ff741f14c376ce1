"""Schema merging and evolution for incrementally ingested files."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, since names from source files may contain dots or spaces."""
    return col(quoted(name))


def get_field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def build_struct_type(types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def evolve_schema(existing: StructType, incoming: StructType) -> StructType:
    """Add new incoming fields at any depth. Existing fields are never dropped, reordered or retyped."""
    types = get_field_types(
        merge_types(existing, incoming, lambda existing_type, _: existing_type)
    )
    field_metadata = {field.name: field.metadata for field in existing}
    return StructType(
        [
            StructField(name, types[name], metadata=field_metadata.get(name))
            for name in types
        ]
    )


def unify(first: StructType, second: StructType) -> StructType:
    """Merge two schemas, widening conflicting numeric types and falling back to string for other conflicts."""
    return merge_types(first, second, _common_type)


def merge_types(
    first: DataType,
    second: DataType,
    resolve_conflict: Callable[[DataType, DataType], DataType],
) -> DataType:
    """Recursively merge the fields of two types. ``resolve_conflict`` picks the type where they differ."""
    if isinstance(first, StructType) and isinstance(second, StructType):
        merged = get_field_types(first)
        for name, data_type in get_field_types(second).items():
            merged[name] = merge_types(
                merged.get(name, data_type), data_type, resolve_conflict
            )
        return build_struct_type(merged)
    if isinstance(first, ArrayType) and isinstance(second, ArrayType):
        return ArrayType(
            merge_types(first.elementType, second.elementType, resolve_conflict)
        )
    return first if first == second else resolve_conflict(first, second)


def is_subschema(incoming: DataType, existing: DataType) -> bool:
    """Check whether every field of ``incoming`` is in ``existing`` with the same type."""
    if isinstance(incoming, StructType) and isinstance(existing, StructType):
        existing_types = get_field_types(existing)
        return all(
            field.name in existing_types
            and is_subschema(field.dataType, existing_types[field.name])
            for field in incoming
        )
    if isinstance(incoming, ArrayType) and isinstance(existing, ArrayType):
        return is_subschema(incoming.elementType, existing.elementType)
    return incoming.simpleString() == existing.simpleString()


def map_leaf_types(
    data_type: DataType, func: Callable[[DataType], DataType]
) -> DataType:
    if isinstance(data_type, StructType):
        return build_struct_type(
            {field.name: map_leaf_types(field.dataType, func) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(map_leaf_types(data_type.elementType, func))
    return func(data_type)


def get_leaf_field_types(*schemas: StructType) -> dict[str, str]:
    """The type of every field that is scalar in all shapes that have it, by a path such as ``payload.items[].qty``."""
    fields = [field for schema in schemas for field in _iter_nested_fields(schema, "")]
    container_paths = {
        path
        for path, data_type in fields
        if isinstance(data_type, (StructType, ArrayType))
    }
    return {
        path: data_type.simpleString()
        for path, data_type in reversed(fields)
        if path not in container_paths
    }


def to_parquet_schema(schema: StructType, reserved: Collection[str] = ()) -> StructType:
    """Return the subset of a schema that a Parquet table can store.

    Drops empty structs, empty or reserved names, and case-insensitive duplicates of earlier names.
    """
    used_names = {"", *(name.lower() for name in reserved)}
    valid_fields = {}
    for field in schema:
        data_type = _to_parquet_type(field.dataType)
        if data_type is not None and field.name.lower() not in used_names:
            used_names.add(field.name.lower())
            valid_fields[field.name] = data_type
    return build_struct_type(valid_fields)


def _iter_nested_fields(
    data_type: DataType, path: str
) -> Iterator[tuple[str, DataType]]:
    children = (
        {f"{path}[]": data_type.elementType} if isinstance(data_type, ArrayType) else {}
    )
    if isinstance(data_type, StructType):
        children = {
            f"{path}.{name}" if path else name: field_type
            for name, field_type in get_field_types(data_type).items()
        }
    for field in children.items():
        yield field
        yield from _iter_nested_fields(field[1], field[0])


def _to_parquet_type(data_type: DataType) -> DataType | None:
    if isinstance(data_type, StructType):
        return to_parquet_schema(data_type) or None
    if isinstance(data_type, ArrayType):
        element_type = _to_parquet_type(data_type.elementType)
        return None if element_type is None else ArrayType(element_type)
    return StringType() if isinstance(data_type, NullType) else data_type


def _common_type(first: DataType, second: DataType) -> DataType:
    for base_class, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if isinstance(first, base_class) and isinstance(second, base_class):
            return widest_type
    return StringType()
