"""Conform a raw table to the schema a job expects, regardless of the schema of its source files.

Bronze types are inferred, so one quoted quantity makes the whole column a string, a key that never appeared has no
column, and a value that arrived after its column's type was fixed may be in the rescue column. Downstream jobs declare
a target schema and the data is converted to match it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from aisleflow.functions.lineage import IS_MALFORMED, RESCUED_DATA
from aisleflow.functions.numbers import to_long_if_exact, number_in, whole_number_in
from aisleflow.functions.schemas import column, build_struct_type, get_field_types
from aisleflow.functions.times import parse_instant

# This column comment is persisted in the catalog and identifies a rescue column regardless of its name.
RESCUE_COMMENT = "Rescued: what did not fit the other columns"
STRING_PARSERS = {
    LongType(): whole_number_in,
    DoubleType(): number_in,
    TimestampType(): parse_instant,
}


def conform_to_schema(df: DataFrame, schema: StructType | str) -> list[Column]:
    """Return columns that conform ``df`` to ``schema``. A missing or invalid value is null and affects no others."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source_types = get_field_types(df.schema)
    is_well_formed = ~col(IS_MALFORMED) if IS_MALFORMED in source_types else lit(True)
    rescued = [
        from_json(when(is_well_formed, column(name)), _shallow_string_type(schema))
        for name in get_rescue_columns(df)
    ]
    columns = []
    for name, data_type in get_field_types(schema).items():
        rescued_values = [
            convert_type(values[name], StringType(), data_type) for values in rescued
        ]
        columns.append(
            coalesce(
                *rescued_values,
                convert_type(column(name), source_types.get(name), data_type),
            ).alias(name)
        )
    return columns


def get_rescue_columns(df: DataFrame) -> list[str]:
    """Return the names of the rescue columns, which hold values that didn't match the schema."""
    comments = {field.name: field.metadata.get("comment") for field in df.schema}
    return [
        name
        for name, comment in comments.items()
        if name == RESCUED_DATA or comment == RESCUE_COMMENT
    ]


def convert_type(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    """Convert a value between types, matching struct fields by name. ``source_type`` is None for a missing field."""
    typed_null = lit(None).cast(target_type)
    if source_type is None:
        return typed_null
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(target_type, (StructType, ArrayType)) and isinstance(
        source_type, StringType
    ):
        source_type = _shallow_string_type(target_type)
        value = from_json(value, source_type)

    if isinstance(target_type, StructType) and isinstance(source_type, StructType):
        source_fields = get_field_types(source_type)
        fields = [
            convert_type(value[name], source_fields.get(name), field_type).alias(name)
            for name, field_type in get_field_types(target_type).items()
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(target_type, ArrayType) and isinstance(source_type, ArrayType):
        return transform(
            value,
            lambda element: convert_type(
                element, source_type.elementType, target_type.elementType
            ),
        )
    if _is_nested(source_type) or _is_nested(target_type):
        return to_json(value) if isinstance(target_type, StringType) else typed_null
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return (
            to_long_if_exact(value)
            if isinstance(target_type, LongType)
            else value.try_cast(target_type)
        )
    text = value.cast("string")
    return (
        STRING_PARSERS[target_type](text)
        if target_type in STRING_PARSERS
        else text.try_cast(target_type)
    )


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType, MapType))


def _shallow_string_type(data_type: StructType | ArrayType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    return build_struct_type(dict.fromkeys(data_type.names, StringType()))
