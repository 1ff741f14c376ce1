"""Infer the schema of JSON records on the executors.

Spark's built-in inference falls back to string as soon as one record has a scalar where the others have an object, so
a single outlier would turn an entire feed's payload into a string. This module uses the most frequent kind of value
for each field instead. On a tie, objects take precedence over arrays, and arrays over scalars.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    flatten,
    is_variant_null,
    length,
    lit,
    posexplode,
    raise_error,
    schema_of_variant_agg,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from aisleflow.functions.schemas import merge_types, build_struct_type, get_field_types

# Path to a nested value: a key for each enclosing object and None for each enclosing array.
FieldPath = tuple[str | None, ...]
# Returns fresh record groups for each pass. Each has the raw ``text`` and the parsed object as a ``record`` variant.
RecordGroups = Callable[[], Iterable[DataFrame]]

# Value kinds in ascending order of tie-breaking precedence.
SCALAR, LIST, OBJECT = range(3)
# Maximum length of the schema DDL collected to the driver. Longer schemas come from objects keyed by IDs.
MOST_SCHEMA_CHARACTERS = 1_000_000
TOO_MANY_KEYS = "The records have too many different keys for columns; declare a record_schema, with maps for those"
# Sample size large enough to detect a field whose type differs in one record per thousand.
FIRST_LOOK_RECORDS = 5_000


class FieldTypeStats(NamedTuple):
    """Count and common type of a field's values of one kind."""

    values: int
    kind: int
    data_type: DataType


def variant_fields(value: Column) -> Column:
    """Cast a variant to a map of its fields, or null if it is not an object."""
    return value.try_cast("map<string,variant>")


def variant_elements(value: Column) -> Column:
    """Cast a variant to an array of its elements, or null if it is not an array."""
    return value.try_cast("array<variant>")


def infer_schemas(groups: RecordGroups, stored: StructType) -> list[StructType]:
    """Return the inferred schema, followed by one schema for each minority object or array type of a field.

    All records are scanned, but only types are collected. One pass is enough unless fields have mixed types. In that
    case a second pass looks for objects and arrays in those fields, skipping any that are scalars in the stored
    schema, and a third counts the scalars in the fields where some were found.

    For a new feed, mixed-type fields detected in an initial sample are also checked during the first pass. If they
    can't contain an object or array, as when a number sometimes arrives as a string, they need no further pass.
    """
    sampled_paths = [] if stored else _sample_mixed_type_paths(groups)
    nested_check = (
        bool_or(_may_contain_nested_value(col("text"), sampled_paths))
        if sampled_paths
        else lit(False)
    )
    inferred_type = NullType()
    scalar_paths = set(sampled_paths)
    for df in groups():
        ddl, may_be_nested = df.agg(
            _infer_type_ddl(col("record")), nested_check
        ).first()
        inferred_type = _common_type(inferred_type, _parse_type(ddl))
        if may_be_nested:
            scalar_paths.clear()
    schemas = [inferred_type if isinstance(inferred_type, StructType) else StructType()]
    resolved_paths = {path for path, _ in leaves(stored)} | scalar_paths
    while mixed_paths := [
        path
        for schema in schemas
        for path in _find_mixed_type_paths(schema)
        if path not in resolved_paths
    ]:
        resolved_paths.update(mixed_paths)
        candidate_dfs = (
            df.filter(_may_contain_nested_value(col("text"), mixed_paths))
            for df in groups()
        )
        nested_stats = _shapes_at(candidate_dfs, mixed_paths, [LIST, OBJECT])
        scalar_stats = (
            _shapes_at(groups(), list(nested_stats), [SCALAR]) if nested_stats else {}
        )
        for path, path_stats in nested_stats.items():
            dominant, *minority = sorted(
                [*path_stats, *scalar_stats[path]], reverse=True
            )
            schemas = [
                _replace_type_at_path(schema, path, dominant.data_type)
                for schema in schemas
            ]
            schemas += [
                _schema_for_path(path, stats.data_type)
                for stats in minority
                if stats.kind != SCALAR
            ]
    return [_to_column_type(schema) for schema in schemas]


def leaves(
    data_type: DataType, path: FieldPath = ()
) -> Iterator[tuple[FieldPath, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from leaves(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from leaves(data_type.elementType, (*path, None))
    else:
        yield path, data_type


def _find_mixed_type_paths(schema: DataType) -> list[FieldPath]:
    return [path for path, leaf in leaves(schema) if leaf == VariantType()]


def _sample_mixed_type_paths(groups: RecordGroups) -> list[FieldPath]:
    # Coalesce first, or the scan would read up to the limit in every partition.
    sample_df = next(iter(groups())).coalesce(1).limit(FIRST_LOOK_RECORDS)
    return _find_mixed_type_paths(
        _parse_type(sample_df.agg(_infer_type_ddl(col("record"))).first()[0])
    )


def _may_contain_nested_value(text: Column, paths: list[FieldPath]) -> Column:
    """Check, without parsing, whether an object or array may follow the last key of any of the paths in ``text``."""
    keys = {path[-1] for path in paths}
    if not all(key and re.fullmatch(r"\w+", key, re.ASCII) for key in keys):
        return lit(True)
    # A comment may precede the bracket, and keys may contain Unicode escapes. A single combined regex is slower.
    patterns = [rf"""{key}["'\s:]++[\[{{/]""" for key in sorted(keys)]
    return reduce(or_, map(text.rlike, [*patterns, r"\\u00[3-7]"]))


def _shapes_at(
    groups: Iterable[DataFrame], paths: list[FieldPath], kinds: list[int]
) -> dict[FieldPath, list[FieldTypeStats]]:
    value = col("value")
    kind_expr = (
        when(variant_fields(value).isNotNull(), OBJECT)
        .when(variant_elements(value).isNotNull(), LIST)
        .otherwise(SCALAR)
    )
    path_values = array(
        *(_extract_values_at_path(col("record"), path) for path in paths)
    )
    totals: dict[tuple[int, int], FieldTypeStats] = {}
    for df in groups:
        paths_df = df.select(posexplode(path_values).alias("path", "values"))
        values_df = paths_df.select(
            "path", explode("values").alias("value")
        ).withColumn("kind", kind_expr)
        filtered_df = values_df.filter(
            value.isNotNull() & ~is_variant_null(value) & col("kind").isin(kinds)
        )
        for path_index, kind, count, ddl in (
            filtered_df.groupBy("path", "kind")
            .agg(F.count("*"), _infer_type_ddl(value))
            .collect()
        ):
            previous = totals.get(
                (path_index, kind), FieldTypeStats(0, kind, NullType())
            )
            totals[path_index, kind] = FieldTypeStats(
                previous.values + count,
                kind,
                _common_type(previous.data_type, _parse_type(ddl)),
            )
    stats_by_path = defaultdict(list)
    for (path_index, _), stats in sorted(totals.items()):
        stats_by_path[paths[path_index]].append(stats)
    return stats_by_path


def _extract_values_at_path(value: Column, path: FieldPath) -> Column:
    if not path:
        return array(value)
    if path[0] is not None:
        return _extract_values_at_path(variant_fields(value)[path[0]], path[1:])
    return flatten(
        array_compact(
            transform(
                variant_elements(value),
                lambda element: _extract_values_at_path(element, path[1:]),
            )
        )
    )


def _infer_type_ddl(values: Column) -> Column:
    ddl = schema_of_variant_agg(values)
    return when(
        length(ddl) > MOST_SCHEMA_CHARACTERS, raise_error(TOO_MANY_KEYS)
    ).otherwise(ddl)


def _parse_type(text: str) -> DataType:
    """Parse a variant schema string, which is DDL except that Spark writes ``OBJECT`` instead of ``STRUCT``."""
    return DataType.fromDDL(
        re.sub(r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", text)
    )


def _common_type(first: DataType, second: DataType) -> DataType:
    """Merge the types inferred for two groups, using the rules Spark applies within a single group."""

    def resolve_conflict(left: DataType, right: DataType) -> DataType:
        if NullType() in (left, right):
            return right if left == NullType() else left
        return (
            DoubleType()
            if isinstance(left, NumericType) and isinstance(right, NumericType)
            else VariantType()
        )

    return merge_types(first, second, resolve_conflict)


def _replace_type_at_path(
    data_type: DataType, path: FieldPath, new_type: DataType
) -> DataType:
    """Set the mixed-type field at ``path`` to ``new_type``, if ``data_type`` contains that field."""
    if not path:
        return new_type if data_type == VariantType() else data_type
    if isinstance(data_type, ArrayType) and path[0] is None:
        return ArrayType(
            _replace_type_at_path(data_type.elementType, path[1:], new_type)
        )
    if isinstance(data_type, StructType) and path[0] in data_type.names:
        return build_struct_type(
            get_field_types(data_type)
            | {
                path[0]: _replace_type_at_path(
                    data_type[path[0]].dataType, path[1:], new_type
                )
            }
        )
    return data_type


def _schema_for_path(path: FieldPath, data_type: DataType) -> DataType:
    """Build a schema containing only the field at ``path``."""
    for key in reversed(path):
        data_type = (
            ArrayType(data_type) if key is None else build_struct_type({key: data_type})
        )
    return data_type


def _to_column_type(seen: DataType) -> DataType:
    if isinstance(seen, StructType):
        # When keys differ only by case, the first one becomes the column, so sort lowercase first.
        names = sorted(seen.names, key=lambda name: (name.lower(), name.swapcase()))
        return build_struct_type(
            {name: _to_column_type(seen[name].dataType) for name in names}
        )
    if isinstance(seen, ArrayType):
        return ArrayType(_to_column_type(seen.elementType))
    if isinstance(seen, (BooleanType, LongType)):
        return seen
    return DoubleType() if isinstance(seen, FractionalType) else StringType()
