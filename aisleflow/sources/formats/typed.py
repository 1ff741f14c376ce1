"""Readers for formats with an embedded or fixed schema: Parquet, Avro, raw text and binary files."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property, reduce
from typing import Self

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import parquet
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    collect_list,
    decode,
    lit,
    right,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from aisleflow.functions.conform import convert_type
from aisleflow.functions.lineage import file_metadata_columns
from aisleflow.functions.schemas import (
    column,
    is_subschema,
    build_struct_type,
    get_field_types,
)
from aisleflow.sources.formats.base import (
    UNPARSED_DATA,
    PARSE_ERROR,
    RAW_RECORD,
    WRONG_TYPE,
    BatchReader,
    SchemaGroup,
    to_json_or_null,
    unify_schemas,
)
from aisleflow.sources.task_files import locate


class TypedReader(BatchReader):
    """Reads files that define their own schema, matching columns by name. A corrupt file fails the run.

    A value whose type differs from the stored type is cast, and rescued if the cast doesn't round-trip.
    """

    file_format: str

    def infer(
        self, stored: StructType, readers: Callable[[], Iterable[Self]]
    ) -> list[StructType]:
        return [
            unify_schemas(
                group.schema for reader in readers() for group in reader.layouts
            )
        ]

    def parse(self, schema: StructType, rescue_unknown: bool) -> DataFrame:
        return reduce(
            DataFrame.union,
            (self._parse(group, schema, rescue_unknown) for group in self.layouts),
        )

    @cached_property
    def layouts(self) -> list[SchemaGroup]:
        return [SchemaGroup(self._schema_of(self.paths[0]), self.paths)]

    def _schema_of(self, path: str) -> StructType:
        return self.load(self.file_format, [path]).schema

    def _parse(
        self, group: SchemaGroup, schema: StructType, rescue_unknown: bool
    ) -> DataFrame:
        target_types = get_field_types(schema)
        source_types = get_field_types(group.schema)
        read_types = {
            name: (
                target_types[name]
                if name in target_types
                and is_subschema(source_types[name], target_types[name])
                else source_types[name]
            )
            for name in source_types
        }
        cast_values = {
            name: convert_type(column(name), read_types.get(name), target_types[name])
            for name in target_types
        }
        rescued_values = {
            name: when(
                ~convert_type(
                    cast_values[name], target_types[name], read_types[name]
                ).eqNullSafe(column(name)),
                column(name),
            )
            for name in read_types
            if name in target_types and read_types[name] != target_types[name]
        }
        unknown_columns = {
            name: column(name)
            for name in read_types
            if rescue_unknown and name not in target_types
        }
        has_type_mismatch = to_json_or_null(rescued_values).isNotNull()
        return self.load(
            self.file_format, group.paths, build_struct_type(read_types)
        ).select(
            *(value.alias(name) for name, value in cast_values.items()),
            *file_metadata_columns(),
            when(has_type_mismatch, WRONG_TYPE).alias(PARSE_ERROR),
            when(
                has_type_mismatch,
                to_json_or_null({name: column(name) for name in read_types}),
            ).alias(RAW_RECORD),
            to_json_or_null(rescued_values | unknown_columns).alias(UNPARSED_DATA),
        )


class TextReader(TypedReader):
    file_format = "text"


class BinaryReader(TypedReader):
    file_format = "binaryFile"


class ParquetReader(TypedReader):
    file_format = "parquet"

    @cached_property
    def layouts(self) -> list[SchemaGroup]:
        """Merge the footer schemas on the executors. If types conflict, run an extra job to group files by schema."""
        try:
            return [
                SchemaGroup(
                    self.load(self.file_format, self.paths, mergeSchema=True).schema,
                    self.paths,
                )
            ]
        except (Py4JJavaError, AnalysisException) as error:
            if "CANNOT_MERGE" not in str(error):
                raise

        @arrow_udf("string")
        def read_footer_schemas(paths: pa.Array) -> pa.Array:
            footers = (
                parquet.read_metadata(path, filesystem=fs)
                for fs, path in map(locate, paths.to_pylist())
            )
            return pa.array(
                [repr(list(footer.schema)) for footer in footers], pa.string()
            )

        paths_df = self.spark.createDataFrame(pa.table({"path": self.paths}))
        grouped_df = paths_df.groupBy(read_footer_schemas("path")).agg(
            sort_array(collect_list("path")).alias("paths")
        )
        return self.layouts_of(
            sorted(row.paths for row in grouped_df.select("paths").collect()),
            self._schema_of,
        )


class AvroReader(TypedReader):
    # Spark ships this class; only its short name "avro" needs the separate package.
    file_format = "org.apache.spark.sql.avro.AvroFileFormat"

    @cached_property
    def layouts(self) -> list[SchemaGroup]:
        """Group the files by the schema in their headers, since Spark infers the schema from a single file."""
        # An Avro container's header and the file itself end with the same 16-byte sync marker, with data blocks between.
        text = decode("content", "ISO-8859-1")
        header = call_function("substring_index", text, right(text, lit(16)), lit(1))
        return self.layouts_by_header(header, self._schema_of)
