"""Base class and shared helpers for the file format readers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    lit,
    nullif,
    sha2,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from aisleflow.functions.schemas import unify
from aisleflow.session import run_concurrently
from aisleflow.sources.discovery import BINARY_FILE_SCHEMA, LandedFile
from aisleflow.sources.spec import IngestSpec
from aisleflow.tables.files import escape_glob

# Internal columns of a parsed record, in addition to its data columns and source file metadata.
PARSE_ERROR = "_problem"
RAW_RECORD = "_raw_record"
UNPARSED_DATA = "_left_over"
CORRUPT_RECORD = "_corrupt_record"

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"

# Up to this size, reading many files in full in one job is cheaper than fetching each header separately.
SMALL_FILE_BYTES = 32 * 1024 * 1024


class SchemaGroup(NamedTuple):
    """Files that share a schema and can be read in a single scan."""

    schema: StructType
    paths: list[str]
    line_end: str | None = None


class BatchReader(ABC):
    """Reads a bounded group of files."""

    def __init__(
        self, spark: SparkSession, spec: IngestSpec, files: Sequence[LandedFile]
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.files = files
        self.paths = [file.path for file in files]

    @abstractmethod
    def infer(
        self, stored: StructType, readers: Callable[[], Iterable[Self]]
    ) -> list[StructType]:
        """Return the schema inferred across all ``readers``, followed by schemas for any minority field types.

        The result doesn't depend on how files are grouped. Fields that are scalars in ``stored`` need no inspection.
        """

    @abstractmethod
    def parse(self, schema: StructType, rescue_unknown: bool) -> DataFrame:
        """Return one row per record with the ``schema`` columns, the file's path and time, and three string columns.

        ``_problem`` is null, ``malformed`` or ``wrong_type``. ``_raw_record`` holds the original record on error.
        ``_left_over`` holds data that doesn't fit the schema, including unknown keys if ``rescue_unknown`` is set.
        """

    def load(
        self,
        file_format: str,
        paths: Iterable[str],
        schema: StructType | str | None = None,
        **options: Any,
    ) -> DataFrame:
        """Scan files with the spec's reader options, overridden by ``options``."""
        reader = (
            self.spark.read.format(file_format)
            .options(**self.spec.reader_options)
            .options(**options)
        )
        return reader.load([escape_glob(path) for path in paths], schema=schema)

    def layouts_by_header(
        self, header: Column, read_schema: Callable[[str], StructType]
    ) -> list[SchemaGroup]:
        """Group the files by schema, given an expression that extracts the header from a file's ``content``."""
        path_groups = [
            [file.path] for file in self.files if file.length > SMALL_FILE_BYTES
        ]
        if small_file_paths := [
            file.path for file in self.files if file.length <= SMALL_FILE_BYTES
        ]:
            files_df = self.load("binaryFile", small_file_paths, BINARY_FILE_SCHEMA)
            grouped_df = files_df.groupBy(sha2(header, 256)).agg(
                sort_array(collect_list("path")).alias("paths")
            )
            path_groups += sorted(row.paths for row in grouped_df.collect())
        return self.layouts_of(path_groups, read_schema)

    def layouts_of(
        self, path_groups: list[list[str]], read_schema: Callable[[str], StructType]
    ) -> list[SchemaGroup]:
        """Build schema groups from lists of files known to share a schema, inspecting only the first of each list."""
        schemas = run_concurrently(
            self.spark, (partial(read_schema, paths[0]) for paths in path_groups)
        )
        return group_by_schema(map(SchemaGroup, schemas, path_groups))


def group_by_schema(groups: Iterable[SchemaGroup]) -> list[SchemaGroup]:
    """Merge groups that have identical schemas."""
    merged: dict[str, SchemaGroup] = {}
    for schema, paths, _ in groups:
        merged.setdefault(schema.json(), SchemaGroup(schema, [])).paths.extend(paths)
    return list(merged.values())


def unify_schemas(schemas: Iterable[StructType]) -> StructType:
    return reduce(unify, schemas, StructType())


def to_json_or_null(values: dict[str, Column]) -> Column:
    """Serialize the non-null values as a JSON object, or return null if all values are null."""
    if not values:
        return lit(None).cast("string")
    fields = struct(*(value.alias(name) for name, value in values.items()))
    return nullif(
        to_json(fields, {"ignoreNullFields": "true", "timeZone": "UTC"}), lit("{}")
    )
