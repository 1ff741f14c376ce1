"""Reader for delimited text files, using the dialect set in the spec's reader options."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cached_property, reduce
from itertools import compress
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    decode,
    every,
    explode,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    struct,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from aisleflow.functions.lineage import SOURCE_FILE, file_metadata_columns
from aisleflow.functions.numbers import number_in
from aisleflow.functions.schemas import column, build_struct_type, get_field_types
from aisleflow.functions.times import parse_instant
from aisleflow.sources.formats.base import (
    CORRUPT_RECORD,
    UNPARSED_DATA,
    MALFORMED,
    PARSE_ERROR,
    RAW_RECORD,
    BatchReader,
    SchemaGroup,
    to_json_or_null,
    unify_schemas,
)

INFERENCE_SAMPLE_VALUES = 2_000


class CsvReader(BatchReader):
    """Reads CSV files, mapping fields by position if a schema is declared and by each file's header otherwise.

    Without a header, columns are numbered and each file's first record determines its column count. A record is
    malformed if it has too few or too many fields, or a value that can't be parsed as its column's type.
    """

    def infer(
        self, stored: StructType, readers: Callable[[], Iterable[Self]]
    ) -> list[StructType]:
        """Infer each new column as the first type that parses all its values, falling back to string.

        Spark's built-in inference reads all files in a single task when ``multiLine`` is enabled.
        """
        column_types: dict[str, DataType] = {}
        candidates: dict[str, list[DataType]] = {}
        for reader in readers():
            source_types = get_field_types(
                unify_schemas(group.schema for group in reader._layouts)
            )
            column_types |= source_types
            if self.spec.infer_types and (
                new_columns := [
                    name for name in source_types if name not in stored.names
                ]
            ):
                values_df = reader._values_of(new_columns)
                # Failed parses are slow, so eliminate most types on a sample before checking all values.
                candidates |= self._readers_of(
                    values_df.limit(INFERENCE_SAMPLE_VALUES), candidates
                )
                candidates |= self._readers_of(values_df, candidates)
        return [
            build_struct_type(
                column_types
                | {name: types[0] for name, types in candidates.items() if types}
            )
        ]

    def parse(self, schema: StructType, rescue_unknown: bool) -> DataFrame:
        return reduce(
            DataFrame.union,
            (self._parse(group, schema, rescue_unknown) for group in self._layouts),
        )

    def _parse(
        self, group: SchemaGroup, schema: StructType, rescue_unknown: bool
    ) -> DataFrame:
        target_types = get_field_types(schema)
        read_types = {
            name: target_types.get(name, StringType()) for name in group.schema.names
        }
        unknown_columns = {
            name: column(name)
            for name in read_types
            if rescue_unknown and name not in target_types
        }
        raw_record = regexp_replace(CORRUPT_RECORD, r"\A[\r\n]+|[\r\n]+\z", "")
        return self._scan(
            group.paths,
            build_struct_type(read_types | {CORRUPT_RECORD: StringType()}),
            group.line_end,
        ).select(
            *(
                (
                    column(name)
                    if name in read_types
                    else lit(None).cast(target_types[name])
                ).alias(name)
                for name in target_types
            ),
            *file_metadata_columns(),
            when(raw_record.isNotNull(), MALFORMED).alias(PARSE_ERROR),
            raw_record.alias(RAW_RECORD),
            coalesce(raw_record, to_json_or_null(unknown_columns)).alias(UNPARSED_DATA),
        )

    def _values_of(self, names: list[str]) -> DataFrame:
        """Unpivot the named columns into ``name`` and ``value`` rows, dropping nulls."""
        scans = []
        for schema, paths, line_sep in self._layouts:
            if pairs := [
                part
                for name in schema.names
                if name in names
                for part in (lit(name), column(name))
            ]:
                fields = explode(create_map(*pairs)).alias("name", "value")
                scans.append(self._scan(paths, schema, line_sep).select(fields))
        return reduce(DataFrame.union, scans).dropna()

    def _readers_of(
        self, values_df: DataFrame, candidates: dict[str, list[DataType]]
    ) -> dict[str, list[DataType]]:
        """Return the types that parse all values of each column, limited to its ``candidates`` entry if present."""
        parsed_by_type = self._readings(col("value"))
        type_checks = []
        for data_type, parsed in parsed_by_type.items():
            excluded_columns = [
                name for name, types in candidates.items() if data_type not in types
            ]
            type_checks.append(
                every(
                    when(col("name").isin(excluded_columns), False).otherwise(
                        parsed.isNotNull()
                    )
                )
            )
        checks_df = values_df.groupBy("name").agg(*type_checks)
        return {
            name: list(compress(parsed_by_type, can_parse))
            for name, *can_parse in checks_df.collect()
        }

    def _readings(self, text: Column) -> dict[DataType, Column]:
        """Return an expression per inferable type, narrowest first, that is null if ``text`` doesn't parse as it."""
        date_format = self.spec.reader_option("dateFormat", "yyyy-MM-dd")
        time_format = self.spec.reader_option("timestampFormat")
        return {
            LongType(): when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint")),
            DoubleType(): when(~text.contains('"'), number_in(text)),
            BooleanType(): when(lower(text).isin("true", "false"), text),
            DateType(): try_to_timestamp(text, lit(date_format)),
            TimestampType(): (
                try_to_timestamp(text, lit(time_format))
                if time_format
                else parse_instant(text)
            ),
        }

    @cached_property
    def _layouts(self) -> list[SchemaGroup]:
        line_seps, groups = self._line_ends(), []
        for schema, paths, _ in self._layouts_by_columns():
            for line_sep in dict.fromkeys(map(line_seps.get, paths)):
                groups.append(
                    SchemaGroup(
                        schema,
                        [path for path in paths if line_seps.get(path) == line_sep],
                        line_sep,
                    )
                )
        return groups

    def _layouts_by_columns(self) -> list[SchemaGroup]:
        if self.spec.record_schema:
            return [
                SchemaGroup(StructType.fromDDL(self.spec.record_schema), self.paths)
            ]
        if not self.spec.reader_flag("header"):
            return self._layouts_by_width()
        # Spark would apply the first file's header to all files, misaligning columns that are ordered differently.
        separator = self.spec.reader_option("lineSep")
        comment = self.spec.reader_option("comment")
        eol_pattern = re.escape(separator) if separator else r"[\r\n]"
        skip_pattern = rf"\s|{re.escape(comment)}.*?{eol_pattern}" if comment else r"\s"
        header = regexp_extract(
            decode("content", "ISO-8859-1"),
            rf"(?s)\A(?:{skip_pattern})*+(.*?)(?:{eol_pattern}|\z)",
            1,
        )
        return self.layouts_by_header(header, lambda path: self._scan([path]).schema)

    def _layouts_by_width(self) -> list[SchemaGroup]:
        """Group files by column count: find all that match one file on the executors, then repeat for the rest."""
        groups, remaining = [], self.paths
        while remaining:
            schema = self._scan(remaining[:1]).schema or build_struct_type(
                {"_c0": StringType()}
            )
            records_df = self._scan(
                remaining,
                build_struct_type(
                    get_field_types(schema) | {CORRUPT_RECORD: StringType()}
                ),
            )
            # Spark only validates a record's field count when all columns are selected.
            mismatched_df = _first_records(records_df, struct("*")).filter(
                col("first")[CORRUPT_RECORD].isNotNull()
            )
            mismatched_paths = {
                path for (path,) in mismatched_df.select(SOURCE_FILE).collect()
            } - {remaining[0]}
            groups.append(
                SchemaGroup(
                    schema, [path for path in remaining if path not in mismatched_paths]
                )
            )
            remaining = [path for path in remaining if path in mismatched_paths]
        return groups

    def _line_ends(self) -> dict[str, str]:
        """Detect the line separator of each file that doesn't use LF, when ``multiLine`` is enabled.

        If the parser auto-detects the separator, it normalizes it to LF everywhere, even inside quoted fields.
        """
        is_wide_encoding = re.match(
            "(?i)UTF-?(16|32)", self.spec.reader_option("encoding", "")
        )
        if (
            is_wide_encoding
            or self.spec.reader_option("lineSep")
            or not self.spec.reader_flag("multiLine")
        ):
            return {}
        first_lines_df = _first_records(
            self.load("text", self.paths, lineSep="\n"), col("value")
        )
        unquoted = regexp_replace("first", '"[^"]*+(?:"|\\z)', "quoted")
        line_sep = when(unquoted.rlike(r"\r(?!\z)"), "\r").when(
            col("first").endswith("\r"), "\r\n"
        )
        return dict(
            first_lines_df.select(SOURCE_FILE, line_sep.alias("line_end"))
            .dropna()
            .collect()
        )

    def _scan(
        self,
        paths: list[str],
        schema: StructType | None = None,
        line_sep: str | None = None,
    ) -> DataFrame:
        options = {"timeZone": self.spec.reader_option("timeZone", "UTC")} | (
            {"lineSep": line_sep} if line_sep else {}
        )
        return self.load(
            "csv",
            paths,
            schema,
            inferSchema=False,
            columnNameOfCorruptRecord=CORRUPT_RECORD,
            **options,
        )


def _first_records(df: DataFrame, record: Column) -> DataFrame:
    """Return the path and ``first`` record of each scanned file that contains records."""
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    records_df = df.select(
        *file_metadata_columns(), record.alias("record"), position.alias("place")
    )
    return records_df.groupBy(SOURCE_FILE).agg(min_by("record", "place").alias("first"))
