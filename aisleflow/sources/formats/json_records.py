"""Readers for JSON Lines files and for JSON documents containing a single record or an array of records.

Files are read as text and parsed with ``from_json``. This preserves each record's raw text for the reject folder and
the rescue column, and yields exactly one row per record. Spark's JSON reader would instead explode an array on a line
into multiple rows and ignore trailing content after an object.
"""

from __future__ import annotations

import re
from abc import abstractmethod
from collections.abc import Callable, Iterable
from functools import cached_property, reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    decode,
    exists,
    explode,
    format_string,
    from_json,
    get,
    left,
    length,
    lit,
    map_filter,
    map_keys,
    octet_length,
    raise_error,
    size,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from aisleflow.functions.lineage import LANDED_AT, SOURCE_FILE, file_metadata_columns
from aisleflow.functions.schemas import build_struct_type
from aisleflow.sources.formats.base import (
    CORRUPT_RECORD,
    UNPARSED_DATA,
    MALFORMED,
    PARSE_ERROR,
    RAW_RECORD,
    WRONG_TYPE,
    BatchReader,
)
from aisleflow.sources.formats.json_schema import (
    variant_elements,
    variant_fields,
    infer_schemas,
    leaves,
)

END_SENTINEL = "aisleflow: end of the record"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
PARSER_DEFAULTS = {
    "allowsinglequotes": "false",
    "allownonnumericnumbers": "false",
    "maxstringlen": str(2**31 - 1),
    "timezone": "UTC",
}
INTEGER_PATTERN = r"-?\d++(?![.eE])"
# Text below this size always fits in a variant.
SAFE_PARSE_BYTES = 8 * 1024 * 1024
RECORD_TOO_LARGE = "A single JSON record is too large for Spark"


class JsonReader(BatchReader):
    @property
    @abstractmethod
    def records(self) -> DataFrame:
        """Each record's raw ``text``, with its source file's path and modification time."""

    @property
    @abstractmethod
    def as_object(self) -> Column:
        """A row of ``records`` as a variant, or null if it is not exactly one JSON object."""

    def infer(
        self, stored: StructType, readers: Callable[[], Iterable[Self]]
    ) -> list[StructType]:
        record = self.as_object.alias("record")
        schemas = infer_schemas(
            lambda: (reader.records.select("text", record) for reader in readers()),
            stored,
        )
        return (
            schemas
            if self.spec.infer_types
            else [build_struct_type(dict.fromkeys(schemas[0].names, StringType()))]
        )

    def parse(self, schema: StructType, rescue_unknown: bool) -> DataFrame:
        """Parse the records against ``schema``, rescuing values that don't fit.

        Integers in a field inferred as double are also rescued, without flagging the record, because they may be IDs
        that would lose precision.
        """
        text, parsed = col("text"), col("typed")
        inferred_fields = [] if self.spec.record_schema else schema.fields
        is_malformed = ~col("is_sound") & col("object").isNull()
        has_type_mismatch = parsed[CORRUPT_RECORD].isNotNull()

        def should_rescue(key: Column, value: Column) -> Column:
            condition = when(~key.isin(schema.names), rescue_unknown)
            for field in schema:
                if not isinstance(field.dataType, StringType):
                    is_mismatched = (
                        has_type_mismatch
                        & self._typed(text, [field])[CORRUPT_RECORD].isNotNull()
                    )
                    has_unknown_keys = (
                        _has_unknown_keys(value, field.dataType)
                        if rescue_unknown
                        else lit(False)
                    )
                    may_lose_precision = _may_contain_integer(
                        text, [field] if field in inferred_fields else []
                    )
                    condition = condition.when(
                        key == field.name,
                        is_mismatched | has_unknown_keys | may_lose_precision,
                    )
            return condition.otherwise(False)

        records_df = self._parsed(
            schema,
            needs_object=_may_contain_integer(text, inferred_fields) | rescue_unknown,
        )
        records_df = records_df.withColumn(
            "left_over", map_filter(variant_fields(col("object")), should_rescue)
        )
        return records_df.select(
            *(when(~is_malformed, parsed[name]).alias(name) for name in schema.names),
            SOURCE_FILE,
            LANDED_AT,
            when(is_malformed, MALFORMED)
            .when(has_type_mismatch, WRONG_TYPE)
            .alias(PARSE_ERROR),
            when(is_malformed | has_type_mismatch, text).alias(RAW_RECORD),
            when(is_malformed, text)
            .when(size("left_over") > 0, to_json("left_over"))
            .alias(UNPARSED_DATA),
        )

    def _parsed(self, schema: StructType, needs_object: Column) -> DataFrame:
        """Add the ``typed`` struct, the ``is_sound`` validity flag and, if invalid or needed, the ``object`` variant.

        A sentinel key is inserted before each record's closing brace. If the parser reaches it without error, the text
        is a single object that matches the schema. Most records are therefore parsed once; only the rest are reparsed.
        """
        text = col("text")
        parsed_with_sentinel = col("marked")
        is_valid = col("is_sound")
        fields = [*schema, StructField(END_SENTINEL, BooleanType())]
        text_with_sentinel = concat(
            left(text, length(text) - 1), lit(f',"{END_SENTINEL}":true}}')
        )
        return (
            self.records.withColumn(
                "marked",
                self._typed(when(text.endswith("}"), text_with_sentinel), fields),
            )
            .withColumn(
                "is_sound",
                parsed_with_sentinel[END_SENTINEL].isNotNull()
                & parsed_with_sentinel[CORRUPT_RECORD].isNull(),
            )
            .withColumn(
                "typed",
                when(is_valid, parsed_with_sentinel).otherwise(
                    self._typed(text, fields)
                ),
            )
            .withColumn("object", when(~is_valid | needs_object, self.as_object))
        )

    def _typed(self, text: Column, fields: list[StructField]) -> Column:
        """Parse ``text`` into a struct. A type mismatch nulls the field and populates the corrupt-record field."""
        return from_json(
            text,
            StructType([*fields, StructField(CORRUPT_RECORD, StringType())]),
            self._parser_options,
        )

    def _sole_value(
        self, text: Column, open_bracket: str, value_type: str = "variant"
    ) -> Column:
        """Parse exactly one JSON value starting with ``open_bracket`` as ``value_type`` or an array of it, else null."""
        is_array = open_bracket == "["
        sentinel = f'["{END_SENTINEL}"]' if is_array else f'"{END_SENTINEL}"'

        def ends_with_sentinel(values: Column) -> Column:
            return (size(values) == 2) & get(values, 1).try_cast("string").contains(
                END_SENTINEL
            )

        # Spark stops parsing after the first value. Wrap it in an array with a sentinel to detect trailing content.
        wrapped = concat(lit("["), text, lit(f"\n,{sentinel}]"))
        values = from_json(
            wrapped,
            f"array<array<{value_type}>>" if is_array else f"array<{value_type}>",
            self._parser_options,
        )
        validated = F.filter(array(values), ends_with_sentinel)
        return when(text.rlike(rf"\A\s*\{open_bracket}"), get(get(validated, 0), 0))

    def _texts(self, whole_files: bool) -> DataFrame:
        """Read non-blank lines, or non-blank whole files if ``whole_files`` is set."""
        text = col("value")
        if encoding := self.spec.reader_option("encoding"):
            text = decode(text.cast("binary"), encoding)
        if whole_files:
            text = when(
                text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
            ).otherwise(text)
        text_df = self.load("text", self.paths, wholetext=whole_files).select(
            text.alias("text"), *file_metadata_columns()
        )
        return text_df.filter(col("text").rlike(r"(?U)\S"))

    @cached_property
    def _parser_options(self) -> dict[str, str]:
        user_options = {
            name.lower(): value for name, value in self.spec.reader_options.items()
        }
        return (
            PARSER_DEFAULTS
            | user_options
            | {"mode": "PERMISSIVE", "columnnameofcorruptrecord": CORRUPT_RECORD}
        )


class JsonLinesReader(JsonReader):
    @cached_property
    def records(self) -> DataFrame:
        return self._texts(whole_files=False)

    @cached_property
    def as_object(self) -> Column:
        return self._sole_value(col("text"), "{")


class JsonDocumentReader(JsonReader):
    """Reads whole-file JSON. An invalid document becomes one malformed record, even if it starts with valid records.

    Each document is read by a single task and is limited to 2 GiB. Array elements are parsed individually and are
    subject to the 128 MiB variant limit. Exceeding either limit fails the run.
    """

    @cached_property
    def records(self) -> DataFrame:
        text = col("text")
        parsed = col("parsed")
        element = col("element")

        def parse_elements(value_type: str) -> Column:
            single_object = F.filter(
                array(array(self._sole_value(text, "{", value_type))),
                lambda x: x[0].isNotNull(),
            )
            return coalesce(
                self._sole_value(text, "[", value_type), get(single_object, 0)
            )

        is_too_large = (octet_length(text) > SAFE_PARSE_BYTES) & parse_elements(
            "string"
        ).isNotNull()
        size_error = raise_error(
            format_string(f"{RECORD_TOO_LARGE} in %s", SOURCE_FILE)
        )
        documents_df = self._texts(whole_files=True).withColumn(
            "parsed", parse_elements("variant")
        )
        elements_df = documents_df.select(
            when(parsed.isNull(), when(is_too_large, size_error).otherwise(text)).alias(
                "broken"
            ),
            SOURCE_FILE,
            LANDED_AT,
            parsed,
        ).withColumn(
            "element", explode(coalesce(parsed, array(lit(None).cast("variant"))))
        )
        return elements_df.select(
            coalesce("broken", to_json(element)).alias("text"),
            SOURCE_FILE,
            LANDED_AT,
            element,
        )

    @property
    def as_object(self) -> Column:
        return when(variant_fields(col("element")).isNotNull(), col("element"))


def _may_contain_integer(text: Column, fields: list[StructField]) -> Column:
    """Check, without parsing, whether ``text`` may contain an integer for any double field in ``fields``."""
    keys = {
        path[-1] for path, leaf in leaves(StructType(fields)) if leaf == DoubleType()
    }
    if not keys:
        return lit(False)
    has_integer = text.rlike(rf"[:,\[]\s*+{INTEGER_PATTERN}")
    if not all(key and re.fullmatch(r"\w+", key, re.ASCII) for key in keys):
        return has_integer
    key_matches = [
        text.rlike(rf"""{key}["'\s]*+:\s*+{INTEGER_PATTERN}""") for key in sorted(keys)
    ]
    return reduce(
        or_,
        key_matches,
        text.contains("\\u00") & text.rlike(r"\\u00[3-7]") & has_integer,
    )


def _has_unknown_keys(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return exists(
            variant_elements(value),
            lambda element: _has_unknown_keys(element, data_type.elementType),
        )
    if not isinstance(data_type, StructType):
        return lit(False)
    fields = variant_fields(value)
    has_unknown_key = exists(map_keys(fields), lambda key: ~key.isin(data_type.names))
    return reduce(
        or_,
        (_has_unknown_keys(fields[field.name], field.dataType) for field in data_type),
        has_unknown_key,
    )
