"""File format readers. Each one infers a batch's schema and parses the batch against a given schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from aisleflow.sources.discovery import LandedFile
from aisleflow.sources.formats.base import BatchReader
from aisleflow.sources.formats.delimited import CsvReader
from aisleflow.sources.formats.json_records import JsonDocumentReader, JsonLinesReader
from aisleflow.sources.formats.typed import (
    AvroReader,
    BinaryReader,
    ParquetReader,
    TextReader,
)
from aisleflow.sources.formats.workbooks import WorkbookReader, get_sheet_option
from aisleflow.sources.spec import IngestSpec

READERS = {
    "csv": CsvReader,
    "json": JsonLinesReader,
    "parquet": ParquetReader,
    "avro": AvroReader,
    "text": TextReader,
    "binaryFile": BinaryReader,
}


def reader_for(
    spark: SparkSession, spec: IngestSpec, files: Sequence[LandedFile]
) -> BatchReader:
    if spec.file_type == "json" and spec.reader_flag("multiLine"):
        return JsonDocumentReader(spark, spec, files)
    if spec.file_type == "binaryFile" and get_sheet_option(spec) is not None:
        return WorkbookReader(spark, spec, files)
    return READERS[spec.file_type](spark, spec, files)
