"""Lineage columns that record a row's source file and the job run that wrote it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

INGEST_TS = "_ingest_ts"
SOURCE_FILE = "_source_file"
LANDED_AT = "_landed_at"
JOB_RUN_ID = "_job_run_id"
# Values that didn't match the bronze schema, as a JSON object, or the full raw text of a malformed record.
RESCUED_DATA = "_rescued_data"
IS_MALFORMED = "_malformed"

LINEAGE_SCHEMA = StructType(
    [
        StructField(INGEST_TS, TimestampType()),
        StructField(SOURCE_FILE, StringType()),
        StructField(LANDED_AT, TimestampType()),
        StructField(JOB_RUN_ID, StringType()),
    ]
)


def file_metadata_columns() -> list[Column]:
    """Return the path and modification time of each row's source file."""
    path = decode_uri_path("_metadata.file_path")
    return [
        path.alias(SOURCE_FILE),
        col("_metadata.file_modification_time").alias(LANDED_AT),
    ]


def decode_uri_path(uri_col: str) -> Column:
    """Percent-decode a URI column, preserving plus signs instead of decoding them as spaces."""
    return url_decode(replace(uri_col, lit("+"), lit("%2B")))


def get_source_columns(df: DataFrame) -> list[Column]:
    """Return the source file and landing time columns, using typed nulls for any that ``df`` lacks."""
    return [
        (
            col(name)
            if name in df.columns
            else lit(None).cast(LINEAGE_SCHEMA[name].dataType).alias(name)
        )
        for name in (SOURCE_FILE, LANDED_AT)
    ]


def with_run_id(df: DataFrame, run_id: str | None) -> DataFrame:
    return df.withColumn(JOB_RUN_ID, lit(run_id).cast("string"))
