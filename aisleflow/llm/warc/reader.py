"""A splittable WARC reader that reads archives of any size in parallel, without an index.

Each task is assigned a byte range. It scans for the gzip magic bytes, accepts a candidate only if it decodes as a
record and is followed by more valid records, and then reads the records that start within its range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from aisleflow.llm.columns import unnest_row, nest_row
from aisleflow.llm.warc.members import BLANK_LINE, Archive, Record
from aisleflow.operators.joins import lookup_join
from aisleflow.sources.task_files import locate

LEAST_RANGE_BYTES = 1024 * 1024
MOST_RANGE_BYTES = 64 * 1024 * 1024
RANGES_PER_CORE = 4
BATCH_BYTES = 4 * 1024 * 1024
HEADER_BYTES = 1024
# Headers exposed as top-level columns, keyed by column name.
NAMED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
}
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **dict.fromkeys(NAMED_HEADERS, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int | None = None,
    report_damage: bool = False,
) -> DataFrame:
    """Recursively read the ``*.warc.gz`` files at ``path``, returning one row per record.

    ``archive``, ``offset`` and ``length`` give the record's location. ``headers`` maps lowercase header names to
    values, keeping the last value of a repeated header. HTTP messages are split into ``http_headers`` and ``payload``,
    with any transfer encoding left intact; other blocks go entirely into ``payload``. A corrupt archive, or one
    compressed as a single gzip stream, fails the job with its name and the offset. Empty files, or no matching files,
    give no rows.

    With ``report_damage``, reading resumes at the next valid gzip member. The skipped bytes become a row of type
    ``damage``, with the error in the ``damage`` header, so every byte still belongs to exactly one row.

    Tasks open the files through Arrow, so the filesystem must be one it supports, such as HDFS, S3 or a shared disk.
    """
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    files = listing.select("path", "length").where(col("length") > 0)
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    target_bytes = total_bytes // (
        RANGES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    task_bytes = min(max(target_bytes, LEAST_RANGE_BYTES), MOST_RANGE_BYTES)
    range_bytes = range_bytes or task_bytes
    starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    ranges = files.withColumn("start", starts).withColumn(
        "end", least(col("start") + range_bytes, "length")
    )
    read = partial(_read_ranges, report_damage=report_damage)
    return ranges.repartition(total_bytes // task_bytes + 1).mapInArrow(
        read, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with the given ``columns`` of the record that each revisit refers to.

    The struct is null for non-revisit records and when the original is missing. ``records`` is scanned three times.
    """
    original_id = when(col("record_type") == "revisit", col("refers_to"))
    lookup_ids = records.select(original_id.alias("record_id")).dropna().distinct()
    originals = records.select("record_id", struct(*columns).alias("original")).join(
        lookup_ids, "record_id", "semi"
    )
    keyed = nest_row(
        records,
        own_id=col("record_id"),
        record_id=coalesce(original_id, col("record_id")),
    )
    joined = lookup_join(
        keyed, originals.dropDuplicates(["record_id"]), ["record_id"], "own_id", "left"
    )
    original = when(col("own_id") != col("record_id"), col("original"))
    return unnest_row(joined.withColumn("original", original), "original")


def _read_ranges(
    batches: Iterator[pa.RecordBatch], report_damage: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = locate(byte_range["path"])
        with filesystem.open_input_file(path) as file:
            archive = Archive(file, byte_range["path"])
            for record in archive.records(
                byte_range["start"], byte_range["end"], report_damage
            ):
                rows.append(_record_to_row(byte_range["path"], record))
                buffered_bytes += HEADER_BYTES + len(record.block)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(archive_path: str, record: Record) -> dict:
    http_headers, payload = None, record.block
    if record.headers.get("content-type", "").lower().startswith("application/http"):
        header_bytes, _, payload = record.block.partition(BLANK_LINE)
        http_headers = header_bytes.decode("latin-1")
    return {
        "archive": archive_path,
        "offset": record.offset,
        "length": record.end - record.offset,
        **{column: record.headers.get(name) for column, name in NAMED_HEADERS.items()},
        "headers": record.headers,
        "http_headers": http_headers,
        "payload": payload,
    }
