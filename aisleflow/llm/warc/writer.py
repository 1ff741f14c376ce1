"""Write pages to WARC files with deduplicated payloads. Spark SQL builds the records; Python tasks compress them."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from aisleflow.llm.columns import let, text_or_empty
from aisleflow.llm.warc.members import GZIP_FRAMING
from aisleflow.operators.joins import lookup_join
from aisleflow.session import temporary_tables
from aisleflow.sources.task_files import locate
from aisleflow.tables.files import Folder

# Name of the header that holds a record's page id, in the lowercase form the reader returns.
PAGE_ID = "page-id"
COMPRESSION_LEVEL = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
# The base-32 alphabets of Spark's ``conv`` and RFC 4648, respectively.
NUMERIC_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LINE_END = "\r\n"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32. Every ten hex digits map to eight Base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = [
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return translate(concat(*parts), NUMERIC_DIGITS, BASE32_DIGITS)

    return let(sha1(payload), hex_to_base32)


def write_warc(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder, and return the archives written.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the highest id becomes a response
    record and the others become revisits. A null ``html`` gives an empty payload, a null ``url`` becomes
    ``about:blank``, and line breaks in URLs are percent-encoded. Duplicate rows produce duplicate records, and a page
    with a null id is always a response.

    Each task writes to a hidden temporary file and then renames it, so failures and retries leave no partial archives.
    A ``_SUCCESS`` file marks the folder as complete.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.has(""):
        raise FileExistsError(f"{target.path} already exists")
    target.make()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with temporary_tables(spark) as materialize_result:
        records = _with_originals(
            _build_captures(pages, warc_date), least_revisit_bytes
        ).select(_serialize_record(warc_date).alias("record"))
        written = records.mapInArrow(
            partial(_write_archive, folder=target.path),
            "archive string, n_records long",
        )
        archives = materialize_result(written, "archives")
    target.create_text("_SUCCESS", "")
    return archives


def _build_captures(pages: DataFrame, warc_date: str) -> DataFrame:
    url = coalesce("url", lit(UNKNOWN_URL))
    for character in LINE_END:
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = text_or_empty("html").cast("binary")
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    hashed = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    id_hash = md5(
        concat_ws(" ", lit(warc_date), col("page_id").cast("string"), "url", "content")
    )
    record_id = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    return hashed.withColumn("record_id", record_id)


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` record that each revisit refers to. Only duplicated payloads are joined back."""
    eligible = captures.filter(octet_length("payload") >= min_bytes).groupBy("content")
    groups = eligible.agg(
        F.max(struct("page_id", "url", "record_id")).alias("original"),
        count("*").alias("n"),
    )
    joined = lookup_join(
        captures, groups.filter(col("n") > 1).drop("n"), ["content"], "page_id", "left"
    )
    return joined.withColumn(
        "original", when(col("page_id") < col("original.page_id"), col("original"))
    )


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format the start line, the non-null header fields and a terminating blank line as binary."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(LINE_END, lit(start_line), *lines, lit(LINE_END)).cast("binary")


def _serialize_record(warc_date: str) -> Column:
    payload = col("payload")
    is_revisit = col("original").isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(payload),
    }
    http_headers = _format_header_block("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(payload)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(payload)),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_ID.title(): col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_headers) + octet_length(body),
    }
    return concat(
        _format_header_block("WARC/1.1", warc_fields),
        http_headers,
        body,
        lit(2 * LINE_END.encode()),
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    first_record = next(records, None)
    if first_record is None:
        return
    task = TaskContext.get()
    filesystem, path = locate(folder)
    filename = f"part-{task.partitionId():06d}.warc.gz"
    temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
    n_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as archive:
        for record in chain([first_record], records):
            archive.write(zlib.compress(record, COMPRESSION_LEVEL, GZIP_FRAMING))
            n_records += 1
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{filename}"], "n_records": [n_records]}
    )
