from __future__ import annotations

import gzip
import hashlib
import random
from base64 import b32encode
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from aisleflow.llm import queries
from aisleflow.llm.warc import PAGE_ID, read_warc, resolve_revisits, write_warc
from aisleflow.llm.warc.members import GZIP_MAGIC, Archive, CorruptArchiveError
from tests.llm.support import create_df, read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    """Build a synthetic gzipped WARC record with a folded header, as written by third-party tools."""
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def make_members_with_embedded_gzip() -> list[bytes]:
    """Build records that embed gzip magic bytes, a plain gzip file, and short and long nested archives."""
    random_bytes = random.Random(0).randbytes
    long_archive = b"".join(make_gzip_member(random_bytes(3_000)) for _ in range(50))
    blocks = [
        b"",
        GZIP_MAGIC * 50,
        gzip.compress(b"plain"),
        make_gzip_member(b"inner") * 3,
        random_bytes(20_000),
        long_archive,
        b"z",
    ]
    return [make_gzip_member(block, level) for block in blocks for level in (0, 6)]


def read_offsets_by_range(content: bytes, range_bytes: int) -> list[int]:
    ranges = [
        (start, min(start + range_bytes, len(content)))
        for start in range(0, len(content), range_bytes)
    ]
    return [
        record.offset
        for byte_range in ranges
        for record in Archive(pa.BufferReader(content), "test").records(*byte_range)
    ]


def test_page_payloads_round_trip(spark, any_corpus):
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in read_table_rows(any_corpus, "pages", "page_id", "html")
    }
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}

    def get_expected_row(page_id: int, payload: bytes) -> tuple:
        type_and_reference = (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        return (
            page_id,
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        )

    assert_same_rows(
        queries.archived_pages(spark, any_corpus),
        [get_expected_row(*page) for page in payloads.items()],
    )


@pytest.mark.parametrize("range_bytes", [1_009, 16_384, 70_001, 10**7])
def test_reads_each_record_once_regardless_of_split_size(range_bytes):
    members = make_members_with_embedded_gzip()
    assert read_offsets_by_range(b"".join(members), range_bytes) == [
        0,
        *accumulate(map(len, members[:-1])),
    ]


def test_handles_split_at_any_byte_offset():
    members = make_members_with_embedded_gzip()[:8]
    assert read_offsets_by_range(b"".join(members), 1) == [
        0,
        *accumulate(map(len, members[:-1])),
    ]


@pytest.mark.parametrize("range_bytes", [50, 333, 10**6])
def test_raises_on_corrupt_archive(range_bytes):
    valid_archive = b"".join(make_gzip_member(b"record %d" % i) for i in range(20))
    # Deliberately corrupt archives: truncated, prefixed with junk, missing a byte, and gzipped as a single member.
    for content in (
        valid_archive[:-3],
        b"junk" + valid_archive,
        valid_archive[:1_000] + valid_archive[1_001:],
        gzip.compress(gzip.decompress(valid_archive)),
    ):
        with pytest.raises(CorruptArchiveError, match="test at byte"):
            read_offsets_by_range(content, range_bytes)


def test_reads_third_party_archive_across_multiple_tasks(spark, tmp_path):
    members = make_members_with_embedded_gzip()
    archive_dir = tmp_path / "crawl 100%"
    archive_dir.mkdir()
    (archive_dir / "é.warc.gz").write_bytes(b"".join(members))
    (archive_dir / "empty.warc.gz").touch()
    records = (
        read_warc(spark, str(archive_dir), range_bytes=30_000)
        .orderBy("offset")
        .collect()
    )
    assert [record.length for record in records] == list(map(len, members))
    assert (
        records[-1].payload,
        records[-1].http_headers,
        records[-1].headers["note"],
    ) == (b"z", None, "one two")
    (archive_dir / "cut.warc.gz").write_bytes(members[0][:-1])
    with pytest.raises(PythonException, match="cut.warc.gz at byte 0"):
        read_warc(spark, str(archive_dir)).collect()


def test_edge_case_pages_round_trip_and_small_payloads_are_not_deduplicated(
    spark, tmp_path, as_if_large
):
    long_html = "<p>long enough</p>"
    archive_dir = tmp_path / "archives"
    rows = [
        (1, "a\r\nb", long_html),
        (2, None, long_html),
        (2, None, long_html),
        (None, "c", long_html),
        (3, "d", None),
        (4, "e", ""),
    ]
    pages_df = with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA))
    archives_df = write_warc(
        pages_df,
        str(archive_dir),
        least_revisit_bytes=1,
        captured_at=datetime(2025, 1, 2, tzinfo=UTC),
    )
    assert (
        archives_df.groupBy().sum("n_records").first()[0] == len(rows)
        and (archive_dir / "_SUCCESS").exists()
    )
    records_df = resolve_revisits(read_warc(spark, str(archive_dir)))
    actual_df = records_df.select(
        records_df.headers[PAGE_ID], "url", "record_type", "payload", "original.payload"
    )
    response = ("2", "about:blank", "response", long_html.encode(), None)
    other_responses = [
        (None, "c", "response", long_html.encode(), None),
        ("3", "d", "response", b"", None),
    ]
    revisit = ("1", "a%0D%0Ab", "revisit", b"", long_html.encode())
    assert_same_rows(
        actual_df,
        [
            revisit,
            response,
            response,
            *other_responses,
            ("4", "e", "response", b"", None),
        ],
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n")
        == decompressed.count(b"\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n")
        == len(rows)
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(archive_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_warc(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "none")).collect() == []
