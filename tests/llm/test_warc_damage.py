"""Tests for recovering from WARC corruption. All records and corruptions are synthetic."""

from __future__ import annotations

import gzip
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from aisleflow.llm.warc import read_warc
from aisleflow.llm.warc.members import Archive, CorruptArchiveError
from tests.support import assert_same_rows

PAYLOAD_SIZES = (10, 40_000, 0, 90_000, 300, 300, 300, 70_000, 20, 5_000)
CORRUPTIONS = {
    "cut off": lambda member: member[: len(member) // 2],
    "wrong checksum": lambda member: member[:-8]
    + bytes([member[-8] ^ 1])
    + member[-7:],
    "zeroed": lambda member: bytes(len(member)),
    "no record": lambda member: gzip.compress(b"something else", mtime=0),
}


def make_gzip_member(size: int) -> bytes:
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {size}\r\n\r\n".encode()
    )
    return gzip.compress(
        header + random.Random(size).randbytes(size) + b"\r\n\r\n", mtime=0
    )


def make_corrupt_archive(
    corruption: str, corrupt_indices: tuple[int, ...]
) -> tuple[bytes, list[tuple[int, int, str]]]:
    """Return the bytes of a corrupt archive and its expected (offset, length, record type) rows."""
    members = [
        (
            CORRUPTIONS[corruption](make_gzip_member(size))
            if i in corrupt_indices
            else make_gzip_member(size)
        )
        for i, size in enumerate(PAYLOAD_SIZES)
    ]
    lengths = list(map(len, members))
    record_types = [
        "damage" if i in corrupt_indices else "resource"
        for i in range(len(PAYLOAD_SIZES))
    ]
    return b"".join(members), list(
        zip(accumulate(lengths, initial=0), lengths, record_types)
    )


def read_in_ranges(
    content: bytes, range_bytes: int, report_damage: bool
) -> list[tuple[int, int, str]]:
    archive = Archive(pa.BufferReader(content), "crawl")
    ranges = [
        (start, min(start + range_bytes, len(content)))
        for start in range(0, len(content), range_bytes)
    ]
    records = [
        record
        for start, end in ranges
        for record in archive.records(start, end, report_damage)
    ]
    return [
        (record.offset, record.end - record.offset, record.headers["warc-type"])
        for record in records
    ]


@pytest.mark.parametrize("harm", CORRUPTIONS)
@pytest.mark.parametrize("places", [(0,), (3,), (5,), (9,), (1, 4, 6)])
def test_rows_cover_each_byte_once_regardless_of_split_size(harm, places):
    content, expected = make_corrupt_archive(harm, places)
    for range_bytes in (97, 5_000, 64_000, len(content)):
        assert read_in_ranges(content, range_bytes, report_damage=True) == expected
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(content, range_bytes, report_damage=False)


def test_read_warc_reports_corruption_with_file_and_offset(spark, tmp_path):
    content, expected = make_corrupt_archive("cut off", (3,))
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    records_df = read_warc(spark, str(tmp_path), range_bytes=30_000, report_damage=True)
    assert_same_rows(records_df.select("offset", "length", "record_type"), expected)
    assert (
        f"crawl.warc.gz at byte {expected[3][0]}"
        in records_df.filter("record_type = 'damage'").first().headers["damage"]
    )
