"""Locate and decode the records that start within a byte range of a WARC file."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FRAMING = 16 + zlib.MAX_WBITS
SIGNATURE = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
# Record type reported for a corrupt byte range. Also the name of the header that holds the error message.
CORRUPT_RECORD_TYPE = "damage"
READ_BYTES = 4 * 1024 * 1024
INFLATE_BYTES = 16 * 1024
# Deflate stores incompressible data verbatim in blocks of at most this size. Records of an archive nested in a
# payload can therefore look like top-level records, but never for more than this many consecutive bytes.
STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset aren't exactly one complete record."""


@dataclass(frozen=True)
class Record:
    """A record decoded from the byte range ``[offset, end)``. The keys of ``headers`` are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


class Archive:
    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffered_from = b"", 0

    def records(
        self, start: int, end: int, report_damage: bool = False
    ) -> Iterator[Record]:
        """Yield the records that start in ``[start, end)``, even if they extend past it.

        Corruption just past the range makes the next task reject its first records as false positives, so those are
        read here as well.
        """
        offset = self._first_member(start, end, self._follow_chain) if start else 0
        if offset is None:
            return
        while offset < end or not _passes_check(self._follow_chain, offset):
            try:
                record = self._decode(offset)
            except CorruptArchiveError as error:
                if not report_damage:
                    raise
                next_offset = (
                    self._first_member(offset + 1, self._size, self._decode)
                    or self._size
                )
                record = Record(
                    offset,
                    next_offset,
                    {"warc-type": CORRUPT_RECORD_TYPE, CORRUPT_RECORD_TYPE: str(error)},
                    b"",
                )
            yield record
            offset = record.end

    def _first_member(
        self, start: int, end: int, check: Callable[[int], object]
    ) -> int | None:
        for chunk_start in range(start, end, INFLATE_BYTES):
            chunk = self._read(
                chunk_start, min(INFLATE_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(GZIP_MAGIC, chunk):
                if _passes_check(check, chunk_start + candidate.start()):
                    return chunk_start + candidate.start()
        return None

    def _follow_chain(self, offset: int) -> None:
        lookahead_end = min(offset + STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            offset = self._decode(offset).end

    def _decode(self, offset: int) -> Record:
        content, end = self._inflate(offset)
        header_bytes, _, body = content.partition(BLANK_LINE)
        lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
            "\r\n"
        )[1:]
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not length.isdecimal()
            or body[int(length) :] != BLANK_LINE
        ):
            raise self._damage(offset, "the gzip member isn't exactly one record")
        return Record(offset, end, headers, body[: int(length)])

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(GZIP_FRAMING)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, INFLATE_BYTES)
            if not chunk:
                raise self._damage(offset, "the file ends within a record")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise self._damage(offset, str(error)) from error
            if not SIGNATURE.startswith(content[: len(SIGNATURE)]):
                raise self._damage(offset, "the gzip member isn't a record")
            position += len(chunk)
        return bytes(content), position - len(decompressor.unused_data)

    def _read(self, offset: int, n_bytes: int) -> bytes:
        end = min(offset + n_bytes, self._size)
        if (
            not self._buffered_from
            <= offset
            <= end
            <= self._buffered_from + len(self._buffer)
        ):
            self._buffer, self._buffered_from = (
                self._file.read_at(min(READ_BYTES, self._size - offset), offset),
                offset,
            )
        return self._buffer[offset - self._buffered_from : end - self._buffered_from]

    def _damage(self, offset: int, reason: str) -> CorruptArchiveError:
        return CorruptArchiveError(f"{self._name} at byte {offset}: {reason}")


def _passes_check(check: Callable[[int], object], offset: int) -> bool:
    try:
        check(offset)
    except CorruptArchiveError:
        return False
    return True
