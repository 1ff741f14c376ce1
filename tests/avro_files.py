"""A minimal Avro container reader and writer for verifying Spark's reader independently."""

from __future__ import annotations

import io
import json
from collections.abc import Iterator

import pyarrow as pa

SYNC_MARKER = bytes(range(16))


def write_avro_container(table: pa.Table) -> bytes:
    """Serialize a table of string and long columns to an uncompressed Avro container."""
    avro_types = {
        field.name: "long" if field.type == pa.int64() else "string"
        for field in table.schema
    }
    fields = [
        {"name": name, "type": ["null", avro_type]}
        for name, avro_type in avro_types.items()
    ]
    schema = json.dumps({"type": "record", "name": "count", "fields": fields})
    header = (
        b"Obj\x01"
        + b"".join(map(_encode_value, [1, "avro.schema", schema, 0]))
        + SYNC_MARKER
    )
    values = [value for record in table.to_pylist() for value in record.values()]
    block = b"".join(
        _encode_value(0) if value is None else _encode_value(1) + _encode_value(value)
        for value in values
    )
    return header + (
        _encode_value(len(table)) + _encode_value(len(block)) + block + SYNC_MARKER
        if block
        else b""
    )


def read_avro_records(content: bytes) -> Iterator[dict]:
    """Yield the records of an uncompressed Avro container with nullable string and long fields."""
    stream = io.BytesIO(content[4:])

    def read_long() -> int:
        value = shift = 0
        while (byte := stream.read(1)[0]) >= 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        value |= byte << shift
        return (value >> 1) ^ -(value & 1)

    def read_string() -> str:
        return stream.read(read_long()).decode()

    header = dict((read_string(), read_string()) for _ in range(read_long()))
    fields = json.loads(header["avro.schema"])["fields"]
    readers = {"null": lambda: None, "string": read_string, "long": read_long}
    stream.read(1 + 16)
    while stream.tell() < len(content) - 4:
        record_count, _ = read_long(), read_long()
        for _ in range(record_count):
            yield {
                field["name"]: readers[field["type"][read_long()]]() for field in fields
            }
        stream.read(16)


def _encode_value(value: str | int) -> bytes:
    if isinstance(value, str):
        return _encode_value(len(value.encode())) + value.encode()
    zigzag = (value << 1) ^ (value >> 63)
    varint_bytes = []
    while zigzag >= 0x80:
        varint_bytes.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*varint_bytes, zigzag])
