"""Vectorized conversion of numeric arrays between NumPy and Spark binary columns."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

# Bytes per value and number of values.
PACKED_HEADER = "<BQ"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def count_distinct_pairs(
    group_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group ID, code) pairs and their counts. All values must be below 2**31."""
    pairs, counts = np.unique(group_ids << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each consecutive segment as one binary value."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )
    return segments.cast(pa.binary())


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into flat values and per-row lengths. The column must not contain nulls."""
    segments = column.cast(pa.large_binary())
    segments = (
        segments.combine_chunks() if isinstance(segments, pa.ChunkedArray) else segments
    )
    _, offsets, data = segments.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(segments) + 1, 8 * segments.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes are grouped by significance because high-order bytes are mostly zero."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return struct.pack(PACKED_HEADER, width, len(values)) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def decompress_ints(packed: bytes) -> np.ndarray:
    width, count = struct.unpack_from(PACKED_HEADER, packed)
    byte_planes = pa.decompress(
        packed[struct.calcsize(PACKED_HEADER) :], width * count, "zstd", asbytes=True
    )
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = np.frombuffer(byte_planes, np.uint8).reshape(width, count).T
    return values.view("<i8").ravel()
