"""Tokenize a corpus once and store it as *chunks*: rows that each hold the words of many complete documents.

Jobs that make several passes over the words can then process bounded-size arrays instead of one Spark row per word.
Text is split on ASCII whitespace, and A to Z are lowercased. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisleflow.llm.arrays import (
    lengths_to_offsets,
    compress_ints,
    segment_sums,
    decompress_ints,
)
from aisleflow.llm.columns import text_or_empty
from aisleflow.session import materialize

# Session config for the bytes of text per chunk. A chunk exceeds this size by at most one document.
CHUNK_BYTES_SETTING = "spark.aisleflow.llm.chunkBytes"
CHUNK_BYTES = 3 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"
# Arbitrary sentinel hashes that mark the start and end of a text.
TEXT_START = np.uint64(0x243F6A8885A308D3)
TEXT_END = np.uint64(0x13198A2E03707344)
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Chunk:
    """A decoded chunk: its word hashes and the underlying Arrow row."""

    words: np.ndarray
    row: pa.RecordBatch

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each document."""
        return self.carried("n_words").to_numpy()

    def carried(self, name: str) -> pa.Array:
        """Return a per-document column by name."""
        return self.row["documents"].flatten().field(name)

    def unpacked(self, name: str) -> np.ndarray:
        """Decompress an integer array joined to the chunk, or return an empty array if the join had no match."""
        packed = self.row[name][0].as_py()
        return np.zeros(0, np.int64) if packed is None else decompress_ints(packed)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's 64 MiB default, since each batch is copied several times off-heap.

    Plans read the config only at execution time, so it is not restored. A value set by the user is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def materialize_chunks(
    documents_df: DataFrame, passthrough_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Materialize chunks keyed by ``chunk`` and return them with the total word count. Null text has no words.

    Each chunk's ``documents`` column holds the ``passthrough_cols`` and ``n_words`` of each of its documents.
    """
    chunk_bytes = int(
        documents_df.sparkSession.conf.get(CHUNK_BYTES_SETTING, str(CHUNK_BYTES))
    )
    texts_df = documents_df.select(*passthrough_cols, text_or_empty().alias("text"))

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], chunk_bytes):
                yield _chunk_row(next(chunk_ids), batch[row_slice])
        # Later steps in this process allocate through NumPy, which can't reuse memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    fields = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in texts_df.dtypes[:-1]), "n_words long"]
    )
    schema = f"chunk long, documents array<struct<{fields}>>, n_words long, vocabulary binary, codes binary"
    limit_arrow_batch_size(documents_df.sparkSession)
    chunks_df = materialize(texts_df.mapInArrow(split_into_chunks, schema), "chunks")
    return chunks_df, chunks_df.agg(F.sum("n_words")).first()[0] or 0


def map_chunks(
    chunks_df: DataFrame, func: Callable[[Chunk], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk and return its output columns as a DataFrame."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                row = batch.slice(index, 1)
                words = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)[
                    decompress_ints(row["codes"][0].as_py())
                ]
                yield pa.record_batch(func(Chunk(words, row)))

    return chunks_df.mapInArrow(process_batches, schema)


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Split texts into slices of roughly equal size. Only a slice's last text may take it over ``target_bytes``."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    n_slices = -(-offsets[-1] // target_bytes)
    boundaries = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_slices + 1))
    )
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts, returning a flat array of words and the word count of each text."""
    return flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Flatten lists of strings, returning the non-empty strings and their count per list."""
    strings = lists.flatten()
    non_empty = pc.binary_length(strings).to_numpy() > 0
    return strings.filter(non_empty).dictionary_encode(), segment_sums(
        non_empty, lists.value_lengths().to_numpy()
    )


def lag_within_documents(
    values: np.ndarray, lengths: np.ndarray, fill_value: np.ndarray | int
) -> np.ndarray:
    """Lag values by one position, using ``fill_value`` at the start of each document."""
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(lengths)[:-1][lengths > 0]] = fill_value
    return shifted


def ngram_hashes(words: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram ending at each word, padding with ``TEXT_START`` at the start of a document."""
    hashes = words
    for _ in range(order - 1):
        context = lag_within_documents(hashes, lengths, TEXT_START)
        hashes = (context ^ context >> 29) * ODD_MULTIPLIER + words
    return hashes


def _chunk_row(chunk_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words, lengths = split_words(batch["text"])
    unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    documents = pa.StructArray.from_arrays(
        [*batch.columns[:-1], lengths], [*batch.column_names[:-1], "n_words"]
    )
    return pa.record_batch(
        {
            "chunk": [chunk_id],
            "documents": pa.ListArray.from_arrays([0, len(batch)], documents),
            "n_words": [len(words)],
            "vocabulary": [vocabulary.tobytes()],
            "codes": [compress_ints(words.indices.to_numpy())],
        }
    )
