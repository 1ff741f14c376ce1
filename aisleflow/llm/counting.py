"""Compute corpus-wide counts for each chunk's keys without building a global key table.

Each chunk counts its keys locally and range-partitions them by hash into one request per bucket. A bucket sums the
counts and responds with only the totals, in request order. Keys are never shuffled back, and a hot key costs one entry
per chunk. The number of buckets scales with the corpus, which keeps bucket size roughly constant. If even one entry per
chunk would overload a task, groups of chunks (the ``team`` column) first pre-aggregate their requests into one.

The bucket implies a key's upper bits, so only the lower 48 are shuffled. This makes about one key in 300 million
collide with another, until the corpus is so large that collisions between the full 64-bit hashes dominate.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from aisleflow.llm.arrays import from_binary_array, compress_ints, to_binary_array
from aisleflow.llm.chunks import Chunk, map_chunks
from aisleflow.session import materialize

# Session config: approximate number of entries a task aggregates at a time.
BUCKET_KEYS_SETTING = "spark.aisleflow.llm.bucketKeys"
BUCKET_KEYS = 1_000_000
# Minimum size of a request, measured in entries, even if it holds only one.
ENTRIES_PER_REQUEST = 8
# How many of a key's four 16-bit parts are shuffled.
SENT_KEY_PARTS = 3
REQUEST_SCHEMA = "asker long, bucket long, keys binary, counts binary"
RESPONSE_SCHEMA = "asker long, bucket long, totals binary, n_keys long"

ChunkCounter = Callable[[Chunk], tuple[np.ndarray, np.ndarray]]


def compute_corpus_counts(
    chunks: DataFrame, count_keys: ChunkCounter, expected_keys: int
) -> DataFrame:
    """Return a materialized DataFrame with the compressed ``totals`` of each ``chunk`` that has keys, in key order.

    ``count_keys`` returns a chunk's distinct 64-bit hashes in ascending order and their local counts, which may be 0.
    The ``n_keys`` column sums to the number of distinct keys with a positive total.
    """
    keys_per_bucket = int(
        chunks.sparkSession.conf.get(BUCKET_KEYS_SETTING, str(BUCKET_KEYS))
    )
    n_buckets = 1 + expected_keys // keys_per_bucket

    def build_requests(chunk: Chunk) -> dict:
        keys, counts = count_keys(chunk)
        bucket_ids, lengths = np.unique(
            (keys >> 32) * n_buckets >> 32, return_counts=True
        )
        id_columns = {
            "asker": pa.repeat(chunk.row["chunk"][0], len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int64),
        }
        return id_columns | _encode_entries(keys, counts.astype(np.int32), lengths)

    max_requesters = max(keys_per_bucket // ENTRIES_PER_REQUEST, 2)
    responses = _resolve_requests(
        map_chunks(chunks, build_requests, REQUEST_SCHEMA),
        np.int32,
        chunks.count(),
        max_requesters,
    )
    totals = responses.groupBy("asker").applyInArrow(
        _merge_chunk_responses, "chunk long, totals binary, n_keys long"
    )
    return materialize(totals, "totals")


def _resolve_requests(
    requests: DataFrame, count_dtype: type, n_requesters: int, max_requesters: int
) -> DataFrame:
    """Compute a response for each request, using tree aggregation to limit the number of requesters per task."""

    def aggregate_bucket(batch: pa.Table) -> pa.Table:
        _, totals, key_indices, lengths = _sum_counts_by_key(batch, count_dtype)
        return _build_responses(
            batch, totals[key_indices], lengths, np.count_nonzero(totals)
        )

    def merge_requests(batch: pa.Table) -> pa.Table:
        keys, sums, _, _ = _sum_counts_by_key(batch, count_dtype)
        id_columns = {"asker": batch["team"][:1], "bucket": batch["bucket"][:1]}
        return pa.table(id_columns | _encode_entries(keys, sums, np.array([len(keys)])))

    def fan_out_response(batch: pa.Table, group_response: pa.Table) -> pa.Table:
        _, _, key_indices, lengths = _sum_counts_by_key(batch, count_dtype)
        totals, _ = from_binary_array(group_response["totals"], np.int64)
        return _build_responses(
            batch, totals[key_indices], lengths, group_response["n_keys"][0].as_py()
        )

    if n_requesters <= max_requesters:
        return requests.groupBy("bucket").applyInArrow(
            aggregate_bucket, RESPONSE_SCHEMA
        )
    n_groups = -(-n_requesters // max_requesters)
    groups = requests.withColumn(
        "team", pmod(xxhash64("asker"), lit(n_groups))
    ).groupBy("bucket", "team")
    group_responses = _resolve_requests(
        groups.applyInArrow(merge_requests, REQUEST_SCHEMA),
        np.int64,
        n_groups,
        max_requesters,
    )
    return groups.cogroup(
        materialize(group_responses, "answers").groupBy("bucket", "asker")
    ).applyInArrow(fan_out_response, RESPONSE_SCHEMA)


def _as_uint16_parts(keys: np.ndarray) -> np.ndarray:
    """Return a view with one row of four 16-bit parts per key, least significant first."""
    return keys.view(np.uint16).reshape(-1, 4)


def _encode_entries(keys: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> dict:
    key_parts = _as_uint16_parts(keys)[:, :SENT_KEY_PARTS].ravel()
    return {
        "keys": to_binary_array(key_parts, SENT_KEY_PARTS * lengths),
        "counts": to_binary_array(counts, lengths),
    }


def _sum_counts_by_key(
    requests: pa.Table, count_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, each entry's key index, and the number of entries per request."""
    counts, lengths = from_binary_array(requests["counts"], count_dtype)
    keys = np.zeros(len(counts), np.uint64)
    _as_uint16_parts(keys)[:, :SENT_KEY_PARTS] = from_binary_array(
        requests["keys"], np.uint16
    )[0].reshape(-1, SENT_KEY_PARTS)
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    return (
        distinct_keys,
        np.bincount(key_indices, weights=counts).astype(np.int64),
        key_indices,
        lengths,
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, lengths: np.ndarray, n_keys: int
) -> pa.Table:
    n_keys_column = np.zeros(len(requests), np.int64)
    # Request order is nondeterministic, so assign n_keys to the smallest requester ID to keep task retries consistent.
    n_keys_column[np.argmin(requests["asker"])] = n_keys
    id_columns = {"asker": requests["asker"], "bucket": requests["bucket"]}
    return pa.table(
        id_columns
        | {"totals": to_binary_array(totals, lengths), "n_keys": n_keys_column}
    )


def _merge_chunk_responses(answers: pa.Table) -> pa.Table:
    totals, _ = from_binary_array(answers.sort_by("bucket")["totals"], np.int64)
    n_keys = answers["n_keys"].to_numpy().sum()
    return pa.table(
        {
            "chunk": answers["asker"][:1],
            "totals": [compress_ints(totals)],
            "n_keys": [n_keys],
        }
    )
