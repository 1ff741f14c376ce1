"""Stateful stream deduplication, with explicit ordering to choose among duplicates deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnull, lit, pmod, struct, xxhash64

SALT_BUCKETS = 64


def deduplicate_ordered(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Emit the first row by ``order`` for each key not seen in an earlier micro-batch. Use output mode ``update``.

    Nulls sort last. This is a single aggregation, so the stream is read and shuffled once, and each task emits only one
    row per hot key. ``dropDuplicates`` would keep an arbitrary row and shuffle all of a key's duplicates to one task.
    """
    sort_cols = [
        col
        for name in order
        for col in (isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across replays.
    grouped = stream.withColumn("_batch", current_timestamp()).groupBy(*keys)
    is_new = F.min("_batch") == F.max("_batch")
    deduplicated = grouped.agg(
        F.min(struct(*sort_cols)).alias("_first"), is_new.alias("_is_new")
    ).filter("_is_new")
    return deduplicated.select(
        *keys, *(F.col("_first")[name].alias(name) for name in order)
    )


def deduplicate_unordered(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep an arbitrary row per key, with a salted first pass to reduce skew. Use output mode ``append``."""
    salted = stream.withColumn(
        "_salt", pmod(xxhash64(*stream.columns), lit(SALT_BUCKETS))
    )
    return (
        salted.dropDuplicates([*keys, "_salt"]).dropDuplicates(list(keys)).drop("_salt")
    )
