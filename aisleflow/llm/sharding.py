"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

1. Count the rows in each source partition, and sample the matrix of row counts sent to each destination.
2. Permute each source locally, and distribute its rows according to its row of the matrix.
3. Exchange the rows.
4. Permute each destination locally, and number its rows.

Sources are hash partitions of the ids rather than the scan's input partitions. The result therefore depends only on the
rows and the seed, and a retried task routes its rows identically. Each destination is a ``piece``, a contiguous range
of slots within a shard, so no task has to hold an entire shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from aisleflow.llm.arrays import lengths_to_segment_ids
from aisleflow.llm.columns import unnest_row, nest_row
from aisleflow.llm.hypergeometric import sample_contingency_rows
from aisleflow.session import materialize

PARTITION_ROWS = 2_048
# Capped because per-partition counts are collected. Past the cap, partitions grow and Spark's sorts spill if needed.
MAX_PARTITIONS = 2**18
# A source partition above this multiple of the expected size has a hot key, and is redistributed across all sources.
MAX_SKEW_FACTOR = 4


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
    partition_rows: int = PARTITION_ROWS,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` in it. All permutations are equally likely.

    Shard sizes differ by at most one row, with the larger shards first. Rows with null or duplicate ``keys`` are placed
    independently like any others, and are distributed across all tasks regardless of their number. Without such a hot
    key, the input is scanned three times, twice for the keys only. Empty input gives empty output.
    """
    if n_shards < 1 or seed < 0:
        raise ValueError("There has to be a shard, and the seed can't be negative")
    n_rows = df.count()
    n_sources = min(n_rows // partition_rows + 1, MAX_PARTITIONS)
    n_pieces = -(-n_sources // n_shards)
    max_rows = MAX_SKEW_FACTOR * max(partition_rows, n_rows // n_sources)
    partitioned, source_sizes = assign_source_partitions(
        nest_row(df, key=xxhash64(*keys)), n_sources, max_rows
    )
    shard_sizes = (n_rows + n_shards - 1 - np.arange(n_shards)) // n_shards
    target_sizes = np.diff(
        np.outer(shard_sizes, np.arange(n_pieces + 1)) // n_pieces
    ).ravel()

    # The row hash is only a tiebreaker, which makes the ranking independent of input order.
    source_window = Window.partitionBy("source").orderBy(
        "key", xxhash64(col("row").cast("string"))
    )
    ranked = partitioned.select(
        "row", "source", row_number().over(source_window).alias("rank")
    )
    routes = _build_routes(df.sparkSession, source_sizes, target_sizes, seed).hint(
        "merge"
    )
    routed = ranked.join(routes, "source").select(
        "row", "source", "rank", element_at("route", col("rank")).alias("piece")
    )

    piece_window = Window.partitionBy("piece").orderBy(
        xxhash64(lit(seed), "source", "rank"), "source", "rank"
    )
    first_slot = expr(
        f"(({n_rows + n_shards - 1}L - shard) div {n_shards}) * (piece % {n_pieces}) div {n_pieces}"
    )
    sharded = routed.withColumn("shard", expr(f"int(piece div {n_pieces})"))
    return unnest_row(
        sharded.withColumn("slot", first_slot + row_number().over(piece_window) - 1),
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by shard, without another shuffle. Each file is sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def assign_source_partitions(
    keyed: DataFrame, sources: int, most_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Assign each ``row`` a ``source`` partition by ``key`` and count the rows in each. Rekey skewed partitions."""
    source = pmod("key", lit(sources)).alias("source")

    def assign_and_count(df: DataFrame) -> tuple[DataFrame, np.ndarray]:
        source_sizes = np.zeros(sources, np.int64)
        for source_id, count in df.groupBy(source).count().collect():
            source_sizes[source_id] = count
        return df.select("row", "key", source), source_sizes

    assigned, source_sizes = assign_and_count(keyed)
    if source_sizes.max() <= most_rows:
        return assigned, source_sizes
    is_skewed = expr(
        f"source IN ({', '.join(map(str, np.flatnonzero(source_sizes > most_rows)))})"
    )
    return assign_and_count(
        assigned.filter(~is_skewed)
        .drop("source")
        .union(_with_unique_keys(assigned.filter(is_skewed)))
    )


def _with_unique_keys(df: DataFrame) -> DataFrame:
    """Key each row by its values and its row number among duplicates. The order of duplicates doesn't matter.

    Duplicates are numbered per input partition, and only the per-partition counts are combined to compute offsets. The
    rows are materialized first so that a retried task sees the same partition ids.
    """
    row_hash = xxhash64(col("row").cast("string")).alias("values")
    partition_id = spark_partition_id().alias("part")
    hashed = materialize(df.select("row", row_hash, partition_id), "crowded")
    offset = F.sum("count").over(Window.partitionBy("values").orderBy("part")) - col(
        "count"
    )
    partition_offsets = (
        hashed.groupBy("values", "part").count().withColumn("earlier", offset)
    )
    numbered = hashed.withColumn(
        "number",
        row_number().over(Window.partitionBy("values", "part").orderBy("part")),
    )
    key = xxhash64("values", col("earlier") + col("number"))
    return numbered.join(partition_offsets.hint("merge"), ["values", "part"]).select(
        "row", key.alias("key")
    )


def _build_routes(
    spark: SparkSession, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> DataFrame:
    """Build a ``route`` for each ``source``: an array of its rows' destination pieces, in random order."""

    def sample_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for source, counts in zip(
                sources,
                sample_contingency_rows(source_sizes, target_sizes, sources, seed),
            ):
                route = np.random.default_rng([seed, source, source + 1]).permutation(
                    lengths_to_segment_ids(counts)
                )
                yield pa.record_batch(
                    {
                        "source": [source],
                        "route": pa.array([route], pa.list_(pa.int64())),
                    }
                )

    return spark.range(len(source_sizes)).mapInArrow(
        sample_routes, "source long, route array<long>"
    )
