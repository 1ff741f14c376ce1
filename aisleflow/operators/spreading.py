"""Helpers that avoid recomputing expensive expressions and improve parallelism."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, least, lit, sequence

RANGE_CHUNK_SIZE = 4_096


def prevent_inlining(column: Column) -> Column:
    """Wrap an expensive column so that Spark doesn't inline it into a later filter and evaluate it twice."""
    return explode(array(column))


def explode_range(
    df: DataFrame, length_col: str, index_col: str, piece_size: int = RANGE_CHUNK_SIZE
) -> DataFrame:
    """Repeat each row with ``index_col`` ranging from 0 to ``length_col`` (exclusive), which must be positive.

    Long ranges are split into chunks and rebalanced across tasks.
    """
    end = col(length_col).cast("bigint") - 1
    chunks = df.withColumn(
        index_col, explode(sequence(lit(0), end, lit(piece_size)))
    ).hint("rebalance")
    return chunks.withColumn(
        index_col,
        explode(sequence(index_col, least(col(index_col) + piece_size - 1, end))),
    )
