"""Exact percentiles per group. Avoids Spark's built-in version, which holds a group's values in one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from aisleflow.operators.ordered import group_and_sort, total
from aisleflow.session import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group, with its non-null value count n as ``records`` and a column per percentile p.

    Uses the nearest-rank method: the value at the 1-based ascending position ceil(p * n / 100). ``extra_aggs`` are
    evaluated over the histogram of distinct values and their ``count``.
    """
    histogram = materialize(
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count(),
        "histogram",
    )
    running_count = total(col("count"))
    cumulative_df = (
        group_and_sort(histogram, keys, [value_col])
        .before(below=running_count)
        .after(above=running_count)
        .rows
    )
    cumulative_count = zeroifnull("below") + col("count")
    total_count = cumulative_count + zeroifnull("above")
    percentile_aggs = [
        F.min(
            when(100 * cumulative_count >= percentile * total_count, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("records"), *percentile_aggs, *extra_aggs
    )
