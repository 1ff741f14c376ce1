"""Running totals and lag/lead lookups within ordered groups of any size.

A regular window processes each group in a single task. Here, a group that is too large for one task is split into
blocks of consecutive rows. The window runs within each block, and small per-block summaries carry totals and
neighbouring values across block boundaries. Sampling only determines the boundaries and never affects the result.
If there are no large groups, the plan uses a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

# Session config for the minimum block size when splitting a group. A global ordering (no keys) is always split.
MIN_BLOCK_ROWS_SETTING = "spark.aisleflow.minBlockRows"
MIN_BLOCK_ROWS = 10_000
BLOCKS_PER_PARTITION = 16
MAX_BLOCKS = 50_000
SAMPLES_PER_BLOCK = 32
BLOCK = "_block"
# Keep microseconds: at the default millisecond precision, boundaries among rows that share a timestamp would all
# sort before those rows.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding or following rows whose partial results can be merged across blocks."""

    value: Column
    running: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]
    by_position: bool = False


def total(value: Column) -> RunningAggregate:
    """Build a running sum, which is null for an empty window frame."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: coalesce(local + carry, local, carry)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def nearest_non_null(value: Column) -> RunningAggregate:
    """Build a lookup of the nearest non-null value. For a struct, which is never null, this is ``lag`` or ``lead``."""
    return RunningAggregate(
        value, lambda values: last(values, ignorenulls=True), coalesce, by_position=True
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped and ordered rows. ``before`` and ``after`` add aggregate columns, and ``rows`` returns the result."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(BLOCK)

    def before(self, **aggs: RunningAggregate) -> OrderedGroups:
        """Add a column for each aggregate, computed over the preceding rows in the group."""
        return self._fold(aggs, asc, max_by)

    def after(self, **aggs: RunningAggregate) -> OrderedGroups:
        """Add a column for each aggregate, computed over the following rows in the group."""
        return self._fold(aggs, desc, min_by)

    def _fold(
        self,
        aggs: dict[str, RunningAggregate],
        direction: Callable,
        last_value_by: Callable,
    ) -> OrderedGroups:
        def preceding_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
            window = Window.partitionBy(*keys).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        has_blocks = BLOCK in self._rows.columns
        block_window = preceding_window(
            [*self._keys, BLOCK] if has_blocks else self._keys, self._order
        )
        df = self._rows.withColumns(
            {
                name: agg.running(agg.value).over(block_window)
                for name, agg in aggs.items()
            }
        )
        if not has_blocks:
            return replace(self, _rows=df)

        def aggregate_block(agg: RunningAggregate) -> Column:
            if agg.by_position:
                return last_value_by(
                    agg.value, when(agg.value.isNotNull(), struct(*self._order))
                )
            return agg.running(agg.value)

        group_key = _group_key(self._keys)
        # Without keys this window has a single partition, but only one row per block.
        carry_window = preceding_window(["_group"], [BLOCK])
        carry_cols = [
            agg.running(col(name)).over(carry_window).alias(name)
            for name, agg in aggs.items()
        ]
        carry_df = (
            self._rows.filter(col(BLOCK).isNotNull())
            .groupBy(group_key.alias("_group"), BLOCK)
            .agg(*(aggregate_block(agg).alias(name) for name, agg in aggs.items()))
            .select("_group", BLOCK, struct(*carry_cols).alias("_carry"))
        )
        # Safe to broadcast: there is one row per block and at most two blocks per boundary, and
        # _find_block_boundaries caps the number of boundaries.
        df = df.withColumn("_group", group_key).join(
            broadcast(carry_df), ["_group", BLOCK], "left"
        )
        merged_cols = {
            name: agg.join(col(name), col("_carry")[name]) for name, agg in aggs.items()
        }
        return replace(self, _rows=df.withColumns(merged_cols).drop("_group", "_carry"))


def group_and_sort(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Group rows by ``keys`` (a single group if empty) and sort them by the ``order`` columns, ascending.

    The input is scanned up front to detect large groups, so it should come from a materialized table. Rows that tie
    on ``order`` stay in the same block, in no particular order.
    """
    boundaries = _find_block_boundaries(df, keys, order)
    if not boundaries:
        return OrderedGroups(df, keys, order)
    sort_key = struct(*keys, *order)
    sort_key_type = df.select(sort_key).schema[0].dataType
    bounds_json = lit(f"[{','.join(key_json for _, key_json in boundaries)}]")
    bounds = sort_array(
        from_json(bounds_json, ArrayType(sort_key_type), JSON_TIMESTAMP_OPTIONS)
    )
    is_large = xxhash64(_group_key(keys)).isin(
        sorted({group_hash for group_hash, _ in boundaries})
    )
    return OrderedGroups(
        df.withColumn(
            BLOCK, when(is_large, search_sorted(bounds, len(boundaries), sort_key))
        ),
        keys,
        order,
    )


def _group_key(keys: Sequence[str]) -> Column:
    """Combine the key columns into a single null-safe key."""
    return struct(*keys) if keys else lit(0)


def _find_block_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[tuple[int, str]]:
    """Return up to ``2 * MAX_BLOCKS`` block boundaries as (group hash, JSON-encoded sort key) pairs."""
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_blocks = min(BLOCKS_PER_PARTITION * num_partitions, MAX_BLOCKS)
    min_block_rows = (
        int(conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS))) if keys else 1
    )
    group_hash = xxhash64(_group_key(keys)).alias("group")

    fraction = min(1.0, SAMPLES_PER_BLOCK / min_block_rows)
    group_sizes = (
        df.select(group_hash).sample(fraction, seed=0).groupBy("group").count()
    )
    total_samples, max_group_samples = group_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_samples:
        return []
    block_rows = max(min_block_rows, total_samples / fraction / max_blocks)
    fits_one_task = keys and 2 * max_group_samples < total_samples / num_partitions
    if fits_one_task or max_group_samples / fraction < 2 * block_rows:
        return []

    fraction = min(1.0, SAMPLES_PER_BLOCK / block_rows)
    sampled_keys = df.select(group_hash, struct(*keys, *order).alias("place")).sample(
        fraction, seed=0
    )
    ranked = sampled_keys.withColumn(
        "number", row_number().over(Window.partitionBy("group").orderBy("place"))
    )
    bounds = ranked.filter(col("number") % round(block_rows * fraction) == 0)
    return [
        tuple(row)
        for row in bounds.select(
            "group", to_json("place", JSON_TIMESTAMP_OPTIONS)
        ).take(2 * max_blocks)
    ]


def search_sorted(bounds: Column, num_bounds: int, value: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds, index + step) <= value, index + step
        ).otherwise(index)

    steps = [1 << power for power in reversed(range(num_bounds.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
