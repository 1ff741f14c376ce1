"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from aisleflow.session import materialize

SALT_BUCKETS = 16
# Session config key for the maximum measured size of a lookup that will be broadcast.
BROADCAST_BYTES_SETTING = "spark.aisleflow.broadcastBytes"
BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    salts: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``rows`` to a much smaller ``lookup`` of any absolute size. Supports inner, left, semi and anti joins.

    Each key's rows are hashed into ``salts`` buckets by the ``spread_by`` column, and the lookup is replicated for each
    bucket. Both sides are reshuffled, so adaptive query execution (AQE) can split skewed partitions further, which it
    can't do when one side comes directly from an aggregation on the same key.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(salts)).cast("int"))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), lit(salts - 1))))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


class AdaptiveLookup:
    """A lookup that is materialized and measured up front to choose a broadcast join if small, or else a salted join.

    AQE would also detect that a computed lookup is small, but only after shuffling all the rows.
    """

    def __init__(self, lookup: DataFrame) -> None:
        self.rows = materialize(lookup, "lookup")
        self.is_small = is_small(self.rows)

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        how: str = "inner",
        **renames: str,
    ) -> DataFrame:
        """Join ``rows`` to the lookup after applying ``renames`` to the lookup's columns."""
        lookup = self.rows.withColumnsRenamed(renames)
        if self.is_small:
            return rows.join(broadcast(lookup), list(keys), how)
        # Force a sort-merge join: Spark's estimate uses the table's compressed size and ignores salt replication.
        return salted_join(rows, lookup.hint("merge"), keys, spread_by, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a single-use :class:`AdaptiveLookup`."""
    return AdaptiveLookup(lookup).join(rows, keys, spread_by, how)


def materialize_with_join_hint(lookup: DataFrame) -> DataFrame:
    """Materialize one side of a join without hot keys, hinting broadcast if it is small and sort-merge otherwise."""
    materialized = materialize(lookup, "lookup")
    return (
        broadcast(materialized)
        if is_small(materialized)
        else materialized.hint("merge")
    )


def is_small(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame, measured row by row, fits within the broadcast threshold."""
    row_bytes = octet_length(
        struct(*df.columns).cast("string")
    ) + BYTES_PER_FIELD * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_threshold(
        df.sparkSession
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, such as ``size=(F.sum, F.lit(1))``. Rows with a null key are dropped.

    A plain window would send a whole group to one task. Instead, each group is salted into as many buckets as there are
    shuffle partitions, and only the partial aggregates are merged. Each function must therefore be able to merge its
    own partial results, as sum, min and max can. Only non-empty buckets are joined back, so salting adds no overhead
    for small groups. The input is read twice.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_part", pmod(xxhash64(spread_by), lit(num_partitions)))
    partials = salted.groupBy(*keys, "_part").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            name: agg_fn(col(name)).over(window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(totals, [*keys, "_part"]).drop("_part")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)))
