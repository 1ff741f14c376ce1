"""Find the items with a large share of a group's weight using a multistage filter (Estan and Varghese, 2002)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    pmod,
    xxhash64,
)

from aisleflow.operators.joins import AdaptiveLookup

STAGES = 3
COUNTERS_PER_STAGE = 8_192


def heavy_hitters(
    df: DataFrame,
    group_col: str,
    item_col: str,
    weight_col: str,
    k: int,
    counters: int = COUNTERS_PER_STAGE,
) -> DataFrame:
    """Return the items with at least ``1 / k`` of their group's total weight. Weights must be positive.

    The first pass sums weights into a fixed number of hash buckets per group. An item can only be a heavy hitter if all
    of its buckets reach the threshold, and at most ``k`` per stage can. The second pass sums only these candidates, so
    ``item_weight`` and ``group_weight`` are exact even though neither pass keeps a total for every item.
    """

    def hash_to_bucket(stage: int) -> Column:
        return pmod(xxhash64(lit(stage), item_col), counters) + stage * counters

    bucketed = df.select(
        group_col,
        weight_col,
        explode(array(*map(hash_to_bucket, range(STAGES)))).alias("cell"),
    )
    sketch = bucketed.groupBy(group_col, "cell").agg(F.sum(weight_col).alias("load"))
    group_weight = call_function(
        "div", F.sum("load").over(Window.partitionBy(group_col)), lit(STAGES)
    )
    bucket_weights = sketch.withColumn("group_weight", group_weight)
    heavy_buckets = AdaptiveLookup(
        bucket_weights.filter(col("load") * k >= col("group_weight"))
    )

    candidates = df.withColumn("spread", xxhash64(*df.columns))
    for stage in range(STAGES):
        how = "left_semi" if stage else "inner"
        candidates = heavy_buckets.join(
            candidates.withColumn("cell", hash_to_bucket(stage)),
            [group_col, "cell"],
            "spread",
            how,
        )
    totals = candidates.groupBy(group_col, item_col, "group_weight").agg(
        F.sum(weight_col).alias("item_weight")
    )
    return totals.filter(col("item_weight") * k >= col("group_weight"))
