"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Label propagation needs one iteration per hop along a path. Star operations instead shorten all paths by a factor
in each iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from aisleflow.operators.joins import salted_join
from aisleflow.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given edges between columns ``a`` and ``b``, return each ``node`` with its component's minimum node as ``root``.

    Roots and isolated nodes are omitted.
    """
    edges = edge_list.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    edges = materialize(edges.filter(col("node") != col("other")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)), "edges")
    return edges.withColumnRenamed("other", "root")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its neighbourhood's minimum. Edges satisfy ``node`` > ``other``."""
    min_neighbours = edges.groupBy(col("node").alias("other")).agg(
        F.min("other").alias("least")
    )
    joined = salted_join(edges, min_neighbours, ["other"], "node", "left", salts=4)
    return joined.select("node", coalesce("least", "other").alias("other")).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        salted_join(edges, min_neighbours, ["node"], "other", salts=4)
        .select(source, "least")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select("node", lit(True).alias("leads_down")).union(
        edges.select("other", lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("leads_down") & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()
