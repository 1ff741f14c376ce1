"""Basket value and product affinity reports. A basket is the set of silver sales lines in one transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    percentile_approx,
    size,
    zeroifnull,
)

from aisleflow.operators.components import connected_components
from aisleflow.operators.cooccurrence import (
    frequent_members,
    frequent_pairs,
    frequent_sets,
)
from aisleflow.operators.joins import salted_join
from aisleflow.session import materialize

MIN_SHARED_BASKETS = 5
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 basket value per store and overall. The overall row has a null ``store_id``."""
    baskets = lines.groupBy("store_id", "transaction_id").agg(
        F.sum("sales_retail").alias("value")
    )
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(("p50", "p90", "p99"))
    ]
    return baskets.rollup("store_id").agg(count("*").alias("baskets"), *quantile_cols)


def pair_affinity(sales: DataFrame, min_baskets: int = MIN_SHARED_BASKETS) -> DataFrame:
    """Return SKU pairs that co-occur in at least ``min_baskets`` baskets, with confidence (A -> B) and lift."""
    basket_items = _materialize_basket_items(sales)
    confidence = col("together") / col("baskets_a")
    lift = (
        confidence
        * basket_items.agg(count_distinct("basket")).scalar()
        / col("baskets_b")
    )
    return _count_sku_pairs(basket_items, min_baskets).select(
        col("a").alias("sku_a"),
        col("b").alias("sku_b"),
        "together",
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def frequent_sku_sets(
    sales: DataFrame,
    min_baskets: int = MIN_SHARED_BASKETS,
    support_divisor: int = 1_000,
) -> DataFrame:
    """Find itemsets of two or more SKUs in at least ``min_baskets`` baskets, with support >= ``1 / support_divisor``."""
    basket_items = _materialize_basket_items(sales)
    basket_count = basket_items.select("basket").distinct().count()
    return frequent_sets(
        basket_items, max(min_baskets, -(-basket_count // support_divisor))
    ).select(
        array_join("items", "|").alias("sku_set"),
        size("items").alias("set_size"),
        col("together").alias("baskets"),
        (col("together") / basket_count).alias("support"),
    )


def affinity_groups(
    sales: DataFrame, min_baskets: int = MIN_SHARED_BASKETS, jaccard_divisor: int = 10
) -> DataFrame:
    """Group SKUs into connected components. Edges are frequent pairs with Jaccard index >= ``1 / jaccard_divisor``."""
    basket_items = _materialize_basket_items(sales)
    union_size = col("baskets_a") + col("baskets_b") - col("together")
    similar_pairs = _count_sku_pairs(basket_items, min_baskets).filter(
        col("together") * jaccard_divisor >= union_size
    )
    edges = materialize(similar_pairs.select("a", "b"), "links")

    roots = connected_components(edges).toDF("sku", "group_sku")
    non_root_counts = roots.groupBy("group_sku").agg(count("*").alias("others"))
    degrees = (
        edges.select(explode(array("a", "b")).alias("sku"))
        .groupBy("sku")
        .agg(count("*").alias("links"))
    )
    skus = (
        basket_items.select(col("item").alias("sku"))
        .distinct()
        .join(roots, "sku", "left")
        .join(degrees, "sku", "left")
    )
    grouped = skus.withColumn("group_sku", coalesce("group_sku", "sku"))
    with_counts = salted_join(grouped, non_root_counts, ["group_sku"], "sku", "left")
    return with_counts.select(
        "sku",
        "group_sku",
        (zeroifnull("others") + 1).alias("group_size"),
        zeroifnull("links").alias("links"),
    )


def _materialize_basket_items(sales: DataFrame) -> DataFrame:
    return materialize(
        sales.select(col("transaction_id").alias("basket"), col("sku").alias("item")),
        "members",
    )


def _count_sku_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    frequent_items, item_counts = frequent_members(basket_items, min_baskets)
    pairs = frequent_pairs(frequent_items, min_baskets)
    for join_key, other_key in ("ab", "ba"):
        pairs = item_counts.join(
            pairs, [join_key], other_key, item=join_key, count=f"baskets_{join_key}"
        )
    return pairs
