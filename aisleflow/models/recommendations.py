"""Recommend products by popularity in each customer's main store.

Assortments differ between stores and most customers shop at only one, so customers of the same store are the best
predictor. Grouping by store also avoids comparing customers with each other or with the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from aisleflow.operators.joins import salted_join
from aisleflow.operators.ordered import group_and_sort, total
from aisleflow.operators.spreading import explode_range
from aisleflow.operators.survivors import top_n_per_key
from aisleflow.session import materialize


def recommend(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend the unpurchased SKUs with the most buyers in a customer's main store, falling back to the chain.

    For a customer who bought k SKUs, the first k + ``top_n`` entries of a ranking contain every SKU that could be
    recommended from it, so candidates are limited to those entries.
    """
    purchases = materialize(
        history.groupBy("customer_id", "store_id", "sku").count(), "purchases"
    )
    per_store = purchases.groupBy("customer_id", "store_id").agg(
        F.sum("count").alias("lines"), count("*").alias("skus")
    )
    main_store = min_by("store_id", struct(-col("lines"), "store_id")).alias("store_id")
    customers = per_store.groupBy("customer_id").agg(
        main_store, (F.sum("skus") + top_n).alias("depth")
    )
    customers = materialize(customers, "customers")
    purchased_skus = purchases.select("customer_id", "sku")

    store_popularity = purchases.groupBy("store_id", "sku").agg(
        count("*").alias("buyers")
    )
    store_recs = materialize(
        _top_unpurchased_skus(
            customers, store_popularity, ["store_id"], purchased_skus, top_n
        ),
        "local-picks",
    )
    fallback_customers = customers.join(
        store_recs.filter(col("pick_no") == top_n), "customer_id", "left_anti"
    )
    chain_popularity = purchases.groupBy("sku").agg(
        count_distinct("customer_id").alias("buyers")
    )
    chain_recs = _top_unpurchased_skus(
        fallback_customers,
        chain_popularity,
        [],
        purchased_skus.union(store_recs.drop("pick_no")),
        top_n,
    )

    combined = store_recs.union(
        chain_recs.withColumn("pick_no", col("pick_no") + top_n)
    ).withColumnRenamed("pick_no", "merit")
    return top_n_per_key(combined, ["customer_id"], ["merit"], top_n, "pick_no").select(
        *store_recs.columns
    )


def _top_unpurchased_skus(
    customers: DataFrame,
    popularity: DataFrame,
    keys: list[str],
    excluded: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return each customer's ``top_n`` SKUs by buyer count, matching on ``keys`` and skipping ``excluded`` SKUs."""
    skus = materialize(popularity.withColumn("descending", -col("buyers")), "buyers")
    ranked = (
        group_and_sort(skus, keys, ["descending", "sku"])
        .before(ahead=total(lit(1)))
        .rows
    )
    ranking = ranked.select(*keys, "sku", zeroifnull("ahead").alias("place"))
    candidates = salted_join(
        explode_range(customers, "depth", "place"),
        ranking,
        [*keys, "place"],
        "customer_id",
        salts=4,
    )
    eligible = candidates.join(excluded, ["customer_id", "sku"], "left_anti")
    return top_n_per_key(eligible, ["customer_id"], ["place"], top_n, "pick_no").select(
        "customer_id", "pick_no", "sku"
    )
