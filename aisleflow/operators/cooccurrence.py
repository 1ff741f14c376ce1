"""Exact item co-occurrence counts that avoid enumerating every pair in a very large basket.

Both operators take a materialized DataFrame of distinct (``basket``, ``item``) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    get,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from aisleflow.operators.joins import AdaptiveLookup, salted_join
from aisleflow.operators.survivors import top_n_per_key
from aisleflow.session import materialize

# Baskets with up to this many items are processed as one row; larger ones are split into chunks of about this size.
ITEMS_PER_CHUNK = 64
MAX_DEFERRED_BASKETS = 16


def frequent_pairs(
    basket_items: DataFrame, min_count: int, chunk_items: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Return the item pairs ``a`` < ``b`` that share at least ``min_count`` baskets, with the count as ``together``.

    Uses prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Each item defers its largest
    baskets, fewer than ``min_count`` of them. A frequent pair is still generated from its smallest shared basket, so
    the remaining baskets yield all candidates, and deferred baskets are only probed for those. Filter out infrequent
    items first with :func:`frequent_members`.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = AdaptiveLookup(sizes.filter(col("size") > chunk_items))
    small_baskets = large_baskets.join(
        basket_items, ["basket"], "item", "left_anti"
    ).groupBy("basket")
    small_basket_pairs = _explode_ordered_pairs(
        small_baskets.agg(sort_array(collect_list("item")).alias("items"))
    ).select("a", "b")
    if large_baskets.rows.isEmpty():
        counts = small_basket_pairs.groupBy("a", "b").agg(count("*").alias("together"))
    else:
        basket_sort_key = struct((-col("size")).alias("rank"), "basket").alias("basket")
        large_basket_items = large_baskets.join(
            basket_items, ["basket"], "item"
        ).select("item", basket_sort_key, "size")
        counts = _add_large_basket_counts(
            small_basket_pairs,
            materialize(large_basket_items, "large-members"),
            min_count,
            chunk_items,
        )
    return counts.filter(col("together") >= min_count)


def frequent_members(
    basket_items: DataFrame, min_count: int
) -> tuple[DataFrame, AdaptiveLookup]:
    """Return the rows whose item is in at least ``min_count`` baskets, and a lookup of each such item's ``count``."""
    frequent_items = AdaptiveLookup(
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    return (
        materialize(
            frequent_items.join(basket_items, ["item"], "basket", "left_semi"),
            "frequent-members",
        ),
        frequent_items,
    )


def frequent_sets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return the frequent itemsets of two or more items that occur in at least ``min_count`` baskets.

    Each row has the sorted array ``items`` and its support count ``together``. Itemsets grow by one item per iteration.
    A basket is projected once for each frequent prefix it contains, keeping only the items that are frequent after that
    prefix. Arrays hold only frequent items, so their length is at most the row count divided by ``min_count``.
    """
    basket_items, _ = frequent_members(basket_items, min_count)
    pairs = frequent_pairs(basket_items, min_count).select(
        array("a", "b").alias("items"), "together"
    )
    levels = [materialize(pairs, "frequent-sets")]
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    projected = baskets.select(
        F.slice("items", 1, 0).alias("prefix"), "items", lit(1).alias("weight")
    )

    while not levels[-1].isEmpty():
        extensions = levels[-1].groupBy(
            F.slice("items", 1, len(levels)).alias("prefix")
        )
        extensions = extensions.agg(
            collect_list(element_at("items", -1)).alias("followers")
        )
        expanded = _explode_with_suffix(projected.filter(size("items") > 2)).filter(
            size("items") > 1
        )
        expanded = expanded.withColumn("prefix", array_append("prefix", col("a")))
        pruned = salted_join(expanded, extensions, ["prefix"], "items").withColumn(
            "items", sort_array(array_intersect("items", "followers"))
        )
        grouped = pruned.filter(size("items") > 1).groupBy("prefix", "items")
        projected = materialize(
            grouped.agg(F.sum("weight").alias("weight")), "projected-baskets"
        )
        candidates = _explode_ordered_pairs(projected).groupBy(
            concat("prefix", array("a", "b")).alias("items")
        )
        counts = candidates.agg(F.sum("weight").alias("together"))
        levels.append(
            materialize(counts.filter(col("together") >= min_count), "frequent-sets")
        )
    return reduce(DataFrame.union, levels)


def _explode_with_suffix(df: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per element ``a``, replacing ``items`` with the elements after it."""
    exploded = df.select("*", posexplode("items").alias("position", "a"))
    return exploded.withColumn(
        "items", F.slice("items", col("position") + 2, size("items"))
    ).drop("position")


def _explode_ordered_pairs(df: DataFrame) -> DataFrame:
    return _explode_with_suffix(df).withColumn("b", explode("items")).drop("items")


def _add_large_basket_counts(
    small_basket_pairs: DataFrame,
    large_basket_items: DataFrame,
    min_count: int,
    chunk_items: int,
) -> DataFrame:
    """Count the pairs from small baskets and add the co-occurrences from large baskets."""
    max_deferred = min(min_count - 1, MAX_DEFERRED_BASKETS)
    deferred = top_n_per_key(
        large_basket_items, ["item"], ["basket"], max_deferred, "place"
    ).groupBy("item")
    deferred = AdaptiveLookup(
        deferred.agg(sort_array(collect_list("basket")).alias("aside"))
    )
    is_deferred = array_contains("aside", col("basket")).eqNullSafe(True)
    remaining = deferred.join(large_basket_items, ["item"], "basket", "left").filter(
        ~is_deferred
    )
    pairs = (
        small_basket_pairs.union(_candidate_pairs_by_chunk(remaining, chunk_items))
        .groupBy("a", "b")
        .agg(count("*").alias("together"))
    )
    for item_col, other_col in ("ab", "ba"):
        pairs = deferred.join(
            pairs,
            [item_col],
            other_col,
            "left",
            item=item_col,
            aside=f"aside_{item_col}",
        )
        # An item with no deferred baskets has nothing left to count, so its pair counts are final.
        pairs = pairs.filter(
            (col("together") >= min_count) | col(f"aside_{item_col}").isNotNull()
        )
    pairs = materialize(pairs, "candidate-pairs")
    is_final = isnull("aside_a") | isnull("aside_b")
    candidates = pairs.filter(~is_final)

    def build_probe_keys(item_col: str, other_col: str) -> Column:
        """Build join keys for the baskets that one item deferred but are too small for the other to have deferred."""
        other_last_deferred = get(f"aside_{other_col}", max_deferred - 1)
        unresolved = F.filter(
            f"aside_{item_col}", lambda basket: basket > other_last_deferred
        )
        return transform(
            unresolved,
            lambda basket: struct(basket.alias("basket"), col(other_col).alias("item")),
        )

    shared_deferred_count = zeroifnull(
        array_size(array_intersect("aside_a", "aside_b"))
    )
    partial_counts = candidates.select(
        "a", "b", (col("together") + shared_deferred_count).alias("together")
    )
    probes = candidates.select(
        "a", "b", inline(concat(build_probe_keys("a", "b"), build_probe_keys("b", "a")))
    )
    probe_matches = probes.join(
        large_basket_items, ["basket", "item"], "left_semi"
    ).select("a", "b", lit(1))
    total_counts = (
        partial_counts.union(probe_matches)
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )
    return total_counts.union(pairs.filter(is_final).select("a", "b", "together"))


def _candidate_pairs_by_chunk(basket_items: DataFrame, chunk_items: int) -> DataFrame:
    """Generate candidate pairs from non-deferred large-basket rows, distributing the work by pair of chunks."""
    num_chunks = ceil(col("size") / chunk_items)
    chunks = basket_items.groupBy(
        "basket",
        pmod(xxhash64("item"), num_chunks).alias("own"),
        num_chunks.alias("chunks"),
    )
    chunks = chunks.agg(collect_list("item").alias("items"))
    chunks = chunks.select(
        "basket", "own", explode(sequence(lit(0), col("chunks") - 1)), "items"
    )
    chunk_pairs = chunks.toDF("basket", "row", "column", "firsts").join(
        chunks.toDF("basket", "column", "row", "seconds"), ["basket", "row", "column"]
    )
    pairs = chunk_pairs.withColumn("a", explode("firsts")).withColumn(
        "b", explode("seconds")
    )
    return pairs.filter(col("a") < col("b")).select("a", "b")
