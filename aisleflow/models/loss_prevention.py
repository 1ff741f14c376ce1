"""Rank baskets by how anomalous their refunds, prices or quantities are for their store.

The baseline is a histogram of each signal per store, shrunk towards the chain-wide histogram for small stores. A
basket's score is the sum of its signals' negative log tail probabilities (as in Goldstein and Dengel, 2012). The
method is unsupervised, and every score can be attributed to its signals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    lit,
    log,
    log2,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from aisleflow.functions.lineage import LANDED_AT
from aisleflow.functions.numbers import is_finite
from aisleflow.operators.joins import lookup_join, salted_join
from aisleflow.operators.ordered import group_and_sort, total
from aisleflow.operators.survivors import first_per_key
from aisleflow.sales.products import median_prices
from aisleflow.session import materialize
from aisleflow.silver.sales import sales_lines

# Maps each reported reason to its signal column. A value of zero indicates nothing anomalous.
SIGNALS = {
    "refund": "refund_value",
    "underpriced": "undercharge",
    "overpriced": "overcharge",
    "quantity": "largest_qty",
}
BINS_PER_DOUBLING = 4
# Basket count at which a store's own histogram has the same weight as the chain-wide prior.
PRIOR_BASKETS = 100
# Prices within this factor of a SKU's median are treated as normal promotions or price increases.
USUAL_PRICE_FACTOR = 1.5


def basket_signals(raw: DataFrame) -> DataFrame:
    """Compute the refund value, undercharge, overcharge and largest quantity per store and transaction.

    Reads raw lines because silver drops the refunds and anonymous baskets needed here. Redelivered lines are
    deduplicated.
    """
    basket_key = ["store_id", "transaction_id"]
    lines = (
        sales_lines(raw)
        .select(*basket_key, "sku", "qty", "unit_price", LANDED_AT)
        .filter(is_finite("unit_price"))
    )
    lines = lines.dropna(subset=[*basket_key, "sku", "qty"]).withColumn(
        "is_refund", col("qty") < 0
    )
    lines = materialize(
        first_per_key(
            lines, [*basket_key, "sku", "is_refund"], [LANDED_AT, "qty", "unit_price"]
        ),
        "lines",
    )
    price = col("unit_price")
    median = col("median_price")
    quantity = col("qty").cast("double")
    with_medians = lookup_join(
        lines, median_prices(lines.filter(price > 0)), ["sku"], "transaction_id", "left"
    )

    def sum_abs_if(condition: Column, amount: Column) -> Column:
        return F.round(F.sum(when(condition, F.abs(amount)).otherwise(0.0)), 2)

    return with_medians.groupBy(*basket_key).agg(
        sum_abs_if(quantity < 0, quantity * price).alias("refund_value"),
        sum_abs_if(
            (quantity > 0) & (price * USUAL_PRICE_FACTOR < median),
            quantity * (median - price),
        ).alias("undercharge"),
        sum_abs_if(
            (quantity > 0) & (price > USUAL_PRICE_FACTOR * median),
            quantity * (price - median),
        ).alias("overcharge"),
        F.max(F.abs(quantity)).alias("largest_qty"),
    )


def suspicious_baskets(raw: DataFrame) -> DataFrame:
    """Score all baskets and rank them per store, most anomalous first. ``reason`` is null when the score is 0."""
    baskets = materialize(basket_signals(raw), "basket-signals")
    with_surprisals = lookup_join(
        baskets, _fit_surprisal_scores(baskets), ["store_id"], "transaction_id"
    )
    surprisals = [
        col("surprises")[_histogram_bin(index, name)]
        for index, name in enumerate(SIGNALS.values())
    ]
    reasons = [
        struct(value.alias("value"), lit(name).alias("name"))
        for name, value in zip(SIGNALS, surprisals)
    ]
    score = F.round(sum(surprisals), 6).alias("score")
    top_reason = greatest(*reasons).alias("main")
    scored = materialize(
        with_surprisals.select(*baskets.columns, score, top_reason), "scored-baskets"
    )
    ordered = group_and_sort(
        scored.withColumn("usualness", -col("score")),
        ["store_id"],
        ["usualness", "transaction_id"],
    )
    ranked = ordered.before(ahead=total(lit(1))).rows
    rank = (zeroifnull("ahead") + 1).alias("store_rank")
    reason = when(col("score") > 0, col("main.name")).alias("reason")
    return ranked.select(
        "store_id", rank, "transaction_id", "score", reason, *SIGNALS.values()
    )


def _histogram_bin(signal_index: int, signal_col: str) -> Column:
    """Return a signal's histogram bin. Bins are log-scaled, so their number stays small even for large values."""
    return struct(
        lit(signal_index).alias("signal"),
        ceil(BINS_PER_DOUBLING * log2(col(signal_col) + 1)).alias("bin"),
    )


def _fit_surprisal_scores(baskets: DataFrame) -> DataFrame:
    """Build a per-store map from each observed (signal, bin) to the negative log share of baskets at or above it."""
    bins = array(
        *(_histogram_bin(index, name) for index, name in enumerate(SIGNALS.values()))
    )
    histograms = (
        baskets.select("store_id", inline(bins))
        .groupBy("store_id", "signal", "bin")
        .count()
    )

    def compute_tail_counts(
        counts: DataFrame, keys: list[str], prefix: str
    ) -> DataFrame:
        window = Window.partitionBy(*keys, "signal")
        tail_count = (
            F.sum("count").over(window.orderBy(desc("bin"))).alias(f"{prefix}_reaching")
        )
        return counts.select(
            *keys,
            "signal",
            "bin",
            tail_count,
            F.sum("count").over(window).alias(f"{prefix}_baskets"),
        )

    chain_tails = compute_tail_counts(
        histograms.groupBy("signal", "bin").agg(F.sum("count").alias("count")),
        [],
        "chain",
    )
    prior = PRIOR_BASKETS * col("chain_reaching") / col("chain_baskets")
    surprisal = log(
        (col("store_baskets") + PRIOR_BASKETS) / (col("store_reaching") + prior)
    )
    joined = salted_join(
        compute_tail_counts(histograms, ["store_id"], "store"),
        chain_tails,
        ["signal", "bin"],
        "store_id",
    )
    return joined.groupBy("store_id").agg(
        map_from_entries(
            collect_list(struct(struct("signal", "bin"), surprisal))
        ).alias("surprises")
    )
