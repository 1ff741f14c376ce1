"""Store reports built from reportable sales lines. Pre-aggregating by day or week reduces skew from busy stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    isnull,
    lead,
    least,
    lit,
    median,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from aisleflow.functions.times import week_start
from aisleflow.operators.joins import lookup_join
from aisleflow.operators.survivors import top_n_per_key
from aisleflow.session import materialize

CUBE_DIMENSIONS = ("store_id", "week_start", "payment_method")


def sales_cube(lines: DataFrame) -> DataFrame:
    """Aggregate revenue, units and distinct transactions by store, week and payment method, with all subtotals.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for store, 2 for week, 1 for payment method.
    """
    sums = F.sum("revenue").alias("revenue"), F.sum("units").alias("units")
    basket_cells = (
        lines.withColumn("week_start", week_start("sale_date"))
        .groupBy("transaction_id", *CUBE_DIMENSIONS)
        .agg(F.sum("sales_retail").alias("revenue"), F.sum("sales_qty").alias("units"))
    )
    basket_cells = materialize(basket_cells, "basket-parts").withColumn(
        "cell", F.hash(*CUBE_DIMENSIONS)
    )
    # Single-cell transaction counts are additive. Only the few that span cells keep their ID for a distinct count.
    multi_cell = basket_cells.groupBy("transaction_id").count().filter(col("count") > 1)
    multi_cell_ids = multi_cell.select(
        "transaction_id", col("transaction_id").alias("shared_id")
    )
    cells = (
        lookup_join(basket_cells, multi_cell_ids, ["transaction_id"], "cell", "left")
        .groupBy(*CUBE_DIMENSIONS, "shared_id")
        .agg(*sums, count_if(isnull("shared_id")).alias("own"))
    )
    transactions = (F.sum("own") + count_distinct("shared_id")).alias("transactions")
    cube = cells.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("total_level"), *sums, transactions
    )
    return cube.select(
        "total_level", *CUBE_DIMENSIONS, "revenue", "units", "transactions"
    )


def top_skus(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top SKUs by units per store and week, with their share of the store's weekly units."""
    store_week = ["store_id", "week_start"]
    weekly = lines.withColumn("week_start", week_start("sale_date"))
    sku_totals = weekly.groupBy(*store_week, "sku").agg(
        F.sum("sales_qty").alias("units"), F.sum("sales_retail").alias("revenue")
    )
    top_sellers = top_n_per_key(
        sku_totals, store_week, [desc("units"), "sku"], top_n, "sales_rank"
    )
    totals = weekly.groupBy(*store_week).agg(F.sum("sales_qty").alias("all_units"))
    share = (col("units") / col("all_units")).alias("unit_share")
    return top_sellers.join(totals, store_week).select(
        *store_week, "sales_rank", "sku", "units", "revenue", share
    )


def revenue_trend(lines: DataFrame) -> DataFrame:
    """Compare trailing seven-day revenue week over week, for every date from a store's first sale to its last."""
    date_window = Window.partitionBy("store_id").orderBy("sale_date")
    daily = lines.groupBy("store_id", "sale_date").agg(
        F.sum("sales_retail").alias("revenue")
    )
    gap_days = coalesce(
        datediff(lead("sale_date").over(date_window), "sale_date") - 1, lit(0)
    )
    gap_filled = (
        daily.withColumn("silent_days", gap_days)
        .withColumn("offset", explode(sequence(lit(0), "silent_days")))
        .select(
            "store_id",
            date_add("sale_date", "offset").alias("sale_date"),
            when(col("offset") == 0, col("revenue")).otherwise(0.0).alias("revenue"),
        )
    )
    rolling_totals = gap_filled.select(
        "*",
        F.sum("revenue").over(date_window.rowsBetween(-6, 0)).alias("revenue_7d"),
        coalesce(
            F.sum("revenue").over(date_window.rowsBetween(-13, -7)), lit(0.0)
        ).alias("previous_7d"),
    )
    return rolling_totals.withColumn(
        "week_ratio", try_divide("revenue_7d", "previous_7d")
    )


def day_anomalies(
    lines: DataFrame, min_days: int = 14, mad_threshold: float = 5.0
) -> DataFrame:
    """Return days whose units are more than ``mad_threshold`` median absolute deviations from the store's median."""
    store_window = Window.partitionBy("store_id")
    deviation = col("units") - col("median_units")
    daily_stats = (
        lines.groupBy("store_id", "sale_date")
        .agg(F.sum("sales_qty").alias("units"))
        .withColumns(
            {
                "median_units": median("units").over(store_window),
                "days": count("*").over(store_window),
            }
        )
        .withColumn("spread", median(F.abs(deviation)).over(store_window))
    )
    has_baseline = (col("days") >= min_days) & (col("spread") > 0)
    anomalies = daily_stats.filter(
        has_baseline & (F.abs(deviation) > mad_threshold * col("spread"))
    )
    return anomalies.drop("days").withColumn("score", deviation / col("spread"))


def audit_sample(sales: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a simple random sample of each store's transactions, with a sampling ``weight`` to scale to store totals.

    Transactions are ranked by a hash of the seed and their IDs, so the sample is deterministic for a given seed.
    """
    population = sales.select("store_id", "transaction_id").dropna().distinct()
    sort_key = xxhash64(lit(seed), "store_id", "transaction_id")
    sample = top_n_per_key(
        population, ["store_id"], [sort_key, "transaction_id"], size, "pick_no"
    )
    store_counts = population.groupBy("store_id").agg(count("*").alias("population"))
    weight = (col("population") / least("population", lit(size))).alias("weight")
    return sample.join(store_counts, "store_id").select(
        "store_id", "pick_no", "transaction_id", "population", weight
    )
