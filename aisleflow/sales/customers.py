"""Customer reports built from reportable sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from aisleflow.functions.times import week_start
from aisleflow.tables import Warehouse

# 2**14 registers: at most 16 kB per sketch, and a standard error below one percent.
HLL_PRECISION = 14
# Grain labels, indexed by Spark's grouping ID over store and week.
GRAINS = ["store_week", "store", "week", "all"]


def cohorts(lines: DataFrame) -> DataFrame:
    """Compute weekly active customers, retention and revenue for cohorts defined by week of first purchase."""
    customer_weeks = lines.groupBy("customer_id", week_start("sale_date").alias("week"))
    customer_revenue = customer_weeks.agg(
        F.sum("sales_retail").alias("revenue")
    ).withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    activity = customer_revenue.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    # Every customer is active in their first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    retention = (col("active_customers") / cohort_size).alias("retention")
    return activity.select(
        "cohort_week",
        "weeks_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        retention,
        "revenue",
    )


def daily_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and a mergeable HyperLogLog sketch of customers per store and day."""
    # Sketches ignore empty strings, which are valid customer IDs, so hash the ID first.
    sketch = hll_sketch_agg(xxhash64("customer_id"), HLL_PRECISION)
    return lines.groupBy("store_id", "sale_date").agg(
        count("*").alias("line_count"), sketch.alias("sketch")
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers from :func:`daily_sketches` per store and week, per store, per week and overall."""
    weekly = sketches.groupBy(
        "store_id", week_start("sale_date").alias("week_start")
    ).agg(
        F.sum("line_count").alias("line_count"), hll_union_agg("sketch").alias("sketch")
    )
    totals = weekly.cube("store_id", "week_start").agg(
        get(lit(GRAINS), grouping_id().cast("int")).alias("grain"),
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )
    return totals.select("grain", "store_id", "week_start", "line_count", "customers")


def refresh_customer_sketches(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the daily sketch table and run :func:`estimate_distinct_customers` on it."""
    table = warehouse.snapshot_table("gold_customer_sketches")
    table.replace(daily_sketches(lines))
    return estimate_distinct_customers(table.read())
