"""Health metrics for the raw feeds: column drift, arrival lag and data gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnull,
    lead,
    length,
    lit,
    when,
)

from aisleflow.functions.conform import conform_to_schema
from aisleflow.functions.lineage import LANDED_AT
from aisleflow.functions.times import (
    SECONDS_PER_DAY,
    utc_date,
    week_start,
    whole_seconds_between,
)
from aisleflow.operators.quantiles import exact_percentiles
from aisleflow.silver.inventory import COUNTED_AT, typed_counts
from aisleflow.silver.sales import timestamped_baskets
from aisleflow.sources.records import BASKET_RECORD_SCHEMA, COUNT_RECORD_SCHEMA


def column_profile(raw_sales: DataFrame, raw_inventory: DataFrame) -> DataFrame:
    """Profile string columns by landing week: total, null, empty and distinct value counts, and maximum length."""
    week = week_start(utc_date(LANDED_AT)).alias("week_start")
    baskets = raw_sales.select(
        lit("sales").alias("feed"),
        week,
        *conform_to_schema(raw_sales, BASKET_RECORD_SCHEMA),
    )
    counts = raw_inventory.select(
        lit("inventory").alias("feed"),
        week,
        *conform_to_schema(raw_inventory, COUNT_RECORD_SCHEMA),
    )

    def unpivot(df: DataFrame, *columns: str) -> DataFrame:
        return df.select("feed", "week_start", *columns).unpivot(
            ["feed", "week_start"], None, "column_name", "value"
        )

    values = (
        unpivot(
            baskets,
            "transaction_id",
            "customer_id",
            "store_id",
            "timestamp",
            "payload.payment_method",
        )
        .union(unpivot(baskets.withColumn("sku", explode("payload.items.sku")), "sku"))
        .union(unpivot(counts, "snapshot_time", "store_id", "sku", "status"))
    )
    return values.groupBy("feed", "column_name", "week_start").agg(
        count("*").alias("value_count"),
        count_if(isnull("value")).alias("null_count"),
        count_if(col("value") == "").alias("empty_count"),
        count_distinct("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
    )


def arrival_lag(
    raw_sales: DataFrame,
    raw_inventory: DataFrame,
    late_after_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum arrival lag in seconds, per feed and store."""

    def compute_lag(feed: str, df: DataFrame, time_col: str) -> DataFrame:
        return df.select(
            lit(feed).alias("feed"),
            "store_id",
            whole_seconds_between(time_col, LANDED_AT).alias("lag"),
        )

    lags = compute_lag("sales", timestamped_baskets(raw_sales), "sale_timestamp").union(
        compute_lag("inventory", typed_counts(raw_inventory), COUNTED_AT)
    )
    late_count = F.sum(
        when(col("lag") > late_after_seconds, col("count")).otherwise(0)
    ).alias("late_records")
    percentiles = {"median_lag": 50, "p95_lag": 95, "max_lag": 100}
    return exact_percentiles(lags, ["feed", "store_id"], "lag", percentiles, late_count)


def feed_gaps(raw_sales: DataFrame) -> DataFrame:
    """Find the UTC date ranges between a store's active dates that have no baskets, valid or invalid."""
    active_dates = (
        timestamped_baskets(raw_sales)
        .select("store_id", utc_date("sale_timestamp").alias("date"))
        .dropna()
        .distinct()
    )
    date_pairs = active_dates.withColumn(
        "next_date", lead("date").over(Window.partitionBy("store_id").orderBy("date"))
    )
    gaps = date_pairs.select(
        "store_id",
        date_add("date", 1).alias("gap_start"),
        date_sub("next_date", 1).alias("gap_end"),
        (datediff("next_date", "date") - 1).alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)
