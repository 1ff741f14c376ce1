"""Transformations that compute the gold serving tables from upstream tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, when

from aisleflow.functions.conform import conform_to_schema
from aisleflow.functions.times import local_date, utc_date, week_start
from aisleflow.silver.inventory import SHELF_KEY, STOCK_COLUMNS
from aisleflow.silver.sales import surviving_lines

# A shelf triggers an alert when its stock level is below this many units.
LOW_STOCK_THRESHOLD = 10
STORE_DAY_KEYS = ("store_id", "sale_date")


def is_low(stock_level: Column | str, threshold: int = LOW_STOCK_THRESHOLD) -> Column:
    return (
        col(stock_level) if isinstance(stock_level, str) else stock_level
    ) < threshold


def daily_sales(sales_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate revenue, units and any ``extra_aggs`` by store and UTC date. Null keys form their own groups."""
    return sales_df.groupBy(
        "store_id", utc_date("sale_timestamp").alias("sale_date")
    ).agg(*_sales_aggregates(), *extra_aggs)


def business_day_sales(sales_df: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate revenue, units and distinct transactions by store and local date in ``time_zone``."""
    grouped = sales_df.groupBy(
        "store_id", local_date("sale_timestamp", time_zone).alias("business_date")
    )
    return grouped.agg(
        *_sales_aggregates(), count_distinct("transaction_id").alias("transactions")
    )


def channel_sales(raw_df: DataFrame) -> DataFrame:
    """Aggregate revenue, units and distinct transactions by UTC week, channel and coupon, including null keys.

    Silver has no channel or coupon column, so this takes raw baskets and counts exactly the line items silver keeps.
    """
    channel, payload = conform_to_schema(
        raw_df, "channel string, payload struct<coupon_code: string>"
    )
    lines_df = surviving_lines(
        raw_df, channel=channel, coupon_code=payload["coupon_code"]
    )
    grouped = lines_df.groupBy(
        week_start(utc_date("sale_timestamp")).alias("week_start"),
        "channel",
        "coupon_code",
    )
    totals_df = grouped.agg(
        *_sales_aggregates(), count_distinct("transaction_id").alias("transactions")
    )
    return totals_df.withColumnsRenamed(
        {"total_revenue": "revenue", "units_sold": "units"}
    )


def low_stock_alerts(
    stock_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return the shelves whose current stock level is below the threshold, regardless of status."""
    return stock_df.select(*STOCK_COLUMNS).filter(is_low("stock_level", threshold))


def alert_changes(
    before_df: DataFrame, after_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Classify alerts as ``opened``, ``cleared`` or ``continuing`` between two stock snapshots."""
    levels_df = after_df.select(
        *SHELF_KEY, col("stock_level").alias("level_after")
    ).join(
        before_df.select(*SHELF_KEY, col("stock_level").alias("level_before")),
        list(SHELF_KEY),
        "left",
    )
    was_low = is_low("level_before", threshold)
    now_low = is_low("level_after", threshold)
    change = (
        when(was_low & now_low, "continuing")
        .when(was_low, "cleared")
        .otherwise("opened")
    )
    return levels_df.filter(was_low | now_low).select(
        *SHELF_KEY, change.alias("change"), "level_before", "level_after"
    )


def classify_restatements(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each daily sales row in ``after_df`` as new, restated or unchanged, and add its previous units."""
    join_key = struct(*STORE_DAY_KEYS).alias("day")
    previous_df = before_df.select(join_key, col("units_sold").alias("previous_units"))
    joined_df = after_df.select("*", join_key).join(previous_df, "day", "left")
    # Every line item has at least one unit, so a day has new line items if and only if its units increased.
    change = (
        when(col("previous_units").isNull(), "new")
        .when(col("previous_units") < col("units_sold"), "restated")
        .otherwise("unchanged")
    )
    return joined_df.withColumn("change", change).drop("day")


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("sales_retail").alias("total_revenue"),
        F.sum("sales_qty").alias("units_sold"),
    ]
