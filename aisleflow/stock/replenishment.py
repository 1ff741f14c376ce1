"""Reports on current stock: reorder points, idle stock, inter-store transfers and data quality audits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    isnull,
    lit,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from aisleflow.functions.times import (
    MICROS_PER_HOUR,
    SECONDS_PER_DAY,
    micros_between,
    utc_date,
    utc_day_number,
)
from aisleflow.gold.measures import LOW_STOCK_THRESHOLD, is_low
from aisleflow.operators.joins import salted_join
from aisleflow.operators.ordered import nearest_non_null, group_and_sort, total
from aisleflow.session import materialize
from aisleflow.silver.inventory import COUNTED_AT, SHELF_KEY

# Valid inventory statuses; the first three can be derived from the stock level.
IN_STOCK = "IN_STOCK"
LOW_STOCK = "LOW_STOCK"
OUT_OF_STOCK = "OUT_OF_STOCK"
DAMAGED = "DAMAGED"


def reorder_points(
    stock_df: DataFrame,
    sales_df: DataFrame,
    days: int = 28,
    lead_days: int = 7,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Compute each shelf's reorder point (lead-time demand plus safety stock) from the last ``days`` of sales."""
    last_day = sales_df.agg(utc_day_number(F.max("sale_timestamp"))).first()[0] or 0
    # Use a literal start time so the filter is pushed down to the scan, which skips older files.
    recent_df = sales_df.filter(
        col("sale_timestamp")
        >= timestamp_seconds(lit((last_day + 1 - days) * SECONDS_PER_DAY))
    )
    daily_df = recent_df.groupBy(*SHELF_KEY, utc_date("sale_timestamp")).agg(
        F.sum("sales_qty").alias("units")
    )

    # Dates without sales have no rows, so include them as zeros using the combined variance formula for two samples.
    sale_days = count("*")
    zero_days = days - count("*")
    sum_of_squares = (
        sale_days * var_pop("units") + avg("units") ** 2 * sale_days * zero_days / days
    )
    demand_df = daily_df.groupBy(*SHELF_KEY).agg(
        (F.sum("units") / days).alias("mean_units"),
        sqrt(sum_of_squares / (days - 1)).alias("sd_units"),
    )
    shelves_df = stock_df.select(*SHELF_KEY, "stock_level").join(
        demand_df, list(SHELF_KEY), "left"
    )
    shelves_df = shelves_df.fillna(0.0, ["mean_units", "sd_units"])
    reorder_point = lead_days * col("mean_units") + safety_factor * col(
        "sd_units"
    ) * math.sqrt(lead_days)
    return shelves_df.withColumns(
        {
            "days_of_cover": try_divide("stock_level", "mean_units"),
            "reorder_point": reorder_point,
            "reorder": col("stock_level") < reorder_point,
        }
    )


def idle_stock(stock_df: DataFrame, sales_df: DataFrame, days: int = 28) -> DataFrame:
    """Find in-stock shelves with no reportable line in the last ``days`` of sales, valued at the SKU's latest price."""
    latest_cheapest = struct(
        col("sale_timestamp").alias("at"), (-col("unit_price")).alias("negated_price")
    )
    last_sales_df = materialize(
        sales_df.groupBy(*SHELF_KEY).agg(F.max(latest_cheapest).alias("last")),
        "last-sales",
    )
    prices_df = last_sales_df.groupBy("sku").agg(
        (-F.max("last")["negated_price"]).alias("last_price")
    )
    cutoff_date = last_sales_df.agg(date_sub(utc_date(F.max("last.at")), days)).scalar()

    in_stock_df = stock_df.filter(col("stock_level") > 0).select(
        *SHELF_KEY, "stock_level"
    )
    shelves_df = in_stock_df.join(
        last_sales_df.select(*SHELF_KEY, col("last.at").alias("last_sold_at")),
        list(SHELF_KEY),
        "left",
    )
    idle_df = shelves_df.filter(
        isnull("last_sold_at") | (utc_date("last_sold_at") <= cutoff_date)
    )
    stock_value = (col("stock_level") * col("last_price")).alias("stock_value")
    priced_df = salted_join(idle_df, prices_df, ["sku"], "store_id", "left")
    return priced_df.select(
        *SHELF_KEY, "stock_level", "last_sold_at", "last_price", stock_value
    )


def status_audit(
    stock_df: DataFrame,
    stale_after_hours: int = 336,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Count each store's low-stock and stale shelves, and check reported statuses against stock levels.

    Staleness is measured relative to the store's latest count.
    """
    latest_df = stock_df.groupBy("store_id").agg(F.max(COUNTED_AT).alias("newest"))
    is_low_stock = is_low("stock_level", threshold)
    status = col("status")
    expected_status = (
        when(col("stock_level") == 0, OUT_OF_STOCK)
        .when(is_low_stock, LOW_STOCK)
        .otherwise(IN_STOCK)
    )
    is_stale = (
        micros_between(COUNTED_AT, "newest") > stale_after_hours * MICROS_PER_HOUR
    )
    is_level_status = status.isin(IN_STOCK, LOW_STOCK, OUT_OF_STOCK)
    return (
        salted_join(stock_df, latest_df, ["store_id"], "sku")
        .groupBy("store_id")
        .agg(
            count("*").alias("shelves"),
            count_if(is_low_stock).alias("low_shelves"),
            count_if(is_stale).alias("stale_shelves"),
            count_if(status == expected_status).alias("agreeing"),
            count_if(is_level_status & (status != expected_status)).alias(
                "contradicting"
            ),
            count_if(status == DAMAGED).alias("damaged"),
            (count("*") - count_if(is_level_status | (status == DAMAGED))).alias(
                "unknown_status"
            ),
        )
    )


def plan_transfers(
    stock_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD, reserve_units: int = 30
) -> DataFrame:
    """Plan transfers that restock shelves to the threshold from other stores' surplus above ``reserve_units``.

    The largest shortages are filled first, from the largest surpluses. Within each SKU, running totals turn shortages
    and surpluses into two sets of ranges, and each overlap becomes a transfer. This avoids a cross join of stores.
    """
    level = col("stock_level")
    is_shortage = is_low(level, threshold)
    candidates_df = stock_df.filter(is_shortage | (level > reserve_units)).select(
        *SHELF_KEY,
        is_shortage.alias("is_need"),
        when(is_shortage, level).otherwise(-level).alias("turn"),
        when(is_shortage, threshold - level)
        .otherwise(level - reserve_units)
        .alias("amount"),
    )
    ranges_df = (
        group_and_sort(candidates_df, ["sku", "is_need"], ["turn", "store_id"])
        .before(start=total(col("amount")))
        .rows
    )
    boundaries_df = ranges_df.groupBy(
        "sku", (zeroifnull("start") + col("amount")).alias("mark")
    ).agg(
        F.max(when(col("is_need"), col("store_id"))).alias("taker"),
        F.max(when(~col("is_need"), col("store_id"))).alias("giver"),
    )
    segments = (
        group_and_sort(materialize(boundaries_df, "transfer-marks"), ["sku"], ["mark"])
        .before(previous_mark=nearest_non_null(col("mark")))
        .after(
            next_taker=nearest_non_null(col("taker")),
            next_giver=nearest_non_null(col("giver")),
        )
    )
    transfers_df = segments.rows.select(
        "sku",
        coalesce("giver", "next_giver").alias("from_store"),
        coalesce("taker", "next_taker").alias("to_store"),
        (col("mark") - zeroifnull("previous_mark")).alias("units"),
    )
    return transfers_df.dropna()
