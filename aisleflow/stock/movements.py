"""Reconcile silver sales lines with cleaned inventory counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from aisleflow.functions.times import MICROS_PER_DAY, micros_between
from aisleflow.operators.timeline import as_of_join, totals_between
from aisleflow.silver.inventory import COUNTED_AT, SHELF_KEY

# Sales line columns used by these reports.
SALE_COLUMNS = ("transaction_id", "sku", "store_id", "sale_timestamp", "sales_qty")


def stock_at_sale(sales_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Join each sales line to its shelf's latest count at or before the sale, and flag quantities that exceed it."""
    lines_df = sales_df.select(*SALE_COLUMNS)
    levels_df = counts_df.select(
        *SHELF_KEY, col(COUNTED_AT).alias("counted_at"), "stock_level"
    )
    joined_df = as_of_join(
        lines_df, levels_df, SHELF_KEY, "sale_timestamp", "counted_at"
    )
    return joined_df.withColumn("exceeds_stock", col("sales_qty") > col("stock_level"))


def stock_movements(sales_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Compute units sold and the unexplained change (restock or shrinkage) between a shelf's consecutive counts."""
    sold_df = sales_df.select(*SALE_COLUMNS).withColumnsRenamed(
        {"sale_timestamp": COUNTED_AT, "sales_qty": "units_sold"}
    )
    intervals_df = totals_between(
        counts_df, sold_df.dropna(), SHELF_KEY, COUNTED_AT, "stock_level", "units_sold"
    )
    unexplained_units = col("units_sold") + col("closing_level") - col("opening_level")
    return intervals_df.withColumn("unexplained_units", unexplained_units)


def estimate_lost_demand(sales_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Estimate demand during stockouts from the in-stock sales rate, for each shelf that was empty between counts."""
    is_stockout = col("opening_level") == 0
    duration_micros = micros_between("from_time", "to_time")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    by_shelf = stock_movements(sales_df, counts_df).groupBy(*SHELF_KEY)
    totals_df = by_shelf.agg(
        (sum_if(is_stockout, duration_micros) / MICROS_PER_DAY).alias("empty_days"),
        (sum_if(~is_stockout, duration_micros) / MICROS_PER_DAY).alias("stocked_days"),
        sum_if(is_stockout, col("units_sold")).alias("empty_units"),
        sum_if(~is_stockout, col("units_sold")).alias("stocked_units"),
    )
    expected_units = try_divide(
        col("stocked_units") * col("empty_days"), "stocked_days"
    )
    return totals_df.filter(col("empty_days") > 0).withColumn(
        "expected_units", expected_units
    )


def turnover(sales_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Compute days of supply and annual inventory turns per SKU.

    Stock levels are linearly interpolated between counts. Only sales that fall between two counts are included.
    """
    mean_level = col("opening_level") / 2 + col("closing_level") / 2
    days = micros_between("from_time", "to_time") / MICROS_PER_DAY
    by_sku = stock_movements(sales_df, counts_df).groupBy("sku")
    totals_df = by_sku.agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum(mean_level * days).alias("unit_days"),
    )
    return totals_df.withColumns(
        {
            "days_of_supply": try_divide("unit_days", "units_sold"),
            "turns_per_year": try_divide(365.0 * col("units_sold"), "unit_days"),
        }
    )
