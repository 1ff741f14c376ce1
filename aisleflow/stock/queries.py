"""Stock report queries over an archive. Inputs that a report reads repeatedly are cleaned once and materialized."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aisleflow.session import materialize, run_concurrently
from aisleflow.silver.queries import (
    clean_inventory,
    clean_sales,
    latest_inventory,
    reportable_lines,
)
from aisleflow.stock import availability, history, movements, replenishment
from aisleflow.tables import Warehouse


def inventory_history(spark: SparkSession, archive: str) -> DataFrame:
    """Write and return an SCD Type 2 table of the shelf history that the upsert overwrites."""
    table = Warehouse.scratch(spark).snapshot_table("silver_inventory_history")
    table.replace(history.stock_versions(_materialize_counts(spark, archive)))
    return table.read()


def daily_closing_stock(spark: SparkSession, archive: str) -> DataFrame:
    """Return the closing stock per shelf and day, forward-filling the last count."""
    return history.closing_stock(_materialize_counts(spark, archive))


def low_stock_episodes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the start, end, duration and minimum level of each period in which a shelf was below ten units."""
    return history.low_stock_episodes(_materialize_counts(spark, archive))


def stock_at_sale(spark: SparkSession, archive: str) -> DataFrame:
    """Return each sales line with its shelf's latest stock count as of the sale."""
    return movements.stock_at_sale(*materialize_sales_and_counts(spark, archive))


def stock_movements(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile consecutive counts with the sales between them to identify restocks and shrinkage."""
    return movements.stock_movements(*materialize_sales_and_counts(spark, archive))


def stockout_lost_demand(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the demand lost to stockouts from each shelf's in-stock sales rate."""
    return movements.estimate_lost_demand(*materialize_sales_and_counts(spark, archive))


def reorder_points(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each shelf's reorder point and days of cover from the last four weeks of demand."""
    return replenishment.reorder_points(
        latest_inventory(spark, archive), _materialize_sales(spark, archive)
    )


def idle_stock(spark: SparkSession, archive: str) -> DataFrame:
    """Return the stock that hasn't sold for four weeks, with its value."""
    return replenishment.idle_stock(
        latest_inventory(spark, archive), reportable_lines(spark, archive)
    )


def stock_status_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Audit each store's current stock for stale counts and statuses that contradict the stock level."""
    return replenishment.status_audit(_stock(spark, archive))


def stock_transfers(spark: SparkSession, archive: str) -> DataFrame:
    """Plan inter-store transfers that clear low-stock alerts using surplus above thirty units."""
    return replenishment.plan_transfers(_stock(spark, archive))


def shelf_availability(spark: SparkSession, archive: str) -> DataFrame:
    """Return each store's weekly in-stock rate, with its out-of-stock and low-stock hours."""
    return availability.weekly_availability(_materialize_counts(spark, archive))


def phantom_stock(spark: SparkSession, archive: str) -> DataFrame:
    """Find shelves to recount because they report stock but have had no sales for an improbably long time."""
    return availability.phantom_stock(
        latest_inventory(spark, archive), reportable_lines(spark, archive)
    )


def inventory_turnover(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each product's days of supply and annual inventory turns from stock on hand and units sold."""
    return movements.turnover(*materialize_sales_and_counts(spark, archive))


def materialize_sales_and_counts(spark: SparkSession, archive: str) -> list[DataFrame]:
    """Materialize the cleaned sales lines and inventory counts for reports that merge them into one timeline."""
    return run_concurrently(
        spark,
        [
            partial(task, spark, archive)
            for task in (_materialize_sales, _materialize_counts)
        ],
    )


def _materialize_sales(spark: SparkSession, archive: str) -> DataFrame:
    return materialize(
        clean_sales(spark, archive).select(*movements.SALE_COLUMNS), "sales"
    )


def _stock(spark: SparkSession, archive: str) -> DataFrame:
    return materialize(latest_inventory(spark, archive), "stock")


def _materialize_counts(spark: SparkSession, archive: str) -> DataFrame:
    return materialize(clean_inventory(spark, archive), "counts")
