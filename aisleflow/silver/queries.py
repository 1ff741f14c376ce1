"""Build silver tables from an archive, as one-off backfills or by replaying its deliveries through the streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aisleflow.functions.lineage import JOB_RUN_ID, with_run_id
from aisleflow.operators.merge import ACTION
from aisleflow.session import materialize
from aisleflow.silver import inventory, sales
from aisleflow.silver.jobs import (
    bronze_table,
    run_silver,
    sales_table,
    start_silver,
    stock_table,
)
from aisleflow.sources.archive import (
    FIRST_RUN,
    SECOND_RUN,
    THIRD_RUN,
    append_delivery,
    replay_deliveries,
    read_archive,
    read_feed,
    split_at_cut_off,
)
from aisleflow.streaming.drills import stop_after_first_batch
from aisleflow.tables import UpsertTable, Warehouse


def unnest_sales_items(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten every basket into typed lines. An empty basket produces one line with null item fields."""
    return sales.unnest_sales_items(read_feed(spark, archive, "sales"))


def filter_valid_sales(spark: SparkSession, archive: str) -> DataFrame:
    """Return lines with the required IDs, a positive quantity and a non-negative price, including duplicates."""
    return sales.valid_lines(read_feed(spark, archive, "sales")).select(
        *sales.SALES_COLUMNS
    )


def clean_sales(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill silver sales in one batch, keeping the first valid line to land for each transaction and SKU."""
    return sales.clean_sales(read_feed(spark, archive, "sales"))


def reportable_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Return clean sales lines with a store, a date and a finite price. These are the input to most reports."""
    return sales.reportable_lines(clean_sales(spark, archive))


def clean_inventory(spark: SparkSession, archive: str) -> DataFrame:
    """Return valid shelf counts, deduplicated by shelf and snapshot time."""
    return inventory.clean_inventory(read_feed(spark, archive, "inventory"))


def latest_inventory(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill current stock in one batch, keeping the latest valid count for each shelf."""
    return inventory.latest_inventory(read_feed(spark, archive, "inventory"))


def merge_inventory_batch(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the latest counts into the opening stock table and return its rows with their merge action."""
    table = _load_opening_stock(Warehouse.scratch(spark), archive)
    counts = with_run_id(latest_inventory(spark, archive), FIRST_RUN)
    merged = materialize(inventory.merge_stock(table.read(), counts), "merged")
    table.replace(merged.drop(ACTION))
    return merged


def silver_sales_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the baskets through bronze into the append-only silver table, and return it."""
    warehouse = Warehouse.scratch(spark)
    _run_stream(warehouse, archive, "sales")
    return sales_table(warehouse).read()


def silver_inventory_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the shelf counts through bronze into a new current-stock table, and return it."""
    warehouse = Warehouse.scratch(spark)
    _run_stream(warehouse, archive, "inventory")
    return stock_table(warehouse).read()


def silver_sales_restart(spark: SparkSession, archive: str) -> DataFrame:
    """Build silver sales in three runs, interrupting the second. Lines are deduplicated across runs."""
    warehouse = Warehouse.scratch(spark)
    _run_stream_with_restarts(warehouse, archive, "sales")
    return sales_table(warehouse).read()


def silver_inventory_restart(spark: SparkSession, archive: str) -> DataFrame:
    """Update the opening stock over three runs and a replayed batch. Each row records the run that last wrote it."""
    warehouse = Warehouse.scratch(spark)
    table = _load_opening_stock(warehouse, archive)
    _run_stream_with_restarts(warehouse, archive, "inventory")
    return table.read()


def _load_opening_stock(warehouse: Warehouse, archive: str) -> UpsertTable:
    table = stock_table(warehouse)
    table.replace(
        read_archive(warehouse.spark, archive, "opening_stock").select(
            *inventory.STOCK_COLUMNS, JOB_RUN_ID
        )
    )
    return table


def _run_stream(warehouse: Warehouse, archive: str, entity: str) -> None:
    raw = read_feed(warehouse.spark, archive, entity)
    for _ in replay_deliveries(bronze_table(warehouse, entity), *split_at_cut_off(raw)):
        run_silver(warehouse, entity, run_id=FIRST_RUN)


def _run_stream_with_restarts(warehouse: Warehouse, archive: str, entity: str) -> None:
    bronze = bronze_table(warehouse, entity)
    first_batch, second_batch = split_at_cut_off(
        read_feed(warehouse.spark, archive, entity)
    )
    append_delivery(bronze, first_batch, instalment=0)
    run_silver(warehouse, entity, run_id=FIRST_RUN)
    append_delivery(bronze, second_batch, instalment=1)
    stop_after_first_batch(partial(start_silver, warehouse, entity, run_id=SECOND_RUN))
    run_silver(warehouse, entity, run_id=SECOND_RUN)
    run_silver(warehouse, entity, run_id=THIRD_RUN)
